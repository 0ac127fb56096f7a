"""Standard texts and notice templates for common licences, labelled by SPDX id."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)

_GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_IDS = (
    "MIT",
    "ISC",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Apache-2.0",
    "MPL-2.0",
    *_GNU_NAMES,
)

TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", _MOZILLA),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        (key, "under the GNU {}, version {}".format(*name))
        for key, name in _GNU_NAMES.items()
    ),
    *(
        (f"{key}-or-later", _GNU_HEADER.format(*name))
        for key, name in _GNU_NAMES.items()
    ),
    *((f"CC-{key}-4.0", f"CC {key} 4.0") for key in _CREATIVE_COMMONS_NAMES),
    *(
        (f"CC-{key}-4.0", f"Creative Commons {name} 4.0")
        for key, name in _CREATIVE_COMMONS_NAMES.items()
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key in _SPDX_IDS),
)
