"""Small edge-case tables made up mostly of boundary values, nulls and deliberately corrupted text.

All data is synthetic.
"""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256

from giftledger.schemas import SOURCE_FIELDS
from giftledger.sources import catalog
from tests.support import make_donor, write_parquet


def make_mojibake(text, times=1):
    """Corrupt ``text`` by decoding its UTF-8 bytes as ISO-8859-1 the given number of times."""
    for _ in range(times):
        text = text.encode().decode("latin-1")
    return text


BLANKS = [None, "", "  ", "\t", "None", " None ", "none"]
TEXTS = [
    *BLANKS,
    *(make_mojibake("Québec", times) for times in range(4)),
    *(
        "JOÃO",
        "CHÂTEL",
        "VILLEÂ",
        "Â ",
        "Ã€",
        "Ã‰lan",
        "ÃÂ©",
        "Ã©中",
        "王",
        'a,"b"\\',
        "\xa0x",
    ),
]
LAST_NAMES = [
    *BLANKS,
    "Côté",
    "Cote",
    " cote ",
    make_mojibake("Côté"),
    "O'Neil",
    "ONeil",
    "Oneill",
    "12",
]
FIRST_NAMES = [
    *BLANKS,
    "Anne-Marie",
    "Anne\tMarie",
    "Ann",
    "A.",
    "Sam",
    "Sám",
    "Samm",
    "王",
]
CITIES = [
    *BLANKS,
    "MONTR??AL",
    "montréal-est",
    "MONTREAL",
    "MONTRISK",
    "MONTR\x85AL MONTRAL",
    "X",
]
PROVINCES = [
    *BLANKS,
    "ON",
    "on ",
    "ONT.",
    "QC",
    "Québec",
    "aQC",
    "Manitoba",
    "PEI ",
    "AB..",
    "BC",
]
POSTAL_CODES = [
    None,
    "",
    " ",
    "K0K0K0",
    "k0k 0k0",
    "K0K\t0K0",
    "H1A1A1",
    "N/A",
    "K0KÂ\xa00K0",
]
DATES = [
    *BLANKS,
    *(
        "2025-12-31",
        "2026-1-5",
        " 2025-12-31 ",
        "0025-04-07",
        "0024-02-29",
        "2025-02-30",
    ),
    *(
        "28/04/2025",
        "2025",
        "2025-12-31T10",
        "0000-00-00",
        "\t2025-12-31",
        "2025-12-31\n",
    ),
]
AMOUNT_TEXTS = [
    *BLANKS,
    *(
        "250.00",
        ".23",
        "5.",
        "+5",
        "-0.005",
        " 12.345 ",
        "1,000",
        "$5",
        "1e3",
        ".",
        "-",
        "5\n",
    ),
    *("3425.01", "9999999999.995", "123456789012345", "NaN", "٣"),
]
IDS = [
    *BLANKS,
    "1",
    "01",
    " 2 ",
    "+3",
    "-4",
    "12.7",
    "x",
    "9223372036854775807",
    "9" * 19,
]
PARTIES = [
    None,
    "",
    "Oak",
    "oak",
    "Elm, Ash",
    "Élan",
    "Ralliement Bor??alin",
    "Party H?risson",
]
ENTITIES = [
    None,
    "Candidates",
    "Registered associations",
    "Registered parties",
    "candidates",
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 -0.01 0.01 49.99 50 99.99 199.99 200 200.01 500 1000.01 1500".split(),
    ),
    *map(
        Decimal,
        "1750 1750.01 1775 -1750 2999.99 3000 3425 3425.01 -3425 3500 50000.01".split(),
    ),
]
LOAD_TIMESTAMPS = [
    datetime(2026, month, 1, hour, tzinfo=UTC)
    for month in (1, 10, 11)
    for hour in (0, 5)
]
YEARS = [None, 2019, 2023, 2024, 2025, 2025, 2026, 2027]

_DONOR_VALUES = {
    "contributor_type": [*BLANKS, "Individuals", " individuals ", "Businesses"],
    "contributor_name": [*TEXTS, "Doe,  S.", "Doe, Sam", "x" * 3000],
    "contributor_last_name": LAST_NAMES,
    "contributor_first_name": FIRST_NAMES,
    "contributor_middle_initial": [*BLANKS, "Q.", "-", "é j"],
    "contributor_city": CITIES,
    "contributor_province": PROVINCES,
    "contributor_postal_code": POSTAL_CODES,
}
_FILING_VALUES = {
    **dict.fromkeys(SOURCE_FIELDS, TEXTS),
    **_DONOR_VALUES,
    "political_entity": [
        *ENTITIES,
        "ï»¿Candidates",
        make_mojibake("\ufeffCandidates", 2),
        "ï»¿ï»¿ x",
    ],
    "recipient_id": IDS,
    "political_party_of_recipient": PARTIES + TEXTS,
    "fiscal_election_date": DATES,
    "contribution_received_date": DATES,
    "monetary_amount": AMOUNT_TEXTS,
    "non_monetary_amount": AMOUNT_TEXTS,
}
_RECIPIENT_VALUES = {
    "recipient_name": TEXTS,
    "political_entity": ENTITIES,
    "political_party": PARTIES,
    "electoral_district": [
        None,
        "",
        "Côte-Nord",
        make_mojibake("Québec"),
        "Rivière",
        "South",
    ],
}
_LINEAGE_VALUES = {"_source_file": ["a.csv", " b.csv"], "_ingested_at": LOAD_TIMESTAMPS}
_LOG_VALUES = {
    "check_name": ["recipient_id", "rows_kept"],
    "status": ["PASS", "FAIL", "fail"],
    "detail": [""],
    "checked_at": ["2026-05-01T10:00:00", "2026-05-01 11:00:00", "2027-01-01T00:00:00"],
    "phase": ["fact_nulls", "aggregation"],
    "run_start": [""],
}


def tables(seed=0):
    """Return a mapping from each table to its generated rows."""
    rng = random.Random(seed)

    def sample_row(values_by_column):
        return {name: rng.choice(options) for name, options in values_by_column.items()}

    donor_keys = [sha256(str(index).encode()).hexdigest() for index in range(260)]

    def make_fact_row(index):
        is_frequent_donor = index % 5 == 0
        monetary = rng.choice(AMOUNTS[:7] if is_frequent_donor else AMOUNTS)
        event_index = rng.choice([0, 4] if is_frequent_donor else range(len(YEARS) + 1))
        non_monetary = rng.choice([None, Decimal(0), Decimal(0), Decimal("0.01")])
        return sample_row(_LINEAGE_VALUES) | {
            "contribution_id": rng.getrandbits(62) - 2**61,
            "recipient_id": rng.choice([None, *range(3 if is_frequent_donor else 32)]),
            "contributor_key": rng.choice(
                donor_keys[:2] if is_frequent_donor else donor_keys
            ),
            "electoral_event_key": f"e{event_index}",
            "financial_report": rng.choice(TEXTS),
            "contribution_received_date": rng.choice(
                [
                    None,
                    date(24, 2, 29),
                    date(2025, 10, 2),
                    date(2025, 10, 3),
                    date(2026, 8, 2),
                ]
            ),
            "monetary_amount": monetary,
            "non_monetary_amount": non_monetary,
            "total_amount": (monetary or Decimal(0)) + (non_monetary or 0),
            "_transformed_at": LOAD_TIMESTAMPS[-1],
        }

    filings = [sample_row(_FILING_VALUES) for _ in range(500)]
    return {
        catalog.RAW_CONTRIBUTIONS: [
            row | sample_row(_LINEAGE_VALUES)
            for row in filings + rng.choices(filings, k=100)
        ],
        catalog.CONTRIBUTIONS: [make_fact_row(index) for index in range(900)],
        catalog.CONTRIBUTORS: [
            make_donor(key) | sample_row(_DONOR_VALUES) for key in donor_keys[:250]
        ],
        catalog.RECIPIENTS: [
            {"recipient_id": n} | sample_row(_RECIPIENT_VALUES) for n in range(30)
        ],
        catalog.ELECTORAL_EVENTS: [
            (f"e{index}", rng.choice(TEXTS), None, year)
            for index, year in enumerate(YEARS)
        ],
        catalog.QUALITY_LOG: [sample_row(_LOG_VALUES) for _ in range(25)],
        catalog.DONOR_MATCH_LABELS: [
            (pair_id, *rng.choices(donor_keys, k=2), rng.choice([None, True, False]))
            for pair_id in range(80)
        ],
    }


def write_tables(folder, seed=0):
    for table, rows in tables(seed).items():
        write_parquet(table.path(str(folder)), table.schema, rows)
