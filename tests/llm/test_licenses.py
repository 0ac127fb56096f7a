"""Tests that licenses are matched regardless of formatting and that altered terms are detected."""

import random
import textwrap

import pytest

from giftledger.llm import licenses
from giftledger.llm.license_texts import TEMPLATES
from tests.llm.support import make_documents_df, generate_text
from tests.support import to_multiset

LICENSE_TEXTS = dict(reversed(TEMPLATES))
RECOGNIZER = licenses.LicenseMatcher(TEMPLATES, tolerance=0.2)


def notices(text):
    return [
        n
        for _, block in licenses.find_candidate_blocks(text)
        for n in RECOGNIZER.notices(block)
    ]


@pytest.mark.parametrize("name, wording", TEMPLATES, ids=range(len(TEMPLATES)))
def test_matches_each_template_in_wrapped_comment(name, wording):
    comment = textwrap.indent(
        textwrap.fill(wording.upper(), 60, break_on_hyphens=False), "# "
    )
    matches = notices(
        f"{generate_text(80)}. Some words first: {comment}.\n{generate_text(80, 1)}"
    )
    assert [(notice.license, notice.wording) for notice in matches] == [(name, "exact")]


# These modified license texts are synthetic test data.
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            LICENSE_TEXTS["MIT"].replace("is hereby", "is not hereby"),
            ("altered", [], ["not"]),
        ),
        (LICENSE_TEXTS["MIT"].replace("sell ", ""), ("altered", ["sell"], [])),
        (
            LICENSE_TEXTS["MIT"].replace("furnished", "given"),
            ("reworded", ["furnished"], ["given"]),
        ),
        ("This is not released under the MIT licence.", ("altered", [], ["not"])),
        ("Licensed under the Apache License, Version 1.1.", ("altered", ["2.0"], [])),
        ("My driving license expired, so I need permission.", None),
    ],
    ids=range(6),
)
def test_classifies_wording_differences(text, expected):
    assert [(n.wording, n.missing, n.added) for n in notices(text)] == [
        expected
    ] * bool(expected)


# The text surrounding these notices is synthetic.
@pytest.mark.parametrize(
    "text, name",
    [
        ("Thble, | erlyealy |\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "This is free software; you can redistribute it under the MIT License.",
            "MIT",
        ),
        (
            "All rights reserved. You can redistribute it and/or modify it under the terms below.",
            "LicenseRef-All-Rights-Reserved",
        ),
    ],
    ids=range(3),
)
def test_finds_exact_notice_when_longer_templates_score_higher(text, name):
    assert [(notice.license, notice.wording) for notice in notices(text)] == [
        (name, "exact")
    ]


def test_finds_short_notice_surrounded_by_legal_vocabulary():
    legal_words = " ".join(text for _, text in TEMPLATES if len(text) > 150).split()
    filler = " ".join(random.Random(0).sample(legal_words, 400))
    assert [
        n.license for n in notices(f"{filler} under the MIT License {filler[::-1]}")
    ] == ["MIT"]


def test_locates_notices_in_edge_case_and_long_documents(spark):
    multi_license_text = f"é😀 All rights reserved. {LICENSE_TEXTS['BSD-3-Clause']} Or under the MIT License."
    padded_text = (
        f"{'No warranty. ' * 2000}{LICENSE_TEXTS['ISC']} {'No warranty. ' * 2000}"
    )
    rows = [
        (1, multi_license_text),
        (1, multi_license_text),
        (2, None),
        (3, ""),
        (4, padded_text),
        (None, "CC BY-SA 4.0"),
    ]
    rows += [(5, f"{generate_text(100_000)} not under the MIT License")]
    docs_df = make_documents_df(spark, rows)
    notices_df = licenses.find_notices(docs_df)

    matched_spans = [
        (n.doc_id, dict(rows)[n.doc_id][n.start : n.end]) for n in notices_df.collect()
    ]
    assert sorted(text for doc_id, text in matched_spans if doc_id in (1, 4)) == [
        "All rights reserved",
        LICENSE_TEXTS["ISC"].rstrip("."),
        LICENSE_TEXTS["BSD-3-Clause"].rstrip("."),
        "under the MIT License",
    ]
    assert to_multiset(licenses.licenses_by_document(docs_df, notices_df)) == {
        (1, ("BSD-3-Clause", "LicenseRef-All-Rights-Reserved", "MIT"), ()): 2,
        (2, (), ()): 1,
        (3, (), ()): 1,
        (4, ("ISC",), ()): 1,
        (5, (), ("MIT",)): 1,
        (None, ("CC-BY-SA-4.0",), ()): 1,
    }


def test_empty_input_returns_no_notices(spark):
    assert licenses.find_notices(make_documents_df(spark, [])).isEmpty()
