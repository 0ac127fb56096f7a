"""Value-level tests for the cleaning rules. All corrupted text and names are synthetic."""

import sys
import unicodedata
from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from giftledger.functions import addresses, encoding, keys, names, parsing, text
from giftledger.operators import cleaning, donors, modelling
from giftledger.session import settings
from giftledger.sources.catalog import CONTRIBUTORS, RAW_CONTRIBUTIONS
from tests.awkward import make_mojibake
from tests.support import to_multiset, collect_by_key, make_donor, make_filing, frame


def assert_expression_results(spark, expression, cases):
    """Assert that ``expression`` on the ``text`` column maps each key in ``cases`` to its value."""
    df = frame(spark, "text string", [(value,) for value in cases])
    assert (
        collect_by_key(df.withColumn("result", expression), "text", "result") == cases
    )


def test_repair_mojibake_fixes_up_to_two_layers_without_raising(spark):
    cases = {
        "Québec": "Québec",
        make_mojibake("Québec"): "Québec",
        make_mojibake("Québec", 2): "Québec",
        make_mojibake("Québec", 3): make_mojibake("Québec"),
        "JOÃO": "JOÃO",
        make_mojibake("JOÃO"): "JOÃO",
        "Ã€": "Ã€",
        " VILLEÂ ": "VILLE",
        "CHÂTEL": "CHTEL",
        "\tx": "\tx",
        "": "",
        None: None,
    }
    assert_expression_results(spark, encoding.repair_mojibake("text"), cases)


def test_repair_mojibake_options(spark):
    assert_expression_results(
        spark, encoding.repair_mojibake("text", passes=3), {make_mojibake("é", 3): "é"}
    )
    assert_expression_results(
        spark,
        encoding.repair_mojibake("text", trigger="Â"),
        {make_mojibake("é", 2): make_mojibake("é")},
    )
    keep_in_words_expr = encoding.repair_mojibake("text", keep_in_words=True)
    assert_expression_results(
        spark, keep_in_words_expr, {"CHÂTEAU": "CHÂTEAU", "VILLEÂ": "VILLE"}
    )


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abé èçôÉÎœ王'-"), min_size=1, max_size=30), st.integers(1, 2))
def test_repair_mojibake_round_trip(spark, words, n_layers):
    cases = {make_mojibake(f"é{word}.", n_layers): f"é{word}." for word in words}
    assert_expression_results(spark, encoding.repair_mojibake("text"), cases)


def test_strips_one_leading_byte_order_mark(spark):
    cases = {"ï»¿A": "A", "\ufeffA": "A", "ï»¿ï»¿A": "ï»¿A", "A\ufeff": "A\ufeff"}
    assert_expression_results(spark, encoding.strip_byte_order_mark("text"), cases)


def test_normalizes_provinces(spark):
    known = {
        "Alberta": "AB",
        "ONT.": "ON",
        "On": "ON",
        "PEI ": "PE",
        "aQC": "QC",
        "Qu??bec": "QC",
    }
    unknown = dict.fromkeys(
        ["7", "MI", "None", "K0K 0K0", "Manitoba", "ON..", "", None]
    )
    assert_expression_results(
        spark, addresses.normalize_province("text"), known | unknown
    )


def test_custom_province_aliases_take_precedence_over_quebec_pattern(spark):
    province_code = addresses.normalize_province("text", {"COLOMBIE-BRITANNIQUE": "BC"})
    assert_expression_results(spark, province_code, {"Colombie-Britannique": "BC"})


def test_canonicalizes_city_names(spark):
    cases = {
        "MONTR??AL": "MONTRÉAL",
        "montr?al-est": "MONTRÉAL-EST",
        "Montreal": "MONTREAL",
        "MONTROSE": "MONTROSE",
        "OLD MONTR?AL": "OLD MONTR?AL",
        None: None,
    }
    assert_expression_results(spark, addresses.canonicalize_city("text"), cases)


def test_placeholders_are_case_sensitive(spark):
    cases = {"None": None, " None ": None, "": None, "none": "none"}
    assert_expression_results(spark, text.null_if_placeholder(col("text")), cases)


def test_canonical_label_uses_first_matching_rule(spark):
    label = text.canonical_label(
        col("text"), [(["a", "b"], "first"), (["b"], "second")]
    )
    assert_expression_results(
        spark, label, {"ba": "first", "b": "second", "a": "a", None: None}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_expected_formats(spark, ansi):
    text_col = col("text")
    ids = {"0042": 42, "-7": -7} | dict.fromkeys(["12.7", "x", "", "9" * 19])
    amounts = {".23": Decimal("0.23"), "5.": 5, "-0.005": Decimal("-0.01")}
    invalid_amounts = dict.fromkeys(
        ["1,000", "$5", "1e3", ".", "9999999999.995", "5\n"]
    )
    dates = {"0025-04-07": date(2025, 4, 7), "0024-2-9": date(24, 2, 9)}
    invalid_dates = dict.fromkeys(
        ["2025", "2025-02-30", "28/04/2025", "2025-01-01T00", "0000-01-01"]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(spark, parsing.parse_id(text_col), ids)
        assert_expression_results(
            spark, parsing.parse_amount(text_col), amounts | invalid_amounts
        )
        assert_expression_results(
            spark,
            parsing.parse_date(parsing.fix_year_typos(text_col)),
            dates | invalid_dates,
        )


def test_base_letters_cover_all_ascii_letter_decompositions():
    expected = {}
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        letters = [
            c for c in unicodedata.normalize("NFD", char) if c.isascii() and c.isalpha()
        ]
        if letters:
            expected[char] = "".join(letters)
    assert names.base_letters() == expected


def test_normalizes_names_to_uppercase_ascii(spark):
    cases = {
        "Côté": "COTE",
        "Co\u0302te": "COTE",
        "O'Neil": "ONEIL",
        "Søren": "SREN",
        None: "",
    }
    assert_expression_results(spark, names.normalize_name("text"), cases)


def test_donor_cleaning_rebuilds_name_from_parts_or_falls_back_to_full_name(spark):
    donor_rows = [
        make_donor(
            "parts",
            first_name=" Sam",
            middle_initial="Q.",
            last_name="O'Neil",
            name="x",
        ),
        make_donor("no first", first_name=" ", last_name="Doe", name="Doe,  S."),
        make_donor("digits", first_name="123", last_name="Côté", name="Côté\t123"),
        make_donor("nothing"),
    ]
    donors_df = frame(spark, CONTRIBUTORS.schema, donor_rows)
    columns = ("contributor_key", "contributor_name", "contributor_first_name")
    assert collect_by_key(donors.clean_contributors(donors_df), *columns) == {
        "parts": ("SAM Q ONEIL", "SAM"),
        "no first": ("DOE S", " "),
        "digits": ("CT", ""),
        "nothing": (None, None),
    }
    accent_folded_df = donors.clean_contributors(donors_df, fold_accents=True)
    assert collect_by_key(accent_folded_df, *columns)["digits"] == ("COTE", "")


def test_donor_key_ignores_case_whitespace_and_middle_initial(spark):
    rows = [
        make_filing(),
        make_filing(contributor_last_name=" DOE", contributor_middle_initial="Q"),
        make_filing(contributor_postal_code="K0K0K0"),
        make_filing(
            contributor_last_name=None,
            contributor_first_name="",
            contributor_postal_code=" ",
        ),
    ]
    cleaned_df = cleaning.clean_filings(frame(spark, RAW_CONTRIBUTIONS.schema, rows))
    assert to_multiset(cleaned_df.select("contributor_key")) == {
        (sha256(b"DOE|SAM|K0K0K0").hexdigest(),): 3,
        (sha256(b"||").hexdigest(),): 1,
    }


def test_deduplicates_exact_matches_and_keeps_earliest_lineage(spark):
    rows = [
        make_filing(load=2),
        make_filing(load=1),
        make_filing(form_id=""),
        make_filing(form_id=" "),
    ]
    deduplicated_df = cleaning.drop_exact_duplicates(
        frame(spark, RAW_CONTRIBUTIONS.schema, rows)
    )
    assert collect_by_key(deduplicated_df, "form_id", "_source_file", "copies") == {
        None: ("1.csv", 2),
        "": ("1.csv", 1),
        " ": ("1.csv", 1),
    }


def test_row_fingerprint_distinguishes_nulls_and_separators(spark):
    pairs = [
        ("a|", "b"),
        ("a", "|b"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        (None, None),
        ("", ""),
    ]
    df = frame(spark, "x string, y string", pairs)
    assert len(to_multiset(df.select(keys.row_fingerprint(["x", "y"])))) == len(pairs)


def test_dimension_takes_all_attributes_from_one_row_of_latest_load(spark):
    rows = [
        make_filing(load=1, recipient="A", electoral_district="Old"),
        make_filing(load=2, recipient=None, electoral_district="A"),
        make_filing(load=2, recipient="B", electoral_district=None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        raw_df = frame(spark, RAW_CONTRIBUTIONS.schema, ordered_rows)
        dimension_df = modelling.recipient_dimension(raw_df)
        assert collect_by_key(
            dimension_df, "recipient_id", "recipient_name", "electoral_district"
        ) == {2: ("B", None)}
