"""Boundary tests for the compliance rules."""

from datetime import date
from decimal import Decimal

import pytest

from giftledger import CapRules, FederalRules
from giftledger.operators import caps, limits
from giftledger.sources.catalog import CONTRIBUTORS
from tests.support import collect_by_key, make_donor, frame, make_gift, make_star

DONOR_KEY = "contributor_key"


def make_repeated_gifts(count, *args, **kwargs):
    return [make_gift(*args, **kwargs) for _ in range(count)]


def test_cap_refund_and_disclosure_boundaries(spark):
    expected = {
        None: ("under_cap", 0, None),
        "200.00": ("under_cap", 0, False),
        "200.01": ("under_cap", 0, True),
        "2999.99": ("under_cap", 0, True),
        "3000.00": ("approaching_cap", 0, True),
        "3424.99": ("approaching_cap", 0, True),
        "3425.00": ("at_cap", 0, True),
        "3425.01": ("over_cap", Decimal("0.01"), True),
        "19900.00": ("over_cap", 16475, True),
    }
    flags_df = caps.giving_flags(
        make_star(spark, [make_gift(str(total), total) for total in expected])
    )
    assert collect_by_key(
        flags_df, DONOR_KEY, "cap_status", "refund_amount", "is_eo_reportable"
    ) == {str(total): result for total, result in expected.items()}


def test_thresholds_are_configurable(spark):
    rules = CapRules(cap=Decimal(100), approaching_floor=Decimal(50))
    flags_df = caps.giving_flags(make_star(spark, [make_gift("a", "150")]), rules)
    assert collect_by_key(flags_df, DONOR_KEY, "cap_status", "refund_amount") == {
        "a": ("over_cap", 50)
    }
    with pytest.raises(ValueError):
        CapRules(cap=Decimal(100))


def test_structuring_requires_over_ten_gifts_and_rounded_mean_below_fifty(spark):
    gifts = [
        *make_repeated_gifts(10, "ten", "49.99"),
        *make_repeated_gifts(11, "eleven", "49.99"),
        *make_repeated_gifts(11, "fifty", "50"),
        *make_repeated_gifts(6, "half a cent", "49.99"),
        *make_repeated_gifts(6, "half a cent", "50"),
        *make_repeated_gifts(11, "unknown", None),
    ]
    assert collect_by_key(
        caps.giving_flags(make_star(spark, gifts)), DONOR_KEY, "is_structuring_pattern"
    ) == {
        "ten": False,
        "eleven": True,
        "fifty": False,
        "half a cent": False,
        "unknown": None,
    }


def test_multi_recipient_flag_ignores_null_recipients(spark):
    gifts = [make_gift("two", 1, to=recipient_id) for recipient_id in (1, 2, 2, None)]
    gifts += [make_gift("three", 1, to=recipient_id) for recipient_id in (1, 2, 99)]
    flags_df = caps.giving_flags(make_star(spark, gifts))
    assert collect_by_key(flags_df, DONOR_KEY, "is_multi_recipient") == {
        "two": False,
        "three": True,
    }


def test_identity_flags_are_null_for_unknown_donor(spark):
    donors = [
        make_donor("home", province=" on ", first_name="A"),
        make_donor("away", province="QC", first_name=" ", last_name=""),
        make_donor("blank", province=" ", last_name="B"),
    ]
    gifts = [make_gift(key, 1) for key in ("home", "away", "blank", "unknown")]
    flags_df = caps.compliance_flags(make_star(spark, gifts, donors))
    assert collect_by_key(
        flags_df, DONOR_KEY, "is_non_ontario", "is_province_unknown", "is_missing_name"
    ) == {
        "home": (False, False, False),
        "away": (True, False, True),
        "blank": (False, True, False),
        "unknown": (None, None, None),
    }


@pytest.mark.parametrize("require_address, expected", [(False, "abcgh"), (True, "abc")])
def test_shared_address_flag_requires_distinct_names(spark, require_address, expected):
    names_by_city = {"X": ["A", "B", None], "Y": ["A", "A", None], None: ["A", "B"]}
    keys = iter("abcdefgh")
    donors = [
        make_donor(next(keys), name=name, city=city)
        for city in names_by_city
        for name in names_by_city[city]
    ]
    rules = CapRules(require_address=require_address)
    flags_df = caps.identity_flags(frame(spark, CONTRIBUTORS.schema, donors), rules)
    assert collect_by_key(flags_df, DONOR_KEY, "is_shared_address") == {
        key: key in expected for key in "abcdefgh"
    }


def test_flags_are_sorted_by_severity(spark):
    totals = ["9000", "4000", "3425", "3100", "10", None]
    flags_df = caps.giving_flags(
        make_star(spark, [make_gift(str(total), total) for total in totals[::-1]])
    )
    assert [row[DONOR_KEY] for row in caps.by_severity(flags_df).collect()] == list(
        map(str, totals)
    )


def test_refunds_are_allocated_in_received_date_order(spark):
    amounts_and_days = [("-500", None), ("400", 3), ("1000", 2), (None, 2), ("3000", 1)]
    gifts = [
        make_gift("a", amount, contribution_received_date=day and date(2025, 1, day))
        for amount, day in amounts_and_days
    ]
    refunds_df = caps.refunds_by_gift(make_star(spark, gifts))
    assert collect_by_key(
        refunds_df, "monetary_amount", "running_total", "refund_share"
    ) == {
        1000: (4000, 575),
        400: (4400, 400),
        -500: (3900, -500),
    }


def test_federal_limit_applies_per_year_and_party(spark):
    gifts = [
        make_gift("at", "1750"),
        make_gift("over", "1750.01"),
        make_gift("next year", "1775", year=2026),
        make_gift("too early", "9000", year=2024),
        make_gift("no party", "9000", to=4),
        *(make_gift("one party", "1000", to=recipient_id) for recipient_id in (1, 2)),
        *(make_gift("two parties", "1000", to=recipient_id) for recipient_id in (2, 3)),
        *(make_gift("local", "1000", to=recipient_id) for recipient_id in (2, 5)),
    ]
    star = make_star(spark, gifts)
    assert collect_by_key(
        limits.over_limit_contributors(star), DONOR_KEY, "amount_over_limit"
    ) == {
        "over": Decimal("0.01"),
        "one party": 250,
        "local": 250,
    }
    assert collect_by_key(
        limits.over_limit_cross_entity(star), DONOR_KEY, "recipient_count"
    ) == {"local": 2}
    assert collect_by_key(
        limits.large_single_contributions(star), DONOR_KEY, "annual_limit"
    ) == {
        "over": 1750,
        "no party": 1750,
    }


def test_large_gifts_are_flagged_when_annual_limit_decreases(spark):
    rules = FederalRules(yearly_increase=Decimal(-500))
    flagged_df = limits.large_single_contributions(
        make_star(spark, [make_gift("a", 1300, year=2026)]), rules
    )
    assert collect_by_key(flagged_df, DONOR_KEY, "annual_limit") == {"a": 1250}


def test_frequent_small_donations_require_ten_gifts_under_one_hundred(spark):
    gifts = (
        make_repeated_gifts(9, "nine", "99.99")
        + make_repeated_gifts(10, "ten", "99.99")
        + make_repeated_gifts(10, "big", "100")
    )
    flagged_df = limits.frequent_small_donations(make_star(spark, gifts))
    assert collect_by_key(flagged_df, DONOR_KEY, "num_contributions") == {"ten": 10}


def test_summaries_are_zero_without_violations(spark):
    star = make_star(spark, [make_gift("a", 1)])
    assert limits.over_limit_summary(star).collect() == [(0, None, 0)]
    assert caps.refund_exposure(caps.giving_flags(star)).collect() == [(0, 0)]
