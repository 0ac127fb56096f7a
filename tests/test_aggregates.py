"""Tests for aggregates, reports and approximations that reference SQL does not fully specify."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import isnotnull

from giftledger import Star
from giftledger.functions import money
from giftledger.operators import aggregates, reports, sketches
from giftledger.queries import (
    dashboard,
    dashboard_sql,
    filings,
    filings_sql,
    totals,
    totals_sql,
)
from giftledger.queries.common_sql import GIFTS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_by_key,
    frame,
    make_gift,
    run_sql,
    make_star,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(df, data_dir, group_keys, quantiles):
    """Assert that each approximate quantile is an amount in its group, within the rank tolerance."""
    sql = f"""SELECT {", ".join(group_keys)}, list(monetary_amount ORDER BY monetary_amount) AS amounts
              FROM {GIFTS} WHERE monetary_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        row[:-1]: row[-1] for row in to_multiset(run_sql(data_dir, sql))
    }
    for row in df.collect():
        amounts = amounts_by_group.pop(tuple(row[key] for key in group_keys), [])
        for column, probability in quantiles.items():
            if not amounts:
                assert row[column] is None
                continue
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            tolerance = len(amounts) / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(amounts)
                <= max_rank + tolerance
            )
    assert not amounts_by_group


def assert_estimates(df, data_dir, sql):
    """Assert that ``df`` matches the SQL result, allowing an error of 5% or 2 in the last column."""
    expected = {row[:-1]: row[-1] for row in to_multiset(run_sql(data_dir, sql))}
    actual = {tuple(row[:-1]): row[-1] for row in df.collect()}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


@pytest.mark.parametrize(
    "query, sql, keys",
    [
        (
            totals.contributions_by_year,
            totals_sql.BY_YEAR_WITH_EXACT_MEDIAN,
            ["fiscal_year"],
        ),
        (
            dashboard.report_party_avg_vs_count,
            dashboard_sql.PARTY_MEANS_WITH_EXACT_MEDIAN,
            ["fiscal_year", "political_party"],
        ),
    ],
    ids=["year", "party"],
)
def test_only_median_is_approximate(spark, data_dir, query, sql, keys):
    result_df = query(spark, data_dir)
    sql_without_median = f"SELECT * EXCLUDE (median_contribution) FROM ({sql})"
    assert_matches_sql(
        result_df.drop("median_contribution"), data_dir, sql_without_median
    )
    assert_quantiles(result_df, data_dir, keys, {"median_contribution": 0.5})


def test_exact_medians(spark, data_dir):
    result_df = reports.party_avg_vs_count(
        Star.read(spark, data_dir), exact_median=True
    )
    assert_matches_sql(result_df, data_dir, dashboard_sql.PARTY_MEANS_WITH_EXACT_MEDIAN)


def test_approx_gift_quantiles(spark, data_dir):
    quantiles = {f"p{percent}": percent / 100 for percent in (25, 50, 75, 90, 99)}
    result_df = totals.approx_gift_quantiles(spark, data_dir)
    assert_quantiles(
        result_df, data_dir, ["fiscal_year", "political_entity"], quantiles
    )


def test_approx_unique_donors(spark, data_dir):
    result_df = totals.approx_unique_donors(spark, data_dir)
    assert_estimates(result_df, data_dir, totals_sql.EXACT_DONORS_BY_YEAR_RANGE)


def test_approx_column_cardinality(spark, data_dir):
    result_df = filings.approx_column_cardinality(spark, data_dir)
    assert_estimates(result_df, data_dir, filings_sql.EXACT_CARDINALITY)


@pytest.mark.parametrize(
    "rows, expected", [([], (0, 0)), ([(None, ""), (None, "")], (2, 1))]
)
def test_cardinality_counts_empty_strings_and_ignores_nulls(spark, rows, expected):
    result_df = sketches.column_cardinality(
        frame(spark, "a string, b string", rows), ["a", "b"]
    )
    assert to_multiset(result_df) == {("a", 0, 0): 1, ("b", *expected): 1}


def test_donor_rank_ties_are_broken_by_key(spark):
    top_donors_df = aggregates.top_contributors(
        make_star(spark, [make_gift(f"{n:03}", 5) for n in range(101)])
    )
    assert collect_by_key(top_donors_df, "rank_in_year", "contributor_key") == {
        n + 1: f"{n:03}" for n in range(100)
    }


def test_mean_avoids_double_rounding(spark):
    just_under_half_a_cent = money.money_mean("49994999999.99", "1000000000L")
    half_a_cent = money.money_mean("-0.01", "2L")
    assert spark.range(1).select(just_under_half_a_cent, half_a_cent).first() == (
        Decimal("49.99"),
        Decimal("-0.01"),
    )


def test_party_share_is_null_when_undefined_or_out_of_range(spark):
    gifts = [
        make_gift("a", 10, year=None),
        *(
            make_gift("a", amount, year=2024, to=recipient_id)
            for amount, recipient_id in ((7, 1), (-7, 3))
        ),
        *(
            make_gift("a", amount, year=2025, to=recipient_id)
            for amount, recipient_id in ((100, 1), (-99, 3))
        ),
        *(
            make_gift("a", amount, year=2026, to=recipient_id)
            for amount, recipient_id in ((1, 1), (2, 3))
        ),
    ]
    shares_df = reports.party_share(make_star(spark, gifts)).filter(
        isnotnull("share_pct")
    )
    assert collect_by_key(shares_df, "total_amount", "share_pct") == {
        1: Decimal("33.33"),
        2: Decimal("66.67"),
    }


def test_year_filter_applies_before_aggregation_but_not_to_year_comparison(spark):
    star = make_star(
        spark, [make_gift("a", 10, year=year) for year in (None, 2023, 2024, 2025)]
    )
    filtered_star = star.for_years([2023, 2024])
    assert reports.overview_counters(filtered_star).collect() == [(20, 2, 1, 10)]
    assert reports.overview_counters(star.for_years([None])).collect() == [
        (10, 1, 1, 10)
    ]
    assert reports.overview_counters(star.for_years([])).collect() == [
        (None, 0, 0, None)
    ]
    assert reports.party_year_comparison(filtered_star.rolled_up()).collect() == [
        ("Oak", 10, None)
    ]


def test_null_districts_get_default_label(spark):
    districts_df = aggregates.by_district(
        make_star(spark, [make_gift("a", 1, to=1), make_gift("a", 2, to=2)])
    )
    assert collect_by_key(
        reports.with_null_labels(districts_df), "total_amount", "electoral_district"
    ) == {
        1: "National / No District",
        2: "North",
    }
