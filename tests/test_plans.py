"""Tests for the physical plan properties that performance at scale depends on."""

import os
import re

import pytest

from giftledger import Star, cli
from giftledger.operators import aggregates, relational, reports
from giftledger.queries import compliance, dashboard, filings, totals
from giftledger.session import settings
from giftledger.sources.catalog import BY_PARTY, CONTRIBUTORS
from tests.support import get_query_plan

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

MODULES = {module.__name__ for module in (filings, totals, compliance, dashboard)}


def scanned_columns(df):
    """Return the columns read by each scan in the query plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.mark.parametrize(
    "name", [n for n, q in cli.QUERIES.items() if q.__module__ in MODULES]
)
def test_plans_have_no_python_udfs_or_cartesian_joins(spark, awkward_dir, name):
    plan = get_query_plan(cli.QUERIES[name](spark, awkward_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_unused_tables_and_columns_are_pruned(spark, sample_dir):
    assert scanned_columns(dashboard.report_top_districts(spark, sample_dir)) == [
        ["recipient_id", "electoral_district"],
        ["recipient_id", "total_amount"],
    ]
    assert scanned_columns(filings.silver_electoral_events(spark, sample_dir)) == [
        ["electoral_event", "fiscal_election_date", "_ingested_at"]
    ]


def test_filters_are_pushed_down_to_scans(spark, sample_dir):
    plan = get_query_plan(compliance.large_single_contributions(spark, sample_dir))
    assert "GreaterThan(total_amount,1750.00)" in plan
    assert "In(fiscal_year, [2025,2026])" in get_query_plan(
        dashboard.report_overview_counters(spark, sample_dir)
    )


def test_year_filter_prunes_gold_partitions(spark, run, folder, awkward_dir):
    stored_df = BY_PARTY.replace(
        run.stamp(totals.contributions_by_party(spark, awkward_dir)), folder
    )
    assert re.search(
        r"PartitionFilters: .*= 2025",
        get_query_plan(stored_df.where("fiscal_year = 2025")),
    )


def test_dimension_is_broadcast_only_within_size_limit(spark, sample_dir, monkeypatch):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "SortMergeJoin" not in get_query_plan(
            totals.contributions_by_party(spark, sample_dir)
        )
        monkeypatch.setattr(relational, "BROADCAST_LIMIT", 100)
        assert "Broadcast" not in get_query_plan(
            totals.contributions_by_party(spark, sample_dir)
        )


def test_column_pruning_does_not_reduce_table_size_estimate(spark, sample_dir):
    keys_df = CONTRIBUTORS.read(spark, sample_dir).select("contributor_key")
    assert relational.estimate_table_bytes(keys_df) >= os.path.getsize(
        CONTRIBUTORS.path(sample_dir)
    )


def test_top_donors_limit_is_applied_before_shuffle_by_year(spark, sample_dir):
    plan = get_query_plan(
        aggregates.rank_top_donors(Star.read(spark, sample_dir)), "simple"
    )
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_cached_star_avoids_reshuffling_by_donor(spark, sample_dir):
    star = Star.read(spark, sample_dir)
    with settings(spark, NO_AUTO_BROADCAST_CONF), star.shared(
        with_donors=True
    ) as cached_star:
        for report in (aggregates.by_party, reports.province_by_party):
            downstream_plan = get_query_plan(report(cached_star), "simple").split(
                "InMemoryTableScan"
            )[0]
            assert not re.search(
                r"Exchange hashpartitioning.*contributor_key", downstream_plan
            )
    assert not cached_star.rollup.is_cached


@pytest.mark.parametrize(
    "query", [compliance.anomaly_findings, totals.contributions_by_year]
)
def test_fact_table_is_scanned_only_twice(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir)).count("/contributions.parquet") == 2


@pytest.mark.parametrize("years", [[2025], [None, 2025], [None]])
def test_year_filter_is_pushed_down_to_fact_table_without_losing_rows(
    spark, sample_dir, years
):
    star = Star.read(spark, sample_dir)
    filtered_df = star.for_years(years).gifts("fiscal_year")
    assert re.search(
        r"PushedFilters: .*In\(electoral_event_key", get_query_plan(filtered_df)
    )
    unfiltered_counts = dict(
        star.gifts("fiscal_year").groupBy("fiscal_year").count().collect()
    )
    filtered_counts = dict(filtered_df.groupBy("fiscal_year").count().collect())
    assert filtered_counts == {year: unfiltered_counts[year] for year in years}
