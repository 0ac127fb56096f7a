"""Test that jobs avoid redundant scans and recomputation. All filings and keys are synthetic."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, xxhash64

from giftledger import Star
from giftledger.functions.keys import row_fingerprint
from giftledger.operators import aggregates, modelling, relational
from giftledger.plans import gold, new_filings, publishing, silver
from giftledger.schemas import LINEAGE_COLUMNS, SOURCE_FIELDS
from giftledger.sources import tables
from giftledger.sources.catalog import BY_PARTY, CONTRIBUTIONS, RAW_CONTRIBUTIONS
from tests.awkward import make_mojibake
from tests.support import (
    to_multiset,
    make_donor,
    make_filing,
    frame,
    make_gift,
    make_star,
    write_parquet,
)

# Duplicates, nulls, blanks and deliberate mojibake.
EDGE_CASE_FILINGS = [
    make_filing(),
    make_filing(load=3),
    make_filing(load=2, political_party_of_recipient="Elm"),
    make_filing(recipient_id=" 3", electoral_event=make_mojibake("Générale")),
    make_filing(recipient_id="x", fiscal_election_date=""),
    make_filing(**dict.fromkeys(SOURCE_FIELDS)),
]


def count_plan_operators(df):
    """Count the operators in the optimized plan by type, excluding those in cached subplans."""
    counts = Counter()
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        counts[node.nodeName().replace("LogicalRelation", "FileScan")] += 1
    return counts


def count_cached_rdds(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def write_and_read_filings(spark, data_dir, rows):
    write_parquet(RAW_CONTRIBUTIONS.path(data_dir), RAW_CONTRIBUTIONS.schema, rows)
    return RAW_CONTRIBUTIONS.read(spark, data_dir)


def edge_case_star(spark):
    """Build a star schema with null keys and amounts, a duplicate gift and a duplicate donor."""
    gifts = [
        make_gift("a", 3000),
        make_gift("a", 900, to=3),
        make_gift("b", None, to=4),
        make_gift("c", -5, to=None),
    ]
    gifts += [
        make_gift(None, 2000, to=2),
        make_gift("b", 7, year=None),
        make_gift("c", 600, 2026),
        gifts[0],
    ]
    donors = [
        make_donor("a", name="Doe, Sam", province="ON"),
        make_donor("b"),
        make_donor("b"),
        make_donor(None),
    ]
    return make_star(spark, gifts, donors)


@pytest.fixture
def lenient(run):
    return replace(run, fail_on_checks=False)


@pytest.fixture
def written(monkeypatch):
    """Record :func:`count_plan_operators` for each table's latest write, keyed by table name."""
    operator_counts = {}
    original_write = tables.write_files

    def spy_write_files(df, path, *partition_by):
        operator_counts[Path(path).parents[1].stem] = count_plan_operators(df)
        original_write(df, path, *partition_by)

    monkeypatch.setattr(tables, "write_files", spy_write_files)
    return operator_counts


def test_equivalent_plans_reuse_cached_result_until_context_exits(spark):
    def count_by_last_digit():
        return spark.range(100).groupBy(col("id") % 10).count()

    original_conf = spark.conf.getAll
    with relational.computed_once(count_by_last_digit()):
        assert count_plan_operators(count_by_last_digit())["Aggregate"] == 0
        assert count_by_last_digit().rdd.getNumPartitions() == 1
        assert spark.conf.getAll == original_conf
    assert count_plan_operators(count_by_last_digit())["Aggregate"] == 1


@pytest.mark.parametrize(
    "rows, inserted", [(EDGE_CASE_FILINGS, {"inserted": 2}), ([], {})]
)
def test_apply_filings_derives_load_id_recipients_and_events_in_one_scan(
    spark, lenient, folder, written, rows, inserted
):
    filings_df = write_and_read_filings(spark, folder, rows)
    cached_rdds_before = count_cached_rdds(spark)
    result = new_filings.apply_filings(lenient, filings_df, folder, folder)

    assert count_cached_rdds(spark) <= cached_rdds_before
    assert result.metrics["recipients"] == inserted
    for name, build_dimension in (
        ("recipients", modelling.recipient_dimension),
        ("electoral_events", modelling.event_dimension),
    ):
        assert to_multiset(
            spark.read.parquet(f"{folder}/{name}.parquet")
        ) == to_multiset(build_dimension(filings_df))
        assert written[f"{name}_merge_report"]["FileScan"] == 0

    # Existing journals are looked up by this load ID, so its derivation must never change.
    hashes = filings_df.select(
        xxhash64(row_fingerprint(SOURCE_FIELDS), *LINEAGE_COLUMNS)
    ).collect()
    name = f"{len(rows)}-{sum(row[0] for row in hashes) % 2**64:016x}"
    assert [journal.name for journal in Path(folder, "_loads").iterdir()] == [name]


@pytest.mark.parametrize("rows, duplicates", [(EDGE_CASE_FILINGS, 1), ([], 0)])
def test_silver_job_derives_bronze_count_recipients_and_events_in_one_scan(
    spark, lenient, folder, written, rows, duplicates
):
    raw_df = write_and_read_filings(spark, folder, rows)
    result = silver.transform_silver(lenient, folder, folder)

    assert (result.metrics["raw_rows"], result.metrics["duplicates"]) == (
        len(rows),
        duplicates,
    )
    assert to_multiset(result.tables["recipients"]) == to_multiset(
        modelling.recipient_dimension(raw_df)
    )
    assert to_multiset(result.tables["electoral_events"]) == to_multiset(
        modelling.event_dimension(raw_df)
    )
    assert (
        written["recipients"]["FileScan"]
        == written["electoral_events"]["FileScan"]
        == 0
    )


def test_gold_job_ranks_donors_once(spark, run, folder, written):
    star = edge_case_star(spark)
    stored_df = gold.write_aggregates(run, star, folder)["top_contributors"]
    assert to_multiset(stored_df) == to_multiset(
        run.stamp(aggregates.top_contributors(star))
    )
    assert written["top_contributors"]["Window"] == 0


@pytest.mark.parametrize("years", [None, [1999]])
def test_dashboard_datasets_reuse_common_subplans(spark, folder, written, years):
    base_star = edge_case_star(spark)
    star = Star(
        base_star.tables()
        | {
            "contributions": CONTRIBUTIONS.replace(base_star.contributions, folder),
            "recipients": base_star.recipients.union(
                base_star.recipients.filter("recipient_id = 1")
            ),
        }
    )
    result = publishing.publish_dashboard(star, folder, years)

    datasets = publishing.dashboard_datasets()
    assert result.metrics == {name: result.tables[name].count() for name in datasets}
    datasets_with_scans = [name for name in datasets if written[name]["FileScan"]]
    assert datasets_with_scans == ["report_party_year_comparison"]
    for name in (
        "top_contributors",
        "report_multi_party_donors",
        "report_top_donor_provinces",
    ):
        assert written[name]["Window"] == 0
    for name in ("report_party_province_matrix", "report_anomaly_distribution"):
        assert written[name]["Join"] == 0
    for name in (
        "contributions_by_year",
        "report_party_avg_vs_count",
        "report_gift_size_distribution",
        "report_multi_party_donors",
        "large_single_contributions",
    ):
        assert to_multiset(result.tables[name]) == to_multiset(
            datasets[name](star.for_years(years))
        )


def test_restatement_scans_each_version_once(spark, folder):
    def create_version(name, *party_totals):
        rows = [
            (party, year, None, None, amount, 2, 1)
            for party, year, amount in party_totals
        ]
        write_parquet(BY_PARTY.path(f"{folder}/{name}"), BY_PARTY.schema, rows)
        return BY_PARTY.read(spark, f"{folder}/{name}")

    before_df = create_version(
        "before", (None, None, 5), ("Oak", None, 6), ("Oak", None, 6)
    )
    after_df = create_version("after", (None, None, 7), (None, 2025, None))
    restated_df = new_filings.restatement(before_df, after_df)
    assert to_multiset(restated_df) == {
        (None, None, 5, 2, 1, 7, 2, 1): 1,
        ("Oak", None, 6, 2, 1, 0, 0, 0): 2,
        (None, 2025, 0, 0, 0, 0, 2, 1): 1,
    }
    assert count_plan_operators(restated_df)["FileScan"] == 2
