"""Tests for batch job output, idempotency and failure recovery."""

from dataclasses import replace
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from giftledger import Star
from giftledger.operators import aggregates, donors, masking
from giftledger.plans import (
    cap_status,
    compliance,
    exports,
    gold,
    maintenance,
    merges,
    named_rebuild,
    new_filings,
    publishing,
    silver,
)
from giftledger.plans.rebuild import RebuildPipeline, yearly_summary
from giftledger.plans.run import ChecksFailedError, JobResult, utc_now
from giftledger.queries import jobs_sql
from giftledger.session import settings
from giftledger.sources import catalog, quality_log, tables
from giftledger.sources.catalog import CONTRIBUTIONS, CONTRIBUTORS, RAW_CONTRIBUTIONS
from giftledger.sources.named import Schema
from giftledger.sources.warehouse import Warehouse
from tests.awkward import make_mojibake
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_by_key,
    list_data_files,
    make_donor,
    make_filing,
    frame,
    make_gift,
    make_star,
    write_csv,
    write_parquet,
)

DONOR_KEY = "contributor_key"


def test_rebuild_stops_and_resumes_at_failed_stage(spark, folder):
    over_cap_filing = make_filing(
        monetary_amount="4000", contributor_last_name="O'Neil"
    )
    write_csv(f"{folder}/landing/a.csv", [make_filing(), over_cap_filing])
    write_csv(
        f"{folder}/landing/b.csv",
        [make_filing(), make_filing(fiscal_election_date="soon")],
    )
    warehouse = Warehouse(f"{folder}/warehouse")
    strict_pipeline = RebuildPipeline(
        spark, f"{folder}/landing", warehouse, masked_target=f"{folder}/public"
    )

    with pytest.raises(ChecksFailedError, match="No NULL fiscal_year"):
        strict_pipeline.run()
    assert (
        tables.resolve_table_path(spark, catalog.COMPLIANCE_FLAGS.path(warehouse.gold))
        is None
    )

    results = replace(strict_pipeline, fail_on_checks=False).run()
    assert list(results) == ["gold", "compliance", "masking"]
    assert results["compliance"].metrics["total_refund_exposure"] == 575
    assert to_multiset(yearly_summary(spark, warehouse)) == {
        (2025, 2, 4250, 2, 1, 1, 575, 2): 1,
        (None, 1, 250, 1, 1, 0, 0, 1): 1,
    }
    top_contributors = exports.read_ordered(
        spark, warehouse.gold, "top_contributors"
    ).collect()
    assert [row.contributor_name for row in top_contributors] == [
        "SAM DOE",
        "SAM ONEIL",
        "SAM DOE",
    ]
    masked_df = spark.read.parquet(f"{folder}/public/top_contributors.parquet")
    assert to_multiset(masked_df.select("contributor_name")) == {
        (masking.PLACEHOLDER,): 3
    }
    assert dict(
        quality_log.read(spark, warehouse.log).groupBy("phase").count().collect()
    ) == {
        "ingestion": 2,
        "transformation": 13,
        "donor_cleaning": 3,
        "aggregation": 18,
        "compliance": 5,
    }


def test_rebuild_restarts_after_success_or_when_resume_is_disabled(
    spark, folder, monkeypatch
):
    completed_stages, failing_stages = [], set()

    def fake_run_stage(self, stage, run):
        if stage in failing_stages:
            raise OSError(stage)
        completed_stages.append(stage)
        return JobResult()

    monkeypatch.setattr(RebuildPipeline, "run_stage", fake_run_stage)
    pipeline = RebuildPipeline(spark, "unused", Warehouse(folder))
    stages = list(pipeline.run())
    failing_stages.add("donors")
    with pytest.raises(OSError):
        pipeline.run()
    failing_stages.clear()
    pipeline.run(resume=False)
    assert completed_stages == [*stages, "bronze", "silver", *stages]


def test_row_loss_during_donor_cleaning_is_logged_and_blocks_write(
    spark, run, folder, monkeypatch
):
    write_parquet(
        CONTRIBUTORS.path(folder),
        CONTRIBUTORS.schema,
        [make_donor("a"), make_donor("b")],
    )
    monkeypatch.setattr(donors, "clean_contributors", lambda df, _: df.limit(1))
    with pytest.raises(ChecksFailedError, match="rows_kept"):
        silver.clean_contributors(replace(run, fail_on_checks=False), folder)
    assert CONTRIBUTORS.read(spark, folder).count() == 2
    assert (
        collect_by_key(quality_log.read(spark, run.log), "check_name", "status")[
            "rows_kept"
        ]
        == "FAIL"
    )


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, run, folder
):
    run = replace(run, fail_on_checks=False)
    existing = [make_gift("a", 10, year=year) for year in (2023, 2024, 2025)]
    incoming = [
        make_gift("a", 5, load=2),
        make_gift("b", 7, year=None, load=2),
        make_gift("b", 1, 2023, to=3, load=2),
    ]
    star = make_star(spark, existing + incoming)
    gold.write_aggregates(run, make_star(spark, existing), folder)
    unaffected_files = [
        file for file in list_data_files(folder) if "fiscal_year=2024" in file.parts
    ]

    for _ in range(2):
        refresh_run = replace(run, started_at=utc_now())
        result = gold.refresh_gold(
            refresh_run, star, make_star(spark, incoming).contributions, folder
        )

    assert result.metrics == {"refreshed_years": [None, 2023, 2025]}
    assert len(unaffected_files) == 5
    assert set(unaffected_files) < set(list_data_files(folder))
    for table, aggregate in gold.AGGREGATES.items():
        assert to_multiset(
            table.read(spark, folder).drop("_aggregated_at")
        ) == to_multiset(aggregate(star))


def test_cap_status_refresh_is_idempotent(spark, folder):
    existing = [
        make_gift("up", 3000),
        make_gift("down", 3500),
        make_gift("same", None),
        make_gift("idle", 9, year=2024),
    ]
    incoming = [
        make_gift("up", 500, load=2),
        make_gift("down", -600, load=2),
        make_gift("same", 1, load=2),
    ]
    star = make_star(
        spark, [*existing, *incoming, make_gift("new", None, year=None, load=3)]
    )
    cap_status.build_cap_status(make_star(spark, existing), folder)

    first, second = (cap_status.refresh_cap_status(star, folder) for _ in range(2))
    assert (first.metrics, second.metrics) == ({"new_gifts": 4}, {"new_gifts": 0})
    changes_df = cap_status.status_changes(
        catalog.CAP_STATUS_UPDATES.read(spark, folder)
    )
    assert collect_by_key(
        changes_df, DONOR_KEY, "old_status", "new_status", "refund_amount"
    ) == {
        "up": ("approaching_cap", "over_cap", 75),
        "down": ("over_cap", "under_cap", 0),
        "new": (None, "under_cap", 0),
    }
    cap_status.build_cap_status(star, f"{folder}/rebuilt")
    status_dfs = (
        catalog.DONOR_CAP_STATUS.read(spark, path)
        for path in (folder, f"{folder}/rebuilt")
    )
    assert to_multiset(next(status_dfs)) == to_multiset(next(status_dfs))


def test_cap_status_refresh_rejects_reingested_gifts(spark, folder):
    cap_status.refresh_cap_status(
        make_star(spark, [make_gift("a", 10, load=1)]), folder
    )
    with pytest.raises(cap_status.HistoryChangedError):
        cap_status.refresh_cap_status(
            make_star(spark, [make_gift("a", 10, load=2)]), folder
        )


def test_merge_upserts_dimensions_and_is_idempotent(spark, folder):
    initial_df = frame(
        spark, RAW_CONTRIBUTIONS.schema, [make_filing(), make_filing(recipient_id="3")]
    )
    assert merges.merge_dimensions(initial_df, folder).metrics == {
        "contributors": {"inserted": 1},
        "recipients": {"inserted": 2},
        "electoral_events": {"inserted": 1},
    }
    updates_df = frame(
        spark,
        RAW_CONTRIBUTIONS.schema,
        [make_filing(political_party_of_recipient=None)],
    )
    for expected in (("updated", "Oak", None), ("unchanged", None, None)):
        report_df = merges.merge_recipients(updates_df, folder).tables[merges.REPORT]
        actual = collect_by_key(
            report_df,
            "recipient_id",
            "merge_action",
            "previous_party",
            "political_party",
        )
        assert actual == {2: expected, 3: ("unchanged", "Oak", "Oak")}


@pytest.mark.parametrize("repaired", [False, True])
def test_clustering_limits_file_overlap_to_one_day_and_splits_skewed_date(
    spark, folder, repaired
):
    days = (
        [date(2025, 1, 1 + n % 28) for n in range(500)]
        + [date(2025, 1, 9)] * 450
        + [None] * 50
    )
    rows = [make_gift("a", 1, contribution_received_date=day) for day in days]
    write_parquet(CONTRIBUTIONS.path(folder), CONTRIBUTIONS.schema, rows)
    expected = to_multiset(CONTRIBUTIONS.read(spark, folder))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        maintenance.cluster_contributions(spark, folder)
        if repaired:
            for table in catalog.DIMENSIONS:
                write_parquet(table.path(folder), table.schema, [])
            maintenance.repair_stored_encoding(spark, folder)

    assert to_multiset(CONTRIBUTIONS.read(spark, folder)) == expected
    data_files = list_data_files(CONTRIBUTIONS.path(folder))
    dates_per_file = [
        pq.read_table(file)["contribution_received_date"] for file in data_files
    ]
    assert max(map(len, dates_per_file)) < 200
    date_ranges = sorted(
        (min(d), max(d)) for f in dates_per_file if (d := f.drop_null().to_pylist())
    )
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(date_ranges)
    )


def test_encoding_repair_reports_mojibake_until_fully_repaired(spark, folder):
    # Synthetic value with one more layer of mojibake than a single repair pass can fix.
    star = make_star(spark, [], [make_donor("a", city=make_mojibake("Québec", 3))])
    for name, df in star.tables().items():
        df.write.parquet(catalog.table_path(folder, name))
    verdicts = [
        maintenance.repair_stored_encoding(spark, folder).metrics["verdict"]
        for _ in "12"
    ]
    assert verdicts == ["broken", "clean"]


def test_published_datasets_match_reference_sql(spark, folder, awkward_dir):
    result = publishing.publish_dashboard(
        Star.read(spark, awkward_dir), folder, [2025, 2026]
    )
    assert result.metrics.keys() == jobs_sql.CURRENT_DATASETS.keys()
    for name, sql in jobs_sql.CURRENT_DATASETS.items():
        assert_matches_sql(
            spark.read.parquet(catalog.table_path(folder, name)), awkward_dir, sql
        )


def test_only_privileged_readers_see_names(spark):
    star = make_star(
        spark,
        [make_gift("a", 1)],
        [make_donor("a", name="Doe, Sam", first_name="", city="X")],
    )
    placeholder = masking.PLACEHOLDER
    assert publishing.donor_tables(star, privileged=False)[
        "contributors"
    ].collect() == [("a", None, placeholder, None, placeholder, None, "X", None, None)]
    for df in publishing.donor_tables(star, privileged=True).values():
        assert df.first().contributor_name == "Doe, Sam"


def test_views_mask_names_in_all_tables(spark, run, folder):
    warehouse = Warehouse(folder)
    star = make_star(spark, [make_gift("a", 900)], [make_donor("a", name="Doe, Sam")])
    CONTRIBUTORS.replace(star.contributors, warehouse.silver)
    compliance.write_disclosure_list(run, star, warehouse.gold)
    query = """SELECT contributor_name FROM contributors
               UNION SELECT contributor_last_name FROM disclosure_list"""
    for privileged, expected in ((True, "Doe, Sam"), (False, masking.PLACEHOLDER)):
        views = publishing.register_views(spark, warehouse, privileged)
        assert views == ["contributors", "disclosure_list"]
        assert spark.sql(query).collect() == [(expected,)]


def test_canonicalizes_stored_labels_and_preserves_other_columns(spark, folder):
    corrupted_donor = make_donor("a", name="doé", city="Montr??al")
    write_parquet(CONTRIBUTORS.path(folder), CONTRIBUTORS.schema, [corrupted_donor])
    maintenance.canonicalize_stored_cities(spark, folder)
    stored_df = CONTRIBUTORS.read(spark, folder)
    assert collect_by_key(stored_df, "contributor_name", "contributor_city") == {
        "doé": "MONTRÉAL"
    }

    recipients = catalog.RECIPIENTS
    rows = [
        {"recipient_id": 1, "political_party": "Ralliement Bor??alin"},
        {"recipient_id": 2},
    ]
    write_parquet(recipients.path(folder), recipients.schema, rows)
    maintenance.canonicalize_stored_parties(spark, folder)
    stored_df = recipients.read(spark, folder)
    assert collect_by_key(stored_df, "recipient_id", "political_party") == {
        1: "Ralliement Boréalin",
        2: None,
    }


def test_masked_publish_rejects_directory_previously_used_for_unmasked_data(
    spark, folder
):
    star = make_star(spark, [make_gift("a", 1)], [make_donor("a", name="Doe, Sam")])
    publishing.publish_donors(star, folder)
    publishing.publish_donors(star, folder, privileged=True)
    with pytest.raises(PermissionError, match="contributor_name"):
        publishing.publish_donors(star, folder)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_in_total_fails_job(spark, ansi):
    star = make_star(spark, [make_gift("a", "9999999999.99") for _ in range(101)])
    ansi_conf = {"spark.sql.ansi.enabled": ansi}
    with settings(spark, ansi_conf), pytest.raises(Exception, match="not fit"):
        aggregates.by_party(star).collect()


def test_load_restates_prior_years_and_is_idempotent_on_retry(
    spark, run, folder, monkeypatch
):
    star = make_star(
        spark, [make_gift("a", 300, 2021, to=2, contribution_id=2**63 - 1)]
    )
    for table in catalog.STAR_TABLES:
        table.replace(star.source[table.name], folder)
    catalog.BY_PARTY.replace(run.stamp(aggregates.by_party(star)), folder)
    incoming_df = frame(
        spark,
        RAW_CONTRIBUTIONS.schema,
        [make_filing(political_party_of_recipient="Elm")] * 2,
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(new_filings, "aggregate_gold", lambda *_: 1 / 0)
        new_filings.apply_filings(run, incoming_df, folder, folder)
    result = new_filings.apply_filings(run, incoming_df, folder, folder)
    assert (
        len(
            collect_by_key(
                CONTRIBUTIONS.read(spark, folder), "contribution_id", DONOR_KEY
            )
        )
        == 2
    )
    assert set(to_multiset(result.tables[new_filings.RESTATEMENT])) == {
        ("Oak", 2021, 300, 1, 1, 0, 0, 0),
        ("Elm", 2021, 0, 0, 0, 300, 1, 1),
        ("Elm", 2025, 0, 0, 0, 250, 1, 1),
    }


def test_named_tables_are_overwritten_and_queryable_with_sql(spark, tmp_path):
    layers = named_rebuild.LayerSchemas._make(
        Schema.open(spark, f"own_{name}", str(tmp_path / name))
        for name in named_rebuild.LayerSchemas._fields
    )
    for year in (2024, 2025):
        raw_df = frame(
            spark,
            RAW_CONTRIBUTIONS.schema,
            [make_filing(fiscal_election_date=f"{year}-1-1")],
        )
        raw_df.write.saveAsTable("own_bronze.raw_contributions", mode="overwrite")
        outcomes = named_rebuild.rebuild_named(layers).outcomes
        result_df = spark.sql(
            """SELECT contributor_name, fiscal_year, total_donated_amount
               FROM own_gold.disclosure_list JOIN own_silver.contributors USING (contributor_key)"""
        )
        assert result_df.collect() == [("SAM DOE", year, 250)]
    assert spark.table("own_ops.data_quality_log").count() == 2 * len(outcomes)
    with pytest.raises(FileExistsError, match="not an external table"):
        RAW_CONTRIBUTIONS.replace(raw_df, layers.bronze)
