"""Tests that data quality checks fail on invalid tables and log their results before raising."""

from dataclasses import replace
from decimal import Decimal

import pytest

from giftledger import CapRules
from giftledger.operators import checks
from giftledger.plans import compliance, gold, silver
from giftledger.plans.run import ChecksFailedError, run_concurrently
from giftledger.sources import catalog, quality_log
from tests.support import (
    collect_by_key,
    list_data_files,
    make_donor,
    frame,
    make_gift,
    make_star,
)


def get_failed_checks(results):
    return {result.title: result.observed for result in results if not result.passed}


def test_gold_checks_fail_on_invalid_aggregates(spark):
    def make_aggregate_row(year, amount, **extra_fields):
        return {"fiscal_year": year, "total_amount": Decimal(amount)} | extra_fields

    rows_by_table = {
        catalog.BY_PARTY: [
            make_aggregate_row(2024, "10.01"),
            make_aggregate_row(2025, "10.02", political_party="Oak"),
        ],
        catalog.BY_DISTRICT: [],
        catalog.BY_CONTRIBUTOR_TYPE: [make_aggregate_row(2025, 1)],
        catalog.BY_YEAR: [
            make_aggregate_row(year, 10) for year in (2024, 2025, 2026, None)
        ],
        catalog.TOP_CONTRIBUTORS: [
            make_aggregate_row(2025, 1, rank_in_year=rank) for rank in (1, 1, 1, 2)
        ],
    }
    gold_tables = {
        table.name: frame(spark, table.schema, rows)
        for table, rows in rows_by_table.items()
    }
    assert get_failed_checks(checks.evaluate(gold.gold_checks(gold_tables))) == {
        "Row count > 0: by_district": 0,
        "No NULL political_party in by_party": 1,
        "No NULL fiscal_year in by_year": 1,
        "Amount consistency: by_party totals match by_year": 2,
        "No duplicate rank_in_year per fiscal_year": 1,
    }


def test_compliance_checks_fail_on_invalid_tables(spark):
    rows = [
        ("over_cap", Decimal(0)),
        ("over_cap", None),
        ("over_cap", Decimal(1)),
        (None, None),
    ]
    flags_df = frame(spark, "cap_status string, refund_amount decimal(14,2)", rows)
    disclosures_df = frame(
        spark, "total_donated_amount decimal(14,2)", [(Decimal(200),)]
    )
    results = checks.evaluate(
        compliance.compliance_checks(flags_df, disclosures_df, CapRules())
    )
    assert get_failed_checks(results) == {
        "refunds_positive": 2,
        "threshold_kept": 1,
        "status_known": 1,
    }
    empty_table_checks = compliance.compliance_checks(
        flags_df.limit(0), disclosures_df.limit(0), CapRules()
    )
    assert get_failed_checks(checks.evaluate(empty_table_checks)) == {
        "flags_have_rows": 0,
        "disclosures_have_rows": 0,
    }


def test_validation_logs_all_results_before_raising(spark, run):
    gifts = [
        make_gift("a", 1, contribution_id=7),
        make_gift("b", 1, contribution_id=7, to=None, year=1900),
    ]
    with pytest.raises(ChecksFailedError) as exc_info:
        silver.validate_star(
            run,
            make_star(
                spark, gifts, [make_donor("a"), make_donor(None), make_donor(None)]
            ),
        )
    assert get_failed_checks(exc_info.value.failed) == {
        "repeated_key: contributions": 1,
        "null_key: contributors": 2,
        "unmatched_reference: contributor_key": 1,
        "unmatched_reference: recipient_id": 1,
        "unmatched_reference: electoral_event_key": 1,
    }
    status_counts_df = quality_log.read(spark, run.log).groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"PASS": 10, "FAIL": 5}


def test_log_schema_evolves_without_rewriting_existing_files(spark, run):
    old_entry = ("old", "PASS", "", "2025-01-01T00:00:00", "x", "")
    frame(spark, catalog.QUALITY_LOG.schema, [old_entry]).write.parquet(run.log)
    assert (
        checks.summarize_check_history(quality_log.read(spark, run.log))
        .first()
        .last_observed
        is None
    )
    files_before = list_data_files(run.log)

    gifts_df = make_star(spark, [make_gift("a", None)]).contributions
    silver.check_fact_nulls(replace(run, fail_on_checks=False), gifts_df)
    assert set(files_before) < set(list_data_files(run.log))
    assert collect_by_key(
        quality_log.read(spark, run.log), "check_name", "status", "observed"
    ) == {
        "old": ("PASS", None),
        "recipient_id": ("PASS", 0),
        "contribution_received_date": ("PASS", 0),
        "monetary_amount": ("FAIL", 1),
    }


def test_log_supports_concurrent_writes(spark, run):
    passing_results = [checks.CheckResult("check", True, 0, "")]
    phases = [f"job {index}" for index in range(24)]
    run_concurrently(spark, lambda phase: run.record(phase, passing_results), phases)
    assert collect_by_key(
        quality_log.read(spark, run.log), "phase", "status"
    ).keys() == set(phases)
