"""Tests that jobs minimize shuffle volume and storage size. All filings and keys are synthetic."""

from dataclasses import replace
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from giftledger import Star
from giftledger.operators import caps, cleaning
from giftledger.plans import compliance
from giftledger.queries import jobs
from giftledger.session import settings
from giftledger.sources import tables
from giftledger.sources.catalog import COMPLIANCE_FLAGS, RAW_CONTRIBUTIONS
from tests.support import (
    collect_by_key,
    list_data_files,
    make_donor,
    make_filing,
    frame,
    make_gift,
    make_star,
)

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DONOR_KEY = "contributor_key"
DIGEST = sha256(b"DOE|SAM|K0K0K0").hexdigest()


def get_shuffle_stats(df):
    """Return (schema, records written so far) for each shuffle in a non-adaptive plan."""
    stats = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((node.schema().catalogString(), records_written))
    return stats


@pytest.fixture
def roll_ups(monkeypatch):
    """Record one call for each aggregation of the fact table."""
    calls, original = [], Star._sums
    monkeypatch.setattr(
        Star, "_sums", lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(spark):
    rows = [make_filing(load=2, form_id=str(i)) for i in range(500)] + [
        make_filing(form_id="7")
    ]
    with settings(spark, STATIC_PLAN_CONF):
        deduplicated_df = cleaning.drop_exact_duplicates(
            frame(spark, RAW_CONTRIBUTIONS.schema, rows)
        )
        actual = [
            (row.form_id, row._source_file, row.copies)
            for row in deduplicated_df.collect()
        ]
    unique_rows = [(str(i), "2.csv", 1) for i in range(500) if i != 7]
    assert sorted(actual) == sorted([*unique_rows, ("7", "1.csv", 2)])
    assert (
        1
        <= sum(
            count
            for schema, count in get_shuffle_stats(deduplicated_df)
            if "form_id" in schema
        )
        <= 2
    )


def test_deduplication_keeps_distinct_filings_on_hash_collision(spark):
    rows = [make_filing(form_id="x"), make_filing(financial_report="x")]
    raw_df = frame(spark, RAW_CONTRIBUTIONS.schema, rows)
    deduplicated_rows = cleaning.drop_exact_duplicates(raw_df, keep_hash=True).collect()
    assert len({row[cleaning.ROW_HASH] for row in deduplicated_rows}) == 1
    assert [row.copies for row in deduplicated_rows] == [1, 1]


def test_rollup_shuffles_once_and_preaggregates_skewed_donor(spark):
    gifts = [make_gift(f"d{i}", 1) for i in range(300)]
    gifts += [make_gift(DIGEST, 2) for _ in range(6000)]
    with settings(spark, STATIC_PLAN_CONF):
        rollup_df = make_star(spark, gifts).rolled_up().rollup
        actual = sorted(
            (row[DONOR_KEY], row.gift_count, row.total_amount)
            for row in rollup_df.collect()
        )
    assert actual == sorted(
        [(DIGEST, 6000, 12000), *((f"d{n}", 1, 1) for n in range(300))]
    )
    assert (
        300
        < sum(
            count
            for schema, count in get_shuffle_stats(rollup_df)
            if DONOR_KEY in schema
        )
        < 600
    )


def test_shuffles_preserve_donor_keys_of_any_format(spark):
    keys = [
        DIGEST,
        DIGEST.upper(),
        f"{DIGEST}\n",
        DIGEST[:32],
        "61" * 32,
        "a" * 32,
        "0" * 64,
    ]
    keys += ["", "\0", "é"]
    donors = [make_donor(key, name=str(i)) for i, key in enumerate(keys)]
    gifts = [make_gift(key, i) for i, key in enumerate([*keys, None])]
    expected = {key: (str(i), i) for i, key in enumerate(keys)}
    star = make_star(spark, gifts, donors)
    for variant in (star, star.rolled_up()):
        actual = collect_by_key(
            caps.compliance_flags(variant), DONOR_KEY, "contributor_name", caps.TOTAL
        )
        assert actual == expected | {None: (None, len(keys))}


def test_compliance_table_layout_adds_no_shuffle(spark, run, folder, monkeypatch):
    shuffle_schemas = {}
    original_replace_table = tables.replace_table

    def replace_table_spy(df, path, *partition_by):
        shuffle_schemas[path] = [
            schema for schema, _ in get_shuffle_stats(df) if DONOR_KEY in schema
        ]
        return original_replace_table(df, path, *partition_by)

    monkeypatch.setattr(tables, "replace_table", replace_table_spy)
    gifts = [
        make_gift(f"d{n}", 100 * n, year) for n in range(40) for year in (2024, 2025)
    ]
    star = make_star(spark, gifts, [make_donor(f"d{n}") for n in range(40)])
    with settings(spark, STATIC_PLAN_CONF):
        compliance.apply_compliance_rules(
            replace(run, fail_on_checks=False), star, folder
        )

    # Expect three shuffles: gifts by donor, donors by address, and donors by key.
    flag_schemas, disclosure_schemas = shuffle_schemas.values()
    assert [f"{DONOR_KEY}:binary" in schema for schema in flag_schemas] == [True] * 3
    assert disclosure_schemas == []
    data_files = list_data_files(COMPLIANCE_FLAGS.path(folder))
    assert {file.parent.name for file in data_files} == {
        "fiscal_year=2024",
        "fiscal_year=2025",
    }
    for file in data_files:
        statuses = pq.read_table(file)["cap_status"].to_pylist()
        assert statuses == sorted(statuses)


@pytest.mark.parametrize("chosen, codec", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_session_overrides_codec(spark, folder, chosen, codec):
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        tables.replace_table(spark.range(5, numPartitions=1), f"{folder}/table")
    (file,) = list_data_files(folder)
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_fact_table_is_aggregated_once_before_and_once_after_load(
    spark, awkward_dir, roll_ups
):
    jobs.apply_new_filings(spark, awkward_dir)
    assert len(roll_ups) == 2


def test_named_table_rebuild_aggregates_fact_table_once(spark, awkward_dir, roll_ups):
    jobs.rebuild_named_tables(spark, awkward_dir)
    assert len(roll_ups) == 1
