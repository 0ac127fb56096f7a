"""Test that streaming jobs process each record exactly once across restarts and crashes."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from giftledger.operators import aggregates
from giftledger.sources import tables
from giftledger.sources.catalog import (
    CAP_ALERTS,
    CONTRIBUTIONS,
    RAW_CONTRIBUTIONS,
    WEEKLY_RECEIPTS,
)
from giftledger.streaming import alerts, ingest, totals
from giftledger.streaming.batches import BatchTable, read_stream
from tests.support import (
    to_multiset,
    make_filing,
    make_gift,
    load_timestamp,
    get_query_plan,
    make_star,
    write_csv,
    write_parquet,
)


@pytest.fixture
def feed(spark, folder, monkeypatch):
    """Return a batch-by-batch job runner that crashes the second batch once, after its n-th write."""

    def run_batches(job, table, batches, crash_after_write):
        def process_available():
            stream_df = read_stream(spark, table, f"{folder}/inbox")
            job(stream_df, folder, f"{folder}/checkpoint").awaitTermination()

        original_replace_table = tables.replace_table
        writes = []

        def write_then_crash(*args):
            writes.append(original_replace_table(*args))
            if len(writes) == crash_after_write:
                raise OSError("crashed on purpose")
            return writes[-1]

        for batch_id, rows in enumerate(batches):
            write_parquet(f"{folder}/inbox/{batch_id}.parquet", table.schema, rows)
            if batch_id == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(tables, "replace_table", write_then_crash)
                    with pytest.raises(
                        StreamingQueryException, match="crashed on purpose"
                    ):
                        process_available()
            process_available()

    return run_batches


def bind_empty_star(spark, job):
    return lambda *args: job(make_star(spark, []), *args)


def test_landing_files_are_ingested_once_regardless_of_age(spark, folder):
    def ingest_and_count():
        query = ingest.stream_bronze(
            spark, f"{folder}/landing", folder, f"{folder}/checkpoint"
        )
        query.awaitTermination()
        return (
            RAW_CONTRIBUTIONS.read(spark, folder)
            .filter("_ingested_at IS NOT NULL")
            .count()
        )

    write_csv(f"{folder}/landing/a.csv", [make_filing(), make_filing()])
    assert ingest_and_count() == 2
    write_csv(f"{folder}/landing/b.csv", [make_filing()])
    os.utime(f"{folder}/landing/b.csv", (1_000_000, 1_000_000))
    assert [ingest_and_count(), ingest_and_count()] == [3, 3]


def test_stream_with_trigger_interval_keeps_running(spark, folder):
    write_parquet(
        f"{folder}/inbox/0.parquet", CONTRIBUTIONS.schema, [make_gift("a", 1)]
    )
    stream_df = read_stream(spark, CONTRIBUTIONS, f"{folder}/inbox")
    star = make_star(spark, [])
    query = totals.stream_party_totals(
        star, stream_df, folder, f"{folder}/checkpoint", "1 second"
    )
    try:
        query.processAllAvailable()
        write_parquet(
            f"{folder}/next.parquet", CONTRIBUTIONS.schema, [make_gift("a", 2)]
        )
        os.link(f"{folder}/next.parquet", f"{folder}/inbox/1.parquet")
        # The first call may return based on a directory listing started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = totals.read_party_totals(spark, folder)
    assert stored_df.select("total_amount", "unique_contributors").collect() == [(3, 1)]


def test_new_checkpoint_is_rejected_for_existing_table(spark, folder):
    write_csv(f"{folder}/landing/a.csv", [make_filing()])
    write_parquet(
        RAW_CONTRIBUTIONS.path(folder), RAW_CONTRIBUTIONS.schema, [make_filing()]
    )
    with pytest.raises(FileExistsError):
        ingest.stream_bronze(spark, f"{folder}/landing", folder, f"{folder}/checkpoint")


def test_duplicates_are_dropped_regardless_of_arrival_time(spark, folder, feed):
    invalid_date_fields = {"fiscal_election_date": "soon", "monetary_amount": "1"}
    batches = [
        [make_filing(), make_filing(), make_filing(**invalid_date_fields)],
        [
            make_filing(2, monetary_amount="2"),
            make_filing(2, monetary_amount="250.00 "),
        ],
        [
            make_filing(3),
            make_filing(3, **invalid_date_fields),
            make_filing(3, monetary_amount="2"),
        ],
    ]
    feed(ingest.stream_contributions, RAW_CONTRIBUTIONS, batches, crash_after_write=1)
    fact_df = CONTRIBUTIONS.read(spark, folder)
    assert to_multiset(fact_df.select("monetary_amount")) == {
        (250,): 2,
        (1,): 1,
        (2,): 1,
    }
    assert len(to_multiset(fact_df.select("contribution_id").dropna())) == 4


@pytest.mark.parametrize("crash_after_write", [1, 2])
def test_party_totals_match_batch_aggregate(spark, folder, feed, crash_after_write):
    batches = [
        [
            make_gift("a", 10),
            make_gift("b", None),
            make_gift("a", None, year=None, to=4),
        ],
        [
            make_gift("a", 5),
            make_gift("c", 1),
            make_gift("a", None, year=None, to=4),
            make_gift("a", 2, 2021, to=3),
        ],
    ]
    feed(
        bind_empty_star(spark, totals.stream_party_totals),
        CONTRIBUTIONS,
        batches,
        crash_after_write,
    )
    expected_df = aggregates.by_party(make_star(spark, batches[0] + batches[1]))
    assert to_multiset(totals.read_party_totals(spark, folder)) == to_multiset(
        expected_df
    )


def test_late_gifts_are_aggregated_by_received_week(spark, folder, feed):
    def make_gift_received_on(*date_parts):
        return make_gift(
            "a", 1, contribution_received_date=date(*date_parts) if date_parts else None
        )

    ninety_days_before = (2025, 10, 3)
    ninety_one_days_before = (2025, 10, 2)
    batches = [
        [
            make_gift_received_on(*ninety_days_before),
            make_gift_received_on(2016, 1, 3),
            make_gift_received_on(),
        ],
        [make_gift_received_on(*ninety_one_days_before), make_gift_received_on()],
    ]
    feed(
        bind_empty_star(spark, totals.stream_weekly_receipts), CONTRIBUTIONS, batches, 1
    )
    assert set(to_multiset(WEEKLY_RECEIPTS.read(spark, folder))) == {
        (date(2025, 9, 29), "Oak", 2, 2, 1),
        (date(2015, 12, 28), "Oak", 1, 1, 1),
        (None, "Oak", 2, 2, 0),
    }


@pytest.mark.parametrize(
    "loads_per_batch, crash_after_write",
    [([[1], [2, 3], [4]], 2), ([[1, 2, 3], [4]], 1)],
)
def test_cap_alert_is_emitted_once_regardless_of_batch_boundaries(
    spark, folder, feed, loads_per_batch, crash_after_write
):
    gifts_by_load = {
        1: [("twice", 3425), ("netted", 4000), ("netted", -1000), ("slow", 3000)],
        2: [("twice", 1), ("twice", None)],
        3: [("twice", -2000)],
        4: [("twice", 5000), ("slow", 500)],
    }
    batches = [
        [
            make_gift(key, amount, year=None, load=load)
            for load in batch_loads
            for key, amount in gifts_by_load[load]
        ]
        for batch_loads in loads_per_batch
    ]
    feed(
        bind_empty_star(spark, alerts.stream_cap_alerts),
        CONTRIBUTIONS,
        batches,
        crash_after_write,
    )
    assert to_multiset(CAP_ALERTS.read(spark, folder)) == {
        ("twice", None, load_timestamp(2), 3426, 3): 1,
        ("slow", None, load_timestamp(4), 3500, 2): 1,
    }


def test_history_is_filtered_to_batch_keys_without_shuffle(spark, folder):
    def make_keys(start, end):
        return spark.range(start, end).selectExpr(
            "string(nullif(id, 0)) key", "2025 fiscal_year"
        )

    table = BatchTable(f"{folder}/keys")
    batch_df = make_keys(-500, 500)
    table.append(make_keys(0, 1000), 0, ["fiscal_year"])
    table.append(make_keys(1000, 20_000), 1, ["fiscal_year"])
    short_history_df, long_history_df = (
        table.history(batch_df, batch_id, batch_df, ["key"]) for batch_id in (1, 2)
    )
    assert (
        to_multiset(short_history_df.select("key"))
        == to_multiset(long_history_df.select("key"))
        == to_multiset(make_keys(0, 500).select("key"))
    )
    assert (
        "Exchange" not in get_query_plan(long_history_df, "simple").split("FileScan")[0]
    )


def test_backlog_is_split_into_batches_with_consecutive_contribution_ids(spark, folder):
    for index, amount in enumerate(["1", "1", "2"]):
        path = f"{folder}/inbox/{index}.parquet"
        write_parquet(
            path, RAW_CONTRIBUTIONS.schema, [make_filing(monetary_amount=amount)]
        )
        os.utime(path, (1_000_000 + index,) * 2)
    stream_df = read_stream(
        spark, RAW_CONTRIBUTIONS, f"{folder}/inbox", max_batch_bytes=1
    )
    ingest.stream_contributions(
        stream_df, folder, f"{folder}/checkpoint"
    ).awaitTermination()
    fact_df = spark.read.parquet(CONTRIBUTIONS.path(folder))
    assert sorted(to_multiset(fact_df.select("batch", "contribution_id"))) == [
        (0, 0),
        (2, 1),
    ]
