"""Streaming gold tables over contributions: party totals and weekly receipts."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    floor,
    lit,
    unix_date,
    unix_seconds,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from giftledger.functions import measures as m
from giftledger.functions.money import money_mean, money_sum
from giftledger.operators.relational import null_safe_join
from giftledger.schemas import DONOR_KEY, INGESTED_AT, PARTY, RECEIVED_DATE, YEAR
from giftledger.session import settings
from giftledger.sources.catalog import LIVE_PARTY_TOTALS, WEEKLY_RECEIPTS
from giftledger.star import Star
from giftledger.streaming.batches import (
    BatchTable,
    start_foreach_batch,
    create_stream_writer,
)

LATE_AFTER_DAYS = 90
STATE_PARTITIONS = 4

_GROUP_KEYS = (PARTY, YEAR)
_AMOUNT_COLUMNS = ("total_monetary", "total_non_monetary", "total_amount")
_COUNT_COLUMNS = ("contribution_count", "unique_contributors", "_monetary_count")


def _merge_partial_totals(partial_dfs: Iterable[DataFrame], batch_id: int) -> DataFrame:
    """Merge partial aggregates into party totals. Each input may have a subset of the measures."""
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
    )
    totals_df = combined_df.groupBy(*_GROUP_KEYS).agg(
        *(money_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    mean = money_mean("total_monetary", "_monetary_count")
    return totals_df.withColumns(
        {"avg_contribution": mean, "_batch": lit(batch_id).cast("bigint")}
    )


def stream_party_totals(
    star: Star,
    gifts: DataFrame,
    gold: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the totals per party and fiscal year from the ``gifts`` stream.

    Each micro-batch's sums are added to the stored totals. Distinct donor counts stay exact because
    a donor is counted only when first seen for that party and year. The table records the last
    applied batch ID, so a replayed batch is skipped.
    """
    known_donors = BatchTable(f"{checkpoint}/known_donors")
    donor_keys = (*_GROUP_KEYS, DONOR_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = LIVE_PARTY_TOTALS.read_or_empty(batch_df.sparkSession, gold)
        if not stored_df.filter(col("_batch") == batch_id).isEmpty():
            return
        batch_totals_df = batch_df.groupBy(*_GROUP_KEYS).agg(
            m.total_monetary(),
            m.total_non_monetary(),
            m.total_amount(),
            m.contribution_count(),
            F.sum("monetary_count").alias("_monetary_count"),
        )
        donors_df = batch_df.select(*donor_keys).distinct()
        seen_df = known_donors.history(
            donors_df, batch_id, touching=batch_df, keys=donor_keys
        )
        unseen_df = null_safe_join(donors_df, seen_df, donor_keys, "left_anti")
        new_df = known_donors.append(unseen_df, batch_id, [YEAR])
        partial_dfs = (
            stored_df,
            batch_totals_df,
            new_df.withColumn("unique_contributors", lit(1)),
        )
        LIVE_PARTY_TOTALS.replace(_merge_partial_totals(partial_dfs, batch_id), gold)

    stream_df = (
        star.with_gifts(gifts)
        .giving(*_GROUP_KEYS)
        .select(
            *donor_keys,
            "monetary_amount",
            "non_monetary_amount",
            "total_amount",
            "gift_count",
            "monetary_count",
        )
    )
    return start_foreach_batch(
        stream_df, process_batch, LIVE_PARTY_TOTALS.path(gold), checkpoint, interval
    )


def read_party_totals(spark: SparkSession, gold: str) -> DataFrame:
    """Read the table written by :func:`stream_party_totals`, without its internal columns."""
    return LIVE_PARTY_TOTALS.read_or_empty(spark, gold).drop(
        "_monetary_count", "_batch"
    )


def weekly_receipts(star: Star, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Aggregate contributions and late reports by week received (Monday to Sunday) and party."""
    ingested_day_utc = floor(unix_seconds(INGESTED_AT) / (24 * 60 * 60))
    is_late = ingested_day_utc - unix_date(RECEIVED_DATE) > late_after_days
    return (
        star.gifts(PARTY)
        .groupBy(
            date_sub(RECEIVED_DATE, weekday(RECEIVED_DATE)).alias("week_start"), PARTY
        )
        .agg(
            count("*").alias("contribution_count"),
            m.total_amount(),
            count_if(is_late).alias("late_count"),
        )
    )


def stream_weekly_receipts(
    star: Star,
    gifts: DataFrame,
    gold: str,
    checkpoint: str,
    interval: str | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Update :func:`weekly_receipts` from the ``gifts`` stream, including past weeks.

    The state store holds one row per week and party, regardless of the number of contributions.
    The stored table is synchronized with that state after each micro-batch.
    """

    def write_batch(weekly_df: DataFrame, _batch_id: int) -> None:
        WEEKLY_RECEIPTS.replace(weekly_df, gold)

    totals_df = weekly_receipts(star.with_gifts(gifts), late_after_days)
    writer = create_stream_writer(
        totals_df, WEEKLY_RECEIPTS.path(gold), checkpoint, interval
    )
    # A query keeps its initial shuffle partition count and commits that many state files per
    # batch. The count that suits the fact table is far too high for this small state.
    with settings(
        gifts.sparkSession, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
    ):
        return writer.outputMode("complete").foreachBatch(write_batch).start()
