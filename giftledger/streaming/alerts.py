"""Emit a single alert when a donor's running total for a fiscal year first exceeds the cap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from giftledger.functions.money import as_money
from giftledger.operators.relational import null_safe_join
from giftledger.rules import CapRules
from giftledger.schemas import DONOR_KEY, INGESTED_AT, YEAR
from giftledger.sources.catalog import CAP_ALERTS
from giftledger.star import Star
from giftledger.streaming.batches import BATCH_COLUMN, BatchTable, start_foreach_batch

_STATE_KEYS = (DONOR_KEY, YEAR)


def _update_cap_state(updates_df: DataFrame, rules: CapRules) -> DataFrame:
    """Compute each donor-year's new state, setting ``crossing`` when it first exceeds the cap.

    Windows stay small: each donor-year has one row for its previous state and one per load.
    """
    ingestion_window = Window.partitionBy(*_STATE_KEYS).orderBy(
        asc_nulls_first(INGESTED_AT)
    )
    running_totals = struct(
        col(INGESTED_AT).alias("alerted_at"),
        as_money(F.sum("amount").over(ingestion_window)).alias("total_at_alert"),
        F.sum("gifts").over(ingestion_window).alias("gifts_at_alert"),
    )
    first_breach = F.min(when(col("moment.total_at_alert") > rules.cap, col("moment")))
    return (
        updates_df.withColumn("moment", running_totals)
        .groupBy(*_STATE_KEYS)
        .agg(
            as_money(F.sum("amount")).alias("amount"),
            F.sum("gifts").alias("gifts"),
            (bool_or("alerted") | first_breach.isNotNull()).alias("alerted"),
            when(~bool_or("alerted"), first_breach).alias("crossing"),
        )
    )


def stream_cap_alerts(
    star: Star,
    gifts: DataFrame,
    gold: str,
    checkpoint: str,
    interval: str | None = None,
    rules: CapRules = CapRules(),
) -> StreamingQuery:
    """Append an alert for each donor-year whose total in the ``gifts`` stream exceeds the cap.

    Gifts with the same ingestion timestamp form one load and must arrive in the same micro-batch.
    Totals are evaluated after each load, so alerts do not depend on batch boundaries. State is one
    row per donor-year: total amount, gift count and an alerted flag. Each batch starts from the
    latest state of its donor-years, so later refunds or gifts never trigger a duplicate alert.
    """
    state_table = BatchTable(f"{checkpoint}/donor_years")
    alerts_table = BatchTable(CAP_ALERTS.path(gold))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_totals_df = batch_df.groupBy(*_STATE_KEYS, INGESTED_AT).agg(
            as_money(coalesce(F.sum("monetary_amount"), lit(0))).alias("amount"),
            count("*").alias("gifts"),
            lit(False).alias("alerted"),
        )
        history_df = state_table.history(
            load_totals_df.drop(INGESTED_AT),
            batch_id,
            touching=batch_df,
            keys=_STATE_KEYS,
        )
        latest_state_df = history_df.groupBy(*_STATE_KEYS).agg(
            *(
                max_by(name, BATCH_COLUMN).alias(name)
                for name in ("amount", "gifts", "alerted")
            )
        )
        previous_state_df = null_safe_join(
            latest_state_df,
            load_totals_df.select(*_STATE_KEYS),
            _STATE_KEYS,
            "left_semi",
        )
        updates_df = load_totals_df.unionByName(
            previous_state_df, allowMissingColumns=True
        )
        new_state_df = state_table.append(
            _update_cap_state(updates_df, rules), batch_id, [YEAR]
        )
        alerts_table.append(
            new_state_df.filter("crossing IS NOT NULL").select(
                *_STATE_KEYS, "crossing.*"
            ),
            batch_id,
        )

    stream_df = (
        star.with_gifts(gifts)
        .gifts(YEAR)
        .select(*_STATE_KEYS, INGESTED_AT, "monetary_amount")
    )
    return start_foreach_batch(
        stream_df, process_batch, alerts_table.path, checkpoint, interval
    )
