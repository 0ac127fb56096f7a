"""Build and incrementally refresh the contribution cap status of each donor-year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, timestamp_micros

from giftledger.functions.money import as_money, money_sum
from giftledger.operators.caps import TOTAL, with_cap_status
from giftledger.operators.relational import null_safe_join, upsert
from giftledger.plans.run import JobResult
from giftledger.rules import CapRules
from giftledger.schemas import DONOR_KEY, INGESTED_AT, YEAR
from giftledger.sources import tables
from giftledger.sources.catalog import CAP_STATUS_UPDATES, DONOR_CAP_STATUS
from giftledger.star import Star, in_years

_KEYS = (DONOR_KEY, YEAR)


class HistoryChangedError(RuntimeError):
    """Raised when the fact table no longer matches the gifts used to build the stored totals."""


def _donor_year_totals(star: Star) -> DataFrame:
    return (
        star.gifts(YEAR)
        .groupBy(*_KEYS)
        .agg(
            money_sum("monetary_amount").alias(TOTAL),
            count("*").alias("contribution_count"),
            F.max(INGESTED_AT).alias("loaded_through"),
        )
    )


def _merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add existing totals to the ``incoming`` donor-years, keeping the old total and status."""
    previous = existing.selectExpr(
        *_KEYS,
        f"{TOTAL} AS old_total",
        "cap_status AS old_status",
        "contribution_count AS old_count",
    )
    merged_totals = {
        TOTAL: as_money(coalesce(col(TOTAL) + col("old_total"), TOTAL, "old_total")),
        "contribution_count": expr("contribution_count + coalesce(old_count, 0)"),
    }
    return (
        null_safe_join(incoming, previous, _KEYS, "left")
        .withColumns(merged_totals)
        .drop("old_count")
    )


def status_changes(updates: DataFrame) -> DataFrame:
    """Filter ``updates`` to donor-years that are new or whose cap status changed."""
    return updates.filter("old_status IS DISTINCT FROM cap_status").selectExpr(
        *_KEYS,
        "old_total",
        "old_status",
        f"{TOTAL} AS new_total",
        "cap_status AS new_status",
        "refund_amount",
    )


def build_cap_status(star: Star, gold: str, rules: CapRules = CapRules()) -> JobResult:
    """Rebuild the donor-year table in ``gold`` from all gifts. Rerun when ``rules`` change."""
    cap_status = DONOR_CAP_STATUS.replace(
        with_cap_status(_donor_year_totals(star), rules), gold
    )
    return JobResult({DONOR_CAP_STATUS.name: cap_status})


def refresh_cap_status(
    star: Star, gold: str, rules: CapRules = CapRules()
) -> JobResult:
    """Incrementally update the donor-year table with gifts ingested since its last write.

    The table stores an ingestion watermark, so the refresh is idempotent. Earlier gifts are not
    re-aggregated, and only the years with new gifts are rewritten. The updated donor-years are
    also written to ``cap_status_updates``, with their previous total and status.

    Raises:
        HistoryChangedError: If gifts were reloaded, removed or backdated. Rebuild the table.
    """
    spark = star.contributions.sparkSession
    tables.commit_pending_partitions(spark, DONOR_CAP_STATUS.path(gold))
    cap_status = DONOR_CAP_STATUS.read_or_empty(spark, gold)
    watermark, processed_count = cap_status.selectExpr(
        "unix_micros(max(loaded_through))", "coalesce(sum(contribution_count), 0)"
    ).first()

    is_new = (
        lit(True)
        if watermark is None
        else col(INGESTED_AT) > timestamp_micros(lit(watermark))
    )
    incremental_star = star.with_gifts(star.contributions.filter(is_new))
    new_counts_by_year = dict(
        incremental_star.gifts(YEAR).groupBy(YEAR).count().collect()
    )
    historical_count = star.gifts().count() - sum(new_counts_by_year.values())
    if historical_count != processed_count:
        raise HistoryChangedError(
            f"the table counts {processed_count} gifts, but the fact has {historical_count} as old"
        )

    affected = cap_status.filter(in_years(list(new_counts_by_year)))
    updates = with_cap_status(
        _merge_totals(affected, _donor_year_totals(incremental_star)), rules
    )
    if new_counts_by_year:
        updates = CAP_STATUS_UPDATES.replace(updates, gold)
        cap_status = DONOR_CAP_STATUS.replace_years(
            upsert(affected, updates, _KEYS), gold
        )
    return JobResult(
        {DONOR_CAP_STATUS.name: cap_status, CAP_STATUS_UPDATES.name: updates},
        metrics={"new_gifts": sum(new_counts_by_year.values())},
    )
