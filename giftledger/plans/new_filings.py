"""Apply a batch of filings to the star schema, then rebuild the gold and compliance tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from giftledger.functions.keys import row_fingerprint
from giftledger.operators import modelling
from giftledger.operators.relational import null_safe_join
from giftledger.plans import compliance, merges
from giftledger.plans.gold import aggregate_gold
from giftledger.plans.run import JobResult, JobRun
from giftledger.rules import CapRules
from giftledger.schemas import (
    LINEAGE_COLUMNS,
    PARTY,
    SOURCE_FIELDS,
    TRANSFORMED_AT,
    YEAR,
)
from giftledger.sources import files, tables
from giftledger.sources.catalog import BY_PARTY, CONTRIBUTIONS
from giftledger.star import Star

RESTATEMENT = "restatement"

_RESTATED_METRICS = {
    "amount": "total_amount",
    "gifts": "contribution_count",
    "donors": "unique_contributors",
}


def _checksum() -> Column:
    return xxhash64(row_fingerprint(SOURCE_FIELDS), *LINEAGE_COLUMNS).cast(
        "decimal(38,0)"
    )


def _load_id(dimension_values: modelling.RawDimensionValues) -> str:
    """Derive a deterministic, order-independent ID from the batch's rows and lineage columns."""
    row_count, checksum = dimension_values.events.agg(
        F.sum("filings"), F.sum("checksum")
    ).first()
    return f"{row_count or 0}-{int(checksum or 0) % 2**64:016x}"


def _append_gifts(
    run: JobRun, filings: DataFrame, silver: str, journal_dir: str
) -> None:
    """Stage the batch's contributions once, then move any remaining staged files to the fact table."""
    spark = run.spark
    staging_path = f"{journal_dir}/gifts"
    if not files.exists(spark, staging_path):
        existing_df = CONTRIBUTIONS.read_or_empty(spark, silver)
        incoming_df = run.stamp(
            modelling.build_contribution_fact(filings).drop("copies"), TRANSFORMED_AT
        )
        new_id = modelling.allocate_contribution_id(existing_df, col(CONTRIBUTIONS.key))
        tables.replace_table(
            incoming_df.withColumn(CONTRIBUTIONS.key, new_id), staging_path
        )
    tables.move_data_files(spark, staging_path, CONTRIBUTIONS.path(silver))


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare old and new totals by party and year, filling missing groups with 0."""

    def prefix_metrics(prefix: str, totals_df: DataFrame) -> DataFrame:
        aliased_columns = (
            col(column).alias(f"{prefix}_{name}")
            for name, column in _RESTATED_METRICS.items()
        )
        return totals_df.select(
            PARTY, YEAR, struct(PARTY, YEAR).alias(prefix), *aliased_columns
        )

    joined_df = null_safe_join(
        prefix_metrics("old", before),
        prefix_metrics("new", after),
        [PARTY, YEAR],
        "full",
    )
    metric_columns = [
        f"{prefix}_{name}" for prefix in ("old", "new") for name in _RESTATED_METRICS
    ]
    keyed_df = joined_df.withColumn("keys", coalesce("old", "new"))
    return keyed_df.select("keys.*", *metric_columns).fillna(0, metric_columns)


def apply_filings(
    run: JobRun,
    filings: DataFrame,
    silver: str,
    gold: str,
    rules: CapRules = CapRules(),
) -> JobResult:
    """Upsert the batch's dimension rows, append its contributions, and rebuild all gold tables.

    A party or address change can affect years outside the batch, so all years are recomputed.
    The batch is journalled under ``silver/_loads`` for idempotency: reapplying it, even after an
    interruption, adds no duplicates and reports the same ``restatement`` of the party totals.
    """
    spark = run.spark
    with modelling.shared_spellings(filings, checksum=_checksum()) as dimension_values:
        journal_dir = f"{silver}/_loads/{_load_id(dimension_values)}"
        if not files.exists(spark, BY_PARTY.path(journal_dir)):
            BY_PARTY.replace(BY_PARTY.read_or_empty(spark, gold), journal_dir)
        merge_result = merges.merge_dimensions(filings, silver, dimension_values)
    _append_gifts(run, filings, silver, journal_dir)

    with Star.read(spark, silver).shared() as star:
        gold_result = aggregate_gold(run, star, gold)
        compliance_result = compliance.apply_compliance_rules(run, star, gold, rules)
    restatement_df = restatement(
        BY_PARTY.read(spark, journal_dir), gold_result.tables[BY_PARTY.name]
    )
    return JobResult(
        {**gold_result.tables, **compliance_result.tables, RESTATEMENT: restatement_df},
        [*gold_result.outcomes, *compliance_result.outcomes],
        merge_result.metrics,
    )
