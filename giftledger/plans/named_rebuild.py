"""Rebuild silver and gold as catalog tables, with one schema per layer."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from giftledger.operators.relational import union_all
from giftledger.plans import compliance, gold, silver
from giftledger.plans.run import JobResult, JobRun
from giftledger.rules import CapRules
from giftledger.sources.catalog import (
    BY_CONTRIBUTOR_TYPE,
    BY_DISTRICT,
    BY_PARTY,
    BY_YEAR,
    GOLD_TABLES,
    RAW_CONTRIBUTIONS,
    STAR_TABLES,
    Table,
)
from giftledger.sources.named import Schema
from giftledger.star import Star

RECONCILIATION = "reconciliation"

# Aggregates that count every contribution exactly once.
_RECONCILED_AGGREGATES = (BY_PARTY, BY_DISTRICT, BY_CONTRIBUTOR_TYPE, BY_YEAR)


class LayerSchemas(NamedTuple):
    """Catalog schemas for each layer of a deployment. ``ops`` holds the quality log."""

    bronze: Schema
    silver: Schema
    gold: Schema
    ops: Schema


def _table_totals(layer: str, schema: Schema, table: Table) -> DataFrame:
    record_count = (
        F.sum("contribution_count") if table in _RECONCILED_AGGREGATES else count("*")
    )
    amount_columns = [
        name
        for name in ("total_amount", "total_donated_amount")
        if name in table.columns
    ]
    total_amount = F.sum(*amount_columns) if amount_columns else lit(None)
    return schema.read(table.name).agg(
        lit(layer).alias("layer"),
        lit(table.name).alias("table_name"),
        coalesce(record_count, lit(0)).alias("record_count"),
        total_amount.cast("decimal(38,2)").alias("total_amount"),
    )


def reconcile(schemas: LayerSchemas) -> DataFrame:
    """Return the record count and total amount for each table.

    The totals of the fact table and the four unfiltered aggregates should match.
    """
    tables_by_layer = {
        "bronze": [RAW_CONTRIBUTIONS],
        "silver": STAR_TABLES,
        "gold": GOLD_TABLES,
    }
    return union_all(
        _table_totals(layer, getattr(schemas, layer), table)
        for layer, tables in tables_by_layer.items()
        for table in tables
    )


def rebuild_named(
    schemas: LayerSchemas, rules: CapRules = CapRules(), fail_on_checks: bool = True
) -> JobResult:
    """Rebuild all silver and gold tables from bronze ``raw_contributions`` and reconcile them.

    Each stage reads its input by table name and appends its check results to the log in ``ops``.
    """
    run = JobRun(schemas.ops.spark, schemas.ops, fail_on_checks)
    job_results = [
        silver.transform_silver(run, schemas.bronze, schemas.silver),
        silver.clean_contributors(run, schemas.silver),
    ]
    with Star.read(run.spark, schemas.silver).shared() as star:
        job_results.append(gold.aggregate_gold(run, star, schemas.gold))
        job_results.append(
            compliance.apply_compliance_rules(run, star, schemas.gold, rules)
        )
    check_results = [
        result for job_result in job_results for result in job_result.outcomes
    ]
    return JobResult({RECONCILIATION: reconcile(schemas)}, check_results)
