"""Export stored gold tables in report sort order."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import aggregates, caps
from giftledger.plans.run import JobResult
from giftledger.sources.catalog import COMPLIANCE_FLAGS, DISCLOSURE_LIST, GOLD_TABLES
from giftledger.sources.landing import overwrite_csv

EXPORTABLE = {table.name: table for table in GOLD_TABLES}

_SORT_OVERRIDES = {
    COMPLIANCE_FLAGS: caps.by_severity,
    DISCLOSURE_LIST: caps.largest_first,
}


def read_ordered(spark: SparkSession, gold: str, table_name: str) -> DataFrame:
    """Read a gold table and sort it for reporting, since its storage layout is tuned for filtering."""
    table = EXPORTABLE[table_name]
    return table.read(spark, gold).transform(
        _SORT_OVERRIDES.get(table, aggregates.in_report_order)
    )


def export_csv(
    spark: SparkSession, gold: str, table_name: str, output_dir: str
) -> JobResult:
    """Overwrite ``output_dir`` with UTF-8 CSV files with headers, in report order by file name."""
    overwrite_csv(read_ordered(spark, gold, table_name), output_dir)
    return JobResult()
