"""Streaming ingestion from landing files to bronze, and from bronze to the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import StreamingQuery

from giftledger.functions.keys import row_fingerprint
from giftledger.operators import cleaning, modelling
from giftledger.schemas import (
    GIFT_COLUMNS,
    INGESTED_AT,
    RECEIVED_DATE,
    SOURCE_FIELDS,
    SOURCE_FILE,
    TRANSFORMED_AT,
    YEAR,
)
from giftledger.sources import landing
from giftledger.sources.catalog import CONTRIBUTIONS, RAW_CONTRIBUTIONS
from giftledger.streaming.batches import (
    BatchTable,
    start_foreach_batch,
    create_stream_writer,
)

FINGERPRINT = "_fingerprint"

# Default micro-batch size when processing a backlog of bronze files.
MAX_BATCH_BYTES = 2**40


def stream_bronze(
    spark: SparkSession,
    landing_folder: str,
    bronze: str,
    checkpoint: str,
    interval: str | None = None,
    encoding: str = landing.SOURCE_ENCODING,
) -> StreamingQuery:
    """Append each landing file to the bronze table exactly once, across restarts."""
    raw_df = landing.read_as_stream(spark, landing_folder, encoding)
    bronze_df = raw_df.withColumn(INGESTED_AT, current_timestamp())
    target = RAW_CONTRIBUTIONS.path(bronze)
    return create_stream_writer(bronze_df, target, checkpoint, interval).start(
        target, format="parquet"
    )


def _deduplicate_gifts(filings: DataFrame) -> DataFrame:
    """Return the earliest record per fingerprint, with its fact columns and fiscal year.

    Names are replaced with keys and duplicates are partially aggregated before the shuffle.
    """
    gifts_df = cleaning.clean_filings(
        filings.withColumn(FINGERPRINT, row_fingerprint(SOURCE_FIELDS))
    )
    columns = ", ".join([INGESTED_AT, SOURCE_FILE, *GIFT_COLUMNS, YEAR])
    earliest_record = expr(f"min(struct({columns})) AS earliest")
    return (
        gifts_df.groupBy(FINGERPRINT)
        .agg(earliest_record)
        .select(FINGERPRINT, "earliest.*")
    )


def stream_contributions(
    filings: DataFrame, silver: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate a stream of bronze ``filings`` and append them to the fact table.

    The fact table stores each filing's fingerprint, so duplicates are detected however late they
    arrive. Duplicates share a fiscal year, so each batch is checked only against the matching year
    partitions. New contribution IDs continue from the highest existing ID.
    """
    fact_table = BatchTable(CONTRIBUTIONS.path(silver))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gifts_df = _deduplicate_gifts(batch_df)
        fingerprinted_df = batch_df.withColumn(
            FINGERPRINT, row_fingerprint(SOURCE_FIELDS)
        )
        keys_df = cleaning.clean_event_fields(fingerprinted_df).select(
            FINGERPRINT, YEAR
        )
        existing_keys_df = fact_table.history(
            keys_df, batch_id, touching=keys_df, keys=[FINGERPRINT]
        )
        latest_batch_df = fact_table.latest(
            batch_df.sparkSession, CONTRIBUTIONS.schema, batch_id
        )
        new_gifts_df = (
            gifts_df.join(existing_keys_df, FINGERPRINT, "left_anti")
            .withColumn("_serial", monotonically_increasing_id())
            .withColumn(
                "contribution_id",
                modelling.allocate_contribution_id(latest_batch_df, col("_serial")),
            )
            .withColumn(TRANSFORMED_AT, current_timestamp())
            .selectExpr(*CONTRIBUTIONS.columns, FINGERPRINT, YEAR)
        )
        fact_table.append(
            new_gifts_df.sortWithinPartitions(YEAR, RECEIVED_DATE), batch_id, [YEAR]
        )

    return start_foreach_batch(
        filings, process_batch, fact_table.path, checkpoint, interval
    )
