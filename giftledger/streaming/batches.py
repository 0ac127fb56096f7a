"""Shared streaming helpers: sources, triggers, and tables partitioned by micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from giftledger.operators.relational import bloom_semi_join
from giftledger.sources import files, tables
from giftledger.sources.catalog import Table
from giftledger.sources.landing import MAX_FILE_AGE
from giftledger.star import in_years, get_distinct_years

BATCH_COLUMN = "batch"


def read_stream(
    spark: SparkSession, table: Table, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, using the schema of ``table``.

    Args:
        max_batch_bytes: Approximate limit on input bytes per micro-batch. This can split a load
            across batches, which cap alerts do not support.
    """
    reader = spark.readStream.schema(table.schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE).parquet(
        path
    )


def create_stream_writer(
    stream_df: DataFrame, target: str, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval``, or uses ``availableNow`` if it is None.

    Raises:
        FileExistsError: If the ``target`` table exists but the checkpoint is new. Batch IDs would
            restart at 0, and new batches would be mistaken for ones already written.
    """
    spark = stream_df.sparkSession
    if tables.resolve_table_path(spark, target) and not files.list_names(
        spark, checkpoint
    ):
        raise FileExistsError(
            f"{target} was not written under the checkpoint {checkpoint}"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query in which ``process_batch`` writes each batch to ``target``.

    Spark replays the incomplete batch after a failure, so ``process_batch`` must be idempotent.
    """
    return (
        create_stream_writer(stream_df, target, checkpoint, interval)
        .foreachBatch(process_batch)
        .start()
    )


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one atomically committed partition per micro-batch.

    It also holds streaming state that grows with the data. Unlike a state store, it is stored
    outside the executors and allows hot keys to be pre-aggregated before the shuffle.
    """

    path: str

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a batch unless a previous attempt committed it, and return the stored rows."""
        spark = df.sparkSession
        batch_path = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        if files.exists(spark, batch_path):
            return tables.read_table(spark, batch_path, df.schema)
        return tables.replace_table(df, batch_path, partition_by)

    def latest(self, spark: SparkSession, schema: str, batch_id: int) -> DataFrame:
        """Return the latest non-empty batch before ``batch_id``, or an empty DataFrame if none."""
        for previous_id in range(batch_id - 1, -1, -1):
            df = tables.read_or_empty(
                spark, f"{self.path}/{BATCH_COLUMN}={previous_id}", schema
            )
            if not df.isEmpty():
                return df
        return spark.createDataFrame([], schema).limit(0)

    def history(
        self,
        template_df: DataFrame,
        batch_id: int,
        touching: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Return rows from earlier batches that match the years and ``keys`` in ``touching``.

        The result has the columns of ``template_df`` plus ``batch``, and may include false
        positives. Other years' partitions are pruned and a Bloom filter drops other keys during
        the scan, so downstream shuffles scale with the batch size rather than the full history.
        """
        schema = StructType(
            [*template_df.schema, StructField(BATCH_COLUMN, LongType())]
        )
        stored_df = tables.read_or_empty(template_df.sparkSession, self.path, schema)
        years = get_distinct_years(touching) if batch_id else []
        history_df = stored_df.filter((col(BATCH_COLUMN) < batch_id) & in_years(years))
        return bloom_semi_join(history_df, touching, keys)
