"""Parquet tables that can be safely overwritten, even by a query that reads from them.

An in-place overwrite deletes the old data before the new data is complete. Instead, each version
is written to a staging directory and then renamed into place::

    silver/contributors.parquet                        the table: a plain Parquet directory
    silver/_versions/contributors.parquet/<time>/new   the staged version
    silver/_versions/contributors.parquet/<time>/old   the previous version

Versions are never deleted; expire ``_versions`` with a storage retention policy. Only one job at
a time may replace a table, and the file system must support atomic directory renames. A query that
is reading a table while it is replaced fails and must be rerun.
"""

import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from giftledger.sources import files
from giftledger.sources.scratch import temporary_folder

logger = logging.getLogger(__name__)

# Hex keys dominate large tables. Spark's default codec cannot compress them; zstd halves them.
DEFAULT_CODEC = "zstd"


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(schema: StructType | str) -> list[str]:
    """Return the column names of a ``StructType`` or DDL string."""
    return list((_parse_ddl(schema) if isinstance(schema, str) else schema).names)


def _versions_dir(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_versions", name)


def _new_attempt_path(path: str) -> str:
    return f"{_versions_dir(path)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def _swap_directories(spark: SparkSession, new: str, path: str, old: str) -> None:
    if files.exists(spark, path):
        files.move(spark, path, old)
    files.move(spark, new, path)
    spark.catalog.refreshByPath(path)
    logger.info("stored %s", path)


def resolve_table_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the table's current data, or None if the table does not exist.

    This is normally ``path``. If an overwrite was interrupted between its two renames, fall back
    to the previous version until an overwrite succeeds.
    """
    if files.exists(spark, path):
        return path
    versions_dir = _versions_dir(path)
    for attempt in reversed(files.list_names(spark, versions_dir)):
        contents = files.list_names(spark, f"{versions_dir}/{attempt}")
        if "new" not in contents:
            break
        if "old" in contents:
            return f"{versions_dir}/{attempt}/old"
    return None


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table with exactly the columns in ``schema``, or infer the schema if omitted."""
    resolved_path = resolve_table_path(spark, path) or path
    if schema is None:
        return spark.read.parquet(resolved_path)
    names = column_names(schema)
    df = spark.read.schema(schema).parquet(resolved_path)
    return df if df.columns == names else df.select(*names)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    if resolve_table_path(spark, path) is None:
        return spark.createDataFrame([], schema).limit(0)
    return read_table(spark, path, schema)


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Reject a user-supplied output path that is non-empty and has no ``_SUCCESS`` marker."""
    if not files.exists(spark, f"{path}/_SUCCESS") and files.list_names(spark, path):
        raise FileExistsError(
            f"{path} is neither empty nor an earlier output; choose another"
        )


def write_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new directory, using the session's codec if set, or ``DEFAULT_CODEC``."""
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", DEFAULT_CODEC
    )
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block exits without an error."""
    attempt_path = _new_attempt_path(path)
    yield f"{attempt_path}/new"
    _swap_directories(spark, f"{attempt_path}/new", path, f"{attempt_path}/old")


@contextmanager
def staged_table(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Stage ``rows`` and yield them for validation, replacing the table if the block succeeds."""
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        write_files(rows, staging_path)
        yield spark.read.schema(rows.schema).parquet(staging_path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table's data and schema with ``rows``, and return the stored table."""
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        write_files(rows, staging_path, partition_by)
    return read_table(spark, path, rows.schema)


def move_data_files(spark: SparkSession, source: str, path: str) -> None:
    """Move the Parquet files in ``source`` into the table at ``path``, one at a time."""
    for name in files.list_names(spark, source):
        if name.endswith(".parquet"):
            files.move(spark, f"{source}/{name}", f"{path}/{name}")


def append_table(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to a table. Unlike Spark's append mode, this supports concurrent writers."""
    spark = rows.sparkSession
    with temporary_folder(spark, "append", _versions_dir(path)) as temp_dir:
        write_files(rows, f"{temp_dir}/new")
        move_data_files(spark, f"{temp_dir}/new", path)


def overwrite_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others untouched."""
    spark = rows.sparkSession
    commit_pending_partitions(spark, path)
    attempt_path = _new_attempt_path(path)
    write_files(rows, f"{attempt_path}/new", [partition_column])
    files.move(spark, f"{attempt_path}/new", f"{attempt_path}/partitions")
    commit_pending_partitions(spark, path)


def commit_pending_partitions(spark: SparkSession, path: str) -> None:
    """Move the fully staged partitions of the latest overwrite attempt into the table.

    A job that updates a table from its existing rows calls this before reading them, so it never
    sees a partially committed overwrite.
    """
    versions_dir = _versions_dir(path)
    for attempt in files.list_names(spark, versions_dir)[-1:]:
        pending_dir = f"{versions_dir}/{attempt}/partitions"
        backup_dir = f"{versions_dir}/{attempt}/old"
        for name in files.list_names(spark, pending_dir):
            if "=" in name:
                _swap_directories(
                    spark,
                    f"{pending_dir}/{name}",
                    f"{path}/{name}",
                    f"{backup_dir}/{name}",
                )
