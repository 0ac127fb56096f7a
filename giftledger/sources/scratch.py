"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there as tables. That cuts their lineage, survives the loss of
any executor, and tells the optimizer their real size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from giftledger.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="giftledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{parent or get_shared_dir(spark)}/giftledger-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a directory at :func:`new_scratch_path` and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose, parent)
    fs, hadoop_path = files.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table, under ``folder`` or at a new path, and read it back."""
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
