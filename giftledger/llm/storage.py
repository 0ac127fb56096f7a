"""Intermediate tables for the corpus operators, stored in the cluster's shared scratch directory."""

from pyspark.sql import DataFrame

from giftledger.operators.relational import broadcast_if_small
from giftledger.sources.scratch import new_scratch_path


def materialize(df: DataFrame, name: str, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet under ``scratch_dir`` or a new path, and read it back.

    This truncates the lineage, so a lost executor costs only a task retry, and it provides size
    statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{scratch_dir}/{name}" if scratch_dir else new_scratch_path(spark, name)
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected_df``, using a null-safe anti join.

    The documents are shuffled only if there are too many rejected ids to broadcast.
    """
    ids_df = broadcast_if_small(materialize(rejected_df.select("doc_id"), "rejected"))
    return docs_df.join(
        ids_df, docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]), "left_anti"
    )
