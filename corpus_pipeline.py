"""Convert a directory's ``documents`` table into packed training windows.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR TARGET

Each stage takes the session, the previous stage's output, and the data directory, which also holds
the ``labels`` table. All stages but the last preserve their input columns, including extra ones.

Texts are never truncated, and empty input produces empty output. A null language is grouped with
the rare languages, and a null source is treated as its own source. If a filter rejects a row, all
rows with the same id (including null) are dropped. Duplicate rows remain until the near-duplicate
stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from giftledger.llm import (
    jaccard,
    packing,
    quality,
    secret_examples,
    secret_scan,
    toxicity,
)
from giftledger.llm.queries import HOLDOUT_PREDICATE, WORD_TOKENIZER, read_table
from giftledger.llm.storage import materialize, exclude_documents
from giftledger.session import get_session
from giftledger.sources.scratch import temporary_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the base rules or certified language cutoffs."""
    quality_df = quality.judge(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, quality_df.filter("NOT kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5. Documents with no words are kept."""
    model = toxicity.fit(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    )
    return exclude_documents(
        docs, toxicity.score(docs, model).filter("score >= 0.5 AND evidence > 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at Jaccard 0.8, keeping the lowest id in each cluster.

    Documents with no words or a null id never match and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped."""
    forest = secret_scan.fit(secret_examples.generate_labelled_findings(spark))
    return secret_scan.redact(docs, forest).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk token ids and pack them into 4,096-token windows that each reflect the source mix."""
    return packing.pack(docs, WORD_TOKENIZER).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to ``documents``, materializing each stage's output as Parquet.

    Only the final table is retained, because intermediate tables can contain unredacted secrets.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, temp_dir)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline and write the packed output to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="where to write the packed pieces; must not exist"
    )
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
