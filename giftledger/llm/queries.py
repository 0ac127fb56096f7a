"""Named corpus queries. Each takes a SparkSession and a data directory, which it never modifies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from giftledger.llm import (
    bpe,
    jaccard,
    licenses,
    packing,
    quality,
    secret_examples,
    secret_scan,
    site_templates,
    toxicity,
    vectors,
    warc,
)
from giftledger.sources.scratch import new_scratch_path

# File names in the directory set by the TOKENIZER_DIR environment variable.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Selects the 20% of documents whose toxicity labels are held out for evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with duplicates as revisit records, then read back and index them."""
    archive_dir = new_scratch_path(spark, "archives")
    records = warc.pages_to_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.split_into_chunks(records), archive_dir)
    return warc.build_record_index(warc.read_archives(spark, archive_dir)).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
        "n_chunks",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 4,096-token windows matching the corpus mixture."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), WORD_TOKENIZER)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes base rules and certified cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.judge(docs, labels).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity of 0.95 and flag which to keep."""
    return vectors.find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit(docs, labels.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    return toxicity.score(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(passages) AS n_passages",
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard.find_similar_documents(
        docs, width=4, threshold=0.85, count_links=False
    )
    return components.drop("n_rows")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), BYTE_TOKENIZER
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, and which of them have altered wording."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.licenses_by_document(docs, licenses.find_notices(docs)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "array_join(altered, ',') AS altered",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate candidate credentials in the documents and classify them with the forest model."""
    model = secret_scan.fit(secret_examples.generate_labelled_findings(spark))
    return secret_scan.scan(read_table(spark, data_dir, "documents"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    return site_templates.extract_main_text(
        read_table(spark, data_dir, "pages")
    ).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )
