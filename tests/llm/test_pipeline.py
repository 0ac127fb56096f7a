"""Tests for the output of each pipeline stage. The toxic terms and the credential are synthetic."""

import corpus_pipeline
from giftledger.llm.queries import read_table
from giftledger.llm.secret_scan import MASK
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key, write_parquet


def write_tables(folder, docs, labels):
    write_parquet(f"{folder}/documents.parquet", DOCUMENTS_SCHEMA, docs)
    write_parquet(f"{folder}/labels.parquet", LABELS_SCHEMA, labels)


def test_each_stage_removes_only_targeted_content(spark, folder):
    clean = {doc_id: generate_text(200, doc_id) for doc_id in range(300)}
    clean[7] += " password=c41f09be77a2d3e518"
    clean[8] = generate_text(50_000, 8)
    low_quality = {
        doc_id: generate_text(200, doc_id).replace(" ", "$$ ")
        for doc_id in range(300, 310)
    }
    low_quality |= {310: None, 311: ""}
    toxic = {
        doc_id: f"zwirg {generate_text(200, doc_id)} quaxer"
        for doc_id in range(400, 460)
    }
    duplicates = {500: clean[1], 501: replace_random_words(clean[2], 2, 0)}
    texts = clean | low_quality | toxic | duplicates
    rows = [(doc_id, text, None, f"s{doc_id % 3}") for doc_id, text in texts.items()]
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in range(450)
    ]
    write_tables(folder, [*rows, rows[3]], labels)

    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    masked = clean | {7: clean[7].replace("c41f09be77a2d3e518", MASK)}
    expected_by_stage = [clean | toxic | duplicates, clean | duplicates, clean, masked]
    for (name, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert set(to_multiset(docs_df.select("doc_id", "text"))) == expected.items()
    assert docs_df.count() == len(clean)
    assert collect_by_key(docs_df, "doc_id", "n_chars")[7] == len(masked[7])
    first_pieces_df = pack(spark, docs_df, folder).filter("start = 0")
    assert (
        collect_by_key(first_pieces_df, "doc_id", "sequence_id").keys() == clean.keys()
    )


def test_empty_corpus_returns_no_pieces(spark, folder):
    write_tables(folder, [], [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
