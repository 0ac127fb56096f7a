"""Tests for the named corpus queries on sample data, against SQL, brute force and held-out labels."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from giftledger.llm import jaccard, queries, queries_sql
from tests.support import assert_matches_sql, to_multiset, collect_by_key, run_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        to_multiset(run_sql(sample_dir, "SELECT doc_id, text FROM documents")).keys()
    )


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_archived_pages(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.ARCHIVED_PAGES)


def test_shingle_components(spark, sample_dir):
    result_df = queries.shingle_components(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.SHINGLE_COMPONENTS)


def test_shingle_link_counts(spark, sample_dir):
    result_df = jaccard.find_similar_documents(
        queries.read_table(spark, sample_dir, "documents"), 4, 0.85
    )
    assert_matches_sql(
        result_df.drop("n_rows"), sample_dir, queries_sql.SHINGLE_LINK_COUNTS
    )


def test_quality_verdicts(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("kept", "failed_rules"), sample_dir, queries_sql.TEXT_STATISTICS
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labelled_df = result_df.filter("NOT base_failed").join(labels_df, "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_toxicity_scores_on_held_out_labels(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, large_sample_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    results = collect_by_key(held_out_df, "doc_id", "toxic", "predicted")
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in results)
    true_positives = sum(toxic and predicted for toxic, predicted in results.values())
    assert 2 * true_positives / sum(map(sum, results.values())) > 0.9


def test_token_round_trip(spark, sample_dir, texts):
    assert set(to_multiset(queries.token_round_trip(spark, sample_dir))) == {
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in reference_token_ids(queries.BYTE_TOKENIZER, texts).items()
    }


def test_packed_pieces(spark, sample_dir, texts):
    ids_by_doc = reference_token_ids(queries.WORD_TOKENIZER, texts)
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for piece in pieces:
        expected_ids = [*ids_by_doc[piece.doc_id], 2][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))


def test_embedding_duplicates(spark, sample_dir):
    table = run_sql(sample_dir, "FROM embeddings")
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = dict(
        zip(table["vec_id"].to_pylist(), (vectors @ vectors.T >= 0.95).sum(axis=1) - 1)
    )
    assert (
        collect_by_key(
            queries.embedding_duplicates(spark, sample_dir), "vec_id", "n_links"
        )
        == expected
    )


def test_document_licenses(spark, sample_dir, texts):
    phrases = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    assert collect_by_key(
        queries.document_licenses(spark, sample_dir), "doc_id", "licenses"
    ) == {
        doc_id: ",".join(
            name for name, phrase in phrases.items() if phrase in text.lower()
        )
        for doc_id, text in texts.items()
    }


def test_secret_findings(spark, sample_dir, texts):
    secret_pattern = re.compile(
        r'(?i)(?<=token = ")\w{40}|(?<=password=)\w+|\bAKIA\w{16}'
    )
    secrets_df = queries.secret_findings(spark, sample_dir).filter("is_secret")
    assert set(to_multiset(secrets_df.select("doc_id", "start", "end"))) == {
        (doc_id, *secret.span())
        for doc_id, text in texts.items()
        for secret in secret_pattern.finditer(text)
    }


def test_page_texts(spark, sample_dir):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = to_multiset(run_sql(sample_dir, "SELECT page_id, html FROM pages"))
    actual = collect_by_key(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == {
        page_id: (extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    }
