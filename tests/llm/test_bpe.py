"""Tests that the BPE codec matches the tokenizers library on arbitrary text."""

import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from giftledger.llm import bpe
from giftledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.support import make_documents_df, generate_text
from tests.support import to_multiset, frame, get_query_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'sadZ1é́İΣ.!😀日՘",
    "'ll",
    "the",
    "</w>",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "aaaaaaa",
    "======",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both(request):
    return bpe.load_codec(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
@example(
    texts=["".join(f"a{chr(code)}1{chr(code)} {chr(code)}!" for code in range(0x300))]
)
@example(texts=["a" * 10_001, generate_text(3000).replace(" ", ""), " " * 1000, ""])
def test_token_ids_match_reference_tokenizer(both, texts):
    codec, tokenizer = both
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert codec.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_splits_at_character_pairs_absent_from_vocabulary():
    codec = bpe.load_codec(read_tokenizer_definition(BYTE_TOKENIZER))
    word = "helloWorldqxzjAgain"
    _, boundaries, _ = codec.fragments(pa.array([word]))
    vocab = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))["model"]["vocab"]
    vocab_bigrams = {a + b for token in vocab for a, b in pairwise(token)}
    expected_splits = [
        i for i in range(1, len(word)) if word[i - 1 : i + 1] not in vocab_bigrams
    ]
    assert expected_splits and list(boundaries) == [0, *expected_splits, len(word)]


def test_decoding_invalid_utf8_matches_reference_tokenizer():
    codec = bpe.load_codec(read_tokenizer_definition(BYTE_TOKENIZER))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_TOKENIZER))
    ids = [[a, b, 50256, a] for a in range(90, 256, 3) for b in range(90, 50_000, 997)]
    assert codec.decode(pa.array(ids)).to_pylist() == tokenizer.decode_batch(ids, False)


def test_rejects_unsupported_tokenizer():
    spec = json.loads(read_tokenizer_definition(BYTE_TOKENIZER)) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(json.dumps(spec))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    long_text = generate_text(200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), BYTE_TOKENIZER), BYTE_TOKENIZER
    )
    assert "Exchange" not in get_query_plan(decoded_df)
    assert to_multiset(
        bpe.round_trip(make_documents_df(spark, rows), BYTE_TOKENIZER)
    ) == to_multiset(decoded_df)
    assert to_multiset(decoded_df.drop("ids")) == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "no id"): 1,
        (3, long_text): 1,
        (4, "twice"): 2,
    }


def test_handles_null_token_ids_and_empty_input(spark):
    encoded_df = frame(
        spark, "doc_id long, ids array<long>", [(1, None), (2, [None, 64])]
    )
    assert set(to_multiset(bpe.decode(encoded_df, BYTE_TOKENIZER).drop("ids"))) == {
        (1, ""),
        (2, "a"),
    }
    assert bpe.encode(make_documents_df(spark, []), BYTE_TOKENIZER).isEmpty()
