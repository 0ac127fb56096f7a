"""Byte-pair encoding and decoding of whole corpora, for byte-level ``tokenizer.json`` files.

Every merge produces a vocabulary token. Two bytes that are not adjacent in any token are therefore
never merged, and text can be split between them without changing its token ids. The resulting
fragments are short and highly repetitive, so each batch deduplicates them, encodes the unique
fragments with vectorized operations and reassembles each text's ids from the results.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from giftledger.llm.batches import (
    ColumnBatch,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    to_bytes,
)

# Larger batches have fewer unique words per byte. These are encoded WORD_BATCH_SIZE at a time.
ENCODE_BATCH_BYTES = 12 * 2**20
WORD_BATCH_SIZE = 2**15

# Split pattern used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))

# Options that enable non-literal matching of a special token.
_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# A symbol is a byte value, plus WORD_END if it ends a word and the model has an end-of-word suffix.
WORD_END = 256
NO_MERGE = np.iinfo(np.int32).max

_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class Codec:
    """Vectorized BPE encoder and decoder for Arrow arrays of texts or token ids."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._read_splitting(config)
        self._read_vocabulary(config["model"])
        empty_vocab_config = config | {
            "model": config["model"] | {"vocab": {}, "merges": []}
        }
        self._library = Tokenizer.from_str(
            json.dumps(empty_vocab_config | {"added_tokens": []})
        )

    def _read_splitting(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        *splits, byte_level = _get_pipeline_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        supported_normalizers = [
            {"type": "NFC"},
            {"type": "Lowercase"},
            *[collapse_whitespace] * len(splits),
        ]
        is_supported = (
            model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and byte_level.get("type") == "ByteLevel"
            and not byte_level["add_prefix_space"]
            and len(splits) + byte_level["use_regex"] == 1
            and all(
                step.get("behavior") == "Removed" and step["invert"] for step in splits
            )
            and all(step in supported_normalizers for step in normalizers)
            and not any(
                token[option] for token in added_tokens for option in _MATCHING_OPTIONS
            )
            and not any(regex.search(r"\s", token["content"]) for token in added_tokens)
        )
        if not is_supported:
            raise ValueError(
                "only byte-level BPE with plain special tokens is supported"
            )
        self._lower = {"type": "Lowercase"} in normalizers
        pattern = splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN
        self._pattern = regex.compile(pattern)
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = "|".join(map(regex.escape, longest_first)) or r"[^\s\S]"

    def _read_vocabulary(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.size = max([*vocabulary.values(), *self._special.values()]) + 1
        self._word_end = WORD_END if suffix else 0
        token_bytes, ends_word = [b""] * self.size, np.zeros(self.size, bool)
        for token, token_id in vocabulary.items():
            if token not in self._special:
                token_bytes[token_id] = _token_to_bytes(token.removesuffix(suffix))
                ends_word[token_id] = bool(suffix) and token.endswith(suffix)

        data, offsets = to_bytes(pa.array(token_bytes))
        symbols = data.astype(np.int32)
        is_interior = np.ones(len(data) + 1, bool)
        symbols[offsets[1:][ends_word] - 1] += WORD_END
        is_interior[offsets] = False
        self._joinable = np.zeros((2 * WORD_END, 2 * WORD_END), bool)
        self._joinable[symbols[is_interior[1:]], symbols[is_interior[:-1]]] = True
        single_byte_ids = np.flatnonzero(np.diff(offsets) == 1)
        self._id_of_symbol = np.full(2 * WORD_END, -1, np.int32)
        self._id_of_symbol[symbols[offsets[single_byte_ids]]] = single_byte_ids

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        left, right, self._merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        self._merges = pd.Index(left * self.size + right)
        rank_by_id = np.full(self.size, -1)
        rank_by_id[self._merged] = np.arange(len(pairs))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(pairs))
        ).any():
            raise ValueError("a merge must come after those that make its parts")

        token_bytes = [
            token + b" " * int(is_end) for token, is_end in zip(token_bytes, ends_word)
        ]
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        self._content = pa.array(token_bytes)

    def fragments(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened symbols, the fragment offsets and the pre-token offsets."""
        data, offsets = to_bytes(pretokens)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += self._word_end
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        is_boundary[offsets] = True
        return symbols, np.flatnonzero(is_boundary), offsets

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merges.get_indexer(left.astype(np.int64) * self.size + right)
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32)

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode fragments by repeatedly applying the lowest-rank merge in each active fragment."""
        ids = self._id_of_symbol[symbols]
        positions = np.arange(len(ids), dtype=np.int32)
        lengths = np.diff(offsets)
        is_end = np.zeros(len(ids), bool)
        is_end[offsets[1:] - 1] = True
        ranks = np.where(is_end, NO_MERGE, self._rank(ids, np.roll(ids, -1)))
        while len(positions):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks < NO_MERGE
            merge_idx = np.flatnonzero((ranks == target_ranks) & is_active)
            # Pairs overlap in a run such as "aaa", so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) & 1 == 0]

            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self._merged[ranks[merge_idx]],
                -1,
            )
            is_end[positions[merge_idx]] = is_end[positions[merge_idx + 1]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            lengths = np.add.reduceat(is_active, starts, dtype=np.int32)[
                min_ranks < NO_MERGE
            ]
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = NO_MERGE
            stale_idx = stale_idx[~is_end[positions[stale_idx]]]
            ranks[stale_idx] = self._rank(
                ids[positions[stale_idx]], ids[positions[stale_idx + 1]]
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        symbols, fragment_offsets, offsets = self.fragments(pretokens)
        fragments = to_binary_array(
            symbols, fragment_offsets * symbols.itemsize
        ).dictionary_encode()
        data, byte_offsets = to_bytes(fragments.dictionary)
        ids = self._merge(data.view(symbols.dtype), byte_offsets // symbols.itemsize)
        return _concat_lists(
            ids.take(fragments.indices), fragment_offsets.searchsorted(offsets)
        )

    def _split_unusual(self, word: str) -> Iterator[bytes]:
        """Pre-tokenize with the tokenizers library to match its Unicode version on non-Latin text.

        Special tokens are prefixed with the sentinel byte 0xFF, which never occurs in UTF-8.
        """
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for part in regex.split(f"({self._special_pattern})", word):
            if part in self._special:
                yield b"\xff" + part.encode()
            else:
                part = normalizer.normalize_str(part) if normalizer else part
                yield from (
                    _token_to_bytes(pretoken)
                    for pretoken, _ in pre_tokenizer.pre_tokenize_str(part)
                )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        fallback_mask = pc.match_substring_regex(
            words, rf"[^\x00-\x{{24F}}]|{self._special_pattern}"
        )
        split = self._pattern.findall
        normalize = str.lower if self._lower else str
        pretokens = [
            list(self._split_unusual(word)) if use_fallback else split(normalize(word))
            for word, use_fallback in zip(
                words.to_numpy(False), fallback_mask.to_numpy(False).tolist()
            )
        ]
        special_tokens = [b"\xff" + token.encode() for token in self._special]
        flat_pretokens = pa.array(
            [*special_tokens, *chain.from_iterable(pretokens)], pa.binary()
        )
        dict_array = flat_pretokens.dictionary_encode()
        ids = self._encode_pieces(dict_array.dictionary[len(special_tokens) :])
        ids = pa.concat_arrays(
            [pa.array([[n] for n in self._special.values()], ids.type), ids]
        )
        counts = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        return _concat_lists(
            ids.take(dict_array.indices[len(special_tokens) :]),
            lengths_to_offsets(counts),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Nulls yield empty lists; special tokens get their own ids."""
        data, offsets = to_bytes(texts)
        # Pre-tokens never extend from non-whitespace into whitespace, so it is safe to split after
        # known non-whitespace: printable ASCII, or a two-byte character from U+00C0 up.
        space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
        prev, lead = data[1:][space_idx], data[space_idx]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:][space_idx] = (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (
            lead <= 0xDF
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        starts = range(0, len(words.dictionary) + 1, WORD_BATCH_SIZE)
        ids = [
            self._encode_words(words.dictionary.slice(start, WORD_BATCH_SIZE))
            for start in starts
        ]
        return _concat_lists(
            pa.concat_arrays(ids).take(words.indices),
            word_offsets.searchsorted(offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to text. Invalid UTF-8 becomes U+FFFD and word ends become spaces."""
        data, offsets = to_bytes(self._content.take(ids.flatten()))
        texts = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


@lru_cache(maxsize=2)
def load_codec(definition: str) -> Codec:
    """Build a :class:`Codec` from tokenizer JSON, cached per process."""
    return Codec(definition)


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Relative paths resolve against TOKENIZER_DIR."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_path)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full ``text`` without adding special tokens, returning ``doc_id`` and ``ids``.

    The ids match the tokenizers library. Null and empty texts yield empty lists. Each input row
    produces one output row regardless of its id, and other columns are ignored. Does not shuffle.
    """
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids = load_codec(definition.value).encode(batch["text"])
        return {"doc_id": batch["doc_id"], "ids": ids}

    input_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_batches(
        input_df, encode_batch, "doc_id long, ids array<int>", ENCODE_BATCH_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null lists and null ids decode to empty strings. An out-of-vocabulary id fails the job.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        text = load_codec(definition.value).decode(batch["ids"])
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": text}

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return map_batches(input_df, decode_batch, _DECODED_SCHEMA)


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single pass to show where a tokenizer is lossy."""
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> ColumnBatch:
        codec = load_codec(definition.value)
        ids = codec.encode(batch["text"])
        return {"doc_id": batch["doc_id"], "ids": ids, "text": codec.decode(ids)}

    input_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_batches(input_df, round_trip_batch, _DECODED_SCHEMA, ENCODE_BATCH_BYTES)
