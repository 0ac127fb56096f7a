"""Tests that packing assigns each token to one window and fills windows with the target mixture."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from giftledger.llm import packing
from giftledger.llm.queries import WORD_TOKENIZER
from giftledger.operators import relational
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_by_key, frame


@settings(deadline=None, derandomize=True)
@given(
    queues=st.lists(
        st.tuples(st.integers(0, 200), st.floats(0, 9)), min_size=1, max_size=9
    ),
    window=st.integers(1, 40),
)
def test_schedule_assigns_each_token_a_unique_position(queues, window):
    totals, weights = zip(*queues)
    schedule = packing.MixtureSchedule(totals, weights, window)
    positions = []
    for queue, total in enumerate(totals):
        for start in range(0, total, 7):
            pieces = schedule.place(queue, start, min(7, total - start))
            for _, length, sequence_id, offset in pieces:
                assert offset + length <= window
                positions += range(
                    sequence_id * window + offset,
                    sequence_id * window + offset + length,
                )
    assert sorted(positions) == list(range(sum(totals)))


def test_deficits_stay_bounded_after_trillions_of_tokens():
    totals = [7 * 10**12, 3 * 10**12 + 1, 10**9, 5, 999_999_937]
    schedule = packing.MixtureSchedule(totals, totals, 4096)
    for n_windows in (1, 2, 12_345, 2 * 10**9):
        for queue, total in enumerate(totals):
            _, allocated_tokens = schedule.served(queue, n_windows)
            assert abs(allocated_tokens - n_windows * 4096 * total / sum(totals)) < 3


@pytest.mark.parametrize("broadcast_limit", [relational.BROADCAST_LIMIT, 0])
def test_pieces_reconstruct_documents_and_fill_windows(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT", broadcast_limit)
    rows = [
        (n, generate_text(n * 7 % 90, n), "en", "hot" if n % 2 else f"s{n % 7}")
        for n in range(60)
    ]
    rows += [
        (100, None, None, None),
        (101, "", None, "hot"),
        (None, generate_text(30_000), None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    pieces = packing.pack(docs_df, WORD_TOKENIZER, window=256, max_queues=3).collect()

    ids_by_doc = defaultdict(list)
    window_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.offset) == (
            len(ids_by_doc[piece.doc_id]),
            window_lengths[piece.sequence_id],
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        window_lengths[piece.sequence_id] += piece.length
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 2] for doc_id, text, _, _ in rows
    }
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert [window_lengths[i] for i in range(len(window_lengths) - 1)] == [256] * (
        len(window_lengths) - 1
    )


def test_preserves_mixture_across_partitions_until_source_is_exhausted(spark):
    sources = ["web"] * 40 + ["code"] * 10 + ["unlisted"] * 2
    rows = [(1, "a " * 9, None, source) for source in sources]
    pieces_df = packing.pack(
        make_documents_df(spark, rows),
        WORD_TOKENIZER,
        20,
        mixture={"web": 3, "code": 1},
    )
    windows = defaultdict(Counter)
    for piece in pieces_df.collect():
        windows[piece.sequence_id][piece.source] += piece.length
    expected = [{"web": 15, "code": 5}] * 20 + [{"web": 20}] * 5 + [{"unlisted": 20}]
    assert [windows[sequence_id] for sequence_id in range(len(windows))] == expected


def test_windows_preserve_proportions_of_hundreds_of_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BATCH", 100, raising=False)
    rows = [(n, generate_text(10 + n % 9, n), None, f"s{n // 2}") for n in range(800)]
    rows += [
        (800, generate_text(6000), None, "one long book"),
        (801, generate_text(500), None, None),
    ]
    pieces = packing.pack(make_documents_df(spark, rows), WORD_TOKENIZER).collect()

    ids_by_doc = defaultdict(list)
    totals = Counter()
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == windows[piece.sequence_id].total()
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        totals[piece.source] += piece.length
        windows[piece.sequence_id][piece.source] += piece.length
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text, _, _ in rows
    }

    allocated_tokens, deficits = Counter(), []
    for sequence_id in range(len(windows) - 1):
        allocated_tokens += windows[sequence_id]
        assert allocated_tokens.total() == 4096 * (sequence_id + 1)
        progress = allocated_tokens.total() / totals.total()
        deficits += [
            abs(allocated_tokens[source] - progress * total)
            for source, total in totals.items()
        ]
    assert max(deficits) < 3


def test_small_source_skips_windows_without_allocated_tokens():
    totals = [4096 * 10**9 - 4, 4]
    pieces = packing.MixtureSchedule(totals, totals, 4096).place(1, 0, 4)
    assert [sequence_id for _, _, sequence_id, _ in pieces] == list(
        range(0, 10**9, 250_000_000)
    )


def test_windows_are_padded_unless_their_length_is_a_power_of_two(spark):
    def pack_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 1, 2, pack_ids(6, 7)),
        (0, 0, 1, pack_ids(5)),
        (1, 0, 2, pack_ids(8, 9)),
    ]
    pieces_df = frame(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    assert collect_by_key(
        packing.assemble(pieces_df, 4, pad_id=1), "sequence_id", "ids", "offsets"
    ) == {
        0: (pack_ids(5, 6, 7, 1), [0, 1]),
        1: (pack_ids(8, 9), [0]),
    }


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack(make_documents_df(spark, []), WORD_TOKENIZER).isEmpty()
