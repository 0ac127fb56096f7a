"""Pack documents into training windows that each match a target mixture of sources.

Each source is a token queue scheduled by deficit round-robin: a window credits every queue with
its share, consumes whole tokens, and carries the fractional deficit over to the next window.
Queues are arranged in a binary tree so that each window is filled exactly. The tokens consumed
from a queue after any number of windows then have a closed form, with the deficits as remainders.
A task therefore only needs each source's token count in earlier partitions, and the tokens
themselves are not shuffled.

The top of the tree is a ``MixtureSchedule`` over a few queues. Lower levels split each queue among
its sources. Those levels are stored in a table, so the number of sources is unbounded.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from giftledger.llm import bpe
from giftledger.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    split_batches,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    to_bytes,
)
from giftledger.llm.storage import materialize
from giftledger.operators.relational import broadcast_if_small, null_safe_join

_QUEUED_SCHEMA = "doc_id long, source string, queue int, block int, ahead long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)

# Maximum pieces per output batch. With many sources, documents split into many short pieces.
PIECES_PER_BATCH = 2**16

# One step down the tree: (child quota, parent quota, whether it is the right child).
TreeSplit = tuple[int, int, bool]


def _allocate_phases(
    totals: Sequence[int], weights: Sequence[float]
) -> Iterator[list[int]]:
    """Yield per-queue token counts up to each queue's exhaustion. Zero-weight queues go last."""
    remaining = list(totals)
    while any(remaining):
        shares = [
            Fraction(weight) if tokens else 0
            for weight, tokens in zip(weights, remaining)
        ]
        shares = shares if any(shares) else list(map(Fraction, remaining))
        rounds = min(
            tokens / share for tokens, share in zip(remaining, shares) if share
        )
        allocations = [int(rounds * share) for share in shares]
        remaining = [
            tokens - allocated for tokens, allocated in zip(remaining, allocations)
        ]
        yield allocations


def _get_split_path(slot: int, subtree_totals: Sequence[int]) -> list[TreeSplit]:
    """Return the splits from a queue down to a source's ``slot`` (see ``_assign_source_slots``)."""
    levels = enumerate(pairwise(subtree_totals))
    return [
        (quota, total, bool(slot >> n & 1))
        for n, (quota, total) in levels
        if quota < total
    ][::-1]


def _split_tokens(tokens: int, splits: Sequence[TreeSplit]) -> tuple[int, int]:
    """Return how many of ``tokens`` come from preceding branches and from the one at ``splits``."""
    preceding = 0
    for quota, total, is_right in splits:
        if is_right:
            left_tokens = tokens * (total - quota) // total
            preceding = preceding + left_tokens
            tokens = tokens - left_tokens
        else:
            tokens = tokens * quota // total
    return preceding, tokens


def _min_total_tokens(tokens: int, splits: Sequence[TreeSplit]) -> int:
    """Return the smallest total at which the branch at ``splits`` supplies ``tokens`` (>= 1)."""
    for quota, total, is_right in reversed(splits):
        tokens = ((tokens - 1) * total if is_right else tokens * total - 1) // quota + 1
    return tokens


class MixtureSchedule:
    """Maps each queue's tokens to window positions, given the queues' ``totals`` and ``weights``.

    When ``splits`` is given, methods apply to the source at that path within the queue.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self.window, self.total = window, sum(totals)
        self._quotas = [
            [0, *accumulate(counts)] for counts in _allocate_phases(totals, weights)
        ]
        self._before = [[0] * (len(totals) + 1)]
        for quotas in self._quotas[:-1]:
            self._before.append([a + b for a, b in zip(self._before[-1], quotas)])
        self._starts = [offsets[-1] for offsets in self._before]
        self._ways: dict[tuple[int, int], list[TreeSplit]] = {}

    def _way(self, phase: int, queue: int) -> list[TreeSplit]:
        if (phase, queue) not in self._ways:
            quotas, path = self._quotas[phase], []
            low, high = 0, len(quotas) - 1
            while high - low > 1:
                middle = (low + high) // 2
                total = quotas[high] - quotas[low]
                low, high = (low, middle) if queue < middle else (middle, high)
                if (quota := quotas[high] - quotas[low]) < total:
                    path.append((quota, total, queue >= middle))
            self._ways[phase, queue] = path
        return self._ways[phase, queue]

    def served(
        self, queue: int, n_windows: int, splits: Sequence[TreeSplit] = ()
    ) -> tuple[int, int]:
        """Count tokens consumed from preceding queues and this one in the first ``n_windows``."""
        tokens = min(n_windows * self.window, self.total)
        phase = bisect_right(self._starts, tokens) - 1
        offsets = self._before[phase]
        queue_offset, phase_tokens = _split_tokens(
            tokens - offsets[-1], self._way(phase, queue)
        )
        source_offset, source_tokens = _split_tokens(
            phase_tokens + offsets[queue + 1] - offsets[queue], splits
        )
        return offsets[queue] + queue_offset + source_offset, source_tokens

    def _window_of(self, queue: int, position: int, splits: Sequence[TreeSplit]) -> int:
        queue_tokens = _min_total_tokens(position + 1, splits)
        phase = (
            bisect_right(
                self._before, queue_tokens - 1, key=lambda b: b[queue + 1] - b[queue]
            )
            - 1
        )
        offsets = self._before[phase]
        tokens = _min_total_tokens(
            queue_tokens - offsets[queue + 1] + offsets[queue], self._way(phase, queue)
        )
        return (offsets[-1] + tokens - 1) // self.window

    def place(
        self, queue: int, position: int, length: int, splits: Sequence[TreeSplit] = ()
    ) -> Iterator[tuple[int, int, int, int]]:
        """Split ``length`` tokens at a queue ``position`` into (start, length, window, offset)."""
        cursor, end = position, position + length
        while cursor < end:
            window = self._window_of(queue, cursor, splits)
            preceding, window_start = self.served(queue, window, splits)
            next_preceding, window_end = self.served(queue, window + 1, splits)
            stop = min(window_end, end)
            yield cursor - position, stop - cursor, window, next_preceding - preceding + cursor - window_start
            cursor = stop


def _assign_source_slots(sources: DataFrame, max_sources_per_queue: int) -> DataFrame:
    """Return each source's queue slot (``seat``) and 1, 2, 4... slot token totals (``nested``)."""
    slot = row_number().over(Window.partitionBy("queue").orderBy("source")) - 1
    subtree_totals = (
        F.sum("tokens").over(Window.partitionBy("queue", shiftright("seat", level)))
        for level in range(1, (max_sources_per_queue - 1).bit_length() + 1)
    )
    source_slots = sources.withColumn("seat", slot)
    return source_slots.select(
        "source", "seat", array("tokens", *subtree_totals).alias("nested")
    )


def _enqueue(
    docs: DataFrame, queue: Column, tokenizer: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize ``docs``, adding ``queue`` and a per-source offset (``ahead``) in each partition."""
    definition = bpe.broadcast_tokenizer(docs.sparkSession, tokenizer)
    largest_id = max(bpe.load_codec(definition.value).size - 1, end_id)
    id_dtype = np.dtype("<u2" if largest_id < 2**16 else "<u4")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        tokens_by_source = Counter()
        for batch in split_batches(batches, bpe.ENCODE_BATCH_BYTES):
            ids = bpe.load_codec(definition.value).encode(batch["text"])
            lengths = ids.value_lengths().to_numpy() + 1
            source_offsets = []
            for source, length in zip(
                batch["source"].cast("binary").to_pylist(), lengths.tolist()
            ):
                source_offsets.append(tokens_by_source[source])
                tokens_by_source[source] += length
            ids = ids.flatten().to_numpy().astype(id_dtype)
            ids = np.insert(ids, np.cumsum(lengths - 1), end_id)
            yield {name: batch[name] for name in ("doc_id", "source", "queue")} | {
                "block": np.full(len(lengths), TaskContext.get().partitionId()),
                "ahead": source_offsets,
                "doc_tokens": lengths,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(lengths) * id_dtype.itemsize
                ),
            }

    source = col("source").cast("string")
    doc_id = col("doc_id").cast("long")
    input_df = docs.select(doc_id, "text", source, queue.cast("int").alias("queue"))
    return (
        materialize(
            map_partitions(input_df, tokenize_partition, _QUEUED_SCHEMA), "token-queues"
        ),
        id_dtype,
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 4096,
    end_id: int = 2,
    mixture: Mapping[str, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and split them into pieces that fill windows.

    Every token belongs to exactly one piece, and only the last window can be short. Null text
    yields just ``end_id``. All rows are packed, including duplicates and rows with a null id.
    Columns other than ``doc_id``, ``text`` and ``source`` are ignored.

    Each source, including null, has its own share and deficit, and is consumed in partition order.
    A piece's length is therefore roughly bounded by its source's share of a window.

    Args:
        mixture: Weight per source. An exhausted source's share is redistributed to the others, and
            null or unlisted sources come last. By default each window matches the corpus mixture.
        max_queues: Number of top-level queues that sources are hashed into when no mixture is
            given. This distributes the computation of their totals without affecting their shares.

    Returns:
        Per piece: ``doc_id``, ``source``, ``start`` and ``length`` in the document, its ``ids`` as
        little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the window.
    """
    if (
        window < 1
        or end_id < 0
        or any(weight < 0 for weight in (mixture or {}).values())
    ):
        raise ValueError(
            "the window must be positive, and neither an id nor a weight negative"
        )
    source = col("source").cast("string")
    if mixture is None:
        n_queues = max(max_queues, 1)
        queue = pmod(xxhash64(source), lit(n_queues))
    else:
        n_queues = len(mixture) + 1
        mixture_sources = lit(list(mixture)).cast("array<string>")
        queue = coalesce(array_position(mixture_sources, source), lit(0))
    tokenized_docs, id_dtype = _enqueue(docs, queue, tokenizer, end_id)

    cumulative_window = Window.partitionBy("source").orderBy("block")
    blocks = tokenized_docs.groupBy("queue", "source", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    blocks = blocks.withColumn(
        "carried", F.sum("tokens").over(cumulative_window) - col("tokens")
    )
    blocks = materialize(blocks, "source-offsets")
    sources = blocks.groupBy("queue", "source").agg(F.sum("tokens").alias("tokens"))
    totals = [0] * n_queues
    source_counts = [1] * n_queues
    for n, tokens, n_sources in (
        sources.groupBy("queue").agg(F.sum("tokens"), count("*")).collect()
    ):
        totals[n], source_counts[n] = tokens, n_sources
    schedule = MixtureSchedule(
        totals, totals if mixture is None else [0, *mixture.values()], window
    )
    slots = _assign_source_slots(sources, max(source_counts))
    slots = materialize(
        null_safe_join(blocks.drop("queue", "tokens"), slots, ["source"]),
        "source-seats",
    )

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        columns = ("queue", "position", "doc_tokens", "seat", "nested")
        for n, (*span, slot, subtree_totals) in enumerate(
            zip(*(batch[c].to_pylist() for c in columns))
        ):
            for piece in schedule.place(*span, _get_split_path(slot, subtree_totals)):
                yield n, *piece

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            remaining_ids = to_bytes(batch["ids"])[0].view(id_dtype).astype("<u4")
            for pieces in batched(iter_pieces(batch), PIECES_PER_BATCH):
                row_indices, start, length, sequence_id, offset = np.array(
                    pieces, np.int64
                ).T
                ids, remaining_ids = np.split(remaining_ids, [length.sum()])
                yield {
                    c: batch[c].take(row_indices)
                    for c in ("doc_id", "source", "doc_tokens")
                } | {
                    "start": start,
                    "length": length,
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(length) * ids.itemsize
                    ),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }

    docs_with_slots = null_safe_join(
        tokenized_docs, broadcast_if_small(slots), ["source", "block"]
    )
    return map_partitions(
        docs_with_slots.withColumn("position", expr("carried + ahead")),
        split_documents,
        _PIECES_SCHEMA,
    )


def assemble(pieces: DataFrame, window: int = 4096, pad_id: int = 0) -> DataFrame:
    """Return one row per window with its ``ids``, ``n_tokens`` and piece ``offsets``.

    A short window is padded to ``window``, unless its length is a power of two.
    """
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    size = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, (4 * size).cast("int"), lit(pad_id.to_bytes(4, "little")))
    return windows.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
