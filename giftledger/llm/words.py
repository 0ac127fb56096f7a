"""Word tokenization and shingling for batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from giftledger.llm.batches import lengths_to_offsets, concat_ranges, mix64

# An odd multiplier that makes a shingle's hash depend on the order of its words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text ``i``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets -= empty_indices.searchsorted(offsets)
        return cls(np.delete(codes, empty_indices), offsets, encoded.dictionary)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def _windows(
        self, values: np.ndarray, width: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one value array per position within a shingle, and the shingle count per text.

        A non-empty text with fewer than ``width`` words produces one zero-padded shingle.
        """
        lengths = self.lengths
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
        padded = np.insert(
            values, np.repeat(self.offsets[1:], padded_lengths - lengths), 0
        )
        counts = np.maximum(padded_lengths - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
        return [padded[position:][starts] for position in range(width)], counts

    def hashed_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes (flattened) and their count."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        (shingles, *remaining_hashes), counts = self._windows(hashes[self.codes], width)
        for word_hashes in remaining_hashes:
            shingles = (
                shingles ^ (shingles >> np.uint64(29))
            ) * _HASH_MULTIPLIER + word_hashes
        return _sort_and_deduplicate_segments(mix64(shingles), counts)

    def numbered_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`hashed_shingles`, but return collision-free IDs local to this batch."""
        (shingles, *remaining_codes), counts = self._windows(
            self.codes.astype(np.int64) + 1, width
        )
        for word_codes in remaining_codes:
            pairs = pa.array(shingles * (len(self.vocabulary) + 1) + word_codes)
            shingles = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
        return _sort_and_deduplicate_segments(shingles, counts)


def _sort_and_deduplicate_segments(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each contiguous segment of ``values``."""
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    return np.delete(values, duplicate_indices), np.diff(
        offsets - duplicate_indices.searchsorted(offsets)
    )
