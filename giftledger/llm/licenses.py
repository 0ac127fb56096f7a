"""Detect licence texts using dictionary compression against known templates.

Sentences containing licence keywords form candidate blocks. The blocks are deduplicated in Spark,
since the same header appears in millions of files. Each block is compressed once per template with
enough word overlap, using that template as a raw Zstandard dictionary, and the templates are ranked
by bytes saved. Compression favours long templates and cannot detect that a single "not" changes a
licence, so every ranked template is then verified against the block with a word-level diff.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    sha2,
    sort_array,
    unhex,
    when,
)

from giftledger.llm.batches import ColumnBatch, map_batches
from giftledger.llm.license_texts import TEMPLATES
from giftledger.llm.storage import materialize
from giftledger.operators.skew import skewed_join

LICENSE_CUE_PATTERN = (
    r"(?i)licen[sc]|copyright|rights\s+reserved|permission|redistribut|warrant|public\s+domain"
    r"|creative\s+commons|\bcc[ -]by|\bcc0"
)

# Keyword matches at most MAX_CUE_GAP characters apart are merged into one block, which is extended
# by up to MAX_CONTEXT_CHARS on each side to reach a sentence boundary.
MAX_CUE_GAP = 600
MAX_CONTEXT_CHARS = 300

# Longer blocks are split into sliding windows with 50% overlap. A notice must fit in half a window.
WINDOW_CHARS = 6000

# In a long block, unrelated words can widen the match for a modified notice of up to this many
# words. If the full block has no match, the short templates are retried on overlapping windows of
# three times this length.
SHORT_NOTICE_WORDS = 16

# Adding or removing one of these words, or any version number, changes the licence terms.
DECISIVE_WORDS = frozenset(
    """not no never only except without must may neither nor commercial noncommercial nc nd sa
    sharealike noderivatives lesser library affero later sell modify distribute
    redistribute""".split()
)
_VERSION = re.compile(r"\d+(\.\d+)*")

# Numbered list markers are not treated as words.
_WORD = re.compile(r"(?m)^[^\w\n]{0,8}\d[.)] |(\d+(?:\.\d+)*|[^\W\d_]+)")
_SENTENCE_END = re.compile(r"(?<!\b[vV])[.!?]\s|\n\s*\n")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}

_NOTICES_SCHEMA = (
    "digest binary, notices array<struct<license: string, wording: string, start: long, end: long,"
    " saved_bytes: int, missing: array<string>, added: array<string>>>"
)


class Notice(NamedTuple):
    """A template match at ``block[start:end]``, with any missing or added words."""

    license: str
    wording: str
    start: int
    end: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


def find_candidate_blocks(text: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of each run of sentences containing licence keywords."""
    spans: list[list[int]] = []
    for cue in re.finditer(LICENSE_CUE_PATTERN, text):
        if spans and cue.start() - spans[-1][1] <= MAX_CUE_GAP:
            spans[-1][1] = cue.end()
        else:
            spans.append(list(cue.span()))
    for span_start, span_end in spans:
        start = max(span_start - MAX_CONTEXT_CHARS, 0)
        start = max(
            [
                start,
                *(
                    boundary.end()
                    for boundary in _SENTENCE_END.finditer(text, start, span_start)
                ),
            ]
        )
        boundary = _SENTENCE_END.search(text, span_end, span_end + MAX_CONTEXT_CHARS)
        end = boundary.start() + 1 if boundary else span_end + MAX_CONTEXT_CHARS
        stride = WINDOW_CHARS // 2
        for offset in range(start, max(end - stride, start + 1), stride):
            yield offset, text[offset : min(offset + WINDOW_CHARS, end)]


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    matches = [match for match in _WORD.finditer(text) if match[1]]
    words = (match[1].lower() for match in matches)
    return [_SPELLINGS.get(word, word) for word in words], [
        match.span() for match in matches
    ]


class LicenseMatcher:
    """Matches text against licence templates, using one compressor per template.

    ``tolerance`` is the fraction of a template's words by which a match may differ.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], tolerance: float):
        self._tolerance = tolerance
        tokenized = [(name, _tokenize(text)[0]) for name, text in templates]
        self._templates = [
            (name, words, Counter(words), self._compressor(words))
            for name, words in tokenized
        ]
        self._unaided = self._compressor([])

    @staticmethod
    def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
        content = f" {' '.join(words)} ".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(level=13, dict_data=dictionary)

    def rank(
        self, words: list[str], max_template_words: float = inf
    ) -> list[tuple[int, str, list[str]]]:
        """Return ``(bytes saved, licence, template words)`` tuples, by descending bytes saved.

        Shorter templates come first on a tie. A template is skipped if too many of its words are
        missing from ``words``, regardless of alignment.
        """
        word_counts = Counter(words)
        # Pad the input: Zstandard finds no matches in the last few bytes and stores tiny inputs raw.
        content = f" {' '.join(words)} ".encode() + bytes(64)
        baseline_size = len(self._unaided.compress(content))
        candidates = [
            (baseline_size - len(compressor.compress(content)), name, template)
            for name, template, template_counts, compressor in self._templates
            if len(template) <= max_template_words
            and (template_counts - word_counts).total()
            <= self._tolerance * len(template)
        ]
        return sorted(candidates, key=lambda entry: (-entry[0], len(entry[2])))

    def _confirm(
        self, words: list[str], saved_bytes: int, name: str, template: list[str]
    ) -> Notice | None:
        """Align the template with ``words`` and return the match, or None if outside tolerance."""
        runs = SequenceMatcher(
            None, template, words, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        matched_template_idx = {run.a + i for run in runs for i in range(run.size)}
        matched_word_idx = {run.b + i for run in runs for i in range(run.size)}
        missing = [
            word for i, word in enumerate(template) if i not in matched_template_idx
        ]
        added = [words[i] for i in range(start, end) if i not in matched_word_idx]
        if len(missing) + len(added) > self._tolerance * len(template):
            return None
        added = [
            word for word in words[max(start - 2, 0) : start] if word == "not"
        ] + added
        changes = missing + added
        is_altered = any(
            word in DECISIVE_WORDS or _VERSION.fullmatch(word) for word in changes
        )
        wording = "altered" if is_altered else "reworded" if changes else "exact"
        return Notice(name, wording, start, end, saved_bytes, missing, added)

    def _best(
        self, words: list[str], start: int, end: int, max_template_words: float = inf
    ) -> Notice | None:
        """Return the highest-scoring verified match in ``words[start:end]``, breaking ties by rank."""
        window = words[start:end]
        verified = (
            self._confirm(window, *candidate)
            for candidate in self.rank(window, max_template_words)
        )
        matches = [
            n._replace(start=start + n.start, end=start + n.end) for n in verified if n
        ]
        if not matches and max_template_words > (short_len := SHORT_NOTICE_WORDS):
            offsets = range(start, end - short_len, 2 * short_len)
            matches = [
                self._best(words, offset, min(offset + 3 * short_len, end), short_len)
                for offset in offsets
            ]
        return max(filter(None, matches), key=_match_score, default=None)

    def notices(self, block: str) -> list[Notice]:
        """Find all notices in a block by taking the best match, then searching either side of it."""
        words, spans = _tokenize(block)
        matches, pending = [], [(0, len(words))]
        while pending:
            start, end = pending.pop()
            if start < end and (best := self._best(words, start, end)):
                matches.append(
                    best._replace(
                        start=spans[best.start][0], end=spans[best.end - 1][1]
                    )
                )
                pending += [(start, best.start), (best.end, end)]
        return sorted(matches, key=lambda notice: notice.start)


def _match_score(notice: Notice) -> int:
    return notice.end - notice.start - 2 * len(notice.added) - len(notice.missing)


@lru_cache(maxsize=2)
def _get_matcher(
    templates: tuple[tuple[str, str], ...], tolerance: float
) -> LicenseMatcher:
    return LicenseMatcher(templates, tolerance)


def find_notices(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    tolerance: float = 0.2,
) -> DataFrame:
    """Return one row per licence text or notice found anywhere in the texts of ``docs``.

    Matching ignores case, punctuation, comment markers and line breaks. Null and empty texts have
    no notices, notices from duplicate rows are reported once, and other columns are ignored.

    Args:
        templates: Pairs of licence name and template text. A licence may have several templates.
        tolerance: Maximum number of missing or added words, as a fraction of the template length.

    Returns:
        ``doc_id``, ``license``, ``start`` and ``end`` in code points, ``saved_bytes``, the
        ``missing`` and ``added`` words, and the ``wording``: ``exact``, ``reworded``, or
        ``altered`` if a difference affects the licence terms.
    """
    templates = tuple(templates)

    def extract_blocks(batch: pa.RecordBatch) -> ColumnBatch:
        batch = batch.filter(
            pc.match_substring_regex(batch["text"], LICENSE_CUE_PATTERN)
        )
        blocks = [
            list(find_candidate_blocks(text)) for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "blocks": blocks}

    def match_blocks(batch: pa.RecordBatch) -> ColumnBatch:
        notices = map(
            _get_matcher(templates, tolerance).notices, batch["block"].to_pylist()
        )
        return {"digest": batch["digest"], "notices": list(notices)}

    rows = docs.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, blocks array<struct<at: long, block: string>>"
    blocks = map_batches(rows, extract_blocks, schema).select(
        "doc_id", inline("blocks")
    )
    blocks = materialize(
        blocks.withColumn("digest", unhex(sha2("block", 256))), "license-blocks"
    )
    matches = map_batches(
        blocks.select("digest", "block").distinct(), match_blocks, _NOTICES_SCHEMA
    )
    matches = materialize(matches.filter("size(notices) > 0"), "license-wordings")
    return (
        skewed_join(blocks.drop("block"), matches, ["digest"], "doc_id")
        .select("doc_id", "at", inline("notices"))
        .withColumns({name: col("at") + col(name) for name in ("start", "end")})
        .groupBy("doc_id", "license", "wording", "start", "end", "missing", "added")
        .agg(F.max("saved_bytes").alias("saved_bytes"))
    )


def licenses_by_document(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each row's sorted ``licenses`` and, separately, the ``altered`` ones that need review.

    Rows with the same id, including a null id, get the same licences.
    """
    is_altered = col("wording") == "altered"
    conditions = {"licenses": ~is_altered, "altered": is_altered}
    doc_licenses = notices.groupBy(col("doc_id").alias("owner")).agg(
        *(
            collect_set(when(condition, col("license"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    license_columns = (
        sort_array(coalesce(name, array())).alias(name) for name in conditions
    )
    joined = docs.select("doc_id").join(doc_licenses, expr("doc_id <=> owner"), "left")
    return joined.select("doc_id", *license_columns)
