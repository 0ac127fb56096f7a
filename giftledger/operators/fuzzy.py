"""Fuzzy-match donors who share a postal code and have names within edit distance 2.

Names are compared only within small blocks, with postal code as the initial blocking key.
Oversized blocks are split without losing matches: when a name is divided into segments, two edits
affect at most two of them, so a similar name contains all the others unchanged. Each choice of two
segments to omit therefore defines a sub-block. A sub-block that is still oversized (e.g. one large
family) is split again on the omitted text.

This extends the partition filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011).
"""

from collections.abc import Iterator
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein, octet_length

from giftledger.operators.identity import with_match_columns
from giftledger.operators.relational import is_broadcastable, union_all
from giftledger.operators.skew import skewed_join
from giftledger.schemas import DONOR_KEY
from giftledger.sources.scratch import materialize, temporary_folder

MAX_EDITS = 2
SEGMENTS = 5

# Approximate block size at which splitting becomes cheaper than pairwise comparison.
MAX_BLOCK_SIZE = 512

# A block whose entries all have at most this many unmatched characters cannot be split further,
# but it also cannot contain many distinct names.
_MAX_UNSPLITTABLE_LENGTH = 2 * MAX_EDITS


def _segment_deletions_sql(is_longer: bool) -> str:
    """Build a SQL array literal of all the ways to omit two segments, ``i`` and ``j``.

    The longer name of a pair uses the shorter name's segment boundaries, adjusted for its
    ``extra`` additional characters, of which ``shift`` fall in segment ``i``.
    """
    deletions = []
    for i, j in combinations(range(SEGMENTS), 2):
        for extra in range(MAX_EDITS + 1) if is_longer else [0]:
            may_shift = is_longer and j > i + 1
            shifts = (
                [s for s in (-1, 0, 1) if abs(extra - s) <= 1] if may_shift else [0]
            )
            deletions += [
                f"struct({i} AS i, {j} AS j, {extra} AS extra, {s} AS shift)"
                for s in shifts
            ]
    return f"array({', '.join(deletions)})"


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per segment deletion of its unmatched text, ``rest``."""
    boundaries = {
        "head_end": "i",
        "middle_start": "i + 1",
        "middle_end": "j",
        "tail_start": "j + 1",
    }
    return (
        entries.selectExpr(
            "*",
            f"inline(if(is_longer, {_segment_deletions_sql(True)}, {_segment_deletions_sql(False)}))",
        )
        .selectExpr("*", "octet_length(rest) - extra AS letters")
        .filter("letters >= 0")
        .selectExpr(
            "*",
            *(
                f"letters * ({index}) div {SEGMENTS} AS {alias}"
                for alias, index in boundaries.items()
            ),
        )
        .selectExpr(
            "postal_code",
            "name",
            "is_longer",
            """xxhash64(block, letters, i, j,
                        substr(rest, 1, head_end),
                        substr(rest, middle_start + shift + 1, middle_end - middle_start),
                        substr(rest, tail_start + extra + 1)) AS block""",
            """concat(substr(rest, head_end + 1, middle_start + shift - head_end),
                      substr(rest, middle_end + shift + 1, tail_start + extra - middle_end - shift))
               AS rest""",
        )
    )


def _iter_small_blocks(
    entries: DataFrame, block_limit: int, folder: str
) -> Iterator[DataFrame]:
    """Yield the entries of small blocks, splitting oversized blocks until none remain.

    Each entry is segmented by its own length. A very short name just gets some empty segments, so
    it does not prevent the rest of its block from being split.
    """
    for depth in count():
        block_sizes = entries.groupBy("block").agg(
            F.count("*").alias("entries"), F.max(octet_length("rest")).alias("letters")
        )
        needs_split = (col("entries") > block_limit) & (
            col("letters") > _MAX_UNSPLITTABLE_LENGTH
        )
        oversized_blocks = materialize(
            block_sizes.filter(needs_split).select("block"), f"blocks-{depth}", folder
        )
        if oversized_blocks.isEmpty():
            yield entries
            return
        yield skewed_join(entries, oversized_blocks, ["block"], "name", "left_anti")
        remaining = skewed_join(
            entries, oversized_blocks, ["block"], "name", "left_semi"
        )
        entries = _split_blocks(materialize(remaining, f"entries-{depth}", folder))


def _compare(entries: DataFrame) -> DataFrame:
    """Return pairs of different names in the same block within edit distance ``MAX_EDITS``."""
    join_keys = ["block", "postal_code"]
    shorter = entries.filter("NOT is_longer").selectExpr(*join_keys, "name AS shorter")
    longer = entries.filter("is_longer").selectExpr(*join_keys, "name AS longer")
    # Spark's size estimate ignores the fan-out from splitting, so force a sort-merge join to
    # prevent a broadcast.
    return (
        shorter.join(longer.hint("merge"), join_keys)
        .filter("(octet_length(shorter), shorter) < (octet_length(longer), longer)")
        .withColumn("edit_distance", levenshtein("shorter", "longer", MAX_EDITS))
        .filter("edit_distance >= 0")
        .drop("block")
    )


def _expand_to_donor_pairs(name_pairs: DataFrame, donor_names: DataFrame) -> DataFrame:
    """Expand matched name pairs into donor key pairs.

    Common names cause a large join fan-out, so rows are distributed by donor key beforehand.
    """

    def select_donor_keys(side: str) -> DataFrame:
        return donor_names.selectExpr(
            "postal_code", f"name AS {side}", f"{DONOR_KEY} AS {side}_key"
        )

    partial_pairs = name_pairs.join(
        select_donor_keys("shorter"), ["postal_code", "shorter"]
    )
    if is_broadcastable(donor_names):
        # A broadcast join does not shuffle, so donors sharing a name would stay in one partition.
        num_partitions = donor_names.sparkSession.sparkContext.defaultParallelism
        partial_pairs = partial_pairs.repartition(num_partitions, "shorter_key")
    return (
        skewed_join(
            partial_pairs,
            select_donor_keys("longer"),
            ["postal_code", "longer"],
            "shorter_key",
        )
        .filter("edit_distance > 0 OR shorter_key < longer_key")
        .selectExpr(
            "least(shorter_key, longer_key) AS left_key",
            "greatest(shorter_key, longer_key) AS right_key",
            "postal_code",
            "edit_distance",
        )
    )


def find_fuzzy_donor_pairs(
    donors: DataFrame, block_limit: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all donor pairs with the same postal code and normalized names within edit distance 2.

    Args:
        block_limit: Blocks with more entries than this are split. Affects performance only.
    """
    donor_names = materialize(
        with_match_columns(donors)
        .filter("last <> '' AND first <> '' AND postal_code <> ''")
        .selectExpr(DONOR_KEY, "postal_code", "concat(last, ' ', first) AS name"),
        "match-names",
    )
    name_counts = donor_names.groupBy("postal_code", "name").count()
    # Emit each distinct name twice: as the shorter and as the longer side of a pair.
    entries = name_counts.selectExpr(
        "postal_code",
        "name",
        "explode(array(false, true)) AS is_longer",
        "xxhash64(postal_code) AS block",
        "name AS rest",
    )
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "postal_code", "name", "name", "0"
    )
    with temporary_folder(donors.sparkSession, "name-blocks") as folder:
        blocks = _iter_small_blocks(entries, block_limit, folder)
        fuzzy_matches = union_all(map(_compare, blocks)).distinct()
        return _expand_to_donor_pairs(
            materialize(fuzzy_matches.union(exact_matches), "name-pairs"), donor_names
        )
