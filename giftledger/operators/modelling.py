"""Build the four star schema tables from bronze rows, and merge new rows into a dimension."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    try_add,
    try_subtract,
    when,
)

from giftledger.operators import cleaning
from giftledger.operators.relational import computed_once
from giftledger.schemas import (
    DONOR_KEY,
    DONOR_FIELDS,
    EVENT_KEY,
    EVENT_ATTRIBUTES,
    EVENT_FIELDS,
    GIFT_COLUMNS,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    RECEIVED_DATE,
    RECIPIENT_ID,
    RECIPIENT_ATTRIBUTES,
    RECIPIENT_FIELDS,
)
from giftledger.sources import layout

MERGE_ACTIONS = ("inserted", "updated", "unchanged")
INSERTED, UPDATED, UNCHANGED = MERGE_ACTIONS


class RawDimensionValues(NamedTuple):
    """Distinct raw recipient and event values, each with its latest ingestion timestamp.

    Building a dimension from these gives the same result as building it from the full filings.
    """

    recipients: DataFrame
    events: DataFrame


@contextmanager
def shared_spellings(raw: DataFrame, **values: Column) -> Iterator[RawDimensionValues]:
    """Yield the :class:`RawDimensionValues` of ``raw``, computed in a single scan and cached.

    Each row includes a ``filings`` count and the sum of each expression in ``values``.
    """
    distinct_values = (
        raw.withColumns(values)
        .groupingSets(
            [RECIPIENT_FIELDS, EVENT_FIELDS], *RECIPIENT_FIELDS, *EVENT_FIELDS
        )
        .agg(
            (grouping(RECIPIENT_ID) == 0).alias("is_recipient"),
            F.max(INGESTED_AT).alias(INGESTED_AT),
            count("*").alias("filings"),
            *(F.sum(name).alias(name) for name in values),
        )
    )
    with computed_once(distinct_values):
        yield RawDimensionValues(
            distinct_values.filter("is_recipient"),
            distinct_values.filter("NOT is_recipient"),
        )


def _distinct_with_latest_load(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate on ``fields`` so each value is cleaned once, keeping the latest ingestion time."""
    return raw.groupBy(*fields).agg(F.max(INGESTED_AT).alias(INGESTED_AT))


def latest_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return the ``attributes`` of the most recently ingested row for each key.

    Ties are broken by ascending attributes, nulls last, so the result does not depend on
    partitioning. Partial aggregation means each task shuffles only one row per key.
    """
    tie_breakers = ", ".join(f"{name} IS NULL, {name}" for name in attributes)
    latest = expr(f"min(struct(-unix_micros({INGESTED_AT}), {tie_breakers})) AS best")
    return (
        df.groupBy(key)
        .agg(latest)
        .selectExpr(key, *(f"best.{name}" for name in attributes))
    )


def recipient_dimension(raw: DataFrame) -> DataFrame:
    """Return the latest record for each valid recipient ID."""
    cleaned = cleaning.clean_recipient_fields(
        _distinct_with_latest_load(raw, RECIPIENT_FIELDS)
    )
    return latest_per_key(
        cleaned.filter(isnotnull(RECIPIENT_ID)), RECIPIENT_ID, RECIPIENT_ATTRIBUTES
    )


def contributor_dimension(raw: DataFrame) -> DataFrame:
    """Return the latest record for each donor, keyed by last name, first name and postal code."""
    return latest_per_key(cleaning.clean_donor_fields(raw), DONOR_KEY, DONOR_FIELDS)


def event_dimension(raw: DataFrame) -> DataFrame:
    """Return one row per event name and fiscal date, used to look up each gift's fiscal year."""
    cleaned = cleaning.clean_event_fields(_distinct_with_latest_load(raw, EVENT_FIELDS))
    return latest_per_key(cleaned, EVENT_KEY, EVENT_ATTRIBUTES)


def build_contribution_fact(raw: DataFrame) -> DataFrame:
    """Build the fact table from deduplicated filings, range-partitioned by received date.

    ``copies`` counts the occurrences of each filing. IDs are unique but not stable across runs.
    They are assigned after the last shuffle; write the result before shuffling it again, so that
    a task retry cannot produce duplicate IDs.
    """
    # Range partitioning evaluates its input twice because it samples it first, so the more
    # expensive cleaning steps, which hash the keys, run after the shuffle.
    return (
        cleaning.drop_exact_duplicates(raw, keep_hash=True)
        .transform(cleaning.clean_gift_fields)
        .transform(layout.by_range, RECEIVED_DATE, spread_by=cleaning.ROW_HASH)
        .transform(cleaning.clean_recipient_fields)
        .transform(cleaning.clean_donor_fields)
        .transform(cleaning.clean_event_fields)
        .withColumn("contribution_id", monotonically_increasing_id())
        .selectExpr("contribution_id", *GIFT_COLUMNS, *LINEAGE_COLUMNS, "copies")
    )


def allocate_contribution_id(existing: DataFrame, offset: Column) -> Column:
    """Map each zero-based ``offset`` to a unique ``contribution_id`` outside the existing range.

    IDs are allocated above the current maximum, or below the minimum if bigint headroom is low.
    """
    min_id, max_id = existing.agg(
        F.min("contribution_id"), F.max("contribution_id")
    ).first()
    if min_id is None:
        return offset
    if max_id < 2**62 or max_id < -min_id:
        new_id = try_add(lit(max_id).cast("bigint"), offset + 1)
    else:
        new_id = try_subtract(lit(min_id).cast("bigint"), offset + 1)
    return coalesce(new_id, raise_error("no unused contribution_id is left"))


def merge_dimension(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``. Both must have a unique, non-null ``key``.

    An incoming row overwrites all attributes for its key, including with nulls. ``merge_action``
    records whether each key was inserted, updated or unchanged.

    Args:
        previous: Maps each extra output column to the attribute whose pre-merge value it holds.
    """
    attributes = [name for name in existing.columns if name != key]
    joined = existing.select(key, struct(*attributes).alias("old")).join(
        incoming.select(key, struct(*attributes).alias("new")), key, "full"
    )
    action = (
        when(isnull("old"), INSERTED)
        .when(col("new") != col("old"), UPDATED)
        .otherwise(UNCHANGED)
    )
    return joined.withColumn("merged", coalesce("new", "old")).select(
        key,
        "merged.*",
        action.alias("merge_action"),
        *(
            col(f"old.{source}").alias(name)
            for name, source in (previous or {}).items()
        ),
    )
