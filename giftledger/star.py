"""Silver star schema: the contributions fact table and its three dimensions."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, isnull, lit, row_number

from giftledger.functions.keys import pack_key, unpack_key
from giftledger.operators.relational import (
    broadcast_if_small,
    cached,
    choose_partition_count,
)
from giftledger.operators.skew import MAX_HOT_GROUPS, build_hot_key_predicate
from giftledger.schemas import DONOR_KEY, EVENT_KEY, PARTY, RECIPIENT_ID, YEAR
from giftledger.sources.catalog import STAR_TABLES
from giftledger.sources.named import TableLocation

_COUNT_COLUMNS = ("gift_count", "monetary_count")
_AMOUNT_COLUMNS = ("monetary_amount", "non_monetary_amount", "total_amount")

# Maximum number of event keys that a year filter pushes down to the fact table scan.
MAX_PUSHDOWN_EVENTS = 10_000


def in_years(years: Sequence[int | None]) -> Column:
    """Build a predicate matching the given fiscal ``years``, where None matches a null year."""
    predicate = col(YEAR).isin([year for year in years if year is not None])
    return predicate | col(YEAR).isNull() if None in years else predicate


def get_distinct_years(df: DataFrame) -> list[int | None]:
    """Return the distinct fiscal years in ``df`` in ascending order, nulls first."""
    years = (row[YEAR] for row in df.select(YEAR).distinct().collect())
    return sorted(years, key=lambda year: (year is not None, year))


def _sum_by_donor_recipient_year(df: DataFrame) -> DataFrame:
    # Decimals with precision up to 18 are stored as longs, which keeps the cache compact.
    amounts = (
        expr(f"CAST(sum({name}) AS decimal(18,2)) AS {name}")
        for name in _AMOUNT_COLUMNS
    )
    counts = (expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    return df.groupBy(DONOR_KEY, RECIPIENT_ID, YEAR).agg(*counts, *amounts)


def pack_donor_key(df: DataFrame) -> DataFrame:
    """Pack the donor key to reduce shuffle size. Restore it with :func:`unpack_donor_key`."""
    return df.withColumn(DONOR_KEY, pack_key(DONOR_KEY))


def unpack_donor_key(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Undo :func:`pack_donor_key`, first repartitioning by donor if ``num_partitions`` is given.

    Rows are partitioned on the unpacked key, so aggregations and joins on it avoid another shuffle.
    """
    if num_partitions is not None:
        df = df.repartition(num_partitions, unpack_key(DONOR_KEY))
    return df.withColumn(DONOR_KEY, unpack_key(DONOR_KEY))


class _LazyTables(dict):
    """Lazily loaded tables. Each table's file listing is captured on first access and reused."""

    def __init__(self, spark: SparkSession, folder: TableLocation):
        super().__init__()
        self._readers = {
            table.name: partial(table.read, spark, folder) for table in STAR_TABLES
        }

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._readers[name]())


@dataclass(frozen=True)
class Star:
    """The four silver tables and the joins between them.

    Dimensions are left-joined, and only when the caller requests one of their columns. Recipients
    and events are broadcast when small enough. The donor dimension grows with the fact table, so it
    is joined after aggregation, when the donor key is no longer skewed.

    Attributes:
        source: DataFrames by table name. Unused tables may be omitted.
        years: Optional fiscal year filter applied to gifts.
        rollup: Optional totals of the filtered gifts by donor, recipient and year.
        partitions: Number of partitions in the rollup, which is partitioned by donor.
        tally: Optional counts of the filtered gifts by year, party and amount.
    """

    source: Mapping[str, DataFrame]
    years: tuple[int | None, ...] | None = None
    rollup: DataFrame | None = None
    partitions: int | None = None
    tally: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: TableLocation) -> Star:
        """Lazily load the tables from a directory or catalog schema."""
        return cls(_LazyTables(spark, folder))

    @property
    def contributions(self) -> DataFrame:
        """Fact table: one row per gift, without the year filter."""
        return self.source["contributions"]

    @property
    def contributors(self) -> DataFrame:
        """Donor dimension: one row per donor."""
        return self.source["contributors"]

    @property
    def recipients(self) -> DataFrame:
        """Recipient dimension: one row per recipient, with its party and district."""
        return self.source["recipients"]

    @property
    def electoral_events(self) -> DataFrame:
        """Event dimension: one row per event, with its fiscal year."""
        return self.source["electoral_events"]

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by name."""
        return {table.name: self.source[table.name] for table in STAR_TABLES}

    def for_years(self, years: Iterable[int | None] | None) -> Star:
        """Return a ``Star`` filtered to ``years``, or unfiltered if ``years`` is None."""
        selected_years = None if years is None else tuple(years)
        return (
            self if selected_years == self.years else Star(self.source, selected_years)
        )

    def with_gifts(self, gifts_df: DataFrame) -> Star:
        """Return a ``Star`` with the same dimensions and new fact rows, e.g. a load or stream."""
        return Star(ChainMap({"contributions": gifts_df}, self.source), self.years)

    def gifts(self, *attributes: str) -> DataFrame:
        """Return one row per gift, joined with ``attributes``: fiscal year or recipient columns."""
        df = self.contributions
        if self.years is not None:
            df = df.filter(self._may_be_visible)
        if YEAR in attributes or self.years is not None:
            event_years_df = broadcast_if_small(self.electoral_events).selectExpr(
                EVENT_KEY, YEAR
            )
            df = df.join(event_years_df, EVENT_KEY, "left")
        if self.years is not None:
            df = df.filter(in_years(self.years))
        return self._with_recipient(df, attributes)

    def giving(self, *attributes: str) -> DataFrame:
        """Return additive measures from the rollup if available, otherwise from individual gifts.

        In both cases, rows have the donor and recipient keys, ``attributes``, the three amounts,
        ``gift_count``, and ``monetary_count`` (the number of gifts with a monetary amount).
        """
        if self.rollup is not None:
            return self._with_recipient(self.rollup, attributes)
        return self.gifts(*attributes).selectExpr(
            "*", "1 AS gift_count", "int(monetary_amount IS NOT NULL) AS monetary_count"
        )

    def amounts(self, *attributes: str) -> DataFrame:
        """Return the tally if it is available and covers ``attributes``, or else individual gifts.

        In both cases, rows have ``attributes``, the per-gift ``monetary_amount`` and
        ``total_amount``, and their frequency as ``gift_count``.
        """
        if self.tally is None or not set(attributes) <= {YEAR, PARTY}:
            return self.gifts(*attributes).withColumn("gift_count", lit(1))
        return (
            self.tally
            if PARTY in attributes
            else self.tally.filter("is_repeat IS NOT TRUE")
        )

    def with_donor(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Left-join donor ``attributes``. The donor dimension is large, so aggregate ``df`` first."""
        return df.join(
            self.contributors.selectExpr(DONOR_KEY, *attributes), DONOR_KEY, "left"
        )

    def rolled_up(self) -> Star:
        """Return a ``Star`` with gifts summed by donor, recipient and year, partitioned by donor.

        Aggregations and joins on the donor key then avoid another shuffle. Hot donor keys are
        pre-aggregated to one row per recipient and year to limit skew. All other gifts are
        shuffled once.
        """
        if self.rollup is not None:
            return self
        # Spark does not coalesce small cached partitions, so set the partition count explicitly.
        num_partitions = choose_partition_count(self.contributions)
        return replace(
            self, rollup=self._sums(num_partitions), partitions=num_partitions
        )

    def tallied(self) -> Star:
        """Return a ``Star`` with gift counts by year, party and amount, for :meth:`amounts`."""
        # Duplicate recipient rows fan out the join. Flag them so they only count in party results.
        is_duplicate = (
            row_number().over(Window.partitionBy(RECIPIENT_ID).orderBy(PARTY)) > 1
        )
        parties_df = self.recipients.select(
            RECIPIENT_ID, PARTY, is_duplicate.alias("is_repeat")
        )
        counts_df = (
            self.gifts(YEAR)
            .join(broadcast_if_small(parties_df), RECIPIENT_ID, "left")
            .groupBy(YEAR, PARTY, "is_repeat", "monetary_amount", "total_amount")
            .agg(count("*").alias("gift_count"))
        )
        return replace(self, tally=counts_df)

    @contextmanager
    def shared(self, with_donors: bool = False) -> Iterator[Star]:
        """Yield a snapshot with a cached rollup, for jobs that compute multiple outputs.

        The :meth:`rolled_up` aggregate is computed once. An already cached rollup is reused, so
        multiple jobs in the same block share it.

        Args:
            with_donors: Whether to also cache the donor dimension, co-partitioned with the rollup.
                Useful when multiple outputs join it.
        """
        tables, star = self.tables(), self.rolled_up()
        with ExitStack() as stack:

            def sort_and_cache(df: DataFrame) -> DataFrame:
                sorted_df = df.sortWithinPartitions(DONOR_KEY)
                # Spark only uses a cache's partitioning and ordering once it is materialized.
                stack.enter_context(cached(sorted_df)).count()
                return sorted_df

            if with_donors:
                tables["contributors"] = sort_and_cache(
                    self.contributors.repartition(star.partitions, DONOR_KEY)
                )
            rollup_df = (
                star.rollup if star.rollup.is_cached else sort_and_cache(star.rollup)
            )
            yield replace(star, source=tables, rollup=rollup_df)

    @cached_property
    def _may_be_visible(self) -> Column:
        """Pushdown predicate on the event key that lets the scan skip other years' row groups.

        Unmatched events have a null year, so when that year is selected the predicate excludes
        other years' events instead of listing the selected ones.
        """
        includes_null_year = None in self.years
        year_filter = in_years(self.years)
        events_df = self.electoral_events.filter(
            ~year_filter if includes_null_year else year_filter
        )
        event_keys = [
            row[EVENT_KEY]
            for row in events_df.select(EVENT_KEY).take(MAX_PUSHDOWN_EVENTS + 1)
        ]
        if len(event_keys) > MAX_PUSHDOWN_EVENTS:
            return lit(True)
        key_filter = col(EVENT_KEY).isin(event_keys)
        return ~key_filter | isnull(EVENT_KEY) if includes_null_year else key_filter

    def _sums(self, num_partitions: int) -> DataFrame:
        gifts_df = self.giving(YEAR).select(
            DONOR_KEY, RECIPIENT_ID, YEAR, *_COUNT_COLUMNS, *_AMOUNT_COLUMNS
        )
        is_hot_key = build_hot_key_predicate(self.gifts(), [DONOR_KEY], MAX_HOT_GROUPS)
        partial_sums_df = gifts_df.filter(~is_hot_key).unionByName(
            _sum_by_donor_recipient_year(gifts_df.filter(is_hot_key))
        )
        return _sum_by_donor_recipient_year(
            unpack_donor_key(pack_donor_key(partial_sums_df), num_partitions)
        )

    def _with_recipient(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        recipient_columns = [name for name in attributes if name != YEAR]
        if not recipient_columns:
            return df
        recipients_df = broadcast_if_small(self.recipients).selectExpr(
            RECIPIENT_ID, *recipient_columns
        )
        return df.join(recipients_df, RECIPIENT_ID, "left")
