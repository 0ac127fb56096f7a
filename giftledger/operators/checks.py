"""Data quality checks. Each computes a single count, so results are small enough to collect."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    struct,
    translate,
)

from giftledger.operators.relational import union_all
from giftledger.schemas import YEAR

PASS, FAIL = "PASS", "FAIL"


@dataclass(frozen=True)
class CheckResult:
    """The result of a data quality check."""

    name: str
    passed: bool
    observed: int
    detail: str
    target: str | None = None

    @property
    def status(self) -> str:
        """PASS or FAIL."""
        return PASS if self.passed else FAIL

    @property
    def title(self) -> str:
        """The name that uniquely identifies this check within its job."""
        return f"{self.name}: {self.target}" if self.target else self.name


@dataclass(frozen=True, eq=False)
class Check:
    """A check that passes when a count is zero, or positive if ``expects_some`` is set.

    Attributes:
        measure: The aggregate expression over ``rows`` that computes the count.
        unit: A description of what is counted, used in the log.
        target: The table or column checked, when a job runs the same check on several.
    """

    name: str
    rows: DataFrame
    measure: Column
    unit: str
    target: str | None = None
    expects_some: bool = False

    def judge(self, observed: int) -> CheckResult:
        """Return the check result for the observed count."""
        passed = observed > 0 if self.expects_some else observed == 0
        return CheckResult(
            self.name, passed, observed, f"{observed} {self.unit}", self.target
        )


def check_not_empty(name: str, df: DataFrame) -> Check:
    """Check that the table is not empty."""
    return Check(name, df, count("*"), "rows", expects_some=True)


def check_no_violations(name: str, df: DataFrame, violation: Column) -> Check:
    """Check that no row matches the ``violation`` predicate."""
    return Check(name, df, count_if(violation), "rows in violation")


def check_not_null(name: str, df: DataFrame, column: str) -> Check:
    """Check that ``column`` contains no nulls."""
    return Check(name, df, count_if(isnull(column)), f"rows without {column}")


def check_unique(name: str, df: DataFrame, keys: Sequence[str]) -> Check:
    """Check that rows are unique on ``keys``."""
    return Check(
        name, df.groupBy(*keys).count(), expr("count_if(count > 1)"), "repeated keys"
    )


def check_totals_match(
    name: str,
    left: DataFrame,
    right: DataFrame,
    key: str = YEAR,
    amount_column: str = "total_amount",
    tolerance: Decimal = Decimal("0.01"),
) -> Check:
    """Check that both tables' ``amount_column`` totals reconcile for every non-null ``key``.

    A key missing from one table is treated as having a total of 0 there.
    """
    signed_amounts = left.select(key, amount_column).union(
        right.select(key, -col(amount_column))
    )
    diffs = (
        signed_amounts.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.sum(amount_column).alias("gap"))
    )
    return Check(
        name, diffs, count_if(F.abs("gap") > tolerance), f"values of {key} that differ"
    )


def check_primary_key(target: str, df: DataFrame, key: str) -> list[Check]:
    """Check that the table is not empty and that ``key`` is non-null and unique."""
    key_counts = df.groupBy(col(key).alias("key")).count()
    null_count = expr("sum(count) FILTER (WHERE key IS NULL)")
    duplicate_count = expr("count_if(key IS NOT NULL AND count > 1)")
    return [
        Check(
            "has_rows", key_counts, F.sum("count"), "rows", target, expects_some=True
        ),
        Check("null_key", key_counts, null_count, f"rows without {key}", target),
        Check("repeated_key", key_counts, duplicate_count, "repeated keys", target),
    ]


def check_foreign_key(df: DataFrame, dimension: DataFrame, key: str) -> Check:
    """Check that every ``key`` is in ``dimension``. Rows are counted per key before the join."""
    orphans = df.groupBy(key).count().join(dimension, key, "left_anti")
    return Check("unmatched_reference", orphans, F.sum("count"), "unmatched rows", key)


def evaluate(checks: Sequence[Check]) -> list[CheckResult]:
    """Run all ``checks`` as one query. Checks on the same DataFrame share a single scan."""
    indices_by_input: dict[int, list[int]] = {}
    for index, check in enumerate(checks):
        indices_by_input.setdefault(id(check.rows), []).append(index)

    def aggregate_counts(indices: list[int]) -> DataFrame:
        counts = array(*(checks[index].measure for index in indices))
        return checks[indices[0]].rows.agg(
            map_from_arrays(lit(indices), counts).alias("counts")
        )

    observed: dict[int, int | None] = {}
    for row in union_all(map(aggregate_counts, indices_by_input.values())).collect():
        observed |= row.counts
    return [check.judge(observed[index] or 0) for index, check in enumerate(checks)]


def summarize_check_history(quality_log: DataFrame) -> DataFrame:
    """Return the entry count, failure count and latest result for each phase and check.

    Timestamp ties are broken in favor of entries with an observed count, then failures.
    """
    keys = ("phase", "check_name")
    sort_key = struct(translate("checked_at", "T", " "), isnotnull("observed"))
    partial_summary = quality_log.groupBy(*keys, sort_key.alias("moment")).agg(
        count("*").alias("entries"),
        count_if(col("status") == FAIL).alias("failures"),
        F.min(struct("status", "observed")).alias("result"),
    )
    return (
        partial_summary.groupBy(*keys)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("failures").alias("failures"),
            max_by("result", "moment").alias("latest"),
        )
        .selectExpr(
            *keys,
            "entries",
            "failures",
            "latest.status AS last_status",
            "latest.observed AS last_observed",
        )
    )
