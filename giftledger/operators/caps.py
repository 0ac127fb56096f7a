"""Provincial compliance rules: an annual cap per donor, a disclosure threshold and identity flags.

The grain is the donor-year: all contributions for one donor key in one fiscal year. Only monetary
contributions count towards the total; goods and services are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    expr,
    isnotnull,
    lit,
    trim,
    upper,
    when,
)

from giftledger.functions import measures as m
from giftledger.functions.money import as_money, excess, money_sum
from giftledger.functions.text import is_blank, is_present, quoted
from giftledger.operators.skew import skewed_join, with_group_totals, with_running_total
from giftledger.rules import CapRules
from giftledger.schemas import DONOR_KEY, RECEIVED_DATE, RECIPIENT_ID, YEAR
from giftledger.sources.scratch import materialize, temporary_folder
from giftledger.star import Star, pack_donor_key, unpack_donor_key

# The cap statuses, most severe first.
CAP_STATUSES = ("over_cap", "at_cap", "approaching_cap", "under_cap")
OVER_CAP, AT_CAP, APPROACHING_CAP, UNDER_CAP = CAP_STATUSES

IDENTITY_FLAGS = (
    "is_non_ontario",
    "is_province_unknown",
    "is_shared_address",
    "is_missing_name",
)
GIVING_FLAGS = ("is_eo_reportable", "is_structuring_pattern", "is_multi_recipient")

TOTAL = "total_donated_amount"
_ADDRESS_COLUMNS = ("contributor_postal_code", "contributor_city")


def cap_status(total: Column, rules: CapRules = CapRules()) -> Column:
    """Classify an annual total against the cap. A null total counts as under the cap."""
    return (
        when(total > rules.cap, OVER_CAP)
        .when(total == rules.cap, AT_CAP)
        .when(total >= rules.approaching_floor, APPROACHING_CAP)
        .otherwise(UNDER_CAP)
    )


def donor_year_totals(star: Star) -> DataFrame:
    """Compute the monetary total and mean, and contribution and recipient counts per donor-year."""
    return (
        star.giving(YEAR)
        .groupBy(DONOR_KEY, YEAR)
        .agg(
            m.total_monetary(TOTAL),
            m.contribution_count(),
            m.avg_contribution("avg_contribution_amount"),
            expr(f"int(count(DISTINCT {RECIPIENT_ID})) AS distinct_recipients"),
        )
    )


def with_cap_status(totals: DataFrame, rules: CapRules = CapRules()) -> DataFrame:
    """Add the cap status and refund amount to donor-year ``totals``."""
    total = col(TOTAL)
    return totals.withColumns(
        {
            "cap_status": cap_status(total, rules),
            "refund_amount": excess(total, rules.cap),
        }
    )


def with_giving_flags(totals: DataFrame, rules: CapRules = CapRules()) -> DataFrame:
    """Add the cap status, refund amount and giving flags to donor-year ``totals``.

    A flag is null if the total or mean it depends on is null.
    """
    has_high_count = col("contribution_count") > rules.structuring_gifts
    has_low_mean = col("avg_contribution_amount") < rules.structuring_mean
    return with_cap_status(totals, rules).withColumns(
        {
            "is_eo_reportable": col(TOTAL) > rules.disclosure_threshold,
            "is_structuring_pattern": has_high_count & has_low_mean,
            "is_multi_recipient": col("distinct_recipients")
            >= rules.multi_recipient_count,
        }
    )


def giving_flags(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Return donor-year totals with their cap status, refund amount and giving flags."""
    return with_giving_flags(donor_year_totals(star), rules)


def identity_flags(donors: DataFrame, rules: CapRules = CapRules()) -> DataFrame:
    """Add name and address flags to each donor.

    An address has multiple names if and only if its minimum and maximum names differ. Comparing
    them avoids collecting every name at an address with many donors.
    """
    name_range = {
        "least_name": F.min("contributor_name"),
        "greatest_name": F.max("contributor_name"),
    }
    is_shared = ~equal_null("least_name", "greatest_name")
    if rules.require_address:
        is_shared &= is_present(concat_ws("", *_ADDRESS_COLUMNS))
    province = upper(trim("contributor_province"))
    flags = {
        "is_non_ontario": is_present(province)
        & (province != rules.home_province.upper()),
        "is_province_unknown": is_blank(province),
        "is_missing_name": is_blank(
            concat_ws("", "contributor_first_name", "contributor_last_name")
        ),
    }
    # Compute these flags first so unused first/last name columns can be pruned before the shuffle.
    with_name_range = with_group_totals(
        donors.withColumns(flags), _ADDRESS_COLUMNS, name_range
    )
    columns = dict.fromkeys([*donors.columns, *IDENTITY_FLAGS])
    return with_name_range.withColumn("is_shared_address", is_shared).select(
        *map(quoted, columns)
    )


def find_shared_addresses(donors: DataFrame) -> DataFrame:
    """Find addresses with multiple distinct donor names. Missing addresses form one group."""
    return (
        donors.groupBy(*_ADDRESS_COLUMNS)
        .agg(
            count_distinct("contributor_name").alias("names_at_address"),
            count("*").alias("donor_count"),
        )
        .filter("names_at_address > 1")
    )


def compliance_flags(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Return all flags per donor-year, with null identity for donors missing from the dimension."""
    identities = identity_flags(pack_donor_key(star.contributors), rules)
    return (
        giving_flags(star, rules)
        .join(unpack_donor_key(identities, star.partitions), DONOR_KEY, "left")
        .select(
            DONOR_KEY,
            "contributor_name",
            "contributor_type",
            "contributor_province",
            *_ADDRESS_COLUMNS,
            YEAR,
            TOTAL,
            "contribution_count",
            "avg_contribution_amount",
            "distinct_recipients",
            "cap_status",
            "refund_amount",
            "is_eo_reportable",
            *IDENTITY_FLAGS,
            "is_structuring_pattern",
            "is_multi_recipient",
        )
    )


def select_disclosures(flags: DataFrame) -> DataFrame:
    """Select the reportable rows of ``flags`` in the export schema.

    In that schema, ``contributor_last_name`` holds the donor's full name.
    """
    return flags.filter("is_eo_reportable").select(
        DONOR_KEY,
        col("contributor_name").alias("contributor_last_name"),
        "contributor_type",
        "contributor_city",
        "contributor_province",
        "contributor_postal_code",
        YEAR,
        TOTAL,
        "is_eo_reportable",
        "cap_status",
    )


def disclosure_list(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Build :func:`select_disclosures` output from the star schema, skipping identity flags."""
    return select_disclosures(
        giving_flags(star, rules).join(star.contributors, DONOR_KEY, "left")
    )


def by_severity(flags: DataFrame) -> DataFrame:
    """Sort flag rows by cap status, most severe first, then by descending total."""
    severity = array_position(lit(list(CAP_STATUSES)), col("cap_status"))
    return flags.orderBy(severity, desc(TOTAL), DONOR_KEY, YEAR)


def largest_first(disclosed: DataFrame) -> DataFrame:
    """Sort disclosure rows by descending total."""
    return disclosed.orderBy(desc(TOTAL), DONOR_KEY, YEAR)


def cap_status_summary(flags: DataFrame) -> DataFrame:
    """Count donor-years and sum refunds by cap status. A donor counts once per year."""
    return flags.groupBy("cap_status").agg(
        count("*").alias("donor_count"),
        money_sum("refund_amount").alias("total_refund_exposure"),
    )


def refund_exposure(flags: DataFrame) -> DataFrame:
    """Return one row with the number of over-cap donor-years and the total refund owed."""
    return flags.filter(col("cap_status") == OVER_CAP).agg(
        count("*").alias("over_cap_count"),
        as_money(coalesce(F.sum("refund_amount"), lit(0))).alias(
            "total_refund_exposure"
        ),
    )


def _count_flags(df: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    counts = df.agg(
        count("*").alias("checked"), *(count_if(flag).alias(flag) for flag in flags)
    )
    return counts.unpivot("checked", list(flags), "flag_name", "flagged")


def flag_counts(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Count flagged donors per identity flag and flagged donor-years per giving flag."""
    return (
        _count_flags(identity_flags(star.contributors, rules), IDENTITY_FLAGS)
        .unionByName(_count_flags(giving_flags(star, rules), GIVING_FLAGS))
        .select("flag_name", "checked", "flagged")
    )


def flag_priority(flags: DataFrame) -> DataFrame:
    """Return each donor-year's top flag and its priority (1 is highest); null if unflagged."""
    status = col("cap_status")
    ordered_conditions = {
        OVER_CAP: status == OVER_CAP,
        "missing_name": col("is_missing_name"),
        AT_CAP: status == AT_CAP,
        APPROACHING_CAP: status == APPROACHING_CAP,
        "non_ontario": col("is_non_ontario"),
        "shared_address": col("is_shared_address"),
        "reportable": col("is_eo_reportable"),
    }
    priorities = (
        when(condition, rank)
        for rank, condition in enumerate(ordered_conditions.values(), 1)
    )
    labels = (when(condition, label) for label, condition in ordered_conditions.items())
    return flags.select(
        DONOR_KEY,
        YEAR,
        TOTAL,
        coalesce(*priorities).alias("priority"),
        coalesce(*labels).alias("top_flag"),
    )


def find_donors_consistently_near_cap(
    star: Star, rules: CapRules = CapRules(), min_years: int = 2
) -> DataFrame:
    """Find donors active in at least ``min_years`` years and near, at or over the cap in all."""
    status = col("cap_status")
    histories = (
        giving_flags(star, rules)
        .filter(isnotnull(YEAR))
        .groupBy(DONOR_KEY)
        .agg(
            count("*").cast("int").alias("years_count"),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            count_if(status == OVER_CAP).cast("int").alias("years_over_cap"),
            money_sum(TOTAL).alias(TOTAL),
            bool_and(status != UNDER_CAP).alias("always_near"),
        )
        .filter(col("always_near") & (col("years_count") >= min_years))
    )
    return star.with_donor(histories, "contributor_name").select(
        DONOR_KEY,
        "contributor_name",
        "years_count",
        "first_year",
        "last_year",
        "years_over_cap",
        TOTAL,
    )


def refunds_by_gift(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Allocate each donor-year's refund to the contributions that changed its excess over the cap.

    Contributions accumulate in order of receipt. A returned contribution has a negative share, so
    the shares for a donor-year sum to its refund.
    """
    keys = [DONOR_KEY, YEAR]
    amount = col("monetary_amount")
    running_total = col("running_total")
    gifts = star.gifts(YEAR).select(
        "contribution_id", *keys, RECIPIENT_ID, amount, RECEIVED_DATE
    )
    # A running total can exceed the cap only if the positive amounts do. Few donor-years qualify.
    positive_totals = (
        gifts.filter(amount > 0).groupBy(*keys).agg(F.sum(amount).alias("peak"))
    )
    with temporary_folder(gifts.sparkSession, "refunds") as temp_dir:
        at_risk = materialize(
            positive_totals.filter(col("peak") > rules.cap), "at-risk", temp_dir
        )
        candidates = skewed_join(
            gifts.filter(amount != 0), at_risk, keys, "contribution_id", "semi"
        )
        order_by = [asc_nulls_last(RECEIVED_DATE), "contribution_id"]
        cumulative = with_running_total(
            candidates, keys, order_by, amount, "running_total"
        )
    share = excess(running_total, rules.cap) - excess(running_total - amount, rules.cap)
    return (
        cumulative.withColumns(
            {"running_total": as_money(running_total), "refund_share": as_money(share)}
        )
        .filter("refund_share <> 0")
        .drop(RECEIVED_DATE)
    )
