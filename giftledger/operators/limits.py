"""Federal checks: the annual limit per donor and party, donor eligibility, and seven anomaly rules.

Unlike the provincial cap, these rules count both monetary and non-monetary contributions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    trim,
    upper,
    when,
)

from giftledger.functions import measures as m
from giftledger.functions.money import as_money, money_mean, money_sum
from giftledger.functions.text import is_blank, is_present
from giftledger.operators.aggregates import by_district
from giftledger.operators.skew import skewed_join
from giftledger.rules import FederalRules
from giftledger.schemas import (
    DISTRICT,
    DONOR_KEY,
    ENTITY,
    MONEY,
    PARTY,
    RECEIVED_DATE,
    RECIPIENT_ID,
    YEAR,
)
from giftledger.star import Star

HIGH_AVG = "High Avg"
SINGLE_DONOR = "Single Donor"
NORMAL = "Normal"

# Severity of each of the seven finding types.
SEVERITIES = {
    "over_limit": "High",
    "large_single": "High",
    "high_cross_party": "Medium",
    "high_avg_district": "Medium",
    "single_donor_district": "Medium",
    "frequent_small": "Low",
    "missing_data": "Low",
}

_NAME = "contributor_name"
_TOTAL = "total_contributed"
_BREACH_COLUMNS = (_TOTAL, "annual_limit", "amount_over_limit")
_ADDRESS_COLUMNS = (
    "contributor_province",
    "contributor_city",
    "contributor_postal_code",
)


def annual_limit(rules: FederalRules = FederalRules()) -> Column:
    """Return the contribution limit for a row's fiscal year, or null if that year has none."""
    years_elapsed = col(YEAR) - rules.first_year
    limit = lit(rules.first_limit) + lit(rules.yearly_increase) * years_elapsed
    return when(col(YEAR) >= rules.first_year, limit).cast(MONEY)


def _donor_party_totals(contributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate contributions by donor, party and year, excluding null parties."""
    return (
        contributions.filter(isnotnull(PARTY))
        .groupBy(DONOR_KEY, PARTY, YEAR)
        .agg(
            m.contribution_count("num_contributions"),
            m.total_amount(_TOTAL),
            *extra_aggs,
        )
        .withColumn("avg_per_contribution", money_mean(_TOTAL, "num_contributions"))
    )


def _is_over_limit(rules: FederalRules) -> Column:
    return col(_TOTAL) > annual_limit(rules)


def _is_frequent_and_small(rules: FederalRules) -> Column:
    is_frequent = col("num_contributions") >= rules.frequent_gifts
    return is_frequent & (col("avg_per_contribution") < rules.small_mean)


def _missing_fields() -> Column:
    missing = (
        when(is_blank(name), name.removeprefix("contributor_"))
        for name in _ADDRESS_COLUMNS
    )
    return concat_ws(", ", *missing)


def _find_limit_breaches(
    contributions: DataFrame, rules: FederalRules, *extra_aggs: Column
) -> DataFrame:
    return (
        _donor_party_totals(
            contributions.filter(col(YEAR) >= rules.first_year), *extra_aggs
        )
        .filter(_is_over_limit(rules))
        .withColumn("annual_limit", annual_limit(rules))
        .withColumn(
            "amount_over_limit", (col(_TOTAL) - col("annual_limit")).cast(MONEY)
        )
    )


def over_limit_contributors(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return donors whose annual total to all recipients of one party exceeds that year's limit."""
    breaches = _find_limit_breaches(star.giving(PARTY, YEAR), rules)
    return star.with_donor(breaches, _NAME).select(
        DONOR_KEY, _NAME, PARTY, YEAR, *_BREACH_COLUMNS
    )


def over_limit_summary(star: Star, rules: FederalRules = FederalRules()) -> DataFrame:
    """Return one row with the breach count and the maximum and total amounts over the limit."""
    return _find_limit_breaches(star.giving(PARTY, YEAR), rules).agg(
        count("*").alias("breach_count"),
        F.max("amount_over_limit").alias("max_over_limit"),
        as_money(coalesce(F.sum("amount_over_limit"), lit(0))).alias(
            "total_over_limit"
        ),
    )


def over_limit_cross_entity(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return donors over the separate limit shared by a party's local entities.

    Local entities are the party's associations, nominees and candidates.
    """
    local_contributions = star.giving(PARTY, YEAR, ENTITY).filter(
        col(ENTITY).isin(*rules.local_entities)
    )
    breaches = _find_limit_breaches(
        local_contributions,
        rules,
        count_distinct(RECIPIENT_ID).alias("recipient_count"),
    )
    return breaches.select(DONOR_KEY, PARTY, YEAR, "recipient_count", *_BREACH_COLUMNS)


def _large_gifts(star: Star, rules: FederalRules) -> DataFrame:
    gifts = star.gifts(PARTY, YEAR)
    if rules.yearly_increase >= 0:
        # The lowest annual limit is a constant, so this predicate is pushed down to the scan.
        gifts = gifts.filter(col("total_amount") > rules.first_limit)
    gifts_with_limit = gifts.withColumn("annual_limit", annual_limit(rules))
    return gifts_with_limit.filter("total_amount > annual_limit")


def gifts_above_limit(star: Star, rules: FederalRules = FederalRules()) -> DataFrame:
    """Return the rows of :func:`large_single_contributions` without donor names."""
    return _large_gifts(star, rules).select(
        "contribution_id",
        DONOR_KEY,
        PARTY,
        YEAR,
        RECEIVED_DATE,
        "total_amount",
        "annual_limit",
    )


def large_single_contributions(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return gifts that individually exceed the limit for their fiscal year."""
    gifts = gifts_above_limit(star, rules)
    donor_names = star.contributors.select(DONOR_KEY, _NAME)
    return skewed_join(
        gifts, donor_names, [DONOR_KEY], "contribution_id", "left"
    ).select(
        "contribution_id",
        DONOR_KEY,
        _NAME,
        PARTY,
        YEAR,
        RECEIVED_DATE,
        "total_amount",
        "annual_limit",
    )


def high_total_across_parties(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return donors with a high annual total across all recipients, and the parties they funded."""
    totals = (
        star.giving(PARTY, YEAR)
        .groupBy(DONOR_KEY, YEAR)
        .agg(m.total_amount("grand_total"), m.distinct_parties())
        .filter(col("grand_total") > rules.high_total)
    )
    return star.with_donor(totals, _NAME).select(
        DONOR_KEY,
        _NAME,
        YEAR,
        "grand_total",
        size("parties").alias("parties_count"),
        array_join("parties", ", ").alias("parties_list"),
    )


def missing_data_large_donors(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return donors with a large annual total and a missing province, city or postal code."""
    totals = star.giving(YEAR).groupBy(DONOR_KEY, YEAR).agg(m.total_amount(_TOTAL))
    return (
        star.with_donor(
            totals.filter(col(_TOTAL) > rules.large_donor), _NAME, *_ADDRESS_COLUMNS
        )
        .select(
            DONOR_KEY, _NAME, YEAR, _TOTAL, _missing_fields().alias("missing_field")
        )
        .filter("missing_field <> ''")
    )


def frequent_small_donations(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return donors with many small gifts to one party in one year (possible structuring)."""
    totals = _donor_party_totals(star.giving(PARTY, YEAR)).filter(
        _is_frequent_and_small(rules)
    )
    return star.with_donor(totals, _NAME).select(
        DONOR_KEY,
        _NAME,
        PARTY,
        YEAR,
        "num_contributions",
        _TOTAL,
        "avg_per_contribution",
    )


def ineligible_contributions(
    star: Star, rules: FederalRules = FederalRules()
) -> DataFrame:
    """Return gifts from donors of a known, ineligible type. Citizenship is not in the data."""
    donor_type = upper(trim("contributor_type"))
    eligible_types = [name.upper() for name in rules.eligible_types]
    ineligible_donors = star.contributors.filter(
        is_present("contributor_type") & ~donor_type.isin(eligible_types)
    )
    gifts = skewed_join(
        star.gifts(PARTY, YEAR), ineligible_donors, [DONOR_KEY], "contribution_id"
    )
    return gifts.select(
        "contribution_id",
        DONOR_KEY,
        _NAME,
        "contributor_type",
        RECIPIENT_ID,
        PARTY,
        YEAR,
        "total_amount",
    )


def _district_flag(total: Column, rules: FederalRules) -> Column:
    has_single_donor = col("unique_contributors") == 1
    return (
        when(col("avg_per_contributor") > rules.high_district_mean, HIGH_AVG)
        .when(has_single_donor & (total > rules.single_donor_total), SINGLE_DONOR)
        .otherwise(NORMAL)
    )


def district_anomalies(star: Star, rules: FederalRules = FederalRules()) -> DataFrame:
    """Flag totals by district, year and party for a high mean per donor or a single large donor."""
    return (
        by_district(star)
        .filter(isnotnull(DISTRICT))
        .select(DISTRICT, YEAR, PARTY, "total_amount", "unique_contributors")
        .withColumn(
            "avg_per_contributor", money_mean("total_amount", "unique_contributors")
        )
        .withColumn("anomaly_flag", _district_flag(col("total_amount"), rules))
    )


def _evaluate_anomaly_rules(rows: DataFrame, **checks: tuple[Column, str]) -> DataFrame:
    """Return one finding per input row and named ``(condition, amount_col)`` check it matches."""
    check_results = (
        struct(
            condition.alias("applies"),
            lit(finding).alias("finding"),
            lit(SEVERITIES[finding]).alias("severity"),
            col(amount_col).cast(MONEY).alias("amount"),
        )
        for finding, (condition, amount_col) in checks.items()
    )
    return (
        rows.select("subject", YEAR, PARTY, inline(array(*check_results)))
        .filter("applies")
        .select("finding", "severity", "subject", YEAR, PARTY, "amount")
    )


def _anomaly_candidate_totals(star: Star, rules: FederalRules) -> DataFrame:
    """Compute annual totals at three ``grain`` levels: donor-party, donor, and district-party.

    All come from one roll-up partitioned by donor, so each donor's totals are complete within a
    partition. Only totals that could trigger a rule reach the final aggregation, along with the
    districts' partial sums.
    """
    grains_sql = f"""stack(3, 'party', {DONOR_KEY}, {PARTY}, 'donor', {DONOR_KEY}, NULL,
        'district', {DISTRICT}, {PARTY}) AS (grain, subject, {PARTY})"""
    grain, total = col("grain"), col(_TOTAL)
    violates_party_rule = isnotnull(PARTY) & (
        _is_over_limit(rules) | _is_frequent_and_small(rules)
    )
    is_anomaly_candidate = (
        when(grain == "party", violates_party_rule)
        .when(grain == "donor", total > min(rules.large_donor, rules.high_total))
        .otherwise(True)
    )
    group_keys = ("grain", "subject", YEAR, PARTY)
    return (
        star.rolled_up()
        .giving(YEAR, PARTY, DISTRICT)
        .selectExpr(DONOR_KEY, YEAR, "total_amount", "gift_count", grains_sql)
        .filter("subject IS NOT NULL")
        .groupBy(DONOR_KEY, *group_keys)
        .agg(m.contribution_count("num_contributions"), m.total_amount(_TOTAL))
        .withColumn("avg_per_contribution", money_mean(_TOTAL, "num_contributions"))
        .filter(is_anomaly_candidate)
        .groupBy(*group_keys)
        .agg(
            money_sum(_TOTAL).alias(_TOTAL),
            count("*").alias("unique_contributors"),
            bool_or(_is_frequent_and_small(rules)).alias("is_frequent_and_small"),
        )
        .withColumn("avg_per_contributor", money_mean(_TOTAL, "unique_contributors"))
    )


def anomaly_findings(star: Star, rules: FederalRules = FederalRules()) -> DataFrame:
    """Return all seven finding types in long format, using one roll-up and one large-gift scan."""
    gifts = _large_gifts(star, rules).withColumn(
        "subject", col("contribution_id").cast("string")
    )
    totals = _anomaly_candidate_totals(star, rules).withColumn(
        DONOR_KEY, col("subject")
    )
    is_party_grain, is_donor_grain, is_district_grain = (
        col("grain") == g for g in ("party", "donor", "district")
    )
    total = col(_TOTAL)
    flag = _district_flag(total, rules)
    aggregate_findings = _evaluate_anomaly_rules(
        star.with_donor(totals, *_ADDRESS_COLUMNS),
        over_limit=(is_party_grain & _is_over_limit(rules), _TOTAL),
        frequent_small=(is_party_grain & col("is_frequent_and_small"), _TOTAL),
        high_cross_party=(is_donor_grain & (total > rules.high_total), _TOTAL),
        missing_data=(
            is_donor_grain & (total > rules.large_donor) & (_missing_fields() != ""),
            _TOTAL,
        ),
        high_avg_district=(
            is_district_grain & (flag == HIGH_AVG),
            "avg_per_contributor",
        ),
        single_donor_district=(is_district_grain & (flag == SINGLE_DONOR), _TOTAL),
    )
    return _evaluate_anomaly_rules(
        gifts, large_single=(lit(True), "total_amount")
    ).unionByName(aggregate_findings)
