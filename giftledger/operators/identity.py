"""Entity resolution: find the donor keys that belong to the same person.

A donor key is a hash of name and postal code, so each move or spelling variant creates a new donor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    when,
)

from giftledger.functions import addresses, names
from giftledger.functions.money import excess, money_sum
from giftledger.functions.text import is_present, or_empty
from giftledger.operators.caps import TOTAL, donor_year_totals
from giftledger.operators.components import connected_components, relabel
from giftledger.operators.skew import with_group_totals
from giftledger.rules import CapRules
from giftledger.schemas import DONOR_KEY, YEAR
from giftledger.sources.scratch import materialize, temporary_folder
from giftledger.star import Star

IDENTITY = "identity_key"


def with_match_columns(donors: DataFrame) -> DataFrame:
    """Add normalized ``last``, ``first`` and ``postal_code`` columns for matching."""
    return donors.withColumns(
        {
            "last": names.normalize_name("contributor_last_name"),
            "first": names.normalize_name("contributor_first_name"),
            "postal_code": addresses.normalize_postal_code(
                or_empty("contributor_postal_code")
            ),
        }
    )


def _group_memberships(donors: DataFrame) -> DataFrame:
    """Return each donor's primary match key (``home``) and city match key (``bridge``).

    Donors are grouped by match key instead of being joined pairwise. A city key can link several
    primary groups, since groups that share a donor represent the same person.
    """
    has_full_name = (col("last") != "") & (col("first") != "")
    address_key = when(
        has_full_name & (col("postal_code") != ""),
        expr("concat_ws('|', 'address', last, left(first, 1), postal_code)"),
    )
    city_key = when(
        has_full_name & is_present("contributor_city"),
        expr("concat_ws('|', 'city', last, first, contributor_city)"),
    )
    singleton_key = concat(lit("alone|"), DONOR_KEY)
    return with_match_columns(donors).select(
        DONOR_KEY,
        coalesce(address_key, city_key, singleton_key).alias("home"),
        city_key.alias("bridge"),
    )


def resolve_identities(donors: DataFrame) -> DataFrame:
    """Map each donor to the minimum key and the size of its cluster of linked donors.

    Two donors with the same normalized last name are linked if they share a postal code and a
    first initial, or a city and a first name. Links are transitive.
    """
    with temporary_folder(donors.sparkSession, "identities") as folder:
        memberships = materialize(_group_memberships(donors), "memberships", folder)
        key_pairs = memberships.filter(isnotnull("bridge")).select("home", "bridge")
        edges = with_group_totals(key_pairs, ["bridge"], {"hub": F.min("home")})
        components = connected_components(
            edges.selectExpr("home AS a", "hub AS b"), folder
        )
        clusters = materialize(
            relabel(memberships.drop("bridge"), "home", components, DONOR_KEY), "people"
        )
    aggregations = {IDENTITY: F.min(DONOR_KEY), "identity_size": count("*")}
    return with_group_totals(clusters, ["home"], aggregations).select(
        DONOR_KEY, *aggregations
    )


def find_identity_cap_breaches(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Return identities over the annual cap, flagged ``is_hidden`` if no single key exceeds it."""
    aliases = resolve_identities(star.contributors).filter(
        col(DONOR_KEY) != col(IDENTITY)
    )
    total = col(TOTAL)
    return (
        donor_year_totals(star)
        .join(aliases, DONOR_KEY, "left")
        .groupBy(coalesce(IDENTITY, DONOR_KEY).alias(IDENTITY), YEAR)
        .agg(
            count("*").alias("key_count"),
            money_sum(TOTAL).alias(TOTAL),
            excess(F.sum(total), rules.cap).alias("refund_amount"),
            (F.max(total) <= rules.cap).alias("is_hidden"),
        )
        .filter(total > rules.cap)
    )
