"""SCD Type 2 history of each recipient's party, which the dimension overwrites on every load."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, struct, trim, when

from giftledger.functions import parsing
from giftledger.functions.text import canonical_label
from giftledger.operators import cleaning
from giftledger.schemas import INGESTED_AT, PARTY, RECIPIENT_ID


def build_party_history(
    raw: DataFrame,
    rules: Iterable[tuple[Sequence[str], str]] = cleaning.ACCENTED_PARTY_RULES,
) -> DataFrame:
    """Return one row per recipient and run of consecutive loads with the same most frequent party.

    Party labels are repaired and canonicalized first, so mojibake does not create a new version.
    Ties go to the party that sorts first. Filings without a valid ID or a party are ignored. Each
    version is valid until the next one begins. Filings are pre-aggregated, so even the largest
    recipient has only one row per load in its window partition.
    """
    raw_party = col("political_party_of_recipient").alias(PARTY)
    party_counts = (
        cleaning.repair_text(
            raw.groupBy(RECIPIENT_ID, INGESTED_AT, raw_party).count(), [PARTY]
        )
        .withColumn(RECIPIENT_ID, parsing.parse_id(trim(RECIPIENT_ID)))
        .withColumn(PARTY, canonical_label(col(PARTY), rules))
        .groupBy(RECIPIENT_ID, INGESTED_AT, PARTY)
        .agg(F.sum(when(col(PARTY) != "", col("count"))).alias("filings"))
        .dropna(subset=[RECIPIENT_ID, "filings"])
    )
    party_per_load = party_counts.groupBy(RECIPIENT_ID, INGESTED_AT).agg(
        F.min(struct(-col("filings"), PARTY))[PARTY].alias(PARTY),
        F.sum("filings").alias("filings"),
    )
    load_window = Window.partitionBy(RECIPIENT_ID).orderBy(INGESTED_AT)
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(RECIPIENT_ID).orderBy("version")
    )
    return (
        party_per_load.withColumn(
            "is_change", ~lag(PARTY).over(load_window).eqNullSafe(col(PARTY))
        )
        .withColumn("version", count_if("is_change").over(load_window).cast("int"))
        .groupBy(RECIPIENT_ID, "version", PARTY)
        .agg(
            F.min(INGESTED_AT).alias("valid_from"), F.sum("filings").alias("row_count")
        )
        .select(
            RECIPIENT_ID,
            "version",
            PARTY,
            "valid_from",
            next_valid_from.alias("valid_to"),
            "row_count",
        )
    )
