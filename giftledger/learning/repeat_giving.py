"""Predict which donors in a fiscal year will give again the following year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from giftledger.learning.classifier import fit_logistic
from giftledger.schemas import DONOR_KEY, RECEIVED_DATE, YEAR
from giftledger.sources.scratch import materialize
from giftledger.star import Star

# SQL expressions for donor features as of the end of a fiscal year.
FEATURES = {
    "log_gifts": "ln(gifts)",
    "gave_once": "gifts = 1",
    "log_amount": "ln(1 + greatest(amount, 0))",
    "log_months": "ln(1 + bit_count(months))",
    "last_month": "coalesce(floor(log2(months)), 0)",
    "log_earlier_years": "ln(1 + earlier_years)",
    "log_earlier_gifts": "ln(1 + earlier_gifts)",
    "gave_year_before": "years_away <=> 1",
    "is_new": "years_away IS NULL",
}


def donor_year_features(star: Star, last_year: int) -> DataFrame:
    """Compute ``FEATURES`` and the ``gave_again`` label for each donor-year through ``last_year``.

    Features use only data from the row's own fiscal year and earlier.
    """
    month_bit = expr(f"shiftleft(1, month({RECEIVED_DATE}))")
    yearly_df = (
        star.gifts(YEAR)
        .filter(col(YEAR) <= last_year + 1)
        .groupBy(DONOR_KEY, YEAR)
        .agg(
            count("*").alias("gifts"),
            F.sum("total_amount").alias("amount"),
            coalesce(bit_or(month_bit), lit(0)).alias("months"),
        )
    )
    donor_window = Window.partitionBy(DONOR_KEY).orderBy(YEAR)
    history_columns = {
        "earlier_years": row_number().over(donor_window) - 1,
        "earlier_gifts": F.sum("gifts").over(donor_window) - col("gifts"),
        "years_away": col(YEAR) - lag(YEAR).over(donor_window),
        "gave_again": lead(YEAR).over(donor_window).eqNullSafe(col(YEAR) + 1),
    }
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    history_df = yearly_df.withColumns(history_columns).filter(col(YEAR) <= last_year)
    return history_df.selectExpr(DONOR_KEY, YEAR, "gave_again", *feature_exprs)


def repeat_probabilities(star: Star, year: int) -> DataFrame:
    """Return the next-year giving probability and actual outcome for each donor in ``year``.

    The model is trained only on earlier donor-years, so gifts made after ``year`` cannot leak
    into it.
    """
    features_df = materialize(donor_year_features(star, year), "donor-year-features")
    model = fit_logistic(
        features_df.filter(col(YEAR) < year), list(FEATURES), "gave_again"
    )
    return features_df.filter(col(YEAR) == year).select(
        DONOR_KEY, model.probability().alias("repeat_probability"), "gave_again"
    )
