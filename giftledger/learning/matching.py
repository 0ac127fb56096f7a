"""Entity resolution: learn from labelled pairs whether two donor records are the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, upper

from giftledger.functions import addresses, names
from giftledger.functions.text import or_empty
from giftledger.learning.classifier import fit_logistic
from giftledger.operators.cleaning import repair_text
from giftledger.operators.skew import skewed_join
from giftledger.schemas import DONOR_KEY, DONOR_FIELDS
from giftledger.sources.scratch import materialize

HOLD_OUT_EVERY = 5

_MATCH_COLUMNS = {
    "last": "contributor_last_name",
    "first": "contributor_first_name",
    "initial": "contributor_middle_initial",
    "name": "contributor_name",
    "city": "contributor_city",
}


def _edit_similarity_sql(left: str, right: str) -> str:
    """Return SQL for normalized Levenshtein similarity, which is 0 if either string is empty."""
    max_length = f"greatest(length({left}), length({right}))"
    return f"""CASE WHEN {left} = '' OR {right} = '' THEN 0 WHEN {left} = {right} THEN 1
        ELSE 1 - levenshtein({left}, {right}) / {max_length} END"""


def _exact_match_sql(field: str) -> str:
    return f"a.{field} <> '' AND a.{field} = b.{field}"


# Every feature is symmetric in the two records, a and b.
FEATURES = {
    "last_likeness": _edit_similarity_sql("a.last", "b.last"),
    "first_likeness": _edit_similarity_sql("a.first", "b.first"),
    "name_likeness": _edit_similarity_sql("a.name", "b.name"),
    "swap_likeness": f"least({_edit_similarity_sql('a.last', 'b.first')}, {_edit_similarity_sql('a.first', 'b.last')})",
    "city_likeness": _edit_similarity_sql("a.city", "b.city"),
    "postal_likeness": _edit_similarity_sql("a.postal_code", "b.postal_code"),
    "same_last": _exact_match_sql("last"),
    "same_first": _exact_match_sql("first"),
    "same_initial": _exact_match_sql("initial"),
    "same_postal_code": _exact_match_sql("postal_code"),
    "same_province": _exact_match_sql("province"),
    "first_one_typo_apart": """least(a.first, b.first) <> ''
        AND levenshtein(a.first, b.first, 1) = 1""",
    "first_abbreviated": """least(a.first, b.first) <> '' AND a.first <> b.first
        AND startswith(greatest(a.first, b.first), least(a.first, b.first))""",
    "first_unknown": "a.first = '' OR b.first = ''",
    "initials_conflict": "a.initial <> '' AND b.initial <> '' AND a.initial <> b.initial",
    "namesake_elsewhere": """a.last = b.last AND a.first = b.first
        AND a.postal_code <> b.postal_code""",
}


def _join_donor_record(
    pairs_df: DataFrame, donors_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Join the donor on ``join_key`` as a struct of normalized strings, all empty if unmatched."""
    lookup_df = donors_df.selectExpr(f"{DONOR_KEY} AS {join_key}", *DONOR_FIELDS)
    joined_df = skewed_join(pairs_df, lookup_df, [join_key], "pair_id", "left")
    record = struct(
        *(
            names.normalize_name(column).alias(field)
            for field, column in _MATCH_COLUMNS.items()
        ),
        addresses.normalize_postal_code(or_empty("contributor_postal_code")).alias(
            "postal_code"
        ),
        upper(or_empty("contributor_province")).alias("province"),
    )
    return (
        repair_text(joined_df, list(_MATCH_COLUMNS.values()))
        .withColumn(output_col, record)
        .drop(*DONOR_FIELDS)
    )


def pair_features(pairs_df: DataFrame, donors_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, which compare the ``left_key`` and ``right_key`` donors."""
    joined_df = _join_donor_record(
        _join_donor_record(pairs_df, donors_df, "left_key", "a"),
        donors_df,
        "right_key",
        "b",
    )
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in FEATURES.items())
    return joined_df.selectExpr(*pairs_df.columns, *feature_exprs)


def match_probabilities(
    pairs_df: DataFrame, donors_df: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Train on the ``same_person`` labels and predict each pair's match probability.

    Every pair is scored. Pairs whose id is a multiple of ``hold_out_every`` are held out from
    training, so their scores measure the model's performance on unseen data.
    """
    features_df = materialize(
        pair_features(pairs_df, donors_df), "pair-features"
    ).withColumn("is_held_out", col("pair_id") % hold_out_every == 0)
    train_df = features_df.filter("NOT is_held_out AND same_person IS NOT NULL")
    model = fit_logistic(train_df, list(FEATURES), "same_person")
    return features_df.select(
        "pair_id", "is_held_out", model.probability().alias("match_probability")
    )
