"""Random forests trained with MLlib and converted to SQL expressions for inference."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftledger.operators.relational import cached


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL over a feature struct ``f``, so they can be inspected and stored."""

    trees: tuple[str, ...]

    def vote_share(self, features_sql: str) -> str:
        """Return SQL for the fraction of trees voting positive on the struct ``features_sql``."""
        votes_sql = f"aggregate(array({', '.join(self.trees)}), 0, (total, vote) -> total + vote)"
        return (
            f"transform(array({features_sql}), f -> {votes_sql} / {len(self.trees)})[0]"
        )


def _tree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Recursively convert the next tree in MLlib's debug output to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_to_sql(lines, feature_cols)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_cols)
    return f"if(f.{feature_cols[int(feature_index)]} <= {threshold}D, {left}, {right})"


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int = 25,
    max_depth: int = 7,
) -> Forest:
    """Fit a random forest on a boolean label and numeric features. Nulls are not allowed.

    With single-class training data, all votes go to that class. With no data, they split evenly.
    """
    with cached(
        df.selectExpr(*feature_cols, f"double({label_col}) AS label")
    ) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return Forest(("0", "1") if min_label is None else (str(int(min_label)),))
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=0
        ).fit(assembled_df)
    trees = re.split(r"\n *Tree \d+ .*\n", model.toDebugString)[1:]
    return Forest(
        tuple(_tree_to_sql(iter(tree.splitlines()), feature_cols) for tree in trees)
    )
