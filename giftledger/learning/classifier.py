"""Logistic regression classifier shared by the supervised tasks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from giftledger.operators.relational import cached

# Enough L2 regularization to keep weights finite when a small training set is linearly separable.
REGULARIZATION = 0.001


@dataclass(frozen=True)
class LogisticModel:
    """Fitted logistic regression coefficients, as floats that can be inspected, logged and stored."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the row's feature columns."""
        terms = [f"{weight!r}D * {name}" for name, weight in self.weights.items()]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a logistic regression on a boolean label and numeric features. Nulls are not allowed.

    Returns an intercept-only model if either class is missing from the training data.
    """
    with cached(
        df.selectExpr(*feature_cols, f"double({label_col}) AS label")
    ) as train_df:
        n_positive, n_negative = train_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (n_positive and n_negative):
            return LogisticModel(log((n_positive + 1) / (n_negative + 1)))
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
        model = estimator.fit(assembler.transform(train_df))
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )
