"""Linear models fitted with Spark ML and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, least, lit

from tracktally.sources.scratch import materialize


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature; a constant model has no coefficients."""

    intercept: float
    coefficients: Sequence[float] = ()
    highest_score: float = math.inf

    def score(self, features: Sequence[Column]) -> Column:
        terms = (
            weight * feature for weight, feature in zip(self.coefficients, features)
        )
        return least(sum(terms, lit(self.intercept)), lit(self.highest_score))

    def probability(self, features: Sequence[Column]) -> Column:
        return 1 / (1 + exp(-self.score(features)))


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit an L2-regularised logistic regression.

    Minimises the summed log loss plus half the sum of the squared, unscaled coefficients.
    If either class is missing, returns an intercept-only model with the smoothed log odds.
    """
    train_df = _prepare_training_data(df, features, label)
    n_rows, n_positive = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_rows):
        return LinearModel(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    # Spark averages the loss over the rows, so divide the penalty by the row count.
    lr = LogisticRegression(
        regParam=1 / n_rows, standardization=False, tol=1e-12, maxIter=500
    )
    model = lr.fit(train_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def fit_ridge(df: DataFrame, features: Sequence[Column], label: Column) -> LinearModel:
    """Fit a lightly regularised ridge regression, capping scores at the maximum training label."""
    train_df = _prepare_training_data(df, features, label)
    n_rows, y_min, y_max = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if y_min == y_max:
        return LinearModel(y_min or 0.0)
    model = LinearRegression(regParam=1 / n_rows, standardization=False).fit(train_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist(), y_max)


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    train_df = materialize(
        df.select(array(*features), label.cast("double")).toDF("x", "label")
    )
    return train_df.select(array_to_vector("x").alias("features"), "label")
