"""Linear models over named terms, fitted with MLlib, stored as tables and scored with SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.versioned import publish, read_published

# Maps each feature name to a SQL expression, which must never evaluate to null or infinity.
Terms = Mapping[str, str]

_INTERCEPT = "(intercept)"


def clamp_and_impute(expression: str, low: float, high: float, default: float) -> str:
    """Return SQL that replaces nulls with ``default`` and clamps the result between ``low`` and ``high``."""
    return f"least(greatest(coalesce({expression}, {default}), {low}), {high})"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per term."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, terms: Terms) -> Column:
        """Return the linear predictor as a plain column expression, so it also works on streaming DataFrames."""
        products = (
            f"double('{weight!r}') * ({terms[name]})"
            for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"double('{self.intercept!r}')", *products]))

    def probability(self, terms: Terms) -> Column:
        """Convert a logistic model's score to a probability with the sigmoid function."""
        return 1 / (1 + F.exp(-self.score(terms)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a table with ``term`` and ``weight`` columns."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        )
        publish(spark.tvf.explode(weight_map).toDF("term", "weight"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the latest model saved at ``path``."""
        weights = dict(read_published(spark, path).collect())
        return cls(weights.pop(_INTERCEPT), weights)


def _fit(estimator, train_df: DataFrame, terms: Terms, label: Column) -> LinearModel:
    features = array_to_vector(
        F.expr(f"array({', '.join(f'double({term})' for term in terms.values())})")
    )
    fitted = estimator.fit(
        train_df.select(features.alias("features"), label.cast("double").alias("label"))
    )
    return LinearModel(
        float(fitted.intercept),
        dict(zip(terms, fitted.coefficients.toArray().tolist())),
    )


def fit_least_squares(train_df: DataFrame, terms: Terms, label: Column) -> LinearModel:
    """Fit a linear regression in a single pass. Empty input yields a model that always predicts 0."""
    if train_df.isEmpty():
        return LinearModel()
    # A small L2 penalty keeps the normal equations solvable when terms are collinear in the training data.
    return _fit(
        LinearRegression(solver="normal", regParam=1e-4), train_df, terms, label
    )


def fit_logistic(train_df: DataFrame, terms: Terms, label: Column) -> LinearModel:
    """Fit a logistic regression on a boolean label. Empty input yields a model whose probability is always 0."""
    if train_df.isEmpty():
        return LinearModel(-math.inf)
    return _fit(LogisticRegression(regParam=1e-3, tol=1e-4), train_df, terms, label)


def write_error_metrics(
    test_df: DataFrame,
    path: str,
    metric: str,
    model_error: Column,
    baseline_error: Column,
) -> DataFrame:
    """Publish one row with the model and baseline errors, both given as aggregate expressions over ``test_df``."""
    metrics_df = test_df.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("test_rows"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
    )
    return publish(metrics_df, path)
