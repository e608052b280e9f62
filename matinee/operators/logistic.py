"""Logistic regression that returns a Column expression, so scoring needs neither vectors nor a UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, exp, lit

from matinee.sources.scratch import materialise


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_log_odds(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
    reg_param: float = 1e-3,
) -> Column:
    """Fit the log-odds of a boolean label as a linear function of the features. Null features are treated as 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    examples = df.select(
        array(*values).alias("features"),
        label.cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    # A low-weight example of each class keeps the fit finite when the input is empty or has only one class.
    prior = df.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(values)), col("id").cast("double"), lit(0.01)
    )
    training = materialise(examples.union(prior), "examples")
    estimator = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4)
    model = estimator.fit(
        training.withColumn("features", array_to_vector(col("features")))
    )
    # Round for reproducibility: the last digits depend on the order in which tasks finish.
    coefficients = model.coefficients.toArray().round(6).tolist()
    return sum(
        (value * coef for value, coef in zip(values, coefficients)),
        lit(round(model.intercept, 6)),
    )
