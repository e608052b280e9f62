"""Labelled example sampling and probability calibration for the text classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from matinee.llm.steps import saved
from matinee.operators.logistic import sigmoid
from matinee.operators.reshape import union_by_name

EXAMPLES_PER_CLASS = 10_000
FOLDS = 3

# Regularises the slope of a score that has little variance across the examples.
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample the distinct ``text`` of at most ``per_class`` documents for each ``label``, 0 and 1.

    Null labels and documents with conflicting labels are ignored, and null text is treated as empty.
    ``fold`` is a hash of the text, so duplicates cannot leak between training and validation folds.
    """
    doc_labels = (
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    doc_labels = saved(doc_labels, "labels")
    class_dfs = (doc_labels.filter(col("label") == value) for value in (0, 1))
    sampled = union_by_name(
        class_df.orderBy(xxhash64("doc_id")).limit(per_class) for class_df in class_dfs
    )
    texts = docs.select(
        "doc_id", coalesce(make_valid_utf8("text"), lit("")).alias("text")
    )
    examples = (
        texts.join(broadcast(sampled), "doc_id")
        .select("text", col("label").cast("int"))
        .distinct()
    )
    return saved(
        examples.withColumn("fold", pmod(F.hash("text"), lit(FOLDS))), "examples"
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a classifier's raw scores to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, scores: Sequence[Column]) -> Column:
        terms = (score * slope for score, slope in zip(scores, self.slopes))
        return sigmoid(sum(terms, lit(self.intercept)))


def fit_calibration(
    labelled_scores: DataFrame, prior_rows: Sequence[Sequence[float]] = ()
) -> Calibration:
    """Fit Platt scaling to a bounded number of rows, each a label followed by scores of roughly unit scale.

    ``prior_rows`` adds pseudo-observations of the same form, which determine the fit where there is no
    data. Targets are smoothed away from 0 and 1, so the fit is finite even if the classes are separable
    or one is missing (Platt, "Probabilistic outputs for support vector machines", 1999). With no rows,
    every probability is 0.5.
    """
    rows = np.array(
        sorted(map(tuple, [*labelled_scores.collect(), *prior_rows])), float
    )
    if not len(rows):
        return Calibration(0.0, (0.0,) * (len(labelled_scores.columns) - 1))
    is_positive, scores = rows[:, 0] == 1, rows[:, 1:]
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([np.ones(len(rows)), scores])
    penalty = np.diag([0.0, *[_L2_PENALTY] * scores.shape[1]])

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + penalty
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + penalty @ weights
        )
        weights = min(
            (weights - step_size * step for step_size in (1, 1 / 4, 1 / 16, 0)),
            key=loss,
        )
    intercept, *slopes = weights.round(6).tolist()
    return Calibration(intercept, tuple(slopes))
