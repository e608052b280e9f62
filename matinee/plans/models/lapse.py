"""Churn prediction for recently active viewers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    when,
)

from matinee.operators.logistic import fit_log_odds, sigmoid
from matinee.plans.viewing import get_distinct_viewer_days
from matinee.schemas import USERS, WATCH_SESSIONS
from matinee.sources.tables import read_tables

LOOKBACK_DAYS = (14, 30, 90)


def _build_viewer_snapshot(
    viewer_days: DataFrame,
    users: DataFrame,
    cutoff: date,
    active_days: int,
    churn_days: int,
) -> DataFrame:
    """Build activity features and the churn label (``lapsed``) for viewers active before ``cutoff``."""
    days_to_cutoff = datediff(lit(cutoff), "watch_date")
    days_ago = when(days_to_cutoff > 0, days_to_cutoff)
    return (
        viewer_days.groupBy("user_id")
        .agg(
            F.min(days_ago).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            count(days_ago).alias("visits"),
            *(
                count_if(days_ago <= period).alias(f"visits_{period}")
                for period in LOOKBACK_DAYS
            ),
            (count_if(days_to_cutoff.between(1 - churn_days, 0)) == 0).alias("lapsed"),
        )
        .filter(col("days_since_last") <= active_days)
        .join(users, "user_id", "left_semi")
    )


def _build_features() -> list[Column]:
    recency = col("days_since_last")
    # Scale by visit frequency: inactivity is a stronger churn signal for daily viewers than occasional ones.
    missed_visits = recency * col("visits") / (col("days_since_first") - recency + 30)
    count_features = [
        recency,
        "days_since_first",
        "visits",
        *(f"visits_{period}" for period in LOOKBACK_DAYS),
    ]
    return [
        *map(log1p, count_features),
        log1p(missed_visits),
        least(missed_visits, lit(10)),
    ]


def predict_churn(
    sessions: DataFrame,
    users: DataFrame,
    cutoff: date = date(2024, 12, 1),
    active_days: int = 90,
    churn_days: int = 60,
) -> DataFrame:
    """Predict churn probability for viewers who watched in the ``active_days`` before ``cutoff``.

    Churn means no activity for ``churn_days`` starting at the cutoff. The model is trained on a snapshot
    taken ``churn_days`` earlier, whose labels are known by the cutoff. The actual outcome is returned
    as ``lapsed`` and is not used in the prediction.
    """
    viewer_days = get_distinct_viewer_days(sessions)
    train_snapshot, current_snapshot = (
        _build_viewer_snapshot(
            viewer_days, users, snapshot_date, active_days, churn_days
        )
        for snapshot_date in (cutoff - timedelta(churn_days), cutoff)
    )
    probability = sigmoid(
        fit_log_odds(train_snapshot, _build_features(), col("lapsed"))
    )
    return current_snapshot.select(
        "user_id", "days_since_last", probability.alias("probability"), "lapsed"
    )


def run_predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probability for each active viewer."""
    return predict_churn(*read_tables(spark, data_dir, WATCH_SESSIONS, USERS))
