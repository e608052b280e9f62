"""Session completion prediction using logistic regression."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from matinee.functions.labels import DEFAULT_MOVIE_RATING
from matinee.functions.times import start_of_day
from matinee.operators.logistic import fit_log_odds, sigmoid
from matinee.operators.skew import HotKeys, lookup_join
from matinee.plans.viewing import deduplicate_sessions
from matinee.schemas import AGE_GROUPS, StarSchema
from matinee.session import execute_concurrently
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_star

# L2 regularisation for viewer and film offsets. Higher values need more history to outweigh the global model.
SHRINKAGE = {"user_id": 1.0, "movie_id": 10.0}


def _build_features() -> list[Column]:
    return [
        col("vote_average") - DEFAULT_MOVIE_RATING,
        *(col("age_group") == group for group in AGE_GROUPS),
        *(col("hour") == hour for hour in range(24)),
    ]


def _prepare_session_features(
    star: StarSchema, sessions: DataFrame, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Return deduplicated sessions with their label and the features available at session start."""
    df = sessions.withColumn("hour", F.hour("watched_at"))
    df = deduplicate_sessions(df, [], ["user_id", "movie_id", "hour", "completed"])
    df = lookup_join(
        df,
        star.users.select("user_id", "age_group"),
        "user_id",
        "left",
        hot_keys["user_id"],
    )
    ratings = star.movies.select("movie_id", "vote_average")
    return lookup_join(df, ratings, "movie_id", "left", hot_keys["movie_id"])


def _fit_log_odds_offsets(history: DataFrame, key: str) -> DataFrame:
    """Fit each key's log-odds offset from ``expected`` using one Newton step, shrunk towards 0."""
    expected = col("expected")
    residual_sum = F.sum(col("completed").cast("int") - expected)
    hessian = F.sum(expected * (1 - expected)) + SHRINKAGE[key]
    return materialise(
        history.groupBy(key).agg((residual_sum / hessian).alias(f"{key}_offset")),
        "offsets",
    )


def predict_completion(star: StarSchema, cutoff: date = date(2024, 12, 1)) -> DataFrame:
    """Return the completion ``probability`` and actual label for each session on or after ``cutoff``.

    Earlier sessions are used to fit a logistic regression on rating, age group and hour, followed by
    per-viewer and per-film offsets. Viewers and films with no history get an offset of zero.
    """
    sessions = star.watch_sessions
    start_time = col("watched_at")
    train_sessions = sessions.filter(
        (start_time < start_of_day(cutoff)) & col("completed").isNotNull()
    )
    hot_keys = {key: HotKeys(train_sessions, key) for key in SHRINKAGE}
    history = materialise(
        _prepare_session_features(star, train_sessions, hot_keys).drop("session_id"),
        "history",
    )
    weighted_samples = history.groupBy(
        "vote_average", "age_group", "hour", "completed"
    ).count()
    log_odds = fit_log_odds(
        weighted_samples, _build_features(), col("completed"), col("count")
    )

    fitted = history.withColumn("expected", sigmoid(log_odds))
    offsets = execute_concurrently(
        sessions.sparkSession,
        [partial(_fit_log_odds_offsets, fitted, key) for key in SHRINKAGE],
    )
    test_sessions = sessions.filter(start_time >= start_of_day(cutoff))
    hot_keys = {key: HotKeys(test_sessions, key) for key in SHRINKAGE}
    scored = _prepare_session_features(star, test_sessions, hot_keys)
    for key, offset_table in zip(SHRINKAGE, offsets):
        scored = lookup_join(scored, offset_table, key, "left", hot_keys[key])
        log_odds += coalesce(f"{key}_offset", lit(0.0))
    return scored.select(
        "session_id", sigmoid(log_odds).alias("probability"), "completed"
    )


def run_predict_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict completion probability for recent sessions from features available at session start."""
    return predict_completion(read_star(spark, data_dir))
