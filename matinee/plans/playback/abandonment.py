"""Session duration percentiles and resumption of abandoned films."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from matinee.functions.times import hour_start, minutes
from matinee.operators.quantiles import grouped_quantiles
from matinee.operators.running import with_running_aggregates
from matinee.operators.skew import apply_by_key
from matinee.plans.viewing import (
    filter_not_null,
    sums,
    with_genre,
    deduplicate_sessions,
)
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.tables import read_tables

DURATION_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _is_completed() -> Column:
    return coalesce("completed", lit(False))


def compute_duration_percentiles(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute exact session duration percentiles, in minutes, by genre and completion status."""
    durations = filter_not_null(sessions, "watch_duration_mins").select(
        "movie_id", "watch_duration_mins", _is_completed().alias("completed")
    )
    return grouped_quantiles(
        with_genre(durations, movies),
        ["genre", "completed"],
        "watch_duration_mins",
        DURATION_PERCENTILES,
        count="sessions",
    )


def _count_resumed_sessions(
    sessions: DataFrame, is_hot: bool, within_hours: int
) -> DataFrame:
    """Count ``abandoned`` sessions, and those later ``resumed`` and ``finished``, per viewer, film and start.

    Only the start times of the next session and the next completed session are needed, so one
    descending scan avoids a self-join with all later sessions.
    """
    start_time = col("watched_at")
    keys = ["user_id", "movie_id"]
    session_starts = (
        deduplicate_sessions(sessions, [*keys, "watched_at"], ["completed"])
        .groupBy(*keys, start_time)
        .agg(
            count_if(~_is_completed()).alias("abandoned"),
            bool_or("completed").alias("finishes"),
        )
    )
    next_start_aggs = {
        "resumed": (F.min, start_time),
        "finished": (F.min, when(col("finishes"), start_time)),
    }
    bucket = hour_start(start_time) if is_hot else None
    deadline = start_time + minutes(within_hours * 60)
    return with_running_aggregates(
        session_starts, keys, start_time, bucket, next_start_aggs, descending=True
    ).withColumns(
        {
            name: when(col(name) <= deadline, col("abandoned")).otherwise(0)
            for name in next_start_aggs
        }
    )


def resumed_after_abandoning(
    sessions: DataFrame, movies: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Count abandoned sessions per genre, those resumed within ``within_hours``, and those then completed."""
    count_columns = "abandoned", "resumed", "finished"
    count_resumed = partial(_count_resumed_sessions, within_hours=within_hours)
    session_counts = apply_by_key(
        filter_not_null(sessions, "user_id"), "user_id", count_resumed
    )
    abandoned = session_counts.filter(col("abandoned") > 0)
    return (
        with_genre(abandoned, movies, sessions)
        .groupBy("genre")
        .agg(*sums(*count_columns))
    )


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session duration percentiles by genre and completion status."""
    return compute_duration_percentiles(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )


def run_resumed_after_abandoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often abandoned films are resumed within a week."""
    return resumed_after_abandoning(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )
