"""Viewing trends over time. Sessions are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from matinee.functions.times import week_start
from matinee.operators.ranking import top_per_group
from matinee.plans.viewing import filter_not_null, watch_date, with_genre
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_tables


def find_weekly_rising_films(
    sessions: DataFrame, movies: DataFrame, count: int = 10
) -> DataFrame:
    """Return each week's top ``count`` films by increase in watches over the previous calendar week."""
    movie_window = Window.partitionBy("movie_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(movie_window)) == 7
    )
    rising = (
        filter_not_null(sessions, "movie_id", "watched_at")
        .groupBy("movie_id", week_start(col("watched_at")).alias("week_start"))
        .agg(F.count("*").alias("watches"))
        .withColumn(
            "previous_watches",
            when(is_consecutive_week, lag("watches").over(movie_window)).otherwise(0),
        )
        .withColumn("gain", col("watches") - col("previous_watches"))
        .filter(col("gain") > 0)
        .join(movies.select("movie_id", "title"), "movie_id")
    )
    return top_per_group(
        rising, ["week_start"], [desc("gain"), "movie_id"], count
    ).select(
        "week_start",
        "position",
        "movie_id",
        "title",
        "watches",
        "previous_watches",
        "gain",
    )


def detect_viewing_anomalies(
    sessions: DataFrame,
    movies: DataFrame,
    lookback_weeks: int = 4,
    min_ratio: float = 2.0,
    min_sessions: int = 10,
) -> DataFrame:
    """Compare each genre's daily session count with its same-weekday mean over ``lookback_weeks``.

    A day is a spike if its count is at least ``min_sessions`` and at least ``min_ratio`` times the
    baseline, and a drop if the same holds with count and baseline swapped. Each count is exploded onto
    the later dates whose baseline includes it, which also creates rows for days with no sessions.
    """
    dated_sessions = filter_not_null(sessions, "watched_at").select(
        "movie_id", watch_date()
    )
    daily_counts = (
        with_genre(dated_sessions, filter_not_null(movies, "genre"))
        .groupBy("genre", "watch_date")
        .count()
    )
    daily_counts = materialise(daily_counts, "daily-genres")
    start_date = daily_counts.agg(
        date_add(F.min("watch_date"), 7 * lookback_weeks)
    ).scalar()
    end_date = daily_counts.agg(F.max("watch_date")).scalar()

    observed = col("sessions")
    baseline = col("baseline")
    return (
        daily_counts.withColumn(
            "ahead", explode(sequence(lit(0), lit(7 * lookback_weeks), lit(7)))
        )
        .groupBy("genre", date_add("watch_date", "ahead").alias("watch_date"))
        .agg(
            F.sum(when(col("ahead") == 0, col("count")).otherwise(0)).alias("sessions"),
            (
                F.sum(when(col("ahead") > 0, col("count")).otherwise(0))
                / lookback_weeks
            ).alias("baseline"),
        )
        .filter(col("watch_date").between(start_date, end_date))
        .withColumn(
            "signal",
            when(
                (observed >= min_sessions) & (observed >= min_ratio * baseline), "spike"
            )
            .when(
                (baseline >= min_sessions) & (baseline >= min_ratio * observed), "drop"
            )
            .otherwise("normal"),
        )
    )


def run_weekly_rising_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the films with the largest week-over-week increase in watches."""
    return find_weekly_rising_films(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )


def run_viewing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each genre's daily session count."""
    return detect_viewing_anomalies(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )
