"""Forecast daily session counts by genre."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    percentile,
    sequence,
    try_divide,
    weekday,
)

from matinee.plans.viewing import (
    filter_not_null,
    watch_date,
    with_genre,
    deduplicate_sessions,
)
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_tables

# F.percentile requires integer frequencies, so fractional weights are scaled up by this factor.
_WEIGHT_SCALE = 2**30


def _compute_weekday_baseline(
    history: DataFrame, start_date: date, weight: Column
) -> DataFrame:
    """Compute the weighted median daily total (``typical``) per ``weekday``, including zero-session days."""
    date_range = sequence(F.min("watch_date"), lit(start_date - timedelta(1)))
    date_spine = history.agg(date_range.alias("days")).select(
        explode("days").alias("watch_date")
    )
    daily_totals = history.groupBy("watch_date").agg(F.sum("actual").alias("total"))
    return (
        date_spine.join(daily_totals, "watch_date", "left")
        .fillna(0, "total")
        .groupBy(weekday("watch_date").alias("weekday"))
        .agg(percentile("total", 0.5, ceil(weight * _WEIGHT_SCALE)).alias("typical"))
    )


def forecast_daily_sessions(
    sessions: DataFrame,
    movies: DataFrame,
    start_date: date = date(2025, 1, 1),
    days: int = 28,
    half_life_days: float = 28,
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` session counts for each genre watched before ``start_date``.

    The full history is weighted by exponential decay with a half-life of ``half_life_days``. Each daily
    total is the weighted median for its weekday, which is robust to one-off spikes and outages. The
    total is allocated by genre share, because a small genre's own weekly seasonality is mostly noise.
    """
    deduplicated = deduplicate_sessions(sessions, ["movie_id", "watched_at"])
    grouped = with_genre(
        deduplicated, filter_not_null(movies, "genre"), sessions
    ).groupBy("genre", watch_date())
    daily_counts = materialise(grouped.agg(count("*").alias("actual")), "daily-genres")

    history = daily_counts.filter(col("watch_date") < start_date)
    decay_weight = F.pow(0.5, datediff(lit(start_date), "watch_date") / half_life_days)
    weighted_sessions = F.sum(decay_weight * col("actual"))
    genre_share = coalesce(
        try_divide("recent", history.agg(weighted_sessions).scalar()), lit(0.0)
    )
    horizon = sequence(lit(start_date), lit(start_date + timedelta(days - 1)))
    return (
        history.groupBy("genre")
        .agg(weighted_sessions.alias("recent"))
        .withColumn("watch_date", explode(horizon))
        .withColumn("weekday", weekday("watch_date"))
        .join(
            _compute_weekday_baseline(history, start_date, decay_weight),
            "weekday",
            "left",
        )
        .join(daily_counts, ["genre", "watch_date"], "left")
        .fillna(0, ["typical", "actual"])
        .select(
            "genre",
            "watch_date",
            F.round(genre_share * col("typical"), 6).alias("forecast"),
            "actual",
        )
    )


def run_forecast_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sessions per genre over a four-week horizon."""
    return forecast_daily_sessions(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )
