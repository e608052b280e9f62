"""Active viewer counts, cohort retention and viewer profiles.

Sessions are first reduced to one row per viewer and day or month. Each per-viewer window partition
is therefore bounded by the date range, regardless of how many sessions the viewer has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    unix_date,
    when,
)

from matinee.functions.numbers import sum_or_zero
from matinee.operators.skew import HotKeys, apply_by_key, lookup_join
from matinee.plans.viewing import (
    filter_not_null,
    sums,
    get_distinct_viewer_days,
    get_distinct_viewer_months,
    deduplicate_sessions,
)
from matinee.schemas import WATCH_SESSIONS, StarSchema
from matinee.sources.tables import read_star, read_table


def active_viewers(
    sessions: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact counts of rolling active viewers and new viewers for each day with a session.

    Each viewer is counted only through their most recent active day, which applies until their next.
    Rows with the same date and gap can therefore be pre-aggregated before they are exploded.
    """
    max_period = max(periods)
    viewer_window = Window.partitionBy("user_id").orderBy("watch_date")
    gap_days = datediff(lead("watch_date").over(viewer_window), "watch_date")
    day_offset = col("age")
    return (
        get_distinct_viewer_days(sessions)
        .withColumn("latest_for", least(gap_days, lit(max_period)))
        .withColumn("is_first", F.row_number().over(viewer_window) == 1)
        .groupBy("watch_date", "latest_for")
        .agg(count("*").alias("viewers"), count_if("is_first").alias("newcomers"))
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("watch_date", day_offset).alias("watch_date"))
        .agg(
            *(
                F.sum(when(day_offset < days, col("viewers"))).alias(f"viewers_{days}d")
                for days in periods
            ),
            F.sum(when(day_offset == 0, col("newcomers"))).alias("new_viewers"),
        )
        .filter(col("new_viewers").isNotNull())
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each viewer's first active month."""
    months_later = (
        months_between("month_start", "cohort_month").cast("int").alias("months_later")
    )
    return (
        get_distinct_viewer_months(sessions)
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_later)
        .agg(count("*").alias("active_viewers"))
        .withColumn(
            "cohort_size",
            F.max("active_viewers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_viewers") / col("cohort_size"))
    )


def _compute_longest_streaks(sessions: DataFrame) -> DataFrame:
    """Compute each viewer's longest streak of consecutive viewing days.

    Uses gaps and islands: within a streak, the date minus its row number is constant.
    """
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("watch_date")
    )
    return (
        get_distinct_viewer_days(sessions)
        .withColumn("run", unix_date("watch_date") - row_number)
        .groupBy("user_id", "run")
        .count()
        .groupBy("user_id")
        .agg(F.max("count").cast("int").alias("longest_streak_days"))
    )


def _build_active_viewer_profiles(
    sessions: DataFrame, movies: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build a profile for each viewer with at least one session."""
    last_watched_at = F.max("last_watched_at").alias("last_watched_at")
    per_film = (
        deduplicate_sessions(
            sessions, ["user_id"], ["movie_id", "watched_at", "watch_duration_mins"]
        )
        .groupBy("user_id", "movie_id")
        .agg(
            count("*").alias("sessions"),
            sum_or_zero("watch_duration_mins").alias("total_mins"),
            F.max("watched_at").alias("last_watched_at"),
        )
    )
    per_genre = (
        lookup_join(
            per_film, movies.select("movie_id", "genre"), "movie_id", "left", hot_keys
        )
        .groupBy("user_id", "genre")
        .agg(
            *sums("sessions", "total_mins"),
            count("movie_id").alias("films"),
            last_watched_at,
        )
    )
    genre_sort_key = when(col("genre").isNotNull(), struct(-col("sessions"), "genre"))
    totals = per_genre.groupBy("user_id").agg(
        *sums("sessions", "films", "total_mins"),
        last_watched_at,
        F.min(genre_sort_key)["genre"].alias("favourite_genre"),
    )
    return totals.join(_compute_longest_streaks(sessions), "user_id", "left")


def build_viewer_profiles(star: StarSchema) -> DataFrame:
    """Build one row per viewer with viewing totals, last watch time, favourite genre and longest streak."""
    sessions = filter_not_null(star.watch_sessions, "user_id")
    hot_keys = HotKeys(sessions, "movie_id")
    active_profiles = apply_by_key(
        sessions,
        "user_id",
        lambda df, _: _build_active_viewer_profiles(df, star.movies, hot_keys),
    )
    profiles = star.users.select("user_id").join(active_profiles, "user_id", "left")
    return profiles.fillna(
        0, ["sessions", "films", "total_mins", "longest_streak_days"]
    )


def run_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-day, 7-day and 28-day active viewers for each day."""
    return active_viewers(read_table(spark, data_dir, WATCH_SESSIONS))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer retention by monthly cohort."""
    return compute_cohort_retention(read_table(spark, data_dir, WATCH_SESSIONS))


def run_viewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each viewer's activity in one row."""
    return build_viewer_profiles(read_star(spark, data_dir))
