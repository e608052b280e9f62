"""Key findings: the most watched genre, the most watched movie and the peak hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from matinee.functions.numbers import percentage
from matinee.operators.reshape import union_by_name
from matinee.plans.reports.standard import (
    FILM_LABEL_COLUMNS,
    watched_films,
    count_sessions_by_hour,
)
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.tables import read_tables


def _get_top_group(
    finding: str, group_counts: DataFrame, label_column: str
) -> DataFrame:
    """Return the group with the most ``sessions``. Null labels count only towards the total."""
    sort_key = struct((-col("sessions")).alias("lead"), label_column, "sessions")
    return (
        group_counts.agg(
            F.min(when(col(label_column).isNotNull(), sort_key)).alias("best"),
            F.sum("sessions").alias("everything"),
        )
        .filter(col("best").isNotNull())
        .select(
            lit(finding).alias("finding"),
            col("best")[label_column].cast("string").alias("label"),
            "best.sessions",
            percentage(col("best.sessions"), col("everything")).alias("pct"),
        )
    )


def compute_key_findings(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per finding, with the top group's sessions and percentage of that finding's total."""
    movie_totals = watched_films(sessions, movies)
    session_count = F.sum("total_watches").alias("sessions")
    hourly_counts = count_sessions_by_hour(sessions).withColumnRenamed(
        "total_sessions", "sessions"
    )
    return union_by_name(
        [
            _get_top_group(
                "top_genre", movie_totals.groupBy("genre").agg(session_count), "genre"
            ),
            _get_top_group("peak_hour", hourly_counts, "watch_hour"),
            _get_top_group(
                "top_film",
                movie_totals.groupBy(*FILM_LABEL_COLUMNS).agg(session_count),
                "title",
            ),
        ]
    )


def run_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top genre, movie and hour for a report summary."""
    return compute_key_findings(*read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES))
