"""Monthly viewer growth accounting, and retention by first film watched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    lag,
    last_day,
    lead,
    when,
)

from matinee.operators.ranking import first_per_key
from matinee.plans.viewing import (
    filter_not_null,
    get_distinct_viewer_months,
    watch_date,
)
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.tables import read_table, read_tables

GROWTH_STATUSES = ("new", "retained", "regained", "lost")


def _get_last_activity_date(sessions: DataFrame) -> Column:
    return (
        filter_not_null(sessions, "user_id")
        .agg(F.max("watched_at").cast("date"))
        .scalar()
    )


def compute_viewer_growth(sessions: DataFrame) -> DataFrame:
    """Count new, retained, regained (reactivated) and lost (churned) viewers per month.

    The first three sum to the month's active viewers; retained and lost sum to the previous month's.
    A month is ``complete`` once the session data reaches its last day. Until then churn is unknown,
    so ``lost_viewers`` is null.
    """
    window = Window.partitionBy("user_id").orderBy("month_start")
    previous_active = lag("month_start").over(window)
    next_active = lead("month_start").over(window)
    next_month = add_months("month_start", 1)
    status = (
        when(previous_active.isNull(), "new")
        .when(add_months(previous_active, 1) == col("month_start"), "retained")
        .otherwise("regained")
    )
    status_by_month = create_map(
        "month_start",
        status,
        next_month,
        when(~next_active.eqNullSafe(next_month), "lost"),
    )
    return (
        get_distinct_viewer_months(sessions)
        .select(status_by_month.alias("standings"))
        .select(explode("standings").alias("month_start", "standing"))
        .groupBy("month_start")
        .agg(
            *(
                count_if(col("standing") == name).alias(f"{name}_viewers")
                for name in GROWTH_STATUSES
            )
        )
        .filter(col("month_start") <= _get_last_activity_date(sessions))
        .withColumn(
            "complete", last_day("month_start") <= _get_last_activity_date(sessions)
        )
        .withColumn("lost_viewers", when(col("complete"), col("lost_viewers")))
        .orderBy("month_start")
    )


def compute_retention_by_first_film(
    sessions: DataFrame, movies: DataFrame, within_days: int = 28
) -> DataFrame:
    """Count viewers by their first film, and those who returned on a later day within ``within_days``.

    Viewers whose retention period extends past the end of the data are excluded, to avoid understating
    the return rate of new films.
    """
    dated_sessions = filter_not_null(sessions, "user_id", "watched_at").select(
        "*", watch_date()
    )
    first_daily_sessions = first_per_key(
        dated_sessions, ["user_id", "watch_date"], ["watched_at", "session_id"]
    )
    viewer_window = Window.partitionBy("user_id").orderBy("watch_date")
    cutoff_date = date_add("watch_date", within_days)
    return (
        first_daily_sessions.withColumn(
            "is_first", lag("watch_date").over(viewer_window).isNull()
        )
        .withColumn("came_back", lead("watch_date").over(viewer_window) <= cutoff_date)
        .filter(col("is_first") & (cutoff_date <= _get_last_activity_date(sessions)))
        .groupBy("movie_id")
        .agg(count("*").alias("newcomers"), count_if("came_back").alias("returned"))
        .join(movies.select("movie_id", "title"), "movie_id")
        .withColumn("return_rate", col("returned") / col("newcomers"))
        .select("movie_id", "title", "newcomers", "returned", "return_rate")
    )


def run_viewer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly viewer growth and churn."""
    return compute_viewer_growth(read_table(spark, data_dir, WATCH_SESSIONS))


def run_gateway_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewer retention by first film watched."""
    return compute_retention_by_first_film(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )
