"""The eleven standard reports.

Every report counts rows as stored, including duplicates. Sessions are pre-aggregated by movie,
user, hour or month before any join, so popular movies do not cause join skew. Nulls sort as the
largest value, as they do in relational databases, and ties are broken by the grouping columns
so that limits are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    month,
    when,
)

from matinee.functions.labels import time_of_day
from matinee.functions.numbers import percentage, rounded_ratio, sum_or_zero
from matinee.functions.times import month_name
from matinee.operators.ranking import rank_top_per_group
from matinee.operators.reshape import union_by_name
from matinee.plans.viewing import sums
from matinee.schemas import MOVIES, USERS, WATCH_SESSIONS, StarSchema
from matinee.sources.tables import read_star, read_table, read_tables

FILM_LABEL_COLUMNS = ("title", "genre", "vote_average")
ACCOUNT_LABEL_COLUMNS = ("username", "region", "age_group")

_ROW_COUNT_COLUMN = "_merged_rows"


def build_descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    return [desc_nulls_first(measure), *map(asc_nulls_last, tie_breakers)]


def build_chart_order() -> list[Column]:
    return build_descending_order("total_watches", *FILM_LABEL_COLUMNS)


def watched_films(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Return label columns and additive session totals for each watched movie in the catalogue."""
    totals = sessions.groupBy("movie_id").agg(
        F.count("*").alias("total_watches"),
        count_if("completed").alias("completed_count"),
        F.sum("watch_duration_mins").alias("total_mins"),
        F.count("watch_duration_mins").alias("timed_watches"),
    )
    return totals.join(movies.select("movie_id", *FILM_LABEL_COLUMNS), "movie_id")


def aggregate_by_rating(films: DataFrame) -> DataFrame:
    """Roll up ``watched_films`` by genre and rating, the grain that the genre reports need."""
    return films.groupBy("genre", "vote_average").agg(
        *sums("total_watches", "completed_count")
    )


def aggregate_by_time(sessions: DataFrame) -> DataFrame:
    """Pre-aggregate session counts and watch minutes by month and hour.

    ``table_counts``, ``count_sessions_by_hour`` and ``monthly_trend`` return the same results for
    this aggregate as for the raw sessions.
    """
    return sessions.groupBy(month("watched_at").alias("month"), "watch_hour").agg(
        F.count("*").alias(_ROW_COUNT_COLUMN),
        F.min("watched_at").alias("watched_at"),
        *sums("watch_duration_mins"),
    )


def _count_source_rows(df: DataFrame) -> Column:
    """Count source rows, summing the partial counts if ``df`` comes from ``aggregate_by_time``."""
    return (
        sum_or_zero(_ROW_COUNT_COLUMN)
        if _ROW_COUNT_COLUMN in df.columns
        else F.count("*")
    )


def count_sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions by the user's local hour, which is stored separately from ``watched_at``."""
    return sessions.groupBy("watch_hour").agg(
        _count_source_rows(sessions).alias("total_sessions")
    )


def table_counts(star: StarSchema) -> DataFrame:
    """Count the rows in each of the three tables."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), _count_source_rows(df).alias("total"))
        for name, df in star._asdict().items()
    )


def top_movies(films: DataFrame, count: int = 10) -> DataFrame:
    """Return the most watched movies in ``watched_films`` with their average watch duration.

    Movies with the same title, genre and rating are grouped together.
    """
    mean_minutes = rounded_ratio(F.sum("total_mins"), F.sum("timed_watches"), 1)
    return (
        films.groupBy(*FILM_LABEL_COLUMNS)
        .agg(*sums("total_watches"), mean_minutes.alias("avg_watch_duration"))
        .orderBy(*build_chart_order())
        .limit(count)
    )


def compute_weighted_mean_rating() -> Column:
    """Return an aggregate for the mean movie rating, weighted by watch count."""
    rating = col("vote_average")
    watches = col("total_watches")
    return rounded_ratio(
        F.sum(rating * watches), F.sum(when(rating.isNotNull(), watches)), 2
    )


def genre_popularity(films: DataFrame) -> DataFrame:
    """Return the watch count and weighted mean rating per genre from ``watched_films``."""
    return (
        films.groupBy("genre")
        .agg(*sums("total_watches"), compute_weighted_mean_rating().alias("avg_rating"))
        .orderBy(*build_descending_order("total_watches", "genre"))
    )


def time_of_day_share(hours: DataFrame) -> DataFrame:
    """Return session counts and percentages by time of day from ``count_sessions_by_hour``."""
    grand_total = hours.agg(F.sum("total_sessions")).scalar()
    return (
        hours.groupBy(time_of_day(col("watch_hour")).alias("time_of_day"))
        .agg(*sums("total_sessions"))
        .withColumn("pct", percentage(col("total_sessions"), grand_total))
        .orderBy(*build_descending_order("total_sessions", "time_of_day"))
    )


def completion_by_genre(films: DataFrame) -> DataFrame:
    """Compute the completion rate per genre from ``watched_films``."""
    return (
        films.groupBy("genre")
        .agg(*sums("total_watches", "completed_count"))
        .withColumn(
            "completion_pct", percentage(col("completed_count"), col("total_watches"))
        )
        .orderBy(*build_descending_order("completion_pct", "genre"))
    )


def top_users(sessions: DataFrame, users: DataFrame, count: int = 5) -> DataFrame:
    """Return the top users by watch time. Accounts that differ only by id are grouped together."""
    totals = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.sum("watch_duration_mins").alias("total_mins_watched"),
    )
    return (
        totals.join(users, "user_id")
        .groupBy(*ACCOUNT_LABEL_COLUMNS)
        .agg(*sums("sessions", "total_mins_watched"))
        .orderBy(*build_descending_order("total_mins_watched", *ACCOUNT_LABEL_COLUMNS))
        .limit(count)
    )


def monthly_trend(sessions: DataFrame) -> DataFrame:
    """Return session counts and watch minutes by month name across all years, busiest first."""
    return (
        sessions.groupBy(month_name(col("watched_at")).alias("watch_month"))
        .agg(
            _count_source_rows(sessions).alias("total_sessions"),
            F.sum("watch_duration_mins").alias("total_mins"),
        )
        .orderBy(*build_descending_order("total_sessions", "watch_month"))
    )


def rank_in_genre(films: DataFrame, count: int = 20) -> DataFrame:
    """Rank ``watched_films`` titles within each genre; return the first ``count`` rows in genre order."""
    title_totals = films.groupBy("genre", "title").agg(*sums("total_watches"))
    ranked = rank_top_per_group(
        title_totals,
        ["genre"],
        desc("total_watches"),
        ["title"],
        count,
        "rank_in_genre",
    )
    return ranked.orderBy(asc_nulls_last("genre"), "rank_in_genre", "title").limit(
        count
    )


def trending_panel(films: DataFrame, count: int = 10) -> DataFrame:
    """Return the most watched movies in ``watched_films``, with dashboard column names."""
    return (
        films.groupBy(*FILM_LABEL_COLUMNS)
        .agg(*sums("total_watches"))
        .orderBy(*build_descending_order("total_watches", *FILM_LABEL_COLUMNS))
        .limit(count)
        .toDF("Movie", "Genre", "Rating", "Watch Count")
    )


def genre_panel(films: DataFrame) -> DataFrame:
    """Return watch counts per genre from ``watched_films``, with dashboard column names."""
    return (
        films.groupBy("genre")
        .agg(*sums("total_watches"))
        .orderBy(*build_descending_order("total_watches", "genre"))
        .toDF("Genre", "Total Watches")
    )


def hourly_panel(hours: DataFrame) -> DataFrame:
    """Return ``count_sessions_by_hour`` output sorted by hour, with dashboard column names."""
    return hours.orderBy(asc_nulls_last("watch_hour")).toDF("Hour", "Sessions")


def _read_watched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return watched_films(*read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES))


def _read_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_sessions_by_hour(read_table(spark, data_dir, WATCH_SESSIONS))


def run_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table as a sanity check after a load."""
    return table_counts(read_star(spark, data_dir))


def run_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most watched titles and their average watch duration."""
    return top_movies(_read_watched_films(spark, data_dir))


def run_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watch count and weighted mean rating of each genre."""
    return genre_popularity(_read_watched_films(spark, data_dir))


def run_time_of_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of sessions in the morning, afternoon, evening and night."""
    return time_of_day_share(_read_hourly_counts(spark, data_dir))


def run_completion_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completion rate of each genre."""
    return completion_by_genre(_read_watched_films(spark, data_dir))


def run_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five users by total watch time."""
    return top_users(*read_tables(spark, data_dir, WATCH_SESSIONS, USERS))


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewing volume by calendar month to show seasonality."""
    return monthly_trend(read_table(spark, data_dir, WATCH_SESSIONS))


def run_rank_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top titles per genre, limited to twenty rows in total."""
    return rank_in_genre(_read_watched_films(spark, data_dir))


def run_trending_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the dashboard's top movies chart."""
    return trending_panel(_read_watched_films(spark, data_dir))


def run_genre_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the dashboard's genre chart."""
    return genre_panel(_read_watched_films(spark, data_dir))


def run_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the dashboard's hourly chart."""
    return hourly_panel(_read_hourly_counts(spark, data_dir))
