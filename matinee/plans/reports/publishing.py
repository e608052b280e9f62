"""Publish the standard reports as Parquet files for a dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from matinee.functions.numbers import sum_or_zero
from matinee.operators.reshape import union_by_name
from matinee.plans.reports import standard
from matinee.schemas import StarSchema
from matinee.session import execute_concurrently
from matinee.sources.scratch import materialise, allocate_scratch_folder
from matinee.sources.tables import read_star, register_views, save_parquet

# Maps each report to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "table_counts": "total",
    "top_movies": "total_watches",
    "genre_popularity": "total_watches",
    "time_of_day_share": "total_sessions",
    "completion_by_genre": "total_watches",
    "top_users": "sessions",
    "monthly_trend": "total_sessions",
    "rank_in_genre": "total_watches",
    "trending_panel": "Watch Count",
    "genre_panel": "Total Watches",
    "hourly_panel": "Sessions",
}
REPORT_NAMES = tuple(CONTROL_COLUMNS)

# Groups of reports that can reuse the same subtotals.
_TIME_REPORTS = {"table_counts", "time_of_day_share", "hourly_panel", "monthly_trend"}
_GENRE_REPORTS = {"genre_popularity", "completion_by_genre", "genre_panel"}
_CHART_REPORTS = {"top_movies", "trending_panel"}
_FILM_REPORTS = {*_GENRE_REPORTS, *_CHART_REPORTS, "rank_in_genre"}

# Maximum number of subtotal rows to keep on the driver. Larger results go to a scratch table.
COLLECT_LIMIT = 50_000


def _materialise_subtotals(df: DataFrame, label: str) -> DataFrame:
    """Materialise subtotals for reuse across reports. Small results use one partition to avoid shuffles."""
    collected = df.limit(COLLECT_LIMIT + 1).toArrow()
    if collected.num_rows > COLLECT_LIMIT:
        return materialise(df, label)
    return df.sparkSession.createDataFrame(collected, df.schema).coalesce(1)


def build_reports(
    star: StarSchema, names: Sequence[str] = REPORT_NAMES
) -> dict[str, DataFrame]:
    """Build the named reports, sharing one session log scan per dimension: movie, user and time."""
    if unknown := sorted(set(names) - set(REPORT_NAMES)):
        raise ValueError(
            f"Unknown reports {unknown}; choose from {list(REPORT_NAMES)}."
        )

    def multiple_requested(reports: set[str]) -> bool:
        return len(reports.intersection(names)) > 1

    time_source = sessions = star.watch_sessions
    if multiple_requested(_TIME_REPORTS):
        time_source = _materialise_subtotals(
            standard.aggregate_by_time(sessions), "watched-times"
        )
    hourly_counts = standard.count_sessions_by_hour(time_source)

    movie_totals = standard.watched_films(sessions, star.movies)
    if multiple_requested(_FILM_REPORTS):
        movie_totals = materialise(movie_totals, "watched-films")
    genre_source, top_movies = movie_totals, standard.top_movies(movie_totals)
    if multiple_requested(_GENRE_REPORTS):
        genre_source = _materialise_subtotals(
            standard.aggregate_by_rating(movie_totals), "watched-genres"
        )
    if multiple_requested(_CHART_REPORTS):
        top_movies = _materialise_subtotals(top_movies, "top-movies").orderBy(
            *standard.build_chart_order()
        )

    builders = {
        "table_counts": partial(
            standard.table_counts, star._replace(watch_sessions=time_source)
        ),
        "top_movies": lambda: top_movies,
        "genre_popularity": partial(standard.genre_popularity, genre_source),
        "time_of_day_share": partial(standard.time_of_day_share, hourly_counts),
        "completion_by_genre": partial(standard.completion_by_genre, genre_source),
        "top_users": partial(standard.top_users, sessions, star.users),
        "monthly_trend": partial(standard.monthly_trend, time_source),
        "rank_in_genre": partial(standard.rank_in_genre, movie_totals),
        "trending_panel": partial(standard.trending_panel, top_movies),
        "genre_panel": partial(standard.genre_panel, genre_source),
        "hourly_panel": partial(standard.hourly_panel, hourly_counts),
    }
    return {name: builders[name]() for name in names}


def publish_reports(
    star: StarSchema, output: str, names: Sequence[str] = REPORT_NAMES
) -> DataFrame:
    """Overwrite ``output/<report>`` for each report and return control totals for the written data.

    Also registers the three tables as views for follow-up SQL queries in the same Spark session.
    """
    spark = star.movies.sparkSession
    register_views(star)

    def publish(name: str, report: DataFrame) -> DataFrame:
        # Reports are small (at most a row per genre or hour), and a single file preserves row order.
        return save_parquet(report.coalesce(1), f"{output}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[name]).alias("count_sum"),
        )

    reports = build_reports(star, names)
    return union_by_name(
        execute_concurrently(
            spark, (partial(publish, *report) for report in reports.items())
        )
    )


def run_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven standard reports and return their control totals."""
    return publish_reports(
        read_star(spark, data_dir), allocate_scratch_folder(spark, "reports")
    )
