"""Streaming aggregates and rankings for dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.times import hour_start, month_start
from matinee.operators.merge import semi_join_on_key
from matinee.operators.ranking import top_per_group
from matinee.operators.reshape import conform_to_schema, union_by_name
from matinee.operators.sizing import repartition_if_large, estimate_num_partitions
from matinee.plans.reports.standard import (
    FILM_LABEL_COLUMNS,
    genre_panel,
    hourly_panel,
    trending_panel,
)
from matinee.plans.viewing import (
    filter_not_null,
    latest_versions,
    build_session_aggregates,
    sums,
    watch_date,
    with_genre,
)
from matinee.schemas import MOVIES, SESSION_UPDATES, WATCH_SESSIONS
from matinee.session import execute_concurrently
from matinee.sources.scratch import allocate_scratch_folder, staged
from matinee.sources.tables import read_table, read_tables, stream_table
from matinee.sources.warehouse import quote_identifier
from matinee.streaming.job import DistinctSessionJob, StreamJob

# Each panel's columns, in the same order as their display names.
PANELS = {
    "hour": ("watch_hour", "sessions"),
    "genre": ("genre", "sessions"),
    "film": (*FILM_LABEL_COLUMNS, "sessions"),
}
VERSION_COLUMNS = {
    name: SESSION_UPDATES.columns[name]
    for name in ("session_id", "update_no", "movie_id", "watch_hour")
}
# Batch ID for the initial load of the session log, which precedes all streaming batches.
INITIAL_BATCH_ID = -1
HOURLY_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "genre": "string",
    "sessions": "bigint",
    "completed_count": "bigint",
    "total_mins": "bigint",
}
DAILY_COLUMNS = {"watch_date": "date", "movie_id": "bigint", "watches": "bigint"}
CHART_COLUMNS = {
    "last_date": "date",
    "position": "int",
    "movie_id": "bigint",
    "title": "string",
    "watches": "bigint",
}


class DashboardPanels(StreamJob):
    """Publishes the hour, genre and film panels after each batch. Rows are counted without deduplication.

    Each panel is one plain Parquet file with display names as column names, at the fixed path
    ``folder/published/<panel>``.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self.movies = movies
        self.hours = self.tally(
            "hours", {"watch_hour": "int", "sessions": "bigint"}, ["watch_hour"]
        )
        self.films = self.tally(
            "films", {"movie_id": "bigint", "sessions": "bigint"}, ["movie_id"]
        )

    def location(self, panel: str) -> str:
        return f"{self.folder}/published/{panel}"

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.select("watch_hour", "movie_id", lit(1).alias("sessions"))

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.publish()
        return super().start(stream, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.count(batch_df, batch_id)
        self.publish()

    def count(self, changes: DataFrame, batch_id: int) -> None:
        execute_concurrently(
            self.spark,
            (
                partial(totals.add, changes, batch_id)
                for totals in (self.hours, self.films)
            ),
        )

    def publish(self) -> None:
        def overwrite_panel(name: str, panel_df: DataFrame) -> None:
            # Stage the panel first, so that its published path is empty only during the copy.
            with staged(panel_df.coalesce(1), "panel") as staged_df:
                staged_df.write.parquet(self.location(name), mode="overwrite")

        films = (
            self.films.read()
            .toDF("movie_id", "total_watches")
            .join(self.movies, "movie_id")
        )
        panels = (
            hourly_panel(self.hours.read()),
            genre_panel(films),
            trending_panel(films),
        )
        execute_concurrently(
            self.spark,
            (partial(overwrite_panel, *pair) for pair in zip(PANELS, panels)),
        )

    def register_views(self, name: str) -> None:
        """Register a temporary view ``<name>_<panel>`` over each panel's latest published data."""
        for panel in PANELS:
            view = quote_identifier(f"{name}_{panel}")
            location = quote_identifier(self.location(panel))
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM parquet.{location}"
            )

    def result(self) -> DataFrame:
        published = (
            self.spark.read.parquet(self.location(name))
            .toDF(*columns)
            .withColumn("panel", lit(name))
            for name, columns in PANELS.items()
        )
        return union_by_name(published).select(
            "panel", "watch_hour", "genre", "title", "vote_average", "sessions"
        )


class LivePanels(DashboardPanels):
    """Publishes panels from a session log and maintains them incrementally from a stream of updates.

    Only the latest version of each session is counted. Each batch retracts the previous versions'
    counts and adds those of the latest versions, so stale or duplicate updates have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_log: DataFrame,
        movies: DataFrame,
    ) -> None:
        super().__init__(spark, folder, movies)
        self.log = session_log
        self.versions = self.change_log("versions", VERSION_COLUMNS, latest_versions)

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.select(*VERSION_COLUMNS)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.versions.add(
            conform_to_schema(self.log, VERSION_COLUMNS), INITIAL_BATCH_ID
        )
        self.count(
            self.versions.read().withColumn("sessions", lit(1)), INITIAL_BATCH_ID
        )
        return super().start(stream, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = latest_versions(
            semi_join_on_key(self.versions.table.read(), batch_df, "session_id")
        )
        with staged(existing_df, "versions") as previous_df:
            latest_df = latest_versions(previous_df.unionByName(batch_df))
            deltas = previous_df.withColumn("sessions", lit(-1)), latest_df.withColumn(
                "sessions", lit(1)
            )
            self.count(union_by_name(deltas), batch_id)
        # Commit the versions after the counts, so that a replayed batch computes the same deltas.
        self.versions.add(batch_df, batch_id)
        self.publish()


class HourlyGenreTotals(DistinctSessionJob):
    """Maintains totals per genre and event-time hour. A late session updates the hour it occurred in."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self.movies = movies
        month = month_start(col("hour_start"))
        self.totals = self.tally(
            "totals", HOURLY_COLUMNS, ["hour_start", "genre"], month
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "movie_id", "watched_at").drop(
            "user_id", "watch_hour"
        )

    def apply_new(self, sessions: DataFrame, batch_id: int) -> None:
        hour = hour_start(col("watched_at")).alias("hour_start")
        batch_totals = (
            with_genre(sessions, self.movies)
            .groupBy(hour, "genre")
            .agg(*build_session_aggregates())
        )
        self.totals.add(batch_totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class TrendingFilms(StreamJob):
    """Ranks the most watched films in each sliding window of ``days`` days, keyed by its end date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        days: int = 7,
        count: int = 10,
    ) -> None:
        super().__init__(spark, folder)
        self.movies = movies
        self.days = days
        self.count = count
        month = month_start(col("watch_date"))
        self.daily = self.tally(
            "daily", DAILY_COLUMNS, ["watch_date", "movie_id"], month
        )
        self.charts = self.table("charts", CHART_COLUMNS)

    def narrow(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_not_null(stream, "movie_id", "watched_at")
        return valid_df.select(watch_date(), "movie_id", lit(1).alias("watches"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.daily.add(
            repartition_if_large(batch_df, "watch_date", "movie_id"), batch_id
        )
        windows = (
            batch_df.select("watch_date")
            .distinct()
            .select(self._last_dates())
            .distinct()
        )
        with staged(windows, "periods") as affected_windows:
            unchanged_df = self.charts.read().join(
                affected_windows, "last_date", "left_anti"
            )
            self.charts.replace(
                unchanged_df.unionByName(self._draw_charts(affected_windows))
            )

    def _last_dates(self) -> Column:
        """Explode a row's watch date into the end dates of all windows that contain it."""
        dates = sequence("watch_date", date_add("watch_date", self.days - 1))
        return explode(dates).alias("last_date")

    def _draw_charts(self, windows: DataFrame) -> DataFrame:
        window_dates = explode(
            sequence(date_sub("last_date", self.days - 1), "last_date")
        )
        months = self.daily.table.partitions_of(
            windows.select(window_dates.alias("watch_date"))
        )
        daily_df = self.daily.table.read(months)
        # Each film has few rows per day, and partitioning by film avoids another shuffle to sum its windows.
        # The growth factor reflects that each row fans out to several windows and is far smaller on disk
        # than a session.
        num_partitions = estimate_num_partitions(daily_df, growth=2 * self.days)
        by_film = (
            daily_df.repartition(num_partitions, "movie_id")
            if num_partitions
            else daily_df.repartition("movie_id")
        )
        watch_counts = (
            by_film.join(self.movies, "movie_id", "left_semi")
            .select(self._last_dates(), "movie_id", "watches")
            # One row per window, so the broadcast size is bounded by the date range.
            .join(broadcast(windows), "last_date", "left_semi")
            .groupBy("last_date", "movie_id")
            .agg(*sums("watches"))
        )
        top_films = top_per_group(
            watch_counts, ["last_date"], [desc("watches"), "movie_id"], self.count
        )
        return top_films.join(self.movies.select("movie_id", "title"), "movie_id")

    def result(self) -> DataFrame:
        return self.charts.read()


def run_stream_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log into the dashboard's hour, genre and film panels."""
    job = DashboardPanels(
        spark,
        allocate_scratch_folder(spark, "panels"),
        read_table(spark, data_dir, MOVIES),
    )
    return job.drain(stream_table(spark, data_dir, WATCH_SESSIONS))


def run_serve_live_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three panels from the session log, then refresh them as session updates stream in."""
    static_tables = read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    job = LivePanels(
        spark, allocate_scratch_folder(spark, "live-panels"), *static_tables
    )
    panels = job.drain(stream_table(spark, data_dir, SESSION_UPDATES))
    job.register_views("live_panels")
    return panels


def run_stream_hourly_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log into totals for each genre and hour."""
    job = HourlyGenreTotals(
        spark,
        allocate_scratch_folder(spark, "hourly"),
        read_table(spark, data_dir, MOVIES),
    )
    return job.drain(stream_table(spark, data_dir, WATCH_SESSIONS))


def run_stream_trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log into a daily ranking of the top films over the trailing week."""
    job = TrendingFilms(
        spark,
        allocate_scratch_folder(spark, "trending"),
        read_table(spark, data_dir, MOVIES),
    )
    return job.drain(stream_table(spark, data_dir, WATCH_SESSIONS))
