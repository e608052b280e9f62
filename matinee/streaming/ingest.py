"""Streaming ingestion of sessions and feed pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, unix_date

from matinee.functions.times import month_start
from matinee.plans.warehouse.loading import LOADED, is_loaded, with_session_outcome
from matinee.schemas import FEED_PAGES, FILM_FIELDS, MOVIES, USERS, WATCH_SESSIONS
from matinee.session import execute_concurrently
from matinee.sources.feeds import ORDER_IN_FEED, feed_records, is_usable, order_in_crawl
from matinee.sources.scratch import allocate_scratch_folder, staged
from matinee.sources.tables import read_tables, stream_table
from matinee.streaming.job import StreamJob, new_sessions

FILM_VALUE_COLUMNS = ("title", "vote_average", "vote_count", "popularity")
CATALOGUE_COLUMNS = {
    "movie_id": "bigint",
    "crawl_date": "date",
    "category": "string",
    **{name: FILM_FIELDS[name] for name in FILM_VALUE_COLUMNS},
    "first_seen": "date",
    "page": "int",
    "response_id": "bigint",
    "position": "int",
}


class SessionIngest(StreamJob):
    """Appends deduplicated sessions to the stored table, quarantining those that violate a key constraint."""

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, movies: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.users, self.movies = users, movies
        month = month_start(col("watched_at"))
        self.sessions = self.table("sessions", WATCH_SESSIONS.columns, month)
        self.quarantine = self.table(
            "quarantine", {**WATCH_SESSIONS.columns, "outcome": "string"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicating against both tables makes retries idempotent, so no batch ID is recorded.
        new_df = new_sessions(batch_df, self.quarantine, self.sessions)
        with staged(
            with_session_outcome(new_df, self.users, self.movies, skew=batch_df),
            "batch",
        ) as labelled_df:
            appends = [
                partial(self.sessions.append, labelled_df.filter(is_loaded())),
                partial(self.quarantine.append, labelled_df.filter(~is_loaded())),
            ]
            execute_concurrently(self.spark, appends)

    def result(self) -> DataFrame:
        loaded_df = self.sessions.read().withColumn("outcome", lit(LOADED))
        return loaded_df.unionByName(self.quarantine.read())


class CatalogueUpsert(StreamJob):
    """Upserts each film's record from its latest crawl and quarantines unusable responses.

    Each record stores its crawl date and feed position, so a late-arriving page cannot overwrite
    a record with higher precedence.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.catalogue = self.change_log("catalogue", CATALOGUE_COLUMNS, self._winners)
        self.unusable = self.table("unusable", FEED_PAGES.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = (
            feed_records(batch_df, ["id", *FILM_VALUE_COLUMNS])
            .filter(col("id").isNotNull() & (col("title") != ""))
            .withColumns({"movie_id": col("id"), "first_seen": col("crawl_date")})
        )
        writes = [partial(self.catalogue.add, records, batch_id)]
        if self.unusable.progress() < batch_id:
            writes.append(
                partial(self.unusable.append, batch_df.filter(~is_usable()), batch_id)
            )
        execute_concurrently(self.spark, writes)

    @staticmethod
    def _winners(records: DataFrame) -> DataFrame:
        precedence = struct(-unix_date("crawl_date"), *order_in_crawl())
        record = struct("crawl_date", "category", *FILM_VALUE_COLUMNS, *ORDER_IN_FEED)
        return (
            records.groupBy("movie_id")
            .agg(
                min_by(record, precedence).alias("winner"),
                F.min("first_seen").alias("first_seen"),
            )
            .select("movie_id", "winner.*", "first_seen")
        )

    def result(self) -> DataFrame:
        return self.catalogue.read().drop(*ORDER_IN_FEED)


def run_stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log into the sessions and quarantine tables, and return their union."""
    dimensions = read_tables(spark, data_dir, USERS, MOVIES)
    job = SessionIngest(spark, allocate_scratch_folder(spark, "ingest"), *dimensions)
    return job.drain(stream_table(spark, data_dir, WATCH_SESSIONS))


def run_stream_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed pages into a catalogue of each film's latest values."""
    job = CatalogueUpsert(spark, allocate_scratch_folder(spark, "live-catalogue"))
    return job.drain(stream_table(spark, data_dir, FEED_PAGES))
