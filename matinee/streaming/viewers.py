"""Per-viewer streaming state: sittings and the continue-watching list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, floor, greatest, lit, minute

from matinee.functions.times import hour_start, minutes, month_start
from matinee.operators.ranking import first_per_key
from matinee.operators.reshape import union_by_name
from matinee.plans.viewing import filter_not_null, sums
from matinee.schemas import WATCH_SESSIONS
from matinee.sources.scratch import allocate_scratch_folder, staged
from matinee.sources.tables import stream_table
from matinee.streaming.job import DistinctSessionJob, StreamJob

SITTING_COLUMNS = {
    "user_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "sessions": "bigint",
    "total_mins": "bigint",
}
WATCH_PROGRESS_KEY = ("user_id", "movie_id")
RECENCY_COLUMNS = ("watched_at", "session_id")
WATCH_PROGRESS_COLUMNS = {
    name: WATCH_SESSIONS.columns[name]
    for name in (
        *WATCH_PROGRESS_KEY,
        "session_id",
        "watched_at",
        "watch_duration_mins",
        "completed",
    )
}


def merge_sittings(sittings: DataFrame, max_gap_mins: int) -> DataFrame:
    """Merge each viewer's sittings that overlap or are at most ``max_gap_mins`` apart.

    Sittings that start within that gap of each other always merge, so they are pre-aggregated into time
    buckets. This bounds each viewer's window partition by the time range, however active the account is.
    """
    start = col("started_at")
    aggregates = [
        F.min(start).alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *sums("sessions", "total_mins"),
    ]
    user_window = Window.partitionBy("user_id").orderBy(start)
    latest_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sittings.groupBy(
            "user_id", hour_start(start), floor(minute(start) / max_gap_mins)
        )
        .agg(*aggregates)
        .withColumn("after_pause", start > latest_end + minutes(max_gap_mins))
        .withColumn("sitting", count_if("after_pause").over(user_window))
        .groupBy("user_id", "sitting")
        .agg(*aggregates)
        .drop("sitting")
    )


class SittingSessioniser(DistinctSessionJob):
    """Groups each viewer's sessions into sittings. A late session may extend or merge existing sittings."""

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_mins: int = 30
    ) -> None:
        super().__init__(spark, folder)
        self.pause_mins = max_gap_mins
        # A sitting that has been merged with others is retracted by appending a copy with a count of -1.
        month = month_start(col("started_at"))
        columns = {**SITTING_COLUMNS, "count": "bigint"}
        self.sittings = self.tally("sittings", columns, list(SITTING_COLUMNS), month)

    def narrow(self, stream: DataFrame) -> DataFrame:
        duration_mins = greatest("watch_duration_mins", lit(0))
        return filter_not_null(stream, "user_id", "watched_at").select(
            "session_id",
            "user_id",
            col("watched_at").alias("started_at"),
            (col("watched_at") + minutes(duration_mins)).alias("ended_at"),
            lit(1).alias("sessions"),
            duration_mins.alias("total_mins"),
        )

    def apply_new(self, sessions: DataFrame, batch_id: int) -> None:
        max_gap = minutes(self.pause_mins)
        user_bounds = sessions.groupBy("user_id").agg(
            (F.min("started_at") - max_gap).alias("earliest"),
            (F.max("ended_at") + max_gap).alias("latest"),
        )
        with staged(user_bounds, "reach") as user_bounds, staged(
            self._within(user_bounds), "sittings"
        ) as previous_df:
            merged_df = merge_sittings(
                union_by_name([previous_df, sessions]), self.pause_mins
            )
            changes = union_by_name(
                [
                    previous_df.withColumn("count", lit(-1)),
                    merged_df.withColumn("count", lit(1)),
                ]
            )
            self.sittings.add(changes, batch_id)

    def _within(self, user_bounds: DataFrame) -> DataFrame:
        """Return stored sittings that overlap their viewer's time bounds and may merge with new sessions."""

        def overlaps(earliest: Column, latest: Column) -> Column:
            return (col("ended_at") >= earliest) & (col("started_at") <= latest)

        # Use the batch-wide bounds as literals, so that predicate pushdown can skip files outside them.
        batch_bounds = user_bounds.agg(
            F.min("earliest").cast("string"), F.max("latest").cast("string")
        ).first()
        candidates = self.sittings.table.read().filter(
            overlaps(*(lit(ts).cast("timestamp_ntz") for ts in batch_bounds))
        )
        overlapping_df = candidates.join(user_bounds, "user_id").filter(
            overlaps(col("earliest"), col("latest"))
        )
        return self.sittings.resolve(overlapping_df.select(*candidates.columns))

    def result(self) -> DataFrame:
        return self.sittings.read().drop("count")


def _get_latest_per_viewer_film(sessions: DataFrame) -> DataFrame:
    return first_per_key(
        sessions, WATCH_PROGRESS_KEY, [desc(name) for name in RECENCY_COLUMNS]
    )


class ContinueWatching(StreamJob):
    """Tracks, for each viewer, the films whose latest session is not completed.

    The latest session of a completed film is retained in state but excluded from the result. This
    prevents an older, late-arriving session from putting the film back on the list.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.shelf = self.change_log(
            "shelf", WATCH_PROGRESS_COLUMNS, _get_latest_per_viewer_film
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, *WATCH_PROGRESS_KEY, "watched_at").select(
            *WATCH_PROGRESS_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.shelf.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.shelf.read()
            .filter(~col("completed").eqNullSafe(True))
            .drop("completed")
        )


def run_stream_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log into sittings, which are periods of continuous viewing."""
    job = SittingSessioniser(spark, allocate_scratch_folder(spark, "sittings"))
    return job.drain(stream_table(spark, data_dir, WATCH_SESSIONS))


def run_stream_continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session log into each viewer's continue-watching list."""
    job = ContinueWatching(spark, allocate_scratch_folder(spark, "shelves"))
    return job.drain(stream_table(spark, data_dir, WATCH_SESSIONS))
