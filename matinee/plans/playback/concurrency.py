"""Compute session concurrency with a sweep-line algorithm over start and end events.

Each session covers the half-open interval [start, end). Sessions are never compared pairwise, so the
work stays linear even when many overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, struct, when

from matinee.functions.times import hour_start, minutes
from matinee.operators.running import with_running_aggregates
from matinee.operators.sizing import maybe_repartition, estimate_num_partitions
from matinee.operators.skew import apply_by_key
from matinee.plans.viewing import filter_not_null, deduplicate_sessions
from matinee.schemas import WATCH_SESSIONS
from matinee.sources.tables import read_table


def _compute_concurrency(
    sessions: DataFrame, keys: Sequence[str], by_hour: bool, tasks: int | None = None
) -> DataFrame:
    """Count active sessions per group at each ``instant`` when a session starts or ends.

    ``before`` and ``playing`` are the active counts just before and at that instant. ``previous`` is
    the group's preceding event time, and ``began`` is the latest start among the sessions that end.
    Set ``by_hour`` to split groups too large for one task into hourly buckets, and ``tasks`` to
    control the number of partitions.
    """
    start_time = col("watched_at")
    duration = col("watch_duration_mins")
    valid_sessions = maybe_repartition(
        sessions.filter(duration > 0), tasks, "session_id"
    )
    deduplicated = deduplicate_sessions(
        valid_sessions, [*keys, "watched_at"], ["watch_duration_mins"]
    )
    events = posexplode(array(start_time, start_time + minutes(duration))).alias(
        "is_end", "instant"
    )
    event_counts = (
        maybe_repartition(
            deduplicated.select(*keys, start_time, events), tasks, *keys, "instant"
        )
        .groupBy(*keys, "instant")
        .agg(
            count_if(col("is_end") == 0).alias("starts"),
            count_if(col("is_end") == 1).alias("ends"),
            F.max(when(col("is_end") == 1, start_time)).alias("began"),
        )
    )
    event_time = col("instant")
    delta = col("starts") - col("ends")
    aggs = {"before": (F.sum, delta), "previous": (F.max, event_time)}
    return (
        with_running_aggregates(
            event_counts,
            keys,
            event_time,
            hour_start(event_time) if by_hour else None,
            aggs,
            tasks=tasks,
        )
        .fillna(0, "before")
        .withColumn("playing", col("before") + delta)
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the number of sessions started each day and the peak concurrency at those start times."""
    event_time = col("instant")
    peak = F.min(struct(-col("playing"), event_time, "playing"))
    return (
        _compute_concurrency(
            sessions, [], by_hour=True, tasks=estimate_num_partitions(sessions)
        )
        .filter(col("starts") > 0)
        .groupBy(event_time.cast("date").alias("watch_date"))
        .agg(
            F.sum("starts").alias("started"),
            peak["playing"].alias("peak_sessions"),
            peak["instant"].alias("peak_at"),
        )
    )


def _summarise_session_overlaps(sessions: DataFrame, is_hot: bool) -> DataFrame:
    event_time = col("instant")
    # A session has no overlap if it was the only active one and no event fell between its start and end.
    is_non_overlapping = (col("before") == 1) & (col("began") == col("previous"))
    return (
        _compute_concurrency(sessions, ["user_id"], by_hour=is_hot)
        .groupBy("user_id")
        .agg(
            F.max("playing").alias("peak_sessions"),
            (F.sum("starts") - count_if(is_non_overlapping)).alias(
                "overlapping_sessions"
            ),
            F.min(when(col("playing") > 1, event_time)).alias("first_overlap_at"),
        )
        .filter(col("peak_sessions") > 1)
    )


def simultaneous_viewing(sessions: DataFrame) -> DataFrame:
    """Find accounts with concurrent sessions, which may indicate account sharing."""
    return apply_by_key(
        filter_not_null(sessions, "user_id"), "user_id", _summarise_session_overlaps
    )


def run_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent sessions per day."""
    return peak_concurrency(read_table(spark, data_dir, WATCH_SESSIONS))


def run_simultaneous_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potentially shared accounts based on overlapping sessions."""
    return simultaneous_viewing(read_table(spark, data_dir, WATCH_SESSIONS))
