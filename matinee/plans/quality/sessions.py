"""Session log monitoring: data quality checks, late-arriving data and the impact of update batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    get,
    greatest,
    hour,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from matinee.operators.constraints import flag_orphans
from matinee.operators.ranking import first_per_key, number_sorted, with_group_total
from matinee.plans.viewing import (
    filter_not_null,
    latest_versions,
    sums,
    watch_date,
    deduplicate_sessions,
)
from matinee.schemas import MOVIES, SESSION_UPDATES, USERS, WATCH_SESSIONS, StarSchema
from matinee.sources.tables import read_star, read_table, read_tables

_SESSIONS_PER_STRETCH = 2**16


def check_session_log_health(
    star: StarSchema, max_duration_mins: int = 24 * 60
) -> DataFrame:
    """Count distinct sessions, duplicate rows and failures of each quality check per day.

    Failures that start on a specific day suggest a release or an outage. Null dates form one group.
    """
    sessions = star.watch_sessions
    deduplicated = sessions.groupBy(*sessions.columns).agg(
        (count("*") - 1).alias("copies")
    )

    def is_null_or_out_of_range(name: str, lower: int, upper: int) -> Column:
        return col(name).isNull() | ~col(name).between(lower, upper)

    failure_conditions = {
        "no_viewer": col("user_id").isNull(),
        "unknown_viewer": col("orphan_user_id"),
        "no_film": col("movie_id").isNull(),
        "unknown_film": col("orphan_movie_id"),
        "bad_duration": is_null_or_out_of_range(
            "watch_duration_mins", 1, max_duration_mins
        ),
        "bad_hour": is_null_or_out_of_range("watch_hour", 0, 23),
    }
    return (
        flag_orphans(
            deduplicated,
            {USERS.key: star.users, MOVIES.key: star.movies},
            skew=sessions,
        )
        .groupBy(watch_date())
        .agg(
            count("*").alias("sessions"),
            *sums("copies"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def late_arrivals(sessions: DataFrame, lookback_rows: int = 14) -> DataFrame:
    """Count sessions by days late, to show how long daily totals keep changing.

    Ids are assigned on arrival, so the arrival date is estimated as the median date of a session and
    the ``lookback_rows`` sessions before it. The median is robust to a few incorrect clocks.
    """
    event_date = col("watch_date")
    row_number = col("place")
    session_dates = deduplicate_sessions(
        sessions.select("session_id", watch_date()), ["watch_date"]
    )
    numbered = number_sorted(session_dates.orderBy("session_id"), "place")
    # Replicate each bucket's last sessions into the next bucket so its lookback windows are complete.
    own_bucket, overlap_bucket = (
        floor((row_number + offset) / max(_SESSIONS_PER_STRETCH, lookback_rows))
        for offset in (0, lookback_rows)
    )
    lookback_window = (
        Window.partitionBy("stretch").orderBy(row_number).rowsBetween(-lookback_rows, 0)
    )
    arrival_date = get("days", shiftright(size("days") - 1, 1))
    return (
        numbered.withColumn("stretch", explode(sequence(own_bucket, overlap_bucket)))
        .withColumn("days", sort_array(collect_list(event_date).over(lookback_window)))
        .filter(col("stretch") == own_bucket)
        .groupBy(
            datediff(greatest(arrival_date, event_date), event_date).alias("days_late")
        )
        .agg(count("*").alias("sessions"))
        .withColumn("share", col("sessions") / numbered.count())
        .orderBy("days_late")
    )


def estimate_regional_clock_offsets(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each region's most common offset of local time from log time, from -11 to 12 hours.

    Hourly reports use local time and daily reports use log time. ``share`` is the fraction of the region's
    rows that match the offset; a low share means the two cannot be reliably converted for that region.
    """
    offset_hours = pmod(col("watch_hour") - hour("watched_at") + 11, lit(24)) - 11
    offset_counts = (
        filter_not_null(sessions, "watched_at")
        .filter(col("watch_hour").between(0, 23))
        .groupBy("user_id", offset_hours.alias("offset_hours"))
        .agg(count("*").alias("agreeing"))
        .join(users, "user_id")
        .groupBy("region", "offset_hours")
        .agg(*sums("agreeing"))
    )
    top_offsets = first_per_key(
        offset_counts, ["region"], [desc("agreeing"), "offset_hours"]
    )
    share = (col("agreeing") / col("sessions")).alias("share")
    with_totals = with_group_total(
        top_offsets, offset_counts, ["region"], "agreeing", "sessions"
    )
    return with_totals.select("region", "offset_hours", "sessions", share)


def summarise_delivery_changes(sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the existing values that an update batch would fill, clear or alter, per column.

    Run this before a merge: a column dropped upstream shows up as a spike in cleared values.
    """
    value_columns = [
        name for name in WATCH_SESSIONS.columns if name != WATCH_SESSIONS.key
    ]

    def classify_change(name: str) -> Column:
        old, new = col(name), col("new")[name]
        change_type = (
            when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("altered")
        )
        return when(~old.eqNullSafe(new), change_type).alias(name)

    latest_updates = latest_versions(updates).select(
        "session_id", struct(*value_columns).alias("new")
    )
    return (
        sessions.dropDuplicates(["session_id"])
        .join(latest_updates, "session_id")
        .select(*map(classify_change, value_columns))
        .unpivot([], value_columns, "column_name", "change")
        .filter(col("change").isNotNull())
        .groupBy("column_name", "change")
        .agg(count("*").alias("sessions"))
    )


def run_session_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicates, orphaned keys and invalid values."""
    return check_session_log_health(read_star(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of session arrival delays."""
    return late_arrivals(read_table(spark, data_dir, WATCH_SESSIONS))


def run_regional_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's offset from log time."""
    return estimate_regional_clock_offsets(
        *read_tables(spark, data_dir, WATCH_SESSIONS, USERS)
    )


def run_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how an update batch would change existing values, per column."""
    return summarise_delivery_changes(
        *read_tables(spark, data_dir, WATCH_SESSIONS, SESSION_UPDATES)
    )
