"""Session log transformations shared across analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from matinee.functions.numbers import sum_or_zero
from matinee.functions.times import month_start
from matinee.operators.ranking import first_per_key
from matinee.operators.sizing import repartition_if_large
from matinee.operators.skew import apply_by_key, lookup_join


def deduplicate_sessions(
    sessions: DataFrame,
    required_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the id and given columns, drop rows with nulls in ``required_columns``, and deduplicate.

    Rows that share a session id are exact duplicates. Partial aggregation removes them before the
    shuffle, so heavily duplicated sessions do not cause skew.
    """
    selected = sessions.select("session_id", *required_columns, *extra_columns)
    return filter_not_null(selected, *required_columns).distinct()


def prepare_sessions_for_write(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions and range-partition them by id.

    Ids increase over time, so each task writes to few month partitions and id lookups can skip most files.
    """
    return apply_by_key(
        sessions, "session_id", lambda df, _: df.distinct(), in_ranges=True
    )


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each session in an update batch."""
    return first_per_key(updates, ["session_id"], [desc("update_no")])


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def watch_date() -> Column:
    return col("watched_at").cast("date").alias("watch_date")


def get_distinct_viewer_days(sessions: DataFrame) -> DataFrame:
    """Return distinct pairs of user id and session start date."""
    return (
        filter_not_null(sessions, "user_id", "watched_at")
        .select("user_id", watch_date())
        .distinct()
    )


def get_distinct_viewer_months(sessions: DataFrame) -> DataFrame:
    """Return distinct pairs of user id and session start month."""
    month = month_start(col("watched_at")).alias("month_start")
    return (
        filter_not_null(sessions, "user_id", "watched_at")
        .select("user_id", month)
        .distinct()
    )


def get_distinct_viewer_films(sessions: DataFrame) -> DataFrame:
    """Return distinct pairs of user id and movie id."""
    keys = "user_id", "movie_id"
    return repartition_if_large(
        filter_not_null(sessions, *keys).select(*keys), *keys
    ).distinct()


def with_genre(
    sessions: DataFrame, movies: DataFrame, skew_source: DataFrame | None = None
) -> DataFrame:
    """Inner-join sessions to their movie's genre. ``skew_source`` is the table the sessions came from."""
    return lookup_join(
        sessions, movies.select("movie_id", "genre"), "movie_id", skew=skew_source
    )


def build_session_aggregates(count: str = "sessions") -> list[Column]:
    """Build the standard session aggregates. A null ``completed`` flag counts as not completed."""
    return [
        F.count("*").alias(count),
        count_if("completed").alias("completed_count"),
        sum_or_zero("watch_duration_mins").alias("total_mins"),
    ]


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def with_watch_totals(movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``watches``, ``completed_count`` and ``total_mins`` to each movie, with 0 if unwatched."""
    totals = sessions.groupBy("movie_id").agg(*build_session_aggregates("watches"))
    return movies.join(totals, "movie_id", "left").fillna(0, totals.columns[1:])
