"""Incremental loads that apply update batches to stored tables without a full reload.

Each job is atomic and idempotent, so an interrupted job can be recovered by rerunning it. The stored
``action`` column records whether a row was inserted or updated since the table was loaded.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from matinee.functions.times import calendar_columns, month_start
from matinee.operators.merge import (
    INSERTED,
    UNCHANGED,
    derive_change_action,
    is_newer,
    get_new_rows,
    with_previous,
)
from matinee.operators.ranking import first_per_key
from matinee.operators.reshape import conform_to_schema, union_by_name
from matinee.operators.sizing import (
    maybe_repartition,
    repartition_if_large,
    estimate_num_partitions,
)
from matinee.operators.skew import apply_by_key, fits_broadcast
from matinee.plans.catalogue.cleaning import prepare_films, with_tiers
from matinee.plans.viewing import (
    filter_not_null,
    latest_versions,
    build_session_aggregates,
    prepare_sessions_for_write,
    watch_date,
)
from matinee.schemas import MOVIES, RAW_MOVIES, SESSION_UPDATES, WATCH_SESSIONS
from matinee.sources.scratch import materialise, staged
from matinee.sources.stored import StoredTable
from matinee.sources.tables import read_table
from matinee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPSERT_COLUMNS = ("title", "vote_average", "vote_count", "popularity")
TOTALS_COLUMNS = {
    "watch_date": "date",
    "movie_id": "bigint",
    "sessions": "bigint",
    "completed_count": "bigint",
    "total_mins": "bigint",
}


class AppendCounts(NamedTuple):
    appended: int
    skipped: int


def get_daily_totals_table(warehouse: Warehouse) -> StoredTable:
    month = month_start(col("watch_date"))
    return StoredTable(
        warehouse.spark, f"{warehouse.location}/daily_totals", TOTALS_COLUMNS, month
    )


def initialise_table(table: StoredTable, df: DataFrame) -> StoredTable:
    """Create the table from ``df``, without cleaning the rows, unless it already exists."""
    if not table.exists():
        table.replace(conform_to_schema(df, table.columns))
    return table


def _conform_sessions(sessions: DataFrame, table: StoredTable) -> DataFrame:
    return conform_to_schema(
        sessions.withColumns(calendar_columns(col("watched_at"))), table.columns
    )


def append_new_sessions(table: StoredTable, updates: DataFrame) -> AppendCounts:
    """Append the earliest version of each session not already in the table; skip all other rows."""
    first_versions = apply_by_key(
        updates,
        "session_id",
        lambda df, _: first_per_key(df, ["session_id"], ["update_no"]),
    )
    with staged(
        get_new_rows(table.read(), first_versions, "session_id"), "new-sessions"
    ) as new_sessions:
        if appended := new_sessions.count():
            table.append(
                _conform_sessions(
                    new_sessions.withColumn("action", lit(INSERTED)), table
                )
            )
    counts = AppendCounts(appended, updates.count() - appended)
    log.info("Appended %d sessions and skipped %d delivered rows.", *counts)
    return counts


def _exclude_replaced_sessions(existing: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the existing sessions that are not in ``ids``, shuffling them at most once."""
    if not fits_broadcast(ids):
        # Slightly smaller partitions leave each task memory for the ids as well as the rows it writes.
        growth = 1.25
        ids = maybe_repartition(
            ids, estimate_num_partitions(existing, growth), "session_id"
        ).hint("shuffle_hash")
        existing = repartition_if_large(existing, "session_id", growth=growth)
    # The optimiser would push an anti join below the repartition, shuffling the sessions twice.
    flagged = existing.join(
        ids.withColumn("_replaced", lit(True)), "session_id", "left"
    )
    return flagged.filter(col("_replaced").isNull()).drop("_replaced")


def upsert_sessions(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each session in ``updates`` and return the table.

    Each session stores its ``update_no``, so batches may arrive out of order. Only month partitions
    containing a superseded row are rewritten. New rows for other months are appended.
    """
    newer = with_previous(table.read(), latest_versions(updates), "session_id").filter(
        is_newer("update_no")
    )
    with staged(
        newer.withColumn("action", derive_change_action(WATCH_SESSIONS.columns)),
        "changes",
    ) as changes:
        matched = filter_not_null(changes, "previous")
        affected_months = table.partitions_of(matched.select("previous.*"))
        retained = _exclude_replaced_sessions(
            table.read(affected_months), matched.select("session_id")
        )
        table.replace(
            retained.unionByName(_conform_sessions(changes, table)), affected_months
        )
    return table.read().fillna(UNCHANGED, "action")


def upsert_catalogue(table: StoredTable, raw_movies: DataFrame) -> DataFrame:
    """Update titles and scores from an extract, insert its new films, and return the table.

    Existing films keep their other columns, as the stored genre may be more accurate than the one
    inferred from the feed. Tiers depend on the scores, so they are recomputed for all films.
    """
    existing = table.read()
    previous = col("previous")
    incoming = conform_to_schema(
        prepare_films(raw_movies.drop("genre_ids")), MOVIES.columns
    )
    preserved_columns = {
        name: when(previous.isNull(), col(name)).otherwise(previous[name])
        for name in MOVIES.columns.keys() - UPSERT_COLUMNS
    }
    changes = with_previous(existing, incoming, "movie_id").withColumns(
        preserved_columns
    )
    changes = changes.withColumn("action", derive_change_action(UPSERT_COLUMNS)).drop(
        "previous"
    )
    merged = materialise(
        union_by_name([existing.join(incoming, "movie_id", "left_anti"), changes]),
        "catalogue",
    )
    table.replace(with_tiers(merged))
    return table.read().fillna(UNCHANGED, "action")


def refresh_daily_totals(totals: StoredTable, sessions: StoredTable) -> DataFrame:
    """Incrementally refresh and return the session, completion and minute totals per day and film.

    The totals table tracks the last sessions version it processed, and months changed since then are
    recomputed. The result is correct after any number of update batches, reloads or interrupted runs.
    """
    if changed_months := sessions.changed_since(totals.progress()):
        df = sessions.read(changed_months).select("*", watch_date())
        keys = ("watch_date", "movie_id")
        aggregated = (
            repartition_if_large(df, *keys)
            .groupBy(*keys)
            .agg(*build_session_aggregates())
        )
        totals.replace(aggregated, changed_months, sessions.version())
    return totals.read()


def initialise_session_table(warehouse: Warehouse, data_dir: str) -> StoredTable:
    """Initialise a new warehouse's session table with the deduplicated sessions from ``data_dir``."""
    sessions = read_table(warehouse.spark, data_dir, WATCH_SESSIONS)
    return initialise_table(warehouse.sessions, prepare_sessions_for_write(sessions))


def run_append_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions, append new ones from the update batch, and return the table."""
    table = initialise_session_table(Warehouse.in_scratch(spark), data_dir)
    append_new_sessions(table, read_table(spark, data_dir, SESSION_UPDATES))
    return table.read().select(
        *WATCH_SESSIONS.columns, col("action").isNotNull().alias("appended")
    )


def run_upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions, upsert the update batch, and return the table."""
    table = initialise_session_table(Warehouse.in_scratch(spark), data_dir)
    merged = upsert_sessions(table, read_table(spark, data_dir, SESSION_UPDATES))
    return merged.select(*WATCH_SESSIONS.columns, "action")


def run_upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, upsert the extract into it, and return the table."""
    table = initialise_table(
        Warehouse.in_scratch(spark).movies, read_table(spark, data_dir, MOVIES)
    )
    merged = upsert_catalogue(table, read_table(spark, data_dir, RAW_MOVIES))
    return merged.select(
        "movie_id",
        "title",
        "genre",
        "vote_average",
        "vote_count",
        "popularity",
        "action",
    )


def run_refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals per film, refresh them after applying the update batch, and return them."""
    warehouse = Warehouse.in_scratch(spark)
    sessions = initialise_session_table(warehouse, data_dir)
    totals = get_daily_totals_table(warehouse)
    refresh_daily_totals(totals, sessions)
    upsert_sessions(sessions, read_table(spark, data_dir, SESSION_UPDATES))
    return refresh_daily_totals(totals, sessions)
