"""Warehouse maintenance: incremental loads, backfills and account erasure."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from matinee.operators.constraints import orphan_counts
from matinee.operators.reshape import union_by_name
from matinee.operators.skew import lookup_join
from matinee.plans.reports.publishing import publish_reports
from matinee.plans.viewing import prepare_sessions_for_write
from matinee.plans.warehouse.deliveries import (
    initialise_table,
    initialise_session_table,
    upsert_catalogue,
    upsert_sessions,
)
from matinee.plans.warehouse.deriving import (
    backfill_derived_columns,
    with_derived_columns,
)
from matinee.schemas import MOVIES, RAW_MOVIES, SESSION_UPDATES, USERS, WATCH_SESSIONS
from matinee.session import execute_concurrently
from matinee.sources.scratch import allocate_scratch_folder, staged
from matinee.sources.stored import StoredTable
from matinee.sources.tables import read_star, read_table, read_tables
from matinee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_after_deliveries(
    warehouse: Warehouse, raw_movies: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert a film extract and session updates, republish all reports and return their control totals."""
    upserts = [
        partial(upsert_catalogue, warehouse.movies, raw_movies),
        partial(upsert_sessions, warehouse.sessions, updates),
    ]
    execute_concurrently(warehouse.spark, upserts)
    return publish_reports(warehouse.read(), output_dir)


class ErasureResult(NamedTuple):
    """Erasure counts, plus superseded folders from earlier runs that may still contain the user ids."""

    accounts: int
    sessions: int
    folders_to_remove: list[str]


def erase_closed_accounts(table: StoredTable, users: DataFrame) -> ErasureResult:
    """Set ``user_id`` to null in every stored session whose account is not in ``users``.

    Affected month partitions are rewritten, and this process's own superseded files are deleted. The
    library never deletes files written by an earlier run, so the erasure is complete only once the
    caller has deleted ``folders_to_remove``.
    """
    with staged(
        orphan_counts(table.read(), "user_id", users), "closed-accounts"
    ) as closed:
        counts = closed.agg(count("*"), coalesce(F.sum("count"), lit(0))).first()
        if counts[0]:
            months = table.partitions_of(
                lookup_join(table.read(), closed, "user_id", "left_semi")
            )
            joined = lookup_join(table.read(months), closed, "user_id", "left")
            is_closed = col("count") > 0
            anonymised_columns = {
                "user_id": when(is_closed, None).otherwise(col("user_id")),
                "erased": coalesce(is_closed, "erased"),
            }
            table.replace(joined.withColumns(anonymised_columns), months)
    log.info("Erased %d closed accounts from %d sessions.", *counts)
    return ErasureResult(*counts, table.reclaim())


def _read_published_genre_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    # A struct join key makes the join null-safe, so rows with a null genre also match.
    popularity, completion = (
        spark.read.parquet(f"{output_dir}/{name}").withColumn("key", struct("genre"))
        for name in ("genre_popularity", "completion_by_genre")
    )
    joined = popularity.join(completion.select("key", "completed_count"), "key")
    return joined.select("genre", "total_watches", "completed_count", "avg_rating")


def run_report_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published metrics for each genre before and after the incremental load."""
    warehouse = Warehouse.in_scratch(spark).without_limits()
    output_dir = allocate_scratch_folder(spark, "reports")
    star = read_star(spark, data_dir)
    star = star._replace(watch_sessions=prepare_sessions_for_write(star.watch_sessions))
    warehouse.reload(star, with_derived_columns)
    publish_reports(warehouse.read(), f"{output_dir}/before")
    raw_movies, updates = read_tables(spark, data_dir, RAW_MOVIES, SESSION_UPDATES)
    report_after_deliveries(warehouse, raw_movies, updates, f"{output_dir}/after")
    return union_by_name(
        _read_published_genre_reports(spark, f"{output_dir}/{stage}").select(
            lit(stage).alias("stage"), "*"
        )
        for stage in ("before", "after")
    )


def run_backfill_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load films and sessions as is, then backfill and return their derived columns."""
    warehouse = Warehouse.in_scratch(spark).without_limits()
    initialise_table(warehouse.movies, read_table(spark, data_dir, MOVIES))
    initialise_session_table(warehouse, data_dir)
    movies, _, sessions = backfill_derived_columns(warehouse)
    return union_by_name(
        df.select(
            lit(table.name).alias("table_name"), col(table.key).alias("row_key"), "*"
        ).drop(*table.columns)
        for table, df in ((MOVIES, movies), (WATCH_SESSIONS, sessions))
    )


def run_erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions, anonymise those of closed accounts, and return the table."""
    table = initialise_session_table(Warehouse.in_scratch(spark), data_dir)
    erase_closed_accounts(table, read_table(spark, data_dir, USERS))
    return (
        table.read().select(*WATCH_SESSIONS.columns, "erased").fillna(False, "erased")
    )
