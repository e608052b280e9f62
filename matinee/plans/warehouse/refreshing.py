"""Full refresh from feed pages to a report, checkpointed so that a restart skips completed stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date, when, xxhash64

from matinee.operators.constraints import repeated_keys
from matinee.operators.reshape import conform_to_schema
from matinee.operators.sizing import smaller_tasks
from matinee.operators.skew import fits_broadcast
from matinee.plans.catalogue.cleaning import clean_catalogue
from matinee.plans.feeds.extract import extract_distinct_records
from matinee.plans.reports.standard import compute_weighted_mean_rating
from matinee.plans.viewing import sums, with_watch_totals
from matinee.plans.warehouse.loading import is_loaded, with_session_outcome
from matinee.plans.warehouse.preparing import prepare_sessions
from matinee.schemas import (
    FEED_PAGES,
    FILM_FIELDS,
    STAR_TABLES,
    STORED_MOVIES,
    STORED_SESSIONS,
    USERS,
    WATCH_SESSIONS,
    StarSchema,
    Table,
    ddl,
)
from matinee.session import execute_concurrently
from matinee.sources import files
from matinee.sources.feeds import order_in_crawl
from matinee.sources.scratch import allocate_scratch_folder
from matinee.sources.stored import QUARANTINE_PARTITION
from matinee.sources.tables import read_tables
from matinee.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Parquet can store the arrival order as a struct, which avoids assigning row numbers.
_SOURCE_ORDER_TYPE = "struct<age int, feed int, category string, page int, response_id bigint, position int>"
EXTRACT_COLUMNS = {
    "source_order": _SOURCE_ORDER_TYPE,
    "category": "string",
    **FILM_FIELDS,
    "release_date": "date",
}
QUARANTINE_COLUMNS = {**STORED_SESSIONS.columns, "outcome": "string"}
REPORT_COLUMNS = {
    "genre": "string",
    "films": "bigint",
    "total_watches": "bigint",
    "avg_rating": "double",
}


class PrimaryKeyViolationError(RuntimeError):
    """A primary key has null or duplicate values, so the stored tables were not replaced."""


@dataclass(frozen=True)
class StageCheckpoints:
    """Checkpointed stage outputs, each with a marker file identifying the input it was built from."""

    spark: SparkSession
    folder: str

    def run(
        self,
        name: str,
        columns: dict[str, str],
        build: Callable[[], DataFrame],
        fingerprint: object,
    ) -> DataFrame:
        """Build and checkpoint a stage, unless a checkpoint with the same input ``fingerprint`` exists."""
        if files.exists(self.spark, self._mark(name, fingerprint)):
            log.info("Stage %s is already done.", name)
        else:
            self._write(name, columns, build())
            files.create_text(self.spark, self._mark(name, fingerprint), "")
        return self._read(name, columns)

    def run_on(
        self,
        name: str,
        columns: dict[str, str],
        build: Callable[[DataFrame], DataFrame],
        df: DataFrame,
    ) -> DataFrame:
        """Like ``run``, using a checksum of the input ``df`` as the fingerprint.

        The first run has no checkpoint to compare against, so the checksum is computed during the write.
        """
        checksum_aggs = _build_checksum_aggregates(df)
        if files.exists(self.spark, f"{self.folder}/{name}"):
            return self.run(
                name, columns, partial(build, df), tuple(df.agg(*checksum_aggs).first())
            )
        observation = Observation()
        self._write(name, columns, build(df.observe(observation, *checksum_aggs)))
        try:
            fingerprint = tuple(observation.get.values())
        except Py4JJavaError:
            # Spark loses metrics observed upstream of a shuffle that turns out to be empty.
            fingerprint = tuple(df.agg(*checksum_aggs).first())
        files.create_text(self.spark, self._mark(name, fingerprint), "")
        return self._read(name, columns)

    def _mark(self, name: str, fingerprint: object) -> str:
        return f"{self.folder}/{name}/_FROM_{hashlib.sha256(repr(fingerprint).encode()).hexdigest()}"

    def _write(self, name: str, columns: dict[str, str], df: DataFrame) -> None:
        conform_to_schema(df, columns).write.parquet(
            f"{self.folder}/{name}", mode="overwrite"
        )

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(ddl(columns)).parquet(f"{self.folder}/{name}")


def _build_checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a checksum of ``df`` that is independent of row order."""
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("hashes"),
    ]


def _list_stage_files(*stages: DataFrame) -> list[str]:
    """Return the file names of checkpointed stages. They change whenever a stage is rebuilt."""
    return sorted(path.rpartition("/")[2] for df in stages for path in df.inputFiles())


def _newest_first(pages: DataFrame) -> DataFrame:
    sort_key = struct(-unix_date("crawl_date"), *order_in_crawl())
    return extract_distinct_records(pages).withColumn("source_order", sort_key)


def _load_warehouse(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Validate the primary keys, replace the stored tables and return the rejected sessions."""
    checks = [
        repeated_keys(df, table.key).isEmpty for df, table in zip(star, STAR_TABLES)
    ]
    for table, is_valid in zip(
        STAR_TABLES, execute_concurrently(warehouse.spark, checks)
    ):
        if not is_valid:
            raise PrimaryKeyViolationError(
                f"{table.name}.{table.key} has null or repeated values."
            )
    # The final join's tasks also sort the rejected sessions for the write, so use smaller partitions.
    with smaller_tasks(warehouse.spark, 2):
        sessions = with_session_outcome(star.watch_sessions, star.users, star.movies)
    if fits_broadcast(star.users.select("user_id")) and fits_broadcast(
        star.movies.select("movie_id")
    ):
        # There is no shuffle to recompute, and a second scan avoids sorting and rewriting rejected sessions.
        warehouse.reload(star._replace(watch_sessions=sessions.filter(is_loaded())))
        return sessions.filter(~is_loaded())
    loaded_cols = (
        when(is_loaded(), col(name)).alias(name) for name in STORED_SESSIONS.columns
    )
    flagged = sessions.select(
        *loaded_cols, when(~is_loaded(), struct("*")).alias(QUARANTINE_PARTITION)
    )
    return warehouse.reload(star._replace(watch_sessions=flagged))


def genre_overview(star: StarSchema) -> DataFrame:
    """Return the film count, total watches and watch-weighted mean rating for each catalogue genre."""
    return (
        with_watch_totals(star.movies, star.watch_sessions)
        .withColumnRenamed("watches", "total_watches")
        .groupBy("genre")
        .agg(
            count("*").alias("films"),
            *sums("total_watches"),
            compute_weighted_mean_rating().alias("avg_rating"),
        )
    )


def refresh_warehouse(
    pages: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    warehouse: Warehouse,
    run_folder: str,
) -> DataFrame:
    """Extract, transform, load and report, resuming from any checkpoints in ``run_folder``.

    A stage and its downstream stages are rerun if its input has changed since it was checkpointed.
    Each film takes its values from the latest crawl that lists it. Length limits are not enforced on
    films or viewers. Sessions referencing an unknown film or viewer go to ``run_folder/quarantine``.
    """
    stages = StageCheckpoints(warehouse.spark, run_folder)
    warehouse = warehouse.without_limits()

    def build_movies() -> DataFrame:
        raw = stages.run_on("extract", EXTRACT_COLUMNS, _newest_first, pages)
        return stages.run(
            STORED_MOVIES.name,
            STORED_MOVIES.columns,
            partial(clean_catalogue, raw),
            _list_stage_files(raw),
        )

    def transform(
        table: Table, df: DataFrame, prepare: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return stages.run_on(table.name, table.columns, prepare, df)

    build_users = partial(transform, USERS, users, lambda df: df)
    build_sessions = partial(transform, STORED_SESSIONS, sessions, prepare_sessions)
    star = StarSchema(
        *execute_concurrently(
            warehouse.spark, [build_movies, build_users, build_sessions]
        )
    )
    # The quarantine is written after the tables are loaded, so its checkpoint also marks the load complete.
    load = partial(_load_warehouse, star, warehouse)
    stages.run(
        "quarantine",
        QUARANTINE_COLUMNS,
        load,
        (warehouse.location, _list_stage_files(*star)),
    )
    stored = warehouse.read()
    return stages.run(
        "report",
        REPORT_COLUMNS,
        partial(genre_overview, stored),
        _list_stage_files(*stored),
    )


def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh from the feed pages and return the genre overview."""
    inputs = read_tables(spark, data_dir, FEED_PAGES, USERS, WATCH_SESSIONS)
    return refresh_warehouse(
        *inputs, Warehouse.in_scratch(spark), allocate_scratch_folder(spark, "refresh")
    )
