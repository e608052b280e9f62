"""The input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.times import calendar_columns
from matinee.schemas import MOVIES, USERS, WATCH_SESSIONS, StarSchema, Table

DEFAULT_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(*read_tables(spark, data_dir, MOVIES, USERS, WATCH_SESSIONS))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files, reading at most ``batch_bytes`` (but at least one file) per micro-batch."""
    # The file source requires a directory unless given a glob, which can also match a single file.
    pattern = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, a file more than a week older than the newest one would be skipped silently.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def save_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` and return a DataFrame that reads the written files."""
    rows.write.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def with_calendar_names(star: StarSchema) -> StarSchema:
    """Add weekday and month name columns to the sessions, unless already present."""
    sessions = star.watch_sessions
    if "watch_month" in sessions.columns:
        return star
    return star._replace(
        watch_sessions=sessions.withColumns(calendar_columns(sessions["watched_at"]))
    )


def register_views(star: StarSchema) -> None:
    """Register the three tables as temporary views for use from ``spark.table`` and SQL."""
    for name, df in with_calendar_names(star)._asdict().items():
        df.createOrReplaceTempView(name)
