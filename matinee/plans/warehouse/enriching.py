"""A denormalised session table for ad hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.labels import time_of_day
from matinee.functions.times import month_start
from matinee.operators.skew import lookup_join
from matinee.schemas import WATCH_SESSIONS, StarSchema
from matinee.sources.scratch import allocate_scratch_folder
from matinee.sources.tables import read_star

FILM_ATTRIBUTES = ("title", "genre", "vote_average")
VIEWER_ATTRIBUTES = ("age_group", "region")


def wide_sessions(star: StarSchema) -> DataFrame:
    """Return the deduplicated sessions, left-joined to their film and viewer attributes."""
    sessions = star.watch_sessions
    wide = sessions.select(*WATCH_SESSIONS.columns).distinct()
    wide = lookup_join(
        wide,
        star.users.select("user_id", *VIEWER_ATTRIBUTES),
        "user_id",
        "left",
        sessions,
    )
    wide = lookup_join(
        wide,
        star.movies.select("movie_id", *FILM_ATTRIBUTES),
        "movie_id",
        "left",
        sessions,
    )
    return wide.select(
        *WATCH_SESSIONS.columns,
        *FILM_ATTRIBUTES,
        *VIEWER_ATTRIBUTES,
        month_start(col("watched_at")).alias("month_start"),
        time_of_day(col("watch_hour")).alias("time_of_day"),
    )


def enrich_sessions(star: StarSchema, output_dir: str) -> DataFrame:
    """Write ``output_dir/wide_sessions`` partitioned by month, and return the whole table.

    Dynamic partition overwrite replaces only the months present in the input, so a single month can
    be reprocessed. Sessions with a null timestamp go to a separate partition.
    """
    path = f"{output_dir}/wide_sessions"
    wide = wide_sessions(star)
    writer = wide.hint("rebalance", "month_start").write.partitionBy("month_start")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return (
        wide.sparkSession.read.schema(wide.schema).parquet(path).select(*wide.columns)
    )


def run_enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessions enriched with film and viewer attributes, partitioned by month."""
    return enrich_sessions(
        read_star(spark, data_dir), allocate_scratch_folder(spark, "enriched")
    )
