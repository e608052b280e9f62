"""Approximate distinct viewer counts from sketches that merge across groups without rescanning the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from matinee.functions.times import month_start
from matinee.operators.ranking import number_sorted
from matinee.plans.viewing import filter_not_null, with_genre
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.scratch import allocate_scratch_folder
from matinee.sources.tables import read_tables, save_parquet

# 2**14 registers or entries in a sketch give a standard error below one percent.
SKETCH_BITS = 14


def viewer_sketches(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user ids, at most 16 kB, per genre and month."""
    month = month_start(col("watched_at")).alias("month_start")
    watches = filter_not_null(sessions, "user_id", "watched_at").select(
        "user_id", "movie_id", month
    )
    return (
        with_genre(watches, filter_not_null(movies, "genre"))
        .groupBy("genre", "month_start")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers over a cube of genre and month, where null marks a total.

    The sketches may come from multiple runs and overlap without double-counting viewers.
    """
    return (
        sketches.cube("genre", "month_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"))
        .filter(col("viewers") > 0)
    )


def approx_unique_viewers(
    sessions: DataFrame, movies: DataFrame, output: str
) -> DataFrame:
    """Write sketches to ``output/viewer_sketches`` and estimate distinct viewers from the stored data."""
    stored_sketches = save_parquet(
        viewer_sketches(sessions, movies), f"{output}/viewer_sketches"
    )
    return estimate_viewers(stored_sketches)


def approx_audience_overlap(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the size of the audience intersection and union for each pair of genres.

    Joins only the per-genre theta sketches, which avoids generating genre pairs for every viewer.
    """
    watches = filter_not_null(sessions, "user_id").select("user_id", "movie_id")
    sketches = (
        with_genre(watches, filter_not_null(movies, "genre"))
        .groupBy("genre")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    numbered = number_sorted(sketches.orderBy("genre"), "number")
    preceding_numbers = explode(sequence(lit(1), col("number") - 1))
    replicated = numbered.filter(col("number") > 1).withColumn(
        "number", preceding_numbers
    )

    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        numbered.toDF("genre_a", "sketch_a", "number")
        .join(replicated.toDF("genre_b", "sketch_b", "number"), "number")
        .select(
            "genre_a",
            "genre_b",
            least(intersection_size, union_size).alias("shared_viewers"),
            union_size.alias("combined_viewers"),
        )
    )


def run_approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach by genre and month from stored sketches."""
    sessions, movies = read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    return approx_unique_viewers(
        sessions, movies, allocate_scratch_folder(spark, "sketches")
    )


def run_approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap and combined reach for each pair of genres."""
    return approx_audience_overlap(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )
