"""Distribution of viewing across the catalogue. Sessions are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    try_divide,
)

from matinee.functions.parsing import parse_integer_list
from matinee.operators.ranking import number_sorted
from matinee.operators.running import with_running_aggregates
from matinee.plans.catalogue.cleaning import deduplicate_films, with_tiers
from matinee.plans.viewing import sums, with_watch_totals
from matinee.schemas import MOVIES, RAW_MOVIES, WATCH_SESSIONS
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_tables


def catalogue_long_tail(movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank all films by watch count and compute the cumulative share of watches at each rank."""
    watches = col("watches")
    position = col("position")
    watch_counts = with_watch_totals(movies, sessions).select("movie_id", watches)
    ranked = number_sorted(watch_counts.orderBy(watches.desc(), "movie_id"), "position")
    cumulative_watches = coalesce("ahead", lit(0)) + watches
    cumulative_share = try_divide(
        cumulative_watches, ranked.agg(F.sum(watches)).scalar()
    )
    running_totals = with_running_aggregates(
        ranked, [], position, shiftright(position, 14), {"ahead": (F.sum, watches)}
    )
    return running_totals.select(
        *ranked.columns, cumulative_share.alias("cumulative_share")
    )


def compute_completion_by_tier(movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute film count, watch count and completion rate by rating category and popularity tier."""
    return (
        with_watch_totals(with_tiers(movies), sessions)
        .groupBy("rating_category", "popularity_tier")
        .agg(count("*").alias("films"), *sums("watches", "completed_count"))
        .withColumn("completion_rate", try_divide("completed_count", "watches"))
    )


def compute_genre_cooccurrence(raw_movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute film count, watch count and lift for each pair of co-occurring genres.

    Films are pre-aggregated by genre set, so each distinct set is exploded only once.
    """
    genre_ids = array_compact(parse_integer_list(col("genre_ids")))
    genre_sets = (
        with_watch_totals(deduplicate_films(raw_movies), sessions)
        .groupBy(sort_array(array_distinct(genre_ids)).alias("genres"))
        .agg(count("*").alias("films"), *sums("watches"))
    )
    genre_sets = materialise(genre_sets, "genre-sets").filter(size("genres") > 0)
    exploded = genre_sets.select("*", posexplode("genres").alias("place", "genre_id_a"))
    genre_counts = exploded.groupBy("genre_id_a").agg(F.sum("films").cast("double"))

    remaining_genres = F.slice("genres", col("place") + 2, size("genres"))
    expected_count = (
        col("films_a") * col("films_b") / genre_sets.agg(F.sum("films")).scalar()
    )
    return (
        exploded.withColumn("genre_id_b", explode(remaining_genres))
        .groupBy("genre_id_a", "genre_id_b")
        .agg(*sums("films", "watches"))
        .join(genre_counts.toDF("genre_id_a", "films_a"), "genre_id_a")
        .join(genre_counts.toDF("genre_id_b", "films_b"), "genre_id_b")
        .withColumn("lift", col("films") / expected_count)
        .select("genre_id_a", "genre_id_b", "films", "watches", "lift")
    )


def run_catalogue_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of viewing by film rank."""
    return catalogue_long_tail(*read_tables(spark, data_dir, MOVIES, WATCH_SESSIONS))


def run_completion_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completion rates by rating category and popularity tier."""
    return compute_completion_by_tier(
        *read_tables(spark, data_dir, MOVIES, WATCH_SESSIONS)
    )


def run_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence and watch counts for each genre pair."""
    return compute_genre_cooccurrence(
        *read_tables(spark, data_dir, RAW_MOVIES, WATCH_SESSIONS)
    )
