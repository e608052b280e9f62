"""Catalogue coverage checks: missing films and the accuracy of inferred genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from matinee.functions.labels import UNKNOWN_GENRE, feed_genre
from matinee.plans.catalogue.cleaning import deduplicate_films, with_genre_name
from matinee.plans.viewing import deduplicate_sessions
from matinee.schemas import GENRE_RESPONSES, MOVIES, RAW_MOVIES, WATCH_SESSIONS
from matinee.sources.feeds import genre_lookup
from matinee.sources.tables import read_tables


def find_missing_films(
    sessions: DataFrame, movies: DataFrame, raw: DataFrame
) -> DataFrame:
    """Find watched films missing from the catalogue, whose sessions are dropped from film reports.

    ``title`` comes from the extract. If it is non-null, merging that extract restores the sessions.
    """
    return (
        deduplicate_sessions(sessions, ["movie_id"], ["watched_at"])
        .groupBy("movie_id")
        .agg(
            count("*").alias("sessions"),
            F.min("watched_at").alias("first_watched_at"),
            F.max("watched_at").alias("last_watched_at"),
        )
        .join(movies, "movie_id", "left_anti")
        .join(deduplicate_films(raw).select("movie_id", "title"), "movie_id", "left")
    )


def compute_feed_genre_accuracy(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the accuracy of each feed's inferred genre over films with a known primary genre.

    This measures how reliable genre reports are when an extract has no genre ids.
    """
    films_with_genre = with_genre_name(deduplicate_films(raw), genres).filter(
        col("genre") != UNKNOWN_GENRE
    )
    return (
        films_with_genre.withColumn("stand_in", feed_genre(col("category")))
        .groupBy("category", "stand_in")
        .agg(
            count("*").alias("films"),
            count_if(col("genre") == col("stand_in")).alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("films"))
    )


def run_missing_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watched films that are missing from the catalogue."""
    return find_missing_films(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES, RAW_MOVIES)
    )


def run_feed_genre_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the genre inferred from each feed is correct."""
    raw, responses = read_tables(spark, data_dir, RAW_MOVIES, GENRE_RESPONSES)
    return compute_feed_genre_accuracy(raw, genre_lookup(responses))
