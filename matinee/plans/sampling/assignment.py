"""Seeded random assignments. Each draw hashes the row's key, so results are reproducible across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from matinee.functions.draws import (
    DEFAULT_SEED,
    bernoulli,
    seeded_hash,
    uniform_choice,
    uniform_index,
    weighted_index,
)
from matinee.functions.labels import DEFAULT_MOVIE_RATING, completion_score
from matinee.operators.ranking import number_sorted
from matinee.operators.skew import lookup_join
from matinee.schemas import MOVIES, USERS, WATCH_SESSIONS
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_table, read_tables

# Relative traffic weight of each hour of the day, from 0 to 23.
HOUR_WEIGHTS = (
    1,
    1,
    1,
    1,
    1,
    1,
    2,
    3,
    3,
    3,
    3,
    3,
    4,
    4,
    4,
    4,
    5,
    5,
    8,
    10,
    10,
    9,
    7,
    4,
)


def assign_uniform_labels(
    users: DataFrame,
    cohorts: Sequence[str] = ("A", "B", "C", "D", "E"),
    max_start_day: int = 90,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user a cohort and a start day from 0 to ``max_start_day``, sampled uniformly."""
    user_id = col("user_id")
    return users.select(
        user_id,
        uniform_choice(seeded_hash(user_id, "cohort", seed), cohorts).alias("cohort"),
        uniform_index(seeded_hash(user_id, "start_day", seed), max_start_day + 1)
        .cast("int")
        .alias("start_day"),
    )


def assign_weighted_hours(
    users: DataFrame, weights: Sequence[int] = HOUR_WEIGHTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each user an hour of the day, with probability proportional to ``weights``."""
    hashed = users.select(
        "user_id", seeded_hash(col("user_id"), "hour", seed).alias("drawn")
    )
    return hashed.select(
        "user_id", weighted_index(col("drawn"), weights).alias("assigned_hour")
    )


def sample_film_per_session(
    sessions: DataFrame, movies: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one movie per session from the catalogue, uniformly and with replacement.

    Movies are numbered and joined on the sampled index, which avoids collecting their ids.
    """
    movie_ids = movies.select(col("movie_id").alias("sampled_movie_id"))
    numbered = materialise(
        number_sorted(movie_ids.orderBy("sampled_movie_id"), "ticket"), "films"
    )
    movie_index = (
        uniform_index(seeded_hash(col("session_id"), "film", seed), numbered.count())
        + 1
    )
    samples = sessions.select("session_id", "movie_id", movie_index.alias("ticket"))
    return lookup_join(samples, numbered, "ticket", "left").drop("ticket")


def completion_scores(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each session's movie rating and rule-based completion probability.

    Only unmatched movies get the default rating; a matched movie with a null rating keeps null.
    """
    ratings = movies.select("movie_id", "vote_average", lit(True).alias("known"))
    rating = when(col("known"), col("vote_average").cast("double"))
    return (
        lookup_join(
            sessions.select("session_id", "movie_id"), ratings, "movie_id", "left"
        )
        .select(
            "session_id",
            "movie_id",
            rating.otherwise(DEFAULT_MOVIE_RATING).alias("rating"),
        )
        .withColumn("completion_score", completion_score(col("rating")))
    )


def draw_completion_flags(
    sessions: DataFrame, movies: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a Bernoulli flag for each session using its rule-based completion probability."""
    probability = col("completion_score")
    return completion_scores(sessions, movies).select(
        "session_id",
        probability.alias("probability"),
        bernoulli(seeded_hash(col("session_id"), "flag", seed), probability).alias(
            "flag"
        ),
    )


def run_assign_uniform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a deterministic cohort and start day, e.g. for an experiment."""
    return assign_uniform_labels(read_table(spark, data_dir, USERS))


def run_assign_weighted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a deterministic hour, weighted towards the evening."""
    return assign_weighted_hours(read_table(spark, data_dir, USERS))


def run_sample_film_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random movie for each session, to compare with the movie actually watched."""
    return sample_film_per_session(
        *read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES)
    )


def run_completion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's rating-based completion probability."""
    return completion_scores(*read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES))


def run_draw_completion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic completion flag for each session using its rating-based probability."""
    return draw_completion_flags(*read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES))
