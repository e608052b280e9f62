"""Predict a film's primary genre from its overview using multinomial naive Bayes.

The model is a table of word counts that is joined to the overviews, so vocabulary size is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
    upper,
)

from matinee.functions.parsing import first_list_item
from matinee.operators.ranking import first_per_key
from matinee.operators.skew import lookup_join
from matinee.plans.catalogue.cleaning import deduplicate_films
from matinee.schemas import RAW_MOVIES
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_table


def _tokenise_overview() -> Column:
    # Uppercasing also normalises letters such as the German sharp s, which lowercasing keeps distinct from ss.
    normalised = upper("overview")
    return explode(regexp_extract_all(normalised, lit(r"[\p{L}\p{M}\p{N}]+"), 0)).alias(
        "word"
    )


def _classify_genres(
    train_films: DataFrame, target_films: DataFrame, smoothing: float
) -> DataFrame:
    """Return each target film's most likely ``genre`` among those sharing a word with its overview."""
    word_counts = materialise(
        train_films.select("genre", _tokenise_overview())
        .groupBy("word", "genre")
        .count(),
        "words",
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    # Score every word as unseen in the genre, then add a correction for words seen in training.
    unseen_log_prob = log(smoothing / (col("words") + smoothing * vocab_size))
    correction = struct("genre", log1p(col("count") / smoothing).alias("refund"))
    genre_params = (
        word_counts.groupBy("genre")
        .agg(F.sum("count").alias("words"))
        .join(train_films.groupBy("genre").agg(log(count("*")).alias("prior")), "genre")
        .select("genre", "prior", unseen_log_prob.alias("charge"))
    )
    word_lookup = materialise(
        word_counts.groupBy("word").agg(collect_list(correction).alias("uses")),
        "lexicon",
    )

    known_words = lookup_join(
        target_films.select("movie_id", _tokenise_overview()), word_lookup, "word"
    )
    correction_totals = (
        known_words.select("movie_id", inline("uses"))
        .groupBy("movie_id", "genre")
        .agg(F.sum("refund").alias("refund"))
        .join(
            known_words.groupBy("movie_id").agg(count("*").alias("length")), "movie_id"
        )
    )
    score = col("prior") + col("length") * col("charge") + col("refund")
    scored = lookup_join(
        correction_totals, materialise(genre_params, "genres"), "genre"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    return first_per_key(scored, ["movie_id"], [F.round(score, 8).desc(), "genre"])


def predict_genre(
    raw_movies: DataFrame, holdout_modulus: int = 5, smoothing: float = 1.0
) -> DataFrame:
    """Predict genres for unlabelled films and for a holdout set used to measure accuracy.

    A film is held out if its id is divisible by ``holdout_modulus``. Films whose overview has no
    in-vocabulary words fall back to the most frequent genre.
    """
    films = deduplicate_films(raw_movies).select(
        "movie_id", "overview", first_list_item(col("genre_ids")).alias("genre")
    )
    films = materialise(films, "films")
    is_train = col("genre").isNotNull() & (col("movie_id") % holdout_modulus != 0)
    train_films = films.filter(is_train)
    target_films = films.filter(~is_train)

    genre_counts = train_films.groupBy("genre").count().orderBy(desc("count"), "genre")
    most_frequent_genre = genre_counts.limit(1).select("genre").scalar()
    predictions = _classify_genres(train_films, target_films, smoothing).select(
        "movie_id", "genre"
    )
    return (
        target_films.select("movie_id", col("genre").alias("listed_genre_id"))
        .join(predictions, "movie_id", "left")
        .withColumn("predicted_genre_id", coalesce("genre", most_frequent_genre))
        .drop("genre")
    )


def run_predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre of unlabelled and held-out films from their overviews."""
    return predict_genre(read_table(spark, data_dir, RAW_MOVIES))
