"""The cleaning job: transform a raw extract into one enriched row per film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, get, lit, year

from matinee.functions.labels import (
    TIER_QUANTILES,
    UNKNOWN_GENRE,
    feed_genre,
    feed_rank,
    popularity_tier,
    rating_category,
)
from matinee.functions.numbers import nan_to_null
from matinee.functions.parsing import first_list_item, parse_date
from matinee.operators.quantiles import exact_quantiles
from matinee.operators.ranking import first_per_key
from matinee.operators.skew import lookup_join
from matinee.schemas import GENRE_RESPONSES, RAW_MOVIES
from matinee.sources.feeds import genre_lookup
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_table

CLEAN_COLUMNS = {
    "movie_id": "bigint",
    "title": "string",
    "genre": "string",
    "release_year": "int",
    "vote_average": "double",
    "vote_count": "int",
    "popularity": "double",
    "popularity_tier": "string",
    "rating_category": "string",
    "original_language": "string",
    "category": "string",
}


def deduplicate_films(raw: DataFrame) -> DataFrame:
    """Keep the first valid row per film, renaming ``id`` to ``movie_id`` and setting NaN scores to null.

    Rows without an id or a title are dropped first, so they cannot displace a later, complete row.
    Without ``source_order``, rows are ordered by feed and then by all columns to stay deterministic.
    """
    films = raw.filter(col("id").isNotNull() & (col("title") != "")).withColumnRenamed(
        "id", "movie_id"
    )
    if "source_order" in films.columns:
        order_by = ["source_order"]
    else:
        order_by = [feed_rank(col("category")), *films.columns]
    score_columns = {
        name: nan_to_null(col(name)) for name in ("vote_average", "popularity")
    }
    return first_per_key(films, ["movie_id"], order_by).withColumns(score_columns)


def with_genre_name(films: DataFrame, genres: DataFrame | None = None) -> DataFrame:
    """Add ``genre`` by looking up each film's first genre id in ``genres``.

    The genre is inferred from the feed only when the ``genre_ids`` column is absent. If the column
    exists but a film has no ids, that film gets ``UNKNOWN_GENRE``.
    """
    dtype = dict(films.dtypes).get("genre_ids")
    if dtype is None:
        return films.withColumn("genre", feed_genre(col("category")))
    if genres is None:
        return films.withColumn("genre", lit(UNKNOWN_GENRE))
    genre_ids = col("genre_ids")
    keyed_films = films.withColumn(
        "genre_id",
        first_list_item(genre_ids) if dtype == "string" else get(genre_ids, 0),
    )
    genre_names = genres.select("genre_id", col("name").alias("genre"))
    return (
        lookup_join(keyed_films, genre_names, "genre_id", "left")
        .fillna(UNKNOWN_GENRE, "genre")
        .drop("genre_id")
    )


def build_film_label_columns(films: DataFrame) -> dict[str, Column]:
    """Build ``rating_category`` and ``popularity_tier`` expressions; tiers use exact quantiles of ``films``."""
    medium, high = exact_quantiles(films, "popularity", TIER_QUANTILES)
    return {
        "rating_category": rating_category(col("vote_average")),
        "popularity_tier": popularity_tier(col("popularity"), medium.upper, high.upper),
    }


def with_tiers(films: DataFrame) -> DataFrame:
    return films.withColumns(build_film_label_columns(films))


def prepare_films(raw: DataFrame, genres: DataFrame | None = None) -> DataFrame:
    """Deduplicate films, add genre and release year, and materialise the result for downstream reuse."""
    release_year = coalesce(
        year(parse_date(col("release_date").cast("string"))), lit(0)
    )
    films = with_genre_name(deduplicate_films(raw), genres).withColumn(
        "release_year", release_year
    )
    output_columns = [
        name for name in (*CLEAN_COLUMNS, "source_order") if name in films.columns
    ]
    return materialise(films.select(*output_columns), "films")


def label_catalogue(prepared_films: DataFrame) -> DataFrame:
    films = with_tiers(prepared_films)
    return films.select(*(name for name in CLEAN_COLUMNS if name in films.columns))


def clean_catalogue(raw: DataFrame, genres: DataFrame | None = None) -> DataFrame:
    """Return one row per film with its genre, release year (0 if unknown), rating category and tier.

    Labels are derived from unrounded scores. Pass-through columns missing from the extract are omitted.
    """
    return label_catalogue(prepare_films(raw, genres))


def compute_popularity_thresholds(raw: DataFrame) -> DataFrame:
    """Return one row with the count of films with non-null popularity and the tier thresholds."""
    films = materialise(deduplicate_films(raw).select("popularity"), "popularity")
    medium, high = exact_quantiles(films, "popularity", TIER_QUANTILES)
    return films.agg(
        count("popularity").alias("films"),
        lit(medium.value).cast("double").alias("p33"),
        lit(high.value).cast("double").alias("p66"),
    )


def run_clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film dimension, inferring each film's genre from its feed."""
    return clean_catalogue(read_table(spark, data_dir, RAW_MOVIES).drop("genre_ids"))


def run_clean_catalogue_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film dimension, looking up each film's primary genre by id."""
    genres = genre_lookup(read_table(spark, data_dir, GENRE_RESPONSES))
    return clean_catalogue(read_table(spark, data_dir, RAW_MOVIES), genres)


def run_popularity_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thresholds for the Medium and High popularity tiers."""
    return compute_popularity_thresholds(read_table(spark, data_dir, RAW_MOVIES))
