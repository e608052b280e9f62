"""Summary statistics for sanity-checking a transform run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from matinee.functions.labels import rating_category
from matinee.operators.reshape import union_by_name
from matinee.plans.catalogue.cleaning import CLEAN_COLUMNS, prepare_films
from matinee.plans.viewing import filter_not_null
from matinee.schemas import RAW_MOVIES, USERS, WATCH_SESSIONS, StarSchema
from matinee.sources.tables import read_tables

log = logging.getLogger(__name__)


def _count_table_rows(star: StarSchema) -> DataFrame:
    return union_by_name(
        table.agg(
            lit("rows").alias("section"),
            lit(position).alias("position"),
            lit(name).alias("label"),
            F.count("*").alias("total"),
        )
        for position, (name, table) in enumerate(star._asdict().items(), start=1)
    )


def _count_labels(films: DataFrame) -> DataFrame:
    labels = films.select("genre", rating_category(col("vote_average")).alias("rating"))
    frequency_window = Window.partitionBy("section").orderBy(desc("total"), "label")
    return (
        labels.unpivot([], labels.columns, "section", "label")
        .groupBy("section", "label")
        .agg(F.count("*").alias("total"))
        .withColumn("position", row_number().over(frequency_window))
    )


def _get_most_popular_films(films: DataFrame, count: int) -> DataFrame:
    order_by = [
        desc("popularity"),
        "source_order" if "source_order" in films.columns else "movie_id",
    ]
    return (
        filter_not_null(films, "popularity")
        .orderBy(*order_by)
        .limit(count)
        .select(
            lit("top").alias("section"),
            row_number().over(Window.orderBy(*order_by)).alias("position"),
            col("title").alias("label"),
            "genre",
            "vote_average",
            "popularity",
        )
    )


def summarise_tables(
    films: DataFrame, users: DataFrame, sessions: DataFrame, top: int = 5
) -> DataFrame:
    """Summarise row counts, genre and rating frequencies, and the most popular films, one section each.

    ``films`` is the output of ``prepare_films``.
    """
    available_columns = {"popularity_tier", "rating_category", *films.columns}
    log.info(
        "Film columns: %s.",
        ", ".join(name for name in CLEAN_COLUMNS if name in available_columns),
    )
    row_counts = _count_table_rows(StarSchema(films, users, sessions))
    return union_by_name(
        [row_counts, _count_labels(films), _get_most_popular_films(films, top)]
    )


def run_summarise_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, label frequencies and top films to sanity-check a transform run."""
    raw, users, sessions = read_tables(
        spark, data_dir, RAW_MOVIES, USERS, WATCH_SESSIONS
    )
    return summarise_tables(prepare_films(raw.drop("genre_ids")), users, sessions)
