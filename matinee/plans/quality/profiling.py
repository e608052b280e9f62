"""Data profiling for issues that constraints miss: degenerate columns and duplicate movie listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from matinee.functions.numbers import nan_to_null
from matinee.operators.skew import lookup_join
from matinee.schemas import MOVIES, RAW_MOVIES
from matinee.sources.tables import read_table


def _to_comparable_string(name: str, dtype: str) -> Column:
    """Cast a column to a string that preserves equality, mapping missing values to null."""
    value = col(name)
    if dtype == "double":
        # Adding zero turns -0.0 into 0.0.
        value = nan_to_null(value) + 0.0
    return nullif(value.cast("string"), lit("")).alias(name)


def profile_extract(raw: DataFrame) -> DataFrame:
    """Return row, missing and distinct counts and the top value's frequency per feed and column."""
    column_types = {
        name: dtype
        for name, dtype in raw.dtypes
        if name not in ("source_order", "category")
    }
    is_present = col("value").isNotNull()
    return (
        raw.select(
            "category",
            *(_to_comparable_string(*column) for column in column_types.items()),
        )
        .unpivot("category", list(column_types), "column_name", "value")
        .groupBy("category", "column_name", "value")
        .agg(count("*").alias("rows"))
        .groupBy("category", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_present, 0).otherwise(col("rows"))).alias("missing"),
            count("value").alias("distinct_values"),
            F.max(when(is_present, col("rows")).otherwise(0)).alias("top_count"),
        )
    )


def find_duplicate_listings(movies: DataFrame) -> DataFrame:
    """Find movies with the same known release year and title, ignoring case and extra spaces."""
    normalised_title = regexp_replace(trim(lower("title")), " +", " ").alias(
        "plain_title"
    )
    listings = (
        movies.filter(col("release_year") != 0)
        .filter(trim("title") != "")
        .select("movie_id", "release_year", normalised_title)
    )
    duplicate_groups = (
        listings.groupBy("release_year", "plain_title")
        .agg(F.min("movie_id").alias("main_movie_id"), count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    duplicates = lookup_join(
        listings, duplicate_groups, ["release_year", "plain_title"]
    )
    return duplicates.select("movie_id", "main_movie_id", "listings")


def run_profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality for each column of each feed."""
    return profile_extract(read_table(spark, data_dir, RAW_MOVIES))


def run_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that probably appear under more than one id."""
    return find_duplicate_listings(read_table(spark, data_dir, MOVIES))
