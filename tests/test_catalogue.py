"""Test catalogue cleaning on a dataset small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import from_json, lit

from matinee.plans.catalogue.cleaning import (
    clean_catalogue,
    compute_popularity_thresholds,
)
from tests.building import make_df_from_tuples
from tests.comparing import collect_rows


@pytest.fixture
def raw(spark):
    rows = [
        (1, "popular", 1, "Alpha", "2024-03-15", 10.0, 8.0, "[28, 12]"),
        (2, "popular", 1, "Alpha", "2024-03-15", 99.0, 8.0, "[28, 12]"),
        (3, "popular", 2, "Beta", "", 20.0, 7.996, "[]"),
        (4, "popular", 3, None, "2020-01-01", 77.0, 9.0, "[35]"),
        (5, "top_rated", 1, "Alpha", "2024-03-15", 10.0, 8.0, "[28, 12]"),
        (6, "top_rated", 3, "Gamma", "2023-02-30", 30.0, 6.5, "[35]"),
        (7, "now_playing", None, "Ghost", "2021-01-01", 88.0, 4.0, "[28]"),
        (8, "upcoming", 4, "Alpha", "1999-12-31", 40.0, 5.0, "[999]"),
        (9, "archive", 5, "Delta", None, math.nan, math.nan, "junk"),
    ]
    return make_df_from_tuples(
        spark,
        reversed(rows),
        source_order="bigint",
        category="string",
        id="bigint",
        title="string",
        release_date="string",
        popularity="double",
        vote_average="double",
        genre_ids="string",
    )


@pytest.fixture
def genres(spark):
    return make_df_from_tuples(
        spark, [(28, "Action"), (35, "Comedy")], genre_id="int", name="string"
    )


def collect_column_by_movie_id(movies_df, column):
    return [
        value for _, value in sorted(collect_rows(movies_df.select("movie_id", column)))
    ]


def test_derived_columns(raw):
    movies_df = clean_catalogue(raw.drop("genre_ids"))
    assert collect_column_by_movie_id(movies_df, "release_year") == [
        2024,
        0,
        0,
        1999,
        0,
    ]
    assert collect_column_by_movie_id(movies_df, "rating_category") == [
        "Excellent",
        "Good",
        "Good",
        "Average",
        "Poor",
    ]
    assert collect_column_by_movie_id(movies_df, "popularity_tier") == [
        "Low",
        "Medium",
        "High",
        "High",
        "Low",
    ]
    assert collect_column_by_movie_id(movies_df, "genre") == [
        "Action",
        "Action",
        "Drama",
        "Adventure",
        "Other",
    ]


def test_popularity_thresholds(raw):
    assert collect_rows(compute_popularity_thresholds(raw)) == [
        pytest.approx((4, 19.9, 29.8))
    ]


def test_genre_ids_never_fall_back_to_feed_category(raw, genres):
    assert collect_column_by_movie_id(clean_catalogue(raw, genres), "genre") == [
        "Action",
        "Other",
        "Comedy",
        "Other",
        "Other",
    ]
    assert (
        collect_column_by_movie_id(clean_catalogue(raw, genres.limit(0)), "genre")
        == ["Other"] * 5
    )


def test_accepts_genre_ids_as_array(raw, genres):
    array_ids_df = raw.withColumn("genre_ids", from_json("genre_ids", "array<int>"))
    movies_df = clean_catalogue(array_ids_df, genres)
    assert collect_column_by_movie_id(movies_df, "genre") == [
        "Action",
        "Other",
        "Comedy",
        "Other",
        "Other",
    ]


def test_equal_popularities_share_a_tier(raw):
    movies_df = clean_catalogue(raw.withColumn("popularity", lit(3.0)))
    assert collect_column_by_movie_id(movies_df, "popularity_tier") == ["High"] * 5


def test_missing_pass_through_columns_are_skipped(raw, genres):
    columns = clean_catalogue(raw.drop("category"), genres).columns
    assert not {"vote_count", "original_language", "category"} & set(columns)


def test_deduplication_falls_back_to_feed_order_without_source_order(raw):
    movies_df = clean_catalogue(raw.drop("source_order", "genre_ids"))
    assert collect_column_by_movie_id(movies_df, "category")[0] == "popular"
