"""Compare sketch estimates with exact results, using enough rows to exceed sketch capacity."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, pmod, xxhash64

from matinee.plans.sketches import popularity, reach
from matinee.sources.tables import read_star
from tests.building import make_movie, make_star_schema
from tests.comparing import query_duckdb, sort_rows, collect_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with many users, long-tailed movie views and three genres with overlapping audiences."""
    output_dir = tmp_path_factory.mktemp("crowded")
    id_col = col("id")
    spark.range(60_000).select(
        id_col.alias("movie_id"),
        (id_col % 3).cast("string").alias("genre"),
        (id_col * 7919 % 20_011 / 16).cast("decimal(10,4)").alias("popularity"),
    ).write.parquet(f"{output_dir}/movies.parquet")
    spark.range(500_000).select(
        pmod(xxhash64(id_col), lit(250_000)).alias("user_id"),
        F.pow(60_000, pmod(F.hash(id_col), lit(99_991)) / 99_991)
        .cast("bigint")
        .alias("movie_id"),
        make_date(lit(2024), id_col % 2 + 1, lit(9))
        .cast("timestamp_ntz")
        .alias("watched_at"),
    ).write.parquet(f"{output_dir}/watch_sessions.parquet")
    return str(output_dir)


@pytest.fixture(params=["crowded_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_unique_viewers(spark, data_dir):
    exact_sql = """
        SELECT genre, date_trunc('month', watched_at)::DATE AS month, count(DISTINCT user_id)
        FROM watch_sessions JOIN movies USING (movie_id)
        WHERE genre IS NOT NULL AND user_id IS NOT NULL AND watched_at IS NOT NULL
        GROUP BY CUBE (genre, month)
    """
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(reach.run_approx_unique_viewers(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in query_duckdb(data_dir, exact_sql)}, rel=0.03
    )


def test_overlapping_sketches_do_not_double_count_viewers(spark, small_dir):
    movies_df, _, sessions_df = read_star(spark, small_dir)
    sketches_df = reach.viewer_sketches(sessions_df, movies_df)
    union_estimates_df = reach.estimate_viewers(sketches_df.union(sketches_df))
    assert sort_rows(union_estimates_df) == sort_rows(
        reach.estimate_viewers(sketches_df)
    )


def test_audience_overlap(spark, data_dir):
    audience_sql = """
        SELECT genre, list(DISTINCT user_id) FROM watch_sessions JOIN movies USING (movie_id)
        WHERE genre IS NOT NULL AND user_id IS NOT NULL GROUP BY genre
    """
    audiences = {
        genre: set(users) for genre, users in query_duckdb(data_dir, audience_sql)
    }
    rows = collect_rows(reach.run_approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_intersection, approx_union in rows:
        exact_intersection = len(audiences[a] & audiences[b])
        exact_union = len(audiences[a] | audiences[b])
        assert (approx_intersection, approx_union) == pytest.approx(
            (exact_intersection, exact_union), abs=0.03 * exact_union
        )


def test_most_watched(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', watched_at)::DATE AS month, movie_id, count(*),
               sum(count(*)) OVER (PARTITION BY month)
        FROM watch_sessions WHERE movie_id IS NOT NULL AND watched_at IS NOT NULL GROUP BY 1, 2
    """
    exact_counts = {row[:2]: row[2:] for row in query_duckdb(data_dir, exact_sql)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(popularity.run_approx_most_watched(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, (estimate, month_watches) in estimates.items():
        count, total = exact_counts[key]
        assert month_watches == total
        assert count >= 0.008 * total
        assert abs(estimate - count) <= 0.001 * total


def test_popularity_tiers(spark, data_dir):
    rows = collect_rows(popularity.run_approx_popularity_tiers(spark, data_dir))
    ((medium_threshold, high_threshold),) = {row[2:4] for row in rows}
    values = [row[1] for row in rows if row[1] is not None]
    for quantile, threshold in ((0.33, medium_threshold), (0.66, high_threshold)):
        assert (
            sum(value < threshold for value in values)
            <= (quantile + 0.0002) * len(values) + 1
        )
        assert (
            sum(value <= threshold for value in values)
            >= (quantile - 0.0002) * len(values) - 1
        )
    for _, value, _, _, tier in rows:
        tier_index = (
            0
            if value is None
            else (value >= medium_threshold) + (value >= high_threshold)
        )
        assert tier == ["Low", "Medium", "High"][tier_index]


def test_tier_defaults_to_low_when_popularity_is_all_null(spark):
    movies_df, _, _ = make_star_schema(spark, [make_movie(1)], [], [])
    assert collect_rows(popularity.approx_popularity_tiers(movies_df)) == [
        (1, None, None, None, "Low")
    ]
