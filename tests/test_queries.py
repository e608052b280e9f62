"""Tests comparing each registered query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.queries import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
ORDERED_QUERIES = {
    "top_movies",
    "genre_popularity",
    "time_of_day_share",
    "completion_by_genre",
    "top_users",
    "monthly_trend",
    "rank_in_genre",
    "trending_panel",
    "genre_panel",
    "hourly_panel",
    "preview_extract",
}


def compare(name, spark, data_dir):
    query = QUERIES[name]
    assert_matches_sql(
        query.run(spark, data_dir), query.sql, data_dir, ordered=name in ORDERED_QUERIES
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling, small_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle.

    Broadcast joins are disabled for the edge-case ("awkward") tables so that their hot keys are salted.
    """
    settings = {
        "ordinary": (spark, small_dir),
        "awkward": (shuffling, awkward_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    batch_pool = ThreadPoolExecutor(4)
    streaming_pool = ThreadPoolExecutor(1)
    futures = {}
    for case in cases:
        pool = streaming_pool if case["name"].startswith("stream_") else batch_pool
        futures[case["name"], case["tables"]] = pool.submit(
            compare, case["name"], *settings[case["tables"]]
        )
    yield futures
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "watched_next",
        "late_arrivals",
        "flatten_feed_pages",
        "feed_chart_moves",
        "catalogue_long_tail",
    ],
)
def test_order_is_preserved_across_partitions(spread, awkward_dir, name):
    compare(name, spread, awkward_dir)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name].run(spark, empty_dir).collect() == []
