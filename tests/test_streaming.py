"""Tests that streaming jobs match their batch results, regardless of micro-batch boundaries or restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, format_string, lit

from matinee.cli import STREAM_JOBS
from matinee.operators.reshape import conform_to_schema
from matinee.schemas import FEED_PAGES, MOVIES, USERS, WATCH_SESSIONS
from matinee.sources.scratch import materialise
from matinee.streaming.ingest import CatalogueUpsert
from matinee.streaming.job import MAX_FOLDERS
from matinee.streaming.viewers import ContinueWatching, SittingSessioniser
from tests.building import make_df, make_response, session
from tests.comparing import collect_rows
from tests.measuring import measured_work

# Job name -> (query name, number of tables updated per micro-batch).
JOBS = {
    "sessions": ("stream_ingest_sessions", 2),
    "catalogue": ("stream_catalogue_upsert", 2),
    "panels": ("stream_dashboard_panels", 2),
    "live-panels": ("serve_live_panels", 3),
    "hourly-totals": ("stream_hourly_genre_totals", 2),
    "trending": ("stream_trending_films", 2),
    "sittings": ("stream_sittings", 2),
    "shelves": ("stream_continue_watching", 1),
}


@pytest.mark.parametrize(
    "name",
    ["sessions", "catalogue", "live-panels", "hourly-totals", "sittings", "shelves"],
)
def test_small_batch_has_bounded_writes_and_shuffle_with_large_state(
    spark, tmp_path, name
):
    id_col = col("id")
    synthetic_df = spark.range(50_000).withColumns(
        {
            **dict.fromkeys(["session_id", "response_id", "update_no", "page"], id_col),
            "user_id": id_col % 20_000,
            "movie_id": id_col % 7,
            "watched_at": expr("TIMESTAMP_NTZ '2024-01-01' + INTERVAL 10 MINUTES * id"),
            "completed": id_col % 2 == 0,
            "status": lit(200),
            "body": format_string('{"results": [{"id": %d, "title": "Film"}]}', id_col),
        }
    )
    static_dfs = {
        MOVIES.name: conform_to_schema(spark.range(7).toDF("movie_id"), MOVIES.columns),
        USERS.name: conform_to_schema(
            spark.range(20_000).toDF("user_id"), USERS.columns
        ),
        WATCH_SESSIONS.name: make_df(spark, WATCH_SESSIONS, []),
    }
    job_class, source_table, static_tables = STREAM_JOBS[name]
    job = job_class(
        spark, str(tmp_path), *(static_dfs[table.name] for table in static_tables)
    )
    # The small batch spans the full range of stored months and IDs.
    large_batch_df, small_batch_df = (
        materialise(
            conform_to_schema(
                synthetic_df.filter((id_col % 4999 == 0) == is_small_batch),
                source_table.columns,
            ),
            "batch",
        )
        for is_small_batch in (False, True)
    )
    job.process(job.narrow(large_batch_df), 0)
    with measured_work(spark, tmp_path / "log") as metrics:
        job.process(job.narrow(small_batch_df), 1)
    assert 10 <= metrics["written"] < 100 and metrics["shuffled"] < 500


def test_folder_count_stays_bounded_across_batches(spark, tmp_path):
    job = ContinueWatching(spark, str(tmp_path))
    for batch_id in range(2 * MAX_FOLDERS):
        job.process(
            job.narrow(make_df(spark, WATCH_SESSIONS, [session(batch_id)])), batch_id
        )
    assert len(list((tmp_path / "shelf").glob("change-*"))) <= MAX_FOLDERS
    assert collect_rows(job.result().select("session_id")) == [(batch_id,)]


def collect_results_per_batch(job, table, batches, *columns):
    """Apply each batch and yield the selected columns of the job's result as sorted rows."""
    for batch_id, rows in enumerate(batches):
        job.apply(job.narrow(make_df(job.spark, table, rows)), batch_id)
        yield sorted(collect_rows(job.result().select(*columns)))


def test_late_session_merges_sittings_across_months(spark, tmp_path):
    late_session = session(3, at="2024-02-01 00:00", mins=30)
    batches = [
        [session(1, at="2024-01-31 23:00"), session(2, at="2024-02-01 01:00")],
        [late_session],
        [late_session],
    ]
    results = collect_results_per_batch(
        SittingSessioniser(spark, str(tmp_path)),
        WATCH_SESSIONS,
        batches,
        "sessions",
        "total_mins",
    )
    assert list(results) == [[(1, 30), (1, 30)], [(3, 90)], [(3, 90)]]


def test_continue_watching_excludes_completed_movie_until_newer_session(
    spark, tmp_path
):
    batches = [
        [session(1, at="2024-01-01")],
        [session(2, at="2024-03-01", completed=True)],
        [session(3, at="2024-02-01")],
        [session(4, at="2024-04-01", completed=None)],
        [session(5, at="2024-03-15", completed=True), session(1, at="2024-01-01")],
        [session(7, at="2024-04-01", completed=True)],
        [session(6, at="2024-04-01")],
    ]
    results = collect_results_per_batch(
        ContinueWatching(spark, str(tmp_path)), WATCH_SESSIONS, batches, "session_id"
    )
    assert list(results) == [[(1,)], [], [], [(4,)], [(4,)], [], []]


def test_invalid_responses_are_quarantined_once(spark, tmp_path):
    job = CatalogueUpsert(spark, str(tmp_path))
    # The truncated and failed responses are synthetic test data.
    batch_df = make_df(
        spark,
        FEED_PAGES,
        [
            make_response(1, "{"),
            make_response(2, None, status=504),
            make_response(3, []),
        ],
    )
    for _ in range(2):
        job.apply(batch_df, 0)
    assert sorted(collect_rows(job.unusable.read().select("response_id", "body"))) == [
        (1, "{"),
        (2, None),
    ]
