"""Tests for full and incremental warehouse loads, including idempotency and crash recovery."""

import logging
import os
from datetime import date

import pytest
from pyspark.sql.functions import month, year

from matinee.plans.warehouse import deliveries, refreshing, upkeep
from matinee.plans.warehouse.enriching import enrich_sessions
from matinee.plans.warehouse.importing import import_session_csv
from matinee.schemas import (
    FEED_PAGES,
    RAW_MOVIES,
    SESSION_LINES,
    SESSION_UPDATES,
    STORED_MOVIES,
    STORED_SESSIONS,
    WATCH_SESSIONS,
    StarSchema,
)
from matinee.sources.scratch import materialise
from matinee.sources.warehouse import Warehouse
from tests.building import (
    make_df,
    make_movie,
    make_response,
    session,
    make_star_schema,
    make_df_from_tuples,
    write_tables,
)
from tests.comparing import sort_rows, collect_rows
from tests.measuring import measured_work
from tests.stopping import SimulatedCrash, stopping_at_commit

MOVIES = [make_movie(1, "One", rating="7.00"), make_movie(2, "Two", None)]
USERS = [{"user_id": 1, "username": "ada"}, {"user_id": 2}]
SESSIONS = [
    session(1),
    session(2, 2, 2, "2024-02-01"),
    session(3, None, None, None, None, None, None),
]


@pytest.fixture
def star(spark):
    return make_star_schema(spark, MOVIES, USERS, SESSIONS)


@pytest.fixture
def warehouse(spark):
    return Warehouse.in_scratch(spark)


def collect_table_rows(warehouse):
    return [sort_rows(df) for df in warehouse.read()]


def collect_derived_values(warehouse):
    projections = ["rating_category, popularity_tier", "watch_day, watch_month"]
    return [
        collect_rows(
            warehouse.spark.sql(
                f"SELECT {projection} FROM {warehouse.name_of(table)} ORDER BY {table.key}"
            )
        )
        for table, projection in zip((STORED_MOVIES, STORED_SESSIONS), projections)
    ]


def test_refresh_resumes_after_completed_stages(
    spark, star, warehouse, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_response(1, [{"id": 1, "title": "One", "vote_average": 7.005}])],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "reload", simulate_crash)
        refreshing.refresh_warehouse(
            pages_df, star.users, star.watch_sessions, warehouse, str(tmp_path)
        )

    monkeypatch.setattr(refreshing, "_newest_first", simulate_crash)
    monkeypatch.setattr(refreshing, "clean_catalogue", simulate_crash)
    report_df = refreshing.refresh_warehouse(
        pages_df, star.users, star.watch_sessions, warehouse, str(tmp_path)
    )
    assert collect_rows(report_df) == [("Action", 1, 1, 7.01)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "session_id", "outcome"
    )
    assert collect_rows(quarantined_df) == [(2, "unknown_movie")]


def test_completed_refresh_reruns_when_input_changes(spark, star, warehouse, tmp_path):
    for feed, genre in [
        ("popular", "Action"),
        ("popular", "Action"),
        ("upcoming", "Adventure"),
    ]:
        pages_df = make_df(
            spark,
            FEED_PAGES,
            [make_response(1, [{"id": 1, "title": "One"}], feed=feed)],
        )
        report_df = refreshing.refresh_warehouse(
            pages_df, star.users, star.watch_sessions, warehouse, str(tmp_path)
        )
        assert collect_rows(report_df) == [(genre, 1, 1, None)]
    assert warehouse.sessions.version() == 2


def test_refresh_scans_input_once_and_validates_each_session_once(shuffling, tmp_path):
    sessions = [session(key, user=key % 3) for key in range(5000)]
    pages = [make_response(1, [{"id": 1, "title": "One"}])]
    data_dir = write_tables(
        tmp_path, feed_pages=pages, users=USERS, watch_sessions=sessions
    )
    with measured_work(shuffling, tmp_path / "events") as metrics:
        report_df = refreshing.run_refresh_warehouse(shuffling, data_dir)
    assert collect_rows(report_df) == [("Action", 1, 3333, None)]
    # Six scans: the input, its staged copy (key check, two hot-key scans, load) and the loaded output.
    assert metrics["read"] < 6.1 * len(sessions)


@pytest.mark.parametrize(
    "log, loaded, refused",
    [
        ([], [], []),
        (
            [*SESSIONS, session(4, 9, 9), session(5, 9, None)] * 2,
            [(3,)],
            [
                (1, "unknown_movie"),
                (2, "unknown_movie"),
                (4, "unknown_user"),
                (5, "unknown_user"),
            ],
        ),
    ],
)
def test_refresh_skips_completed_stages_for_empty_or_dirty_input(
    shuffling, tmp_path, caplog, log, loaded, refused
):
    caplog.set_level(logging.INFO, "matinee")
    warehouse, (_, users_df, sessions_df) = Warehouse.in_scratch(
        shuffling
    ), make_star_schema(shuffling, [], USERS, log)
    pages_df = make_df(shuffling, FEED_PAGES, [make_response(1, None, status=500)])
    inputs = [materialise(df, "input") for df in (pages_df, users_df, sessions_df)]
    for _ in range(2):
        assert refreshing.refresh_warehouse(*inputs, warehouse, str(tmp_path)).isEmpty()
    assert caplog.text.count("is already done") == 6
    assert collect_rows(warehouse.read().watch_sessions.select("session_id")) == loaded
    quarantined_df = shuffling.read.parquet(f"{tmp_path}/quarantine").select(
        "session_id", "outcome"
    )
    assert sorted(collect_rows(quarantined_df)) == refused


@pytest.fixture
def updates(spark):
    """Return updates that ultimately move session 2 from February to March and insert session 4."""
    versions = [
        session(2, at="2024-05-01"),
        session(4, at="2024-03-02"),
        session(2, at="2024-03-02"),
    ]
    return make_df(
        spark,
        SESSION_UPDATES,
        [row | {"update_no": update_no} for update_no, row in enumerate(versions)],
    )


@pytest.fixture
def stored_sessions(star, warehouse):
    return deliveries.initialise_table(warehouse.sessions, star.watch_sessions)


def test_append_preserves_existing_files_and_is_idempotent(stored_sessions, updates):
    original_files = set(stored_sessions.read().inputFiles())
    with stopping_at_commit(1):
        deliveries.append_new_sessions(stored_sessions, updates)
    assert deliveries.append_new_sessions(stored_sessions, updates) == (1, 2)
    assert deliveries.append_new_sessions(stored_sessions, updates) == (0, 3)
    assert original_files < set(stored_sessions.read().inputFiles())


def test_upsert_moves_session_without_rewriting_other_partitions(
    stored_sessions, updates
):
    january_files = stored_sessions.read(["2024-01-01"]).inputFiles()
    with stopping_at_commit(1):
        deliveries.upsert_sessions(stored_sessions, updates)
    for _ in range(2):
        merged_df = deliveries.upsert_sessions(stored_sessions, updates)
        assert sorted(
            collect_rows(merged_df.select("session_id", month("watched_at"), "action"))
        ) == [
            (1, 1, "unchanged"),
            (2, 3, "updated"),
            (3, None, "unchanged"),
            (4, 3, "inserted"),
        ]
    assert stored_sessions.read(["2024-01-01"]).inputFiles() == january_files


def test_daily_totals_do_not_double_count_replayed_updates(
    warehouse, stored_sessions, updates
):
    totals_table = deliveries.get_daily_totals_table(warehouse)
    deliveries.refresh_daily_totals(totals_table, stored_sessions)
    january_files = totals_table.read(["2024-01-01"]).inputFiles()
    for _ in range(2):
        deliveries.upsert_sessions(stored_sessions, updates)
        totals_df = deliveries.refresh_daily_totals(totals_table, stored_sessions)
        assert sort_rows(totals_df.select("watch_date", "sessions")) == sort_rows(
            [(None, 1), (date(2024, 1, 1), 1), (date(2024, 3, 2), 2)]
        )
    assert totals_table.read(["2024-01-01"]).inputFiles() == january_files


def test_stale_updates_do_not_overwrite_newer_versions(
    spark, warehouse, stored_sessions
):
    # The newer version of session 1 has the same values as the stored row.
    older_updates = [
        session(key, at="2023-06-01") | {"update_no": key} for key in (1, 2)
    ]
    newer_updates = [
        SESSIONS[0] | {"update_no": 3},
        session(2, at="2024-01-01") | {"update_no": 4},
    ]
    for batch in (older_updates[1:], newer_updates, older_updates):
        merged_df = deliveries.upsert_sessions(
            stored_sessions, make_df(spark, SESSION_UPDATES, batch)
        )
        totals_df = deliveries.refresh_daily_totals(
            deliveries.get_daily_totals_table(warehouse), stored_sessions
        )
    assert dict(collect_rows(merged_df.select("session_id", year("watched_at")))) == {
        1: 2024,
        2: 2024,
        3: None,
    }
    assert dict(collect_rows(totals_df.select("watch_date", "sessions"))) == {
        date(2024, 1, 1): 2,
        None: 1,
    }


def test_erased_user_id_is_purged_from_files_and_not_restored_by_replay(
    spark, star, stored_sessions, updates
):
    deliveries.upsert_sessions(stored_sessions, updates)
    open_accounts_df = star.users.filter("user_id = 2")
    with stopping_at_commit(1):
        upkeep.erase_closed_accounts(stored_sessions, open_accounts_df)
    assert upkeep.erase_closed_accounts(stored_sessions, open_accounts_df) == (1, 3, [])
    deliveries.upsert_sessions(stored_sessions, updates)
    assert upkeep.erase_closed_accounts(stored_sessions, open_accounts_df) == (0, 0, [])
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(
        stored_sessions.path
    )
    assert sorted(
        collect_rows(all_files_df.select("session_id", "user_id", "erased"))
    ) == [
        (1, None, True),
        (2, None, True),
        (3, None, None),
        (4, None, True),
    ]


def test_catalogue_upsert_is_idempotent(spark, star, warehouse):
    table = deliveries.initialise_table(warehouse.movies, star.movies)
    raw_movies = [
        {"source_order": key, "id": key, "title": "New", "category": "popular"}
        for key in (2, 3)
    ]
    for _ in range(2):
        merged_df = deliveries.upsert_catalogue(
            table, make_df(spark, RAW_MOVIES, raw_movies)
        )
        assert sorted(
            collect_rows(merged_df.select("movie_id", "title", "genre", "action"))
        ) == [
            (1, "One", "Drama", "unchanged"),
            (2, "New", None, "updated"),
            (3, "New", "Action", "inserted"),
        ]


def test_enrich_sessions_overwrites_only_affected_partition(spark, star, tmp_path):
    enrich_sessions(star, str(tmp_path))
    february_df = make_df(spark, WATCH_SESSIONS, [session(5, at="2024-02-09")])
    enriched_df = enrich_sessions(
        star._replace(watch_sessions=february_df), str(tmp_path)
    )
    assert sorted(collect_rows(enriched_df.select("session_id", "title"))) == [
        (1, "One"),
        (3, None),
        (5, "One"),
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    # Synthetic test data; the second line is intentionally malformed.
    lines = [
        {"line_no": 1, "line": "5.0,,,,,,,,"},
        {"line_no": 2, "line": '6, "guest",,,,,,,'},
    ]
    import_session_csv(make_df(spark, SESSION_LINES, lines), str(tmp_path))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/sessions").select("session_id")
    ) == [(5,)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (2, lines[1]["line"], "layout")
    ]
