"""Tests for query plan properties that determine performance at scale."""

import re

import pytest

from matinee.operators.skew import HotKeys
from matinee.queries import all_queries
from matinee.schemas import WATCH_SESSIONS
from matinee.sources.tables import read_table


@pytest.fixture
def plan_of(shuffling, small_dir, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name].run(shuffling, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize(
    "name, table, columns",
    [
        ("top_movies", "watch_sessions", {"movie_id", "watch_duration_mins"}),
        ("genre_panel", "watch_sessions", {"movie_id"}),
        ("genre_panel", "movies", {"movie_id", "genre"}),
        ("hourly_panel", "watch_sessions", {"watch_hour"}),
        ("active_viewers", "watch_sessions", {"user_id", "watched_at"}),
        ("check_foreign_keys", "users", {"user_id"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, table, columns):
    (scan,) = find_table_scans(plan_of(name), table)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


def test_filters_are_pushed_down_to_scan(plan_of):
    for scan in find_table_scans(plan_of("peak_concurrency"), "watch_sessions"):
        assert (
            "GreaterThan(watch_duration_mins,0)" in scan
            and "IsNotNull(watched_at)" in scan
        )


def test_edge_case_dataset_triggers_hot_key_handling(shuffling, awkward_dir):
    sessions_df = read_table(shuffling, awkward_dir, WATCH_SESSIONS)
    assert all(
        HotKeys(sessions_df, key) for key in ("session_id", "user_id", "movie_id")
    )


def test_simultaneous_viewing_shuffles_once_without_skew(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", plan_of("simultaneous_viewing"), re.MULTILINE
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_movies",
        "top_users",
        "time_of_day_share",
        "clean_catalogue",
        "audience_cube",
        "weekday_hour_heatmap",
        "completion_scores",
        "sessions_with_rating_as_of",
        "simultaneous_viewing",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(plan_of, name):
    assert re.findall(r"Broadcast|Cartesian|EvalPython", plan_of(name)) == []
