"""End-to-end tests that chain CLI commands as a scheduler would."""

import json
import shutil
from functools import partial

import pytest

from matinee import cli
from matinee.plans.warehouse import deliveries
from matinee.queries import all_queries
from matinee.schemas import MOVIES
from matinee.sources.service import HttpService
from matinee.sources.tables import read_table
from matinee.sources.warehouse import Warehouse
from matinee.streaming.viewers import ContinueWatching
from tests.building import make_movie, session, write_tables
from tests.comparing import assert_matches_sql, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> int:
    return cli.main(command.split())


def film_service(url, headers, timeout):
    """Stub the HTTP transport with synthetic API responses."""
    if "/genre/" in url:
        return 200, json.dumps({"genres": [{"id": 4, "name": "Western"}]})
    return 200, json.dumps(
        {
            "results": [
                {"id": 1, "title": "One", "vote_average": 7.125, "genre_ids": [4]}
            ]
        }
    )


@pytest.mark.parametrize("option, genre", [("", "Action"), ("--genre-ids", "Western")])
def test_end_to_end_from_fetch_to_report(spark, tmp_path, monkeypatch, option, genre):
    input_dir = tmp_path / "given"
    work_dir = tmp_path / "work"
    input_dir.mkdir()
    write_tables(
        input_dir,
        users=[{"user_id": 1}],
        watch_sessions=[session(1), session(1), session(2)],
    )
    shutil.copytree(
        input_dir, work_dir, ignore=shutil.ignore_patterns("genre_responses*")
    )
    monkeypatch.setattr(
        cli, "HttpService", partial(HttpService, transport=film_service)
    )

    warehouse_args = f"--warehouse {work_dir}/warehouse --database {genre}"
    for command in (
        f"fetch --base-url https://films.example --crawl-date 2024-01-01 --strict --output {work_dir}",
        f"extract --landing {work_dir}/landing --output {work_dir} {option}",
        f"transform --input {work_dir} --extract {work_dir}/raw_movies/crawl_date=2024-01-01 --output {work_dir}/csv",
        f"load --csv {work_dir}/csv {warehouse_args}",
        f"load --csv {work_dir}/csv {warehouse_args} --quarantine {work_dir}/quarantine",
        f"report {warehouse_args} --output {work_dir}/reports",
    ):
        assert run(command) == 0
    top_movies_df = spark.read.parquet(f"{work_dir}/reports/top_movies")
    assert [tuple(map(str, row)) for row in collect_rows(top_movies_df)] == [
        ("One", genre, "7.13", "2", "30.0")
    ]


def test_invalid_input_returns_failure_exit_code(awkward_dir, tmp_path):
    assert (
        run(f"load --input {awkward_dir} --warehouse {tmp_path} --database refused")
        == cli.EXIT_FAILURE
    )
    assert (
        run(f"extract --input {awkward_dir} --output {tmp_path} --strict")
        == cli.EXIT_FAILURE
    )


def test_incremental_loads_are_idempotent_and_reflected_in_reports(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, "delivered", f"{tmp_path}/warehouse")
    deliveries.initialise_session_table(warehouse, small_dir)
    deliveries.initialise_table(warehouse.movies, read_table(spark, small_dir, MOVIES))
    warehouse_args = f"--warehouse {warehouse.location} --database delivered"
    for command in ("deliver", "merge-catalogue") * 2:
        assert run(f"{command} --input {small_dir} {warehouse_args}") == 0
    totals_df = deliveries.get_daily_totals_table(warehouse).read()
    assert_matches_sql(totals_df, all_queries()["refresh_daily_totals"].sql, small_dir)

    assert run(f"report genre_popularity {warehouse_args} --output {tmp_path}") == 0
    stages_sql = all_queries()["report_after_deliveries"].sql
    expected_sql = f"SELECT genre, total_watches, avg_rating FROM ({stages_sql}) WHERE stage = 'after'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/genre_popularity"), expected_sql, small_dir
    )


def test_erase_fails_until_listed_unused_directories_are_removed(
    tmp_path, monkeypatch, capsys
):
    common_args = (
        f"--input {tmp_path} --warehouse {tmp_path}/warehouse --database erased"
    )
    write_tables(
        tmp_path,
        movies=[make_movie(1)],
        users=[{"user_id": 1}],
        watch_sessions=[session(1)],
    )
    assert run(f"load {common_args}") == 0
    write_tables(tmp_path)
    # Reset change tracking so that the load above is treated as a previous run.
    monkeypatch.setattr("matinee.sources.stored._own_changes", set())
    assert run(f"erase {common_args}") == cli.EXIT_FAILURE

    capsys.readouterr()
    assert run(f"unused {tmp_path}/warehouse") == 0
    (unused_dir,) = capsys.readouterr().out.split()
    assert unused_dir.startswith(f"{tmp_path}/warehouse/watch_sessions/")
    shutil.rmtree(unused_dir)
    assert run(f"erase {common_args}") == 0


def test_sql_queries_live_panels_by_name(spark, small_dir, tmp_path):
    assert run(f"stream live-panels --input {small_dir} --output {tmp_path}") == 0
    args = f"sql --input {small_dir} --streams {tmp_path} --output {tmp_path}".split()
    assert (
        cli.main(
            [
                *args,
                'SELECT "Genre" AS genre, "Total Watches" AS sessions FROM live_panels_genre',
            ]
        )
        == 0
    )
    expected_sql = f"SELECT genre, sessions FROM ({all_queries()['serve_live_panels'].sql}) WHERE panel = 'genre'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), expected_sql, small_dir
    )


def test_stream_writes_result_to_output_directory(spark, small_dir, tmp_path):
    assert run(f"stream shelves --input {small_dir} --output {tmp_path}") == 0
    result_df = ContinueWatching(spark, f"{tmp_path}/shelves").result()
    assert_matches_sql(
        result_df, all_queries()["stream_continue_watching"].sql, small_dir
    )


@pytest.mark.parametrize(
    "command, written",
    [
        ("query top_users", "top_users"),
        ("update --database updated --warehouse {}/warehouse", "top_movies"),
        ("history", "history"),
        ("import-sessions", "quarantine"),
        ("enrich", "wide_sessions"),
        ("refresh --database refreshed --warehouse {}/warehouse", "report"),
    ],
)
def test_jobs_write_to_output_directory(small_dir, tmp_path, command, written):
    assert (
        run(f"{command.format(tmp_path)} --input {small_dir} --output {tmp_path}") == 0
    )
    assert list((tmp_path / written).rglob("*.parquet"))


def test_sql_supports_quoted_identifiers(small_dir, capsys):
    statement = 'SELECT count(*) > 0 AS "Any Viewers" FROM users'
    assert cli.main(["sql", "--input", small_dir, statement]) == 0
    assert "Any Viewers" in capsys.readouterr().out
