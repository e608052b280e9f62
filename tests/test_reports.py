"""Tests for the standard reports, using a star schema small enough to verify by hand."""

import pytest

from matinee.plans.reports import publishing
from matinee.plans.reports.publishing import REPORT_NAMES, publish_reports
from matinee.queries import all_queries
from matinee.sources.tables import read_star
from tests.building import make_movie, session, make_star_schema, write_tables
from tests.comparing import assert_matches_sql, collect_rows
from tests.measuring import measured_work

EXPECTED_ROWS = {
    "table_counts": [("movies", 7), ("users", 3), ("watch_sessions", 10)],
    "top_movies": [
        ("Twin", "Action", 7, 4, 20.3),
        ("Echo", "Drama", 8, 2, 60.0),
        ("Fern", "Drama", None, 2, 35.0),
        ("Gale", "Drama", 5.5, 1, 50.0),
        ("Twin", "Action", 6, 1, 150.0),
    ],
    "genre_popularity": [("Action", 5, 6.8), ("Drama", 5, 7.17)],
    "time_of_day_share": [
        ("Night", 4, 40.0),
        ("Afternoon", 2, 20.0),
        ("Evening", 2, 20.0),
        ("Morning", 2, 20.0),
    ],
    "completion_by_genre": [("Action", 5, 3, 60.0), ("Drama", 5, 2, 40.0)],
    "top_users": [
        ("user_002", "North", "55+", 5, 311),
        ("user_001", "North", "55+", 5, 100),
    ],
    "monthly_trend": [("March", 4, 120), ("February", 3, 231), ("January", 3, 60)],
    "rank_in_genre": [
        ("Action", "Twin", 5, 1),
        ("Drama", "Echo", 2, 1),
        ("Drama", "Fern", 2, 1),
        ("Drama", "Gale", 1, 3),
    ],
    "trending_panel": [
        ("Twin", "Action", 7, 4),
        ("Echo", "Drama", 8, 2),
        ("Fern", "Drama", None, 2),
        ("Gale", "Drama", 5.5, 1),
        ("Twin", "Action", 6, 1),
    ],
    "genre_panel": [("Action", 5), ("Drama", 5)],
    "hourly_panel": [(hour, 1) for hour in (0, 5, 6, 11, 12, 17, 18, 22, 23, None)],
}


@pytest.fixture(scope="module")
def star(spread):
    movies = [
        make_movie(1, "Twin", "Action", "7.00"),
        make_movie(2, "Twin", "Action", "7.00"),
        make_movie(3, "Twin", "Action", "6.00"),
        make_movie(4, "Echo", "Drama", "8.00"),
        make_movie(5, "Fern", "Drama"),
        make_movie(6, "Gale", "Drama", "5.50"),
        make_movie(7, "Unseen", "Thriller", "9.00"),
    ]
    users = [
        {
            "user_id": user_id,
            "username": f"user_00{user_id}",
            "age_group": "55+",
            "region": "North",
        }
        for user_id in (1, 2, 3)
    ]
    sessions = [
        session(1, 1, 1, "2024-01-01 05:00", 20, True, 5),
        session(2, 1, 1, "2024-01-02 06:00", 20, False, 6),
        session(3, 1, 2, "2025-01-03 11:00", 20, None, 11),
        session(4, 2, 2, "2024-02-01 12:00", 21, True, 12),
        session(5, 2, 3, "2024-02-02 17:00", 150, True, 17),
        session(6, 2, 4, "2024-02-03 03:00", 60, True, 18),
        session(7, 1, 4, "2024-03-01 22:00", None, False, 22),
        session(8, 2, 5, "2024-03-02 23:00", 30, False, 23),
        session(9, 1, 5, "2024-03-03 00:00", 40, True, 0),
        session(10, 2, 6, "2024-03-04 09:00", 50, False, None),
    ]
    return make_star_schema(spread, movies, users, sessions)


@pytest.fixture(scope="module")
def published(star, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    publish_reports(
        star._replace(watch_sessions=star.watch_sessions.limit(1)),
        str(output_dir),
        ["top_users"],
    )
    assert [child.name for child in output_dir.iterdir()] == ["top_users"]
    publish_reports(star, str(output_dir))
    return output_dir


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_publish_overwrites_previous_report_and_preserves_row_order(
    spark, published, name
):
    assert (
        collect_rows(spark.read.parquet(f"{published}/{name}")) == EXPECTED_ROWS[name]
    )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_is_identical_when_published_alone(spark, star, tmp_path, name):
    publish_reports(star, str(tmp_path), [name])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/{name}")) == EXPECTED_ROWS[name]


def test_reports_are_complete_when_subtotals_exceed_collect_limit(
    spark, star, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "COLLECT_LIMIT", 2)
    publish_reports(star, str(tmp_path))
    assert {
        name: collect_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in REPORT_NAMES
    } == EXPECTED_ROWS


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_shared_subtotals_handle_nulls_duplicates_and_empty_tables(
    shuffling, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    publish_reports(read_star(shuffling, data_dir), str(tmp_path))
    for name in REPORT_NAMES:
        report_df = shuffling.read.parquet(f"{tmp_path}/{name}")
        assert_matches_sql(
            report_df, all_queries()[name].sql, data_dir, ordered=name != "table_counts"
        )


def test_publishing_all_reports_scans_sessions_at_most_three_times(spark, tmp_path):
    sessions = [session(session_id, hour=session_id % 24) for session_id in range(5000)]
    data_dir = write_tables(
        tmp_path,
        watch_sessions=sessions,
        movies=[make_movie(1)],
        users=[{"user_id": 1}],
    )
    with measured_work(spark, tmp_path / "events") as metrics:
        publish_reports(read_star(spark, data_dir), f"{tmp_path}/reports")
    assert metrics["read"] < 3.1 * len(sessions)


def test_panels_keep_their_display_names(spark, published):
    columns = spark.read.parquet(f"{published}/trending_panel").columns
    assert columns == ["Movie", "Genre", "Rating", "Watch Count"]


def test_tables_can_be_queried_by_name(spread, published):
    sql = """
        SELECT count(*) AS "March Dramas" FROM watch_sessions JOIN movies USING (movie_id)
        WHERE watch_month = 'March' AND genre = 'Drama'
    """
    assert spread.sql(sql).first().asDict() == {"March Dramas": 4}


def test_unknown_report_raises_value_error(star, tmp_path):
    with pytest.raises(ValueError, match="top_moves"):
        publish_reports(star, str(tmp_path), ["top_moves"])
