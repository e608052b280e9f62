"""Tests for the monitoring and growth queries against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from matinee.plans.audience.growth import (
    compute_retention_by_first_film,
    compute_viewer_growth,
)
from matinee.plans.catalogue.coverage import (
    compute_feed_genre_accuracy,
    find_missing_films,
)
from matinee.plans.quality import sessions as monitoring
from matinee.schemas import MOVIES, RAW_MOVIES, SESSION_UPDATES, USERS, WATCH_SESSIONS
from tests.building import (
    make_df,
    make_movie,
    session,
    make_star_schema,
    make_df_from_tuples,
)
from tests.comparing import sort_rows, collect_rows


def create_sessions_df(spark, *visits):
    """Build sessions with sequential IDs from (user, film, start time) tuples."""
    return make_df(
        spark,
        WATCH_SESSIONS,
        [session(session_id, *visit) for session_id, visit in enumerate(visits)],
    )


def create_raw_movies_df(spark, *films):
    return make_df(
        spark,
        RAW_MOVIES,
        [
            {"source_order": index, "title": "Film"} | film
            for index, film in enumerate(films)
        ],
    )


def test_churn_is_null_for_incomplete_month(spark):
    days_by_user = {1: ["01-05", "02-05"], 2: ["01-06", "03-02"], 3: ["02-29"]}
    sessions_df = create_sessions_df(
        spark,
        *(
            (user, 1, f"2024-{day}")
            for user in days_by_user
            for day in days_by_user[user]
        ),
    )
    assert collect_rows(compute_viewer_growth(sessions_df)) == [
        (date(2024, 1, 1), 2, 0, 0, 0, True),
        (date(2024, 2, 1), 1, 1, 0, 1, True),
        (date(2024, 3, 1), 0, 0, 1, None, False),
    ]


def test_first_film_retention_counts_returns_on_later_day_within_window(spark):
    visits = {
        1: [(1, "01-01"), (2, "01-29")],
        2: [(1, "01-01 10:00"), (2, "01-01 20:00"), (2, "01-30")],
        3: [(2, "02-20"), (1, "02-21")],
    }
    sessions_df = create_sessions_df(
        spark,
        *(
            (user, film, f"2024-{start}")
            for user in visits
            for film, start in visits[user]
        ),
    )
    assert collect_rows(
        compute_retention_by_first_film(
            sessions_df, make_df(spark, MOVIES, [make_movie(1), make_movie(2)])
        )
    ) == [(1, "Film", 2, 1, 0.5)]


@pytest.mark.parametrize("stretch", [20, 2**16])
def test_outlier_timestamp_does_not_mark_other_sessions_late(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(monitoring, "_SESSIONS_PER_STRETCH", stretch)
    start_times = [
        datetime(2024, 1, 10) + timedelta(index // 25) for index in range(100)
    ]
    start_times[0] = start_times[30] = datetime(2025, 1, 31)
    start_times[59] -= timedelta(3)
    late_arrivals_df = monitoring.late_arrivals(
        create_sessions_df(spark, *((1, 1, start) for start in start_times))
    )
    assert collect_rows(late_arrivals_df) == [(0, 99, 0.99), (3, 1, 0.01)]


def test_session_log_health_counts_each_issue_by_day(spark):
    invalid_sessions = [
        session(2, None, 9, mins=0),
        session(3, 9, None, hour=24),
        session(4, at=None, mins=1441),
    ]
    star = make_star_schema(
        spark, [make_movie(1)], [{"user_id": 1}], [*[session(1)] * 3, *invalid_sessions]
    )
    assert sort_rows(monitoring.check_session_log_health(star)) == [
        (None, 1, 0, 0, 0, 0, 0, 1, 0),
        (date(2024, 1, 1), 3, 2, 1, 1, 1, 1, 1, 1),
    ]


def test_clock_offset_wraps_around_midnight(spark):
    hours = [(1, 23, 1), (1, 8, 10), (1, 8, 10), (1, 8, 8), (1, 8, 24), (2, 2, 21)]
    sessions = [
        session(session_id, user, at=f"2024-01-01 {start_hour:02}:00", hour=watch_hour)
        for session_id, (user, start_hour, watch_hour) in enumerate(hours)
    ]
    users_df = make_df(
        spark,
        USERS,
        [{"user_id": 1, "region": "East"}, {"user_id": 2, "region": "West"}],
    )
    offsets_df = monitoring.estimate_regional_clock_offsets(
        make_df(spark, WATCH_SESSIONS, sessions), users_df
    )
    assert sorted(collect_rows(offsets_df)) == [
        ("East", 2, 4, 0.75),
        ("West", -5, 1, 1.0),
    ]


def test_delivery_changes_count_only_latest_update_of_existing_sessions(spark):
    sessions_df = make_df(
        spark,
        WATCH_SESSIONS,
        [session(1, mins=None), session(1, mins=None), session(2)],
    )
    versions = [
        session(1, hour=3),
        session(1, film=None),
        session(2, mins=31),
        session(3),
    ]
    updates_df = make_df(
        spark,
        SESSION_UPDATES,
        [row | {"update_no": update_no} for update_no, row in enumerate(versions)],
    )
    assert sorted(
        collect_rows(monitoring.summarise_delivery_changes(sessions_df, updates_df))
    ) == [
        ("movie_id", "cleared", 1),
        ("watch_duration_mins", "altered", 1),
        ("watch_duration_mins", "filled", 1),
    ]


def test_missing_film_gets_title_from_extract_when_available(spark):
    first_seen = datetime(2024, 1, 1)
    last_seen = datetime(2024, 2, 1)
    sessions_df = create_sessions_df(
        spark,
        (1, 1, first_seen),
        (1, 2, first_seen),
        (2, 2, last_seen),
        (1, 3, None),
        (1, None, last_seen),
    )
    missing_df = find_missing_films(
        sessions_df.union(sessions_df),
        make_df(spark, MOVIES, [make_movie(1)]),
        create_raw_movies_df(spark, {"id": 2}),
    )
    assert sorted(collect_rows(missing_df)) == [
        (2, 2, first_seen, last_seen, "Film"),
        (3, 1, None, None, None),
    ]


def test_feed_genre_accuracy_counts_only_films_with_known_primary_genre(spark):
    genre_id_lists = ["[1, 2]", "[2, 1]", "[]", "[99]"]
    raw_movies_df = create_raw_movies_df(
        spark,
        *(
            {"id": movie_id, "category": "popular", "genre_ids": ids}
            for movie_id, ids in enumerate(genre_id_lists)
        ),
    )
    genres_df = make_df_from_tuples(
        spark, [(1, "Action"), (2, "Drama")], genre_id="int", name="string"
    )
    assert collect_rows(compute_feed_genre_accuracy(raw_movies_df, genres_df)) == [
        ("popular", "Action", 2, 1, 0.5)
    ]
