"""Tests for model accuracy on holdout data and for temporal data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from matinee.functions.times import start_of_day
from matinee.plans.models.completion import predict_completion, run_predict_completion
from matinee.plans.models.forecast import (
    forecast_daily_sessions,
    run_forecast_daily_sessions,
)
from matinee.plans.models.genre import predict_genre, run_predict_genre
from matinee.plans.models.lapse import predict_churn, run_predict_lapse
from matinee.plans.models.recommendations import run_recommend_films
from matinee.plans.models.segments import run_viewer_segments, segment_viewers
from matinee.schemas import RAW_MOVIES
from matinee.sources.tables import read_star
from tests.building import make_df, make_movie, session, make_star_schema
from tests.comparing import query_duckdb, collect_rows

CUTOFF_DATE = date(2024, 12, 1)


def compute_roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    scores_pdf = pd.DataFrame(scores_and_labels, columns=["score", "positive"])
    positives = scores_pdf.positive.sum()
    negatives = (~scores_pdf.positive).sum()
    u_statistic = (
        scores_pdf.score.rank()[scores_pdf.positive].sum()
        - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * negatives)


def test_completion_auc_exceeds_threshold(spark, medium_dir):
    rows = collect_rows(run_predict_completion(spark, medium_dir))
    assert compute_roc_auc([row[1:] for row in rows if row[2] is not None]) > 0.7


def test_completion_learns_synthetic_user_and_rating_effects(spark):
    # Viewer 1 completes every film, viewer 2 only the highly rated one, and viewer 3 none.
    outcomes = [(user, film, user + film <= 3) for user in (1, 2, 3) for film in (1, 2)]
    training = [
        (user, film, "2024-06-01", 30, completed)
        for user, film, completed in outcomes * 10
    ]
    holdout = [
        (user, film, "2024-12-01", 30, completed) for user, film, completed in outcomes
    ]
    edge_cases = [
        (None, None, "2025-01-01", None, None, None),
        (9, 9, "2025-01-01", -1, None, 24),
        (1, 1, None),
    ]
    sessions = [
        session(session_id, *values)
        for session_id, values in enumerate(training + holdout + edge_cases)
    ] * 2
    star = make_star_schema(
        spark,
        [make_movie(1, rating="9.00"), make_movie(2, rating="3.00")],
        [{"user_id": 1}],
        sessions,
    )
    rows = collect_rows(predict_completion(star))
    assert len(rows) == len(holdout) + 2
    assert all(
        (probability > 0.5) == completed
        for _, probability, completed in rows
        if completed is not None
    )


def test_completion_scores_each_holdout_session_once(shuffling, awkward_dir):
    rows = sorted(collect_rows(run_predict_completion(shuffling, awkward_dir)))
    expected_sql = "SELECT DISTINCT session_id, completed FROM watch_sessions WHERE watched_at >= '2024-12-01'"
    assert [
        (session_id, completed) for session_id, _, completed in rows
    ] == query_duckdb(awkward_dir, f"{expected_sql} ORDER BY 1")
    assert all(0 <= probability <= 1 for _, probability, _ in rows)


def test_completion_does_not_leak_holdout_outcomes(spark, small_dir):
    star = read_star(spark, small_dir)
    is_before_cutoff = col("watched_at") < start_of_day(CUTOFF_DATE)
    masked_columns = {
        name: when(is_before_cutoff, col(name))
        for name in ("completed", "watch_duration_mins")
    }
    masked_star = star._replace(
        watch_sessions=star.watch_sessions.withColumns(masked_columns)
    )
    full_scores, masked_scores = (
        dict(collect_rows(predict_completion(s).drop("completed")))
        for s in (star, masked_star)
    )
    assert full_scores == pytest.approx(masked_scores)


def test_churn_auc_exceeds_threshold(spark, medium_dir):
    assert (
        compute_roc_auc(
            [row[2:] for row in collect_rows(run_predict_lapse(spark, medium_dir))]
        )
        > 0.75
    )


def test_churn_is_predicted_for_regular_viewers_who_become_inactive(spark):
    # All viewers watch every third day. Those with odd IDs churn, each on a different day.
    visits = [
        (user, 1, datetime(2024, 5, 1) + timedelta(day))
        for user in range(40)
        for day in range(0, 80 + 3 * user if user % 2 else 270, 3)
    ]
    edge_cases = [
        (None, 1, "2024-11-30"),
        (2, None, None),
        (99, 1, "2024-11-30"),
        visits[0],
    ]
    sessions = [
        session(session_id, *values)
        for session_id, values in enumerate(visits + edge_cases)
    ]
    _, users_df, sessions_df = make_star_schema(
        spark, [], [{"user_id": user} for user in range(41)], sessions
    )
    rows = collect_rows(predict_churn(sessions_df, users_df))
    assert {churned for *_, churned in rows} == {True, False}
    assert all(
        (probability > 0.5) == churned == bool(user % 2)
        for user, _, probability, churned in rows
    )


def test_churn_scores_recently_active_viewers(shuffling, awkward_dir):
    expected_sql = """
        SELECT user_id, DATE '2024-12-01' - max(watched_at::DATE) FILTER (watched_at < '2024-12-01') AS days,
               count(*) FILTER (watched_at >= '2024-12-01' AND watched_at < '2025-01-30') = 0
        FROM watch_sessions JOIN users USING (user_id)
        GROUP BY user_id HAVING days <= 90 ORDER BY user_id
    """
    rows = sorted(collect_rows(run_predict_lapse(shuffling, awkward_dir)))
    assert [(user, days, churned) for user, days, _, churned in rows] == query_duckdb(
        awkward_dir, expected_sql
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_churn_ignores_sessions_after_cutoff(spark, small_dir):
    _, users_df, sessions_df = read_star(spark, small_dir)
    full_scores, truncated_scores = (
        dict(collect_rows(predict_churn(df, users_df).select("user_id", "probability")))
        for df in (
            sessions_df,
            sessions_df.where(col("watched_at") < start_of_day(CUTOFF_DATE)),
        )
    )
    assert full_scores == pytest.approx(truncated_scores)


def test_genre_beats_majority_class_baseline(spark, medium_dir):
    holdout = [
        row[1:] for row in collect_rows(run_predict_genre(spark, medium_dir)) if row[1]
    ]
    model_correct = sum(actual == predicted for actual, predicted in holdout)
    baseline_correct = max(Counter(actual for actual, _ in holdout).values())
    assert (model_correct - baseline_correct) / len(holdout) > 0.25


def create_raw_movies_df(spark, films):
    rows = [
        {
            "source_order": movie_id,
            "id": movie_id,
            "title": "Film",
            "overview": overview,
            "genre_ids": genre_ids,
        }
        for movie_id, overview, genre_ids in films
    ]
    return make_df(spark, RAW_MOVIES, rows)


def test_genre_uses_full_overview_and_ignores_case(spark):
    films = [
        (1, "kiss on the straße", "[7]"),
        (2, "rocket to the moon", "[8, 7]"),
        (3, "rocket, moon", "[8]"),
        (5, "STRASSE!", "[8]"),
        (6, "unheard " * 5000 + "kiss kiss", "[]"),
        (7, None, None),
        (8, "", "oops"),
    ]
    predicted = sorted(
        collect_rows(predict_genre(create_raw_movies_df(spark, films), smoothing=0.1))
    )
    assert predicted == [(5, 8, 7), (6, None, 7), (7, None, 8), (8, None, 8)]


def test_genre_is_null_without_training_data(spark):
    assert collect_rows(
        predict_genre(create_raw_movies_df(spark, [(5, "moon", "[8]")]))
    ) == [(5, 8, None)]


def test_forecast_beats_recent_daily_mean_baseline(spark, medium_dir):
    recent_mean_sql = """
        SELECT genre, count(DISTINCT session_id) FILTER (watched_at >= '2024-12-04') / 28
        FROM watch_sessions JOIN movies USING (movie_id)
        WHERE genre IS NOT NULL AND watched_at < '2025-01-01' GROUP BY genre
    """
    baseline = dict(query_duckdb(medium_dir, recent_mean_sql))
    rows = collect_rows(run_forecast_daily_sessions(spark, medium_dir))
    assert Counter(genre for genre, *_ in rows) == dict.fromkeys(baseline, 28)
    absolute_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert absolute_error < sum(
        abs(baseline[genre] - actual) for genre, _, _, actual in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    saturdays = [
        datetime(2024, 12, 28, 20) - timedelta(weeks=weeks_ago)
        for weeks_ago in range(12)
    ]
    start_times = [
        *saturdays * 3,
        *[datetime(2024, 12, 10)] * 90,
        *[datetime(2025, 1, 2)] * 50,
    ]
    sessions = [
        session(session_id, at=start) for session_id, start in enumerate(start_times)
    ] * 2
    sessions.append(session(-1, film=2, at="2020-01-01"))
    movies_df, _, sessions_df = make_star_schema(
        spark, [make_movie(1), make_movie(2, genre="Retired")], [], sessions
    )
    assert sorted(
        collect_rows(forecast_daily_sessions(sessions_df, movies_df, days=4))
    ) == [
        ("Drama", date(2025, 1, 1), 0.0, 0),
        ("Drama", date(2025, 1, 2), 0.0, 50),
        ("Drama", date(2025, 1, 3), 0.0, 0),
        ("Drama", date(2025, 1, 4), 3.0, 0),
        *(("Retired", date(2025, 1, day), 0.0, 0) for day in range(1, 5)),
    ]


def test_forecast_is_nonzero_for_genre_inactive_for_months(spark):
    days = [datetime(2024, 12, 31) - timedelta(days_ago) for days_ago in range(200)]
    watched = [(1, day) for day in days] + [(2, day) for day in days[100:]]
    sessions = [
        session(session_id, film=film, at=day)
        for session_id, (film, day) in enumerate(watched)
    ]
    movies_df, _, sessions_df = make_star_schema(
        spark, [make_movie(1), make_movie(2, genre="Summer")], [], sessions
    )
    forecast = dict(
        collect_rows(
            forecast_daily_sessions(sessions_df, movies_df, days=1).select(
                "genre", "forecast"
            )
        )
    )
    assert forecast == pytest.approx({"Drama": 0.93, "Summer": 0.07}, abs=0.01)


@pytest.mark.parametrize(
    "folder, unexplained", [("medium_dir", 0.6), ("awkward_dir", 1.0)]
)
def test_segments_are_compact_with_exact_centroid_distances(
    spark, request, folder, unexplained
):
    data_dir = request.getfixturevalue(folder)
    counts_sql = """
        SELECT user_id, genre, count(DISTINCT session_id) FROM watch_sessions JOIN movies USING (movie_id)
        WHERE user_id IS NOT NULL AND genre IS NOT NULL GROUP BY ALL
    """
    counts_pdf = (
        pd.DataFrame(query_duckdb(data_dir, counts_sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    genre_shares = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    users, session_counts, segments, distances = zip(
        *sorted(collect_rows(run_viewer_segments(spark, data_dir)))
    )
    assert list(zip(users, session_counts)) == list(counts_pdf.sum(axis=1).items())
    assert set(segments) <= set(range(8))

    centroids = pd.DataFrame(genre_shares).groupby(np.array(segments)).mean()
    assigned_distances = np.linalg.norm(
        genre_shares - centroids.loc[list(segments)].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        genre_shares[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert distances == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) > 0.97
    assert (assigned_distances**2).sum() < unexplained * (
        (genre_shares - genre_shares.mean(axis=0)) ** 2
    ).sum()


def test_fewer_viewers_than_segments(spark):
    movies_df, _, sessions_df = make_star_schema(
        spark, [make_movie(1)], [], [session(1), session(1), session(2)]
    )
    assert collect_rows(segment_viewers(sessions_df, movies_df)) == [(1, 2, 0, 0.0)]


HOLDOUT_SQL = (
    "SELECT user_id, movie_id FROM watch_sessions WHERE watched_at >= '2024-12-01'"
)
HISTORY_SQL = """
    SELECT DISTINCT user_id, movie_id, coalesce(genre, 'Other')
    FROM watch_sessions JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND watched_at < '2024-12-01'
"""


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    history = {(user, film) for user, film, _ in query_duckdb(medium_dir, HISTORY_SQL)}
    holdout = set(query_duckdb(medium_dir, HOLDOUT_SQL))
    films_by_popularity = [
        film for film, _ in Counter(film for _, film in history).most_common()
    ]
    baseline = {
        (user, film)
        for user in {user for user, _ in history}
        for film in [
            film for film in films_by_popularity if (user, film) not in history
        ][:10]
    }
    recommended = set(
        collect_rows(
            run_recommend_films(spark, medium_dir).select("user_id", "movie_id")
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) > len(baseline & holdout)
    assert len({film for _, film in recommended}) > 3 * len(
        {film for _, film in baseline}
    )


def test_recommendations_match_brute_force_scoring(shuffling, awkward_dir):
    history = query_duckdb(awkward_dir, HISTORY_SQL)
    film_viewers = Counter((film, genre) for _, film, genre in history)
    genre_viewers = Counter(genre for _, _, genre in history)
    recommended = defaultdict(list)
    for user, _, film, score in sorted(
        collect_rows(run_recommend_films(shuffling, awkward_dir))
    ):
        recommended[user].append((film, score))

    for user in {user for user, _, _ in history}:
        watched = {film: genre for viewer, film, genre in history if viewer == user}
        user_genre_counts = Counter(watched.values())
        scores = {
            film: (user_genre_counts[genre] + 3 * genre_viewers[genre] / len(history))
            / (len(watched) + 3)
            * (viewer_count / genre_viewers[genre])
            for (film, genre), viewer_count in film_viewers.items()
            if film not in watched
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [score for _, score in recommended[user]] == top_scores
        assert all(
            math.isclose(scores[film], score) for film, score in recommended[user]
        )
