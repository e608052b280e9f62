"""Input tables filled with the edge cases that their schemas allow.

All data is synthetic, and the malformed JSON and CSV is intentional. The sessions are skewed: one
user, one movie and one group of duplicates each account for about a third. Timestamps cluster around
DST transitions and a year boundary, on a coarse grid so that many sessions coincide or are adjacent.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from matinee.schemas import FEEDS
from tests.building import make_movie, make_response, session, write_tables

FILM_IDS = [-(2**63), -5, 0, *range(1, 70), 2**40, 2**63 - 1]
USER_IDS = [-1000, -7, 0, *range(1, 60), 2**63 - 1]
TEXTS = [
    "Twin",
    "twin",
    "  Twin ",
    "Two  Words",
    "two words",
    "",
    "  ",
    "NA",
    "null",
    "0451",
    'Say "when", please',
    'back\\"slash\\',
    "line\nbreak\r\nand\rreturn",
    "\ttabbed",
    "Éclair",
    "éclair",
    "ｆｕｌｌ",
    "🎬 clapper",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "1500-01-01",
    "2024-1-5",
    "2024",
    " 2020-01-01",
    "",
    None,
]
SCORES = [
    0.0,
    -0.0,
    1.005,
    4.999,
    5.0,
    6.5,
    7.995,
    7.996,
    8.0,
    -2.125,
    99.995,
    1234567.0,
    None,
]
GENRE_LISTS = [
    "[1, 2]",
    "[2,2,3]",
    " [ 3 ] ",
    "[9, 1]",
    "[]",
    "[1,]",
    "[1.0]",
    "[01]",
    "1",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "<html>busy</html>",
    '{"results": null}',
    '{"results": [{"id": 1, "title": "Cut"}, {"id": 2, "ti',
    '{"results": [{"id": 3, "title": "Trailing"}]} and more',
    "{'results': [{'id': 4, 'title': 'Quoted'}]}",
]
VALID_CSV_FIELDS = [
    "7",
    "1",
    "2",
    "2024-03-10 02:30:00",
    "45",
    "True",
    "2",
    "Sunday",
    "March",
]
EDGE_CASE_FIELDS = [
    "",
    '""',
    '"12"',
    "12.0",
    "12.00",
    "-3",
    "+3",
    " 4",
    "３",
    "2147483648",
    "9223372036854775808",
    "fALSE",
    "yes",
    "2024-02-30 10:00:00",
    "2024-02-03 24:00:00",
    "2024-02-03T10:00:00",
    '"a, ""b"""',
    'a"b',
    '"open',
    "one,two",
    "Wednesday     ",
    "Eleven long",
    "🎬" * 10,
]


def _generate_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.03:
        return None
    centre = rng.choice(
        [datetime(2024, 3, 10, 2), datetime(2024, 11, 3, 1), datetime(2025, 1, 1)]
    )
    max_steps = rng.choice([6, 300, 4000])
    microseconds = rng.choice([0] * 20 + [999_999])
    return centre + timedelta(
        minutes=15 * rng.randint(-max_steps, max_steps), microseconds=microseconds
    )


def _generate_session(rng: Random, session_id: int) -> dict:
    return session(
        session_id,
        user=rng.choice([7, rng.choice([*USER_IDS[:-3], *USER_IDS[-1:], 999, None])]),
        film=rng.choice([3, rng.choice([*FILM_IDS[:-6], *FILM_IDS[-2:], 999, None])]),
        at=_generate_timestamp(rng),
        mins=rng.choice(
            [None, -20, 0, 15, 15, 30, 30, 45, 61, rng.choice([90] * 40 + [9000])]
        ),
        completed=rng.choice([True, False, None]),
        hour=rng.choice([None, *range(-1, 25)]),
    )


def _generate_film_record(rng: Random) -> dict:
    fields = {
        "id": rng.choice([3, rng.choice([*FILM_IDS, 500, 501, None])]),
        "title": rng.choice([*TEXTS, None]),
        "release_date": rng.choice(DATES),
        "popularity": rng.choice([*SCORES, rng.randint(1, 9999) / 100]),
        "vote_average": rng.choice(SCORES),
        "vote_count": rng.choice([None, 0, 2**31 - 1]),
        "overview": rng.choice(TEXTS),
        "original_language": rng.choice(["en", "", None]),
        "genre_ids": rng.choice([[], [2, 1, 2], None]),
        "collection": {"id": 77, "title": "Not the film's"},
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _generate_feed_pages(rng: Random) -> list[dict]:
    pages = []
    for response_id in rng.sample(range(-50, 950), 260):
        records = [_generate_film_record(rng) for _ in range(rng.randint(0, 6))]
        pages.append(
            make_response(
                response_id,
                rng.choice([records, records, rng.choice(MALFORMED_BODIES)]),
                page=rng.choice([1, 1, 1, -1, 0, 2, 3, 5, 9]),
                feed=rng.choice([*FEEDS, "popular", "Popular", "archive"]),
                day=rng.choice(
                    ["2024-03-09", "2024-03-10", "2024-11-03", "2025-01-01"]
                ),
                status=rng.choice([200, 200, 200, 200, 500]),
            )
        )
    return [*pages, make_response(999, None, page=70_000, status=504)]


def _generate_raw_movies(rng: Random) -> list[dict]:
    rows = []
    for source_order in rng.sample(range(-100, 5000), 400):
        row = _generate_film_record(rng) | {
            "source_order": source_order,
            "genre_ids": rng.choice(GENRE_LISTS),
        }
        row["category"] = rng.choice([*FEEDS, "Popular"])
        if rng.random() < 0.1:
            row[rng.choice(["popularity", "vote_average"])] = rng.choice(
                [math.nan, math.inf]
            )
        rows.append(row)
    return rows


def _generate_session_lines() -> list[dict]:
    lines = [
        "session_id,user_id",
        "",
        " ",
        ",".join(VALID_CSV_FIELDS),
        ",".join(VALID_CSV_FIELDS),
        ",".join(VALID_CSV_FIELDS[:-1]),
    ]
    for index in range(len(VALID_CSV_FIELDS)):
        lines += [
            ",".join([*VALID_CSV_FIELDS[:index], field, *VALID_CSV_FIELDS[index + 1 :]])
            for field in EDGE_CASE_FIELDS
        ]
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    movies = [
        make_movie(
            movie_id,
            rng.choice(TEXTS),
            rng.choice(
                [
                    "Drama",
                    "Drama",
                    "drama",
                    "Drama ",
                    "Comedy",
                    "🎬" * 50,
                    "x" * 51,
                    None,
                ]
            ),
            rng.choice(
                ["-3.00", "0.00", "5.00", "6.49", "7.00", "8.00", "99.99", None]
            ),
            release_year=rng.choice([2000, 2000, 2001, 0, None]),
            popularity=rng.choice(
                [None, Decimal(5), Decimal(rng.randint(0, 9999)) / 100]
            ),
            original_language=rng.choice(["en", "en" + " " * 20, None]),
        )
        for movie_id in FILM_IDS
    ]
    users = [
        {
            "user_id": user_id,
            "username": rng.choice([*TEXTS, "y" * 51, None]),
            "age_group": rng.choice(["18-24", "55+", None]),
            "region": rng.choice(["North", "North ", "", None]),
        }
        for user_id in USER_IDS
    ]
    sessions = [
        _generate_session(rng, session_id)
        for session_id in rng.sample(range(-99, 9999), 2400)
    ]
    sessions += [*rng.choices(sessions, k=50), *[session(2**62, user=2, film=5)] * 1200]
    rng.shuffle(sessions)
    updates = [
        _generate_session(rng, rng.randint(-99, 400)) for _ in range(250)
    ] + sessions[:50]
    genres = [
        {"id": 1, "name": "Old"},
        {"id": 2},
        {"name": "No id"},
        {"id": 1, "name": "New"},
    ]
    return write_tables(
        data_dir,
        feed_pages=_generate_feed_pages(rng),
        genre_responses=[
            {"response_id": 1, "language": "en-US", "status": 500},
            {
                "response_id": 2,
                "language": "en-US",
                "status": 200,
                "body": json.dumps({"genres": genres}),
            },
            {"response_id": 3, "language": "en-us", "status": 200, "body": "{}"},
        ],
        raw_movies=_generate_raw_movies(rng),
        movies=movies,
        users=users,
        watch_sessions=sessions,
        session_updates=[
            row | {"update_no": -index} for index, row in enumerate(updates)
        ],
        session_lines=_generate_session_lines(),
    )
