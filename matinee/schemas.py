"""Schemas and constraints for all input and stored tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame


def ddl(columns: dict[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A table's schema and the constraints enforced on load.

    ``lengths`` sets the maximum length of string columns, in code points. Each table in ``parents`` is
    referenced by a foreign key column with the same name as that table's primary key.
    """

    name: str
    columns: dict[str, str]
    key: str
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()

    @property
    def schema(self) -> str:
        return ddl(self.columns)


class StarSchema(NamedTuple):
    """The two dimension tables and the session fact table, in load order."""

    movies: DataFrame
    users: DataFrame
    watch_sessions: DataFrame


# Film feeds in fetch order. Earlier feeds take precedence during deduplication.
FEEDS = ("popular", "top_rated", "now_playing", "upcoming")

# The age groups that viewers are asked to choose from.
AGE_GROUPS = ("18-24", "25-34", "35-44", "45-54", "55+")

# The fields extracted from each film record in a feed page.
FILM_FIELDS = {
    "id": "bigint",
    "title": "string",
    "release_date": "string",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "int",
    "overview": "string",
    "original_language": "string",
}

FEED_PAGES = Table(
    "feed_pages",
    {
        "response_id": "bigint",
        "crawl_date": "date",
        "category": "string",
        "page": "int",
        "status": "int",
        "body": "string",
    },
    key="response_id",
)

GENRE_RESPONSES = Table(
    "genre_responses",
    {"response_id": "bigint", "language": "string", "status": "int", "body": "string"},
    key="response_id",
)

RAW_MOVIES = Table(
    "raw_movies",
    {
        "source_order": "bigint",
        "category": "string",
        **FILM_FIELDS,
        "genre_ids": "string",
    },
    key="source_order",
    required=("id", "title"),
)

MOVIES = Table(
    "movies",
    {
        "movie_id": "bigint",
        "title": "string",
        "genre": "string",
        "release_year": "int",
        "vote_average": "decimal(4,2)",
        "vote_count": "int",
        "popularity": "decimal(10,4)",
        "original_language": "string",
        "category": "string",
    },
    key="movie_id",
    required=("title",),
    lengths={"genre": 50, "original_language": 10, "category": 20},
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "username": "string",
        "age_group": "string",
        "region": "string",
    },
    key="user_id",
    lengths={"username": 50, "age_group": 10, "region": 50},
)

WATCH_SESSIONS = Table(
    "watch_sessions",
    {
        "session_id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "watched_at": "timestamp_ntz",
        "watch_duration_mins": "int",
        "completed": "boolean",
        "watch_hour": "int",
    },
    key="session_id",
    parents=(USERS, MOVIES),
)

SESSION_UPDATES = Table(
    "session_updates",
    {"update_no": "bigint", **WATCH_SESSIONS.columns},
    key="update_no",
)

SESSION_LINES = Table(
    "session_lines", {"line_no": "bigint", "line": "string"}, key="line_no"
)

INPUT_TABLES = (
    FEED_PAGES,
    GENRE_RESPONSES,
    RAW_MOVIES,
    MOVIES,
    USERS,
    WATCH_SESSIONS,
    SESSION_UPDATES,
    SESSION_LINES,
)

# Warehouse tables also store the label columns derived by the transform job.
STORED_MOVIES = replace(
    MOVIES,
    columns={
        **MOVIES.columns,
        "popularity_tier": "string",
        "rating_category": "string",
    },
    lengths={**MOVIES.lengths, "popularity_tier": 10, "rating_category": 10},
)

STORED_SESSIONS = replace(
    WATCH_SESSIONS,
    columns={**WATCH_SESSIONS.columns, "watch_day": "string", "watch_month": "string"},
    lengths={"watch_day": 10, "watch_month": 10},
)

STAR_TABLES = (STORED_MOVIES, USERS, STORED_SESSIONS)
