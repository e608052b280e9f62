"""Builders for small test tables. Each row is a dict, and omitted columns default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matinee.schemas import (
    INPUT_TABLES,
    MOVIES,
    USERS,
    WATCH_SESSIONS,
    StarSchema,
    Table,
)

# Dummy access token for tests.
TOKEN = "made-up-token"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    """Build a DataFrame from tuples, with column names and types given as keyword arguments."""
    return make_df(
        spark, Table("rows", columns, key=""), (dict(zip(columns, row)) for row in rows)
    )


def make_star_schema(
    spark: SparkSession, movies: list[dict], users: list[dict], sessions: list[dict]
) -> StarSchema:
    return StarSchema(
        make_df(spark, MOVIES, movies),
        make_df(spark, USERS, users),
        make_df(spark, WATCH_SESSIONS, sessions),
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def session(
    session_id: int,
    user: int | None = 1,
    film: int | None = 1,
    at: str | datetime | None = "2024-01-01 12:00",
    mins: int | None = 30,
    completed: bool | None = False,
    hour: int | None = 12,
) -> dict:
    start = datetime.fromisoformat(at) if isinstance(at, str) else at
    return dict(
        zip(
            WATCH_SESSIONS.columns,
            (session_id, user, film, start, mins, completed, hour),
        )
    )


def make_movie(
    movie_id: int,
    title: str = "Film",
    genre: str | None = "Drama",
    rating: str | None = None,
    **extra_fields,
) -> dict:
    score = None if rating is None else Decimal(rating)
    return {
        "movie_id": movie_id,
        "title": title,
        "genre": genre,
        "vote_average": score,
        **extra_fields,
    }


def make_response(
    response_id: int,
    content: list | str | None,
    page: int = 1,
    feed: str = "popular",
    day: str = "2024-01-01",
    status: int = 200,
) -> dict:
    """Build a feed response row. A list becomes the JSON ``results``; a string is the raw body."""
    return {
        "response_id": response_id,
        "crawl_date": date.fromisoformat(day),
        "category": feed,
        "page": page,
        "status": status,
        "body": (
            json.dumps({"results": content}) if isinstance(content, list) else content
        ),
    }
