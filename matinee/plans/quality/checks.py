"""Check for rows that violate table constraints. Checks return no rows for valid data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from matinee.operators.constraints import (
    flag_orphans,
    missing_values,
    overlong_values,
    repeated_keys,
)
from matinee.operators.reshape import cast_or_null, is_uncastable, union_by_name
from matinee.schemas import (
    MOVIES,
    RAW_MOVIES,
    SESSION_UPDATES,
    USERS,
    WATCH_SESSIONS,
    StarSchema,
)
from matinee.sources.tables import read_star, read_table, read_tables

SCORE_COLUMNS = ("vote_average", "popularity")


def _union_table_findings(findings: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in findings.items()
    )


def check_primary_keys(
    star: StarSchema, raw_movies: DataFrame, session_updates: DataFrame
) -> DataFrame:
    """Find null and duplicate primary keys in the star schema, raw movies and session updates."""
    return _union_table_findings(
        {
            MOVIES.name: repeated_keys(star.movies, MOVIES.key),
            USERS.name: repeated_keys(star.users, USERS.key),
            WATCH_SESSIONS.name: repeated_keys(star.watch_sessions, WATCH_SESSIONS.key),
            RAW_MOVIES.name: repeated_keys(raw_movies, "id"),
            SESSION_UPDATES.name: repeated_keys(session_updates, WATCH_SESSIONS.key),
        }
    )


def check_required_fields(raw_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Find film rows with a missing id or title."""
    return _union_table_findings(
        {
            table.name: missing_values(df, table.key, table.required)
            for table, df in ((RAW_MOVIES, raw_movies), (MOVIES, movies))
        }
    )


def check_foreign_keys(star: StarSchema) -> DataFrame:
    """Find sessions that reference a nonexistent viewer or film. Null foreign keys are allowed."""
    parent_tables = {USERS.key: star.users, MOVIES.key: star.movies}
    flagged = flag_orphans(
        star.watch_sessions.select("session_id", *parent_tables), parent_tables
    )
    orphan_keys = [
        when(col(f"orphan_{key}"), col(key)).alias(key) for key in parent_tables
    ]
    return (
        flagged.select("session_id", *orphan_keys)
        .unpivot("session_id", list(parent_tables), "column_name", "missing_key")
        .filter(col("missing_key").isNotNull())
        .distinct()
    )


def check_lengths(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Find string values that exceed their column's declared maximum length."""
    return _union_table_findings(
        {
            table.name: overlong_values(df, table.key, table.lengths)
            for table, df in ((MOVIES, movies), (USERS, users))
        }
    )


def conform_movie_numbers(raw_movies: DataFrame) -> DataFrame:
    """Cast scores to their target decimal types. Values that overflow are set to null and flagged."""
    return raw_movies.select(
        "source_order",
        "id",
        *(
            cast_or_null(raw_movies, name, MOVIES.columns[name]).alias(name)
            for name in SCORE_COLUMNS
        ),
        *(
            is_uncastable(raw_movies, name, MOVIES.columns[name]).alias(
                f"{name}_overflow"
            )
            for name in SCORE_COLUMNS
        ),
    )


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys."""
    source_tables = read_tables(spark, data_dir, RAW_MOVIES, SESSION_UPDATES)
    return check_primary_keys(read_star(spark, data_dir), *source_tables)


def run_check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report films with a missing id or title."""
    return check_required_fields(*read_tables(spark, data_dir, RAW_MOVIES, MOVIES))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions that reference an unknown viewer or film."""
    return check_foreign_keys(read_star(spark, data_dir))


def run_check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report string values that exceed their column's maximum length."""
    return check_lengths(*read_tables(spark, data_dir, MOVIES, USERS))


def run_conform_movie_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw movie scores to their target types and flag overflows."""
    return conform_movie_numbers(read_table(spark, data_dir, RAW_MOVIES))
