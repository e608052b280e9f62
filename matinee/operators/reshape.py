"""Helpers to union DataFrames and cast them to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from matinee.functions.numbers import nan_to_null
from matinee.functions.parsing import parse_value


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_range(
    df: DataFrame, end: Column, col_name: str, step: int = 1024
) -> DataFrame:
    """Repeat each row with ``col_name`` running from 1 to ``end`` inclusive.

    ``end`` must be positive. Long ranges are distributed across partitions in chunks of ``step``.
    """
    chunk_starts = df.withColumn(col_name, explode(sequence(lit(1), end, lit(step))))
    repartitioned = chunk_starts.repartition(*chunk_starts.columns)
    return repartitioned.withColumn(
        col_name, explode(sequence(col_name, least(col(col_name) + step - 1, end)))
    )


def _column_or_null(df: DataFrame, col_name: str) -> Column:
    """Return the column with NaN replaced by null, or a null literal if the column is missing."""
    dtype = dict(df.dtypes).get(col_name)
    if dtype is None:
        return lit(None)
    return nan_to_null(col(col_name)) if dtype in ("float", "double") else col(col_name)


def cast_or_null(df: DataFrame, col_name: str, dtype: str) -> Column:
    """Cast a column to ``dtype``, with null where the cast fails. Decimals round half away from zero."""
    if dict(df.dtypes).get(col_name) == "string":
        return parse_value(col(col_name), dtype)
    return _column_or_null(df, col_name).try_cast(dtype)


def is_uncastable(df: DataFrame, col_name: str, dtype: str) -> Column:
    """Return whether a value is present but cannot be cast to ``dtype``."""
    if dict(df.dtypes).get(col_name, dtype) == dtype:
        return lit(False)
    return (
        _column_or_null(df, col_name).isNotNull()
        & cast_or_null(df, col_name, dtype).isNull()
    )


def conform_to_schema(
    df: DataFrame, schema: dict[str, str], *passthrough_cols: str
) -> DataFrame:
    """Select and cast the ``schema`` columns by name, keeping any ``passthrough_cols`` that exist.

    Missing schema columns and uncastable values become null.
    """
    cast_cols = (
        cast_or_null(df, name, dtype).alias(name) for name, dtype in schema.items()
    )
    return df.select(
        *cast_cols, *(name for name in passthrough_cols if name in df.columns)
    )
