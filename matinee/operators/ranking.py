"""Top-N selection per group, and row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    rank,
    shiftright,
    struct,
)

from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialise

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``position_col``.

    Spark applies a limit of up to 1,000 on both sides of the shuffle, so a group of any size shuffles
    at most ``count`` rows from each input partition. Null keys form their own group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(col(position_col) <= count)


def rank_top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Column,
    tie_breakers: Sequence[str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked by ``rank_by``. Ties share a rank.

    Limiting the group first does not change any rank, since all higher-ranked rows are kept. Filtering
    on the rank itself could send an unbounded number of tied rows to one task.
    """
    top_df = top_per_group(df, keys, [rank_by, *tie_breakers], count, "_place").drop(
        "_place"
    )
    return top_df.withColumn(
        rank_col, rank().over(Window.partitionBy(*keys).orderBy(rank_by))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_group_total(
    selected_df: DataFrame,
    full_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's sum of ``value_col``, computed over ``full_df``, to the rows of ``selected_df``."""
    # Struct equality is null-safe for its fields, so null keys also match their group.
    group_key = struct(*keys).alias("_group")
    totals = (
        full_df.groupBy(*keys)
        .agg(F.sum(value_col).alias(output_col))
        .select(group_key, output_col)
    )
    return selected_df.select("*", group_key).join(totals, "_group").drop("_group")


def number_sorted(
    sorted_df: DataFrame, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers to a DataFrame sorted by ``orderBy``, starting at 1 in each group.

    The sort must begin with the non-null ``group_cols`` and have no ties. It range-partitions the rows
    evenly, so each partition is numbered locally and then offset by the preceding partitions' row
    counts. The partitions are materialised first because their bounds would change if recomputed.
    """
    with_row_id = materialise(
        sorted_df.withColumn("_row", monotonically_increasing_id()), "sorted"
    )
    with_partition_id = with_row_id.withColumn("_slice", shiftright("_row", _ROW_BITS))
    partition_stats = with_partition_id.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *group_cols, "_slice", (running_count - col("_last")).alias("_shift")
    )
    return lookup_join(
        with_partition_id, materialise(offsets, "shifts"), [*group_cols, "_slice"]
    ).select(*sorted_df.columns, (col("_row") + col("_shift")).alias(output_col))
