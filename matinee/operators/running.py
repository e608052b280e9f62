"""Running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    lit,
    spark_partition_id,
)

from matinee.operators.sizing import maybe_repartition
from matinee.sources.scratch import materialise

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    bucket: Column | None,
    aggregates: dict[str, RunningAggregate],
    descending: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group; null for the first row.

    ``bucket`` splits a group into ranges of bounded size and must be non-decreasing in ``order_by``.
    Each bucket is scanned independently, starting with an extra carry row that holds the aggregates
    of all earlier buckets. Pass None if the groups are known to be small. ``tasks`` sets the number
    of partitions that the buckets are distributed across.
    """
    direction = desc if descending else asc

    def aggregate_preceding(
        partition_cols: Sequence[str], *sort_cols: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }

    with_inputs = df.withColumns(
        {"_order": order_by, **{name: value for name, (_, value) in aggregates.items()}}
    )
    if bucket is None:
        return with_inputs.withColumns(
            aggregate_preceding(keys, direction("_order"))
        ).drop("_order")

    bucketed_df = with_inputs.withColumn("_span", bucket)
    carry_df = (
        bucketed_df.groupBy(*keys, "_span")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            {**aggregate_preceding(keys, direction("_span")), "_carry": lit(True)}
        )
    )
    return (
        maybe_repartition(
            bucketed_df.unionByName(carry_df, allowMissingColumns=True),
            tasks,
            *keys,
            "_span",
        )
        .withColumns(
            aggregate_preceding(
                [*keys, "_span"], asc_nulls_last("_carry"), direction("_order")
            )
        )
        .filter(col("_carry").isNull())
        .drop("_order", "_span", "_carry")
    )


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bucket column for ``with_running_aggregates`` when no expression bounds the bucket size.

    The rows are evenly range-partitioned, then materialised so that the range bounds stay fixed.
    """
    return materialise(
        df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id()),
        "slices",
    )
