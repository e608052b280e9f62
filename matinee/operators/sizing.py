"""Scale the partition count with input size to keep memory per task constant.

A Spark session uses one shuffle partition count for all data sizes, and coalesces partitions by
compressed size. Narrow rows take many times that size in a hash table or a sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

# Target bytes of stored input per task: about half a million sessions in Parquet.
BYTES_PER_TASK_CONF = ("spark.matinee.inputBytesPerTask", str(8 * 2**20))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, growth: float = 1) -> int | None:
    """Estimate the partition count for ``growth`` times the size of the source tables of ``df``.

    Return None if Spark's default is sufficient. No job is triggered, and sources of unknown size
    are treated as empty.
    """
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    input_bytes = sum(size for size in sizes if size < unknown_size)
    estimate = math.ceil(
        growth * input_bytes / int(spark.conf.get(*BYTES_PER_TASK_CONF))
    )
    return (
        estimate
        if estimate
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


@contextmanager
def smaller_tasks(spark: SparkSession, factor: float) -> Iterator[None]:
    """Scale ``estimate_num_partitions`` by ``factor`` for steps planned inside the ``with`` block."""
    conf_key = BYTES_PER_TASK_CONF[0]
    original_value = spark.conf.get(*BYTES_PER_TASK_CONF)
    spark.conf.set(conf_key, math.ceil(int(original_value) / factor))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def maybe_repartition(
    df: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is set. Later steps on those keys reuse the partitioning."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_if_large(
    df: DataFrame, *keys: Column | str, growth: float = 1
) -> DataFrame:
    """Repartition a large DataFrame by ``keys`` to bound partition size. Return a small one unchanged."""
    return maybe_repartition(df, estimate_num_partitions(df, growth), *keys)
