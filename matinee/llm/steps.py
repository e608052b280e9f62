"""Helpers for checkpointing the steps of a long job and reusing objects across tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.scratch import materialise

Tool = TypeVar("Tool")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are no longer needed after the write, so Spark is told to clean them up
    immediately. This limits a job's shuffle disk usage to one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_per_worker(spark: SparkSession, obj: Tool) -> Callable[[], Tool]:
    """Broadcast a small object and return a getter for the worker's instance, which keeps its cached state."""
    # A worker retains a broadcast value for as long as its tasks use it.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(obj)})

    def get_instance() -> Tool:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_instance
