"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the optimiser a
measured size with which to choose join strategies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matinee.session import is_local_master
from matinee.sources.files import resolve_hadoop_path
from matinee.sources.tables import save_parquet

# Folders allocated by this process. Cleanup never deletes anything else.
_owned_folders: set[str] = set()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_master(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matinee-"))
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root and register it as owned by this process."""
    folder = f"{_get_scratch_root(spark)}/matinee-{label}-{uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, so that it is computed only once."""
    return save_parquet(df, allocate_scratch_folder(df.sparkSession, label))


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the data when the ``with`` block exits."""
    folder = allocate_scratch_folder(df.sparkSession, label)
    try:
        yield save_parquet(df, folder)
    finally:
        _remove_owned_folders(df.sparkSession, {folder})


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders allocated by any thread during the ``with`` block.

    The block may wrap a whole application. Results are read from those folders lazily, so consume or
    save them before the block exits.
    """
    existing_folders = set(_owned_folders)
    try:
        yield
    finally:
        _remove_owned_folders(spark, _owned_folders - existing_folders)


def _remove_owned_folders(spark: SparkSession, folders: set[str]) -> None:
    for folder in folders & _owned_folders:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(folder)
