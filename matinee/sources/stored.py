"""Versioned Parquet tables that incremental jobs can update atomically.

Overwriting a partition in place loses data if the job fails midway, and cannot drop a partition
that has become empty. Each change is therefore written to a new folder and committed by creating a
manifest that lists the current folders. Superseded folders are retained for in-flight readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from matinee.schemas import ddl
from matinee.sources import files

QUARANTINE_PARTITION = "set_aside"
REWRITTEN_BYTES_PER_TASK = 16 * 2**20

_CHANGE_PREFIX = "change-"
_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Change folders created by this process. Only these are ever deleted.
_own_changes: set[str] = set()

Combine = Callable[[DataFrame], DataFrame]


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, as each write task sorts its uncompressed rows by partition."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= REWRITTEN_BYTES_PER_TASK
    ):
        yield
        return
    original = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    lowered = str(REWRITTEN_BYTES_PER_TASK)
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, lowered)
    try:
        yield
    finally:
        # If another thread has just lowered the setting, that thread restores it.
        if original != lowered:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, original)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: int = -1


class StagedWrite(NamedTuple):
    """New table contents that have been written but are not visible until ``commit`` is called."""

    commit: Callable[[], None]
    set_aside: DataFrame | None


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path`` that supports one writer at a time.

    ``partition`` is a low-cardinality expression, such as a month; each partition can be read and
    replaced independently. A commit may record a ``progress`` marker, such as a streaming batch ID,
    atomically with its rows, so that a restarted job can skip completed work.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]
    partition: Column | None = None

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which is the number of commits so far."""
        return self._current().number

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions written or dropped since the given version."""
        previous = self._version(version).folders
        current = self._current().folders
        return sorted(
            name
            for name in previous.keys() | current.keys()
            if previous.get(name) != current.get(name)
        )

    def progress(self) -> int:
        """Return the highest committed progress marker, or -1 if there is none."""
        return self._current().progress

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        value = lit(None) if self.partition is None else self.partition
        return coalesce(value.cast("string"), lit(_NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        existing = self._current().folders.keys()
        if not existing or self.partition is None:
            return list(existing)
        partition_rows = df.select(self.partition_name()).distinct().collect()
        return sorted(existing & {name for (name,) in partition_rows})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect it."""
        folders = self._current().folders
        selected = folders if partitions is None else folders.keys() & set(partitions)
        return self._read(
            [folder for name in sorted(selected) for folder in folders[name]]
        )

    def location(self) -> str:
        """Return a glob matching the current folders, for registering the table in a catalog."""
        folders = sorted(
            folder for paths in self._current().folders.values() for folder in paths
        )
        if not folders:
            return files.ensure_folder(self.spark, f"{self.path}/empty")
        return f"{files.ensure_folder(self.spark, self.path)}/{{{','.join(folders)}}}"

    def append(self, df: DataFrame, progress: int = -1) -> None:
        """Append rows, matching columns by name, without modifying existing files."""
        self.replace(df, [], progress)

    def replace(
        self, df: DataFrame, partitions: Iterable[str] | None = None, progress: int = -1
    ) -> None:
        """Atomically drop the given partitions (all by default) and add the rows of ``df``."""
        current = self._current()
        dropped = current.folders.keys() if partitions is None else set(partitions)
        folders = {
            name: paths
            for name, paths in current.folders.items()
            if name not in dropped
        }
        self._commit(
            _Version(current.number + 1, folders, max(current.progress, progress)),
            self._write(df),
        )

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table without committing it.

        Rows with a non-null struct in the optional ``QUARANTINE_PARTITION`` column are excluded from
        the table. The same pass writes these structs to an unreferenced folder, and the result exposes
        them as ``set_aside``.
        """
        writer = self
        dtype = dict(df.dtypes).get(QUARANTINE_PARTITION)
        if dtype:
            partition = when(
                col(QUARANTINE_PARTITION).isNull(), self.partition_name()
            ).otherwise(QUARANTINE_PARTITION)
            writer = replace(
                self,
                columns={**self.columns, QUARANTINE_PARTITION: dtype},
                partition=partition,
            )
        new_folders = writer._write(df)
        quarantine_folders = (
            [new_folders.pop(QUARANTINE_PARTITION)]
            if QUARANTINE_PARTITION in new_folders
            else []
        )
        commit = partial(self._commit, _Version(self.version() + 1), new_folders)
        return StagedWrite(
            commit,
            (
                writer._read(quarantine_folders).select(f"{QUARANTINE_PARTITION}.*")
                if dtype
                else None
            ),
        )

    def compact(
        self, combine: Combine = lambda df: df, most_folders: int | None = None
    ) -> None:
        """Compact the small files left by many commits into evenly sized files.

        With ``most_folders``, compaction is size-tiered and limited to partitions with more folders
        than that. Only their newest folders are merged; an older one is included once the newer ones
        add up to its size, so each row is rewritten a logarithmic number of times. ``combine`` may
        aggregate the rows being rewritten.
        """
        current = self._current()
        retained = {
            name: self._settled(paths, most_folders)
            for name, paths in current.folders.items()
        }
        to_compact = [
            folder
            for name in retained
            for folder in current.folders[name][len(retained[name]) :]
        ]
        if to_compact:
            compacted_df = combine(self._read(to_compact)).withColumn(
                _PARTITION_COLUMN, self.partition_name()
            )
            next_version = _Version(
                current.number + 1,
                {name: retained[name] for name in retained if retained[name]},
                current.progress,
            )
            # Unlike repartition, a rebalance can split a skewed partition across several tasks.
            self._commit(
                next_version,
                self._write(compacted_df.hint("rebalance", _PARTITION_COLUMN)),
            )

    def is_compact(self) -> bool:
        """Return whether each partition was written by a single commit."""
        return all(len(paths) == 1 for paths in self._current().folders.values())

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders, which are safe to delete once no writer or older reader is running."""
        referenced = {
            folder for paths in self._current().folders.values() for folder in paths
        }
        unreferenced = []
        for change_folder in files.list_child_names(self.spark, self.path):
            if change_folder.startswith(_CHANGE_PREFIX):
                subfolders = set(self._parts(change_folder).values())
                unreferenced += (
                    sorted(subfolders - referenced)
                    if subfolders & referenced
                    else [change_folder]
                )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def reclaim(self) -> list[str]:
        """Delete unreferenced folders written by this process, and return those left by earlier runs."""
        remaining = []
        for folder in self.unused_folders():
            if folder.removeprefix(f"{self.path}/").partition("/")[0] in _own_changes:
                fs, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
                fs.delete(hadoop_path, True)
            else:
                remaining.append(folder)
        return remaining

    def _settled(self, folders: list[str], most_folders: int | None) -> list[str]:
        """Return the oldest folders of a partition that compaction should skip."""
        if most_folders is None or len(folders) <= most_folders:
            return folders if most_folders else []
        sizes = [
            files.size_of(self.spark, f"{self.path}/{folder}") for folder in folders
        ]
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return folders[: next(eligible_indices, len(folders))]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_columns = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in self.columns.items()
            ]
            return self.spark.range(1).limit(0).select(*null_columns)
        reader = self.spark.read.schema(ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _commit(self, version: _Version, new_folders: dict[str, str]) -> None:
        for name, folder in new_folders.items():
            version.folders[name] = [*version.folders.get(name, []), folder]
        files.create_text(
            self.spark, self._listing(version.number), json.dumps(asdict(version))
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new change folder and return the subfolder of each non-empty partition."""
        change_folder = f"{_CHANGE_PREFIX}{uuid4().hex}"
        _own_changes.add(change_folder)
        output_df = df.select(
            *self.columns, self.partition_name().alias(_PARTITION_COLUMN)
        )
        with (
            nullcontext()
            if self.partition is None
            else _use_small_splits(df.sparkSession)
        ):
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/{change_folder}"
            )
        return self._parts(change_folder)

    def _parts(self, change_folder: str) -> dict[str, str]:
        return {
            unquote(
                child.removeprefix(f"{_PARTITION_COLUMN}=")
            ): f"{change_folder}/{child}"
            for child in files.list_child_names(
                self.spark, f"{self.path}/{change_folder}"
            )
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _listing(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _current(self) -> _Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._listing(version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return self._version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version(self, version: int) -> _Version:
        if version <= 0:
            return _Version()
        return _Version(
            **json.loads(files.read_text(self.spark, self._listing(version)))
        )
