"""Base classes and helpers for running streaming jobs with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.merge import get_new_rows
from matinee.operators.reshape import union_by_name
from matinee.sources.scratch import staged
from matinee.sources.stored import Combine, StoredTable

# The number of batch folders a partition can accumulate before the newest ones are compacted.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class ChangeLog:
    """Merge-on-read state. Each batch appends only its changes, so write cost is proportional to them.

    ``resolve`` merges any number of changes and must be associative and commutative. It is applied to
    all changes on read, and to the newest ones during periodic compaction.
    """

    table: StoredTable
    resolve: Combine

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Append the changes for ``batch_id``, unless that batch is already committed."""
        if self.table.progress() < batch_id or not self.table.exists():
            conformed_df = changes.select(
                *(col(name).cast(dtype) for name, dtype in self.table.columns.items())
            )
            self.table.append(self.resolve(conformed_df), batch_id)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.is_compact()
            else self.resolve(self.table.read())
        )


def add_up(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, dropping groups whose first measure sums to 0."""
    measures = [name for name in changes.columns if name not in keys]
    return (
        changes.groupBy(*keys)
        .sum(*measures)
        .toDF(*keys, *measures)
        .filter(col(measures[0]) != 0)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``. Reuse the folder to resume it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: list[tuple[StoredTable, Combine]] = []

    def table(
        self, name: str, columns: dict[str, str], partition: Column | None = None
    ) -> StoredTable:
        return self.change_log(name, columns, lambda df: df, partition).table

    def change_log(
        self,
        name: str,
        columns: dict[str, str],
        resolve: Combine,
        partition: Column | None = None,
    ) -> ChangeLog:
        table = StoredTable(self.spark, f"{self.folder}/{name}", columns, partition)
        self._tables.append((table, resolve))
        return ChangeLog(table, resolve)

    def tally(
        self,
        name: str,
        columns: dict[str, str],
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> ChangeLog:
        return self.change_log(name, columns, partial(add_up, keys=keys), partition)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream before ``foreachBatch``, so that Spark can prune the scan."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def register_views(self, name: str) -> None:
        """Register the published output as a temporary view."""
        self.result().createOrReplaceTempView(name)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Vacuum the tables, apply a batch, then compact. Superseded files remain until the next batch."""
        for table, _ in self._tables:
            table.reclaim()
        self.apply(batch_df, batch_id)
        for table, resolve in self._tables:
            table.compact(resolve, MAX_FOLDERS)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``trigger_interval`` or, if unset, process all available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.narrow(stream)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class DistinctSessionJob(StreamJob):
    """A streaming job that deduplicates sessions across batches, however late the duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = self.table("seen", {"session_id": "bigint"})

    @abstractmethod
    def apply_new(self, sessions: DataFrame, batch_id: int) -> None:
        """Like ``apply``, but only for sessions not seen in an earlier batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.progress() >= batch_id:
            return
        # Commit the session IDs last, so that a replayed batch identifies the same sessions as new.
        with staged(new_sessions(batch_df, self.seen), "batch") as sessions:
            self.apply_new(sessions, batch_id)
            self.seen.append(sessions, batch_id)


def new_sessions(batch_df: DataFrame, *tables: StoredTable) -> DataFrame:
    """Deduplicate a batch by session ID and exclude sessions already in any of the tables."""
    sessions = batch_df.dropDuplicates(["session_id"])
    existing_ids = [
        table.read().select("session_id") for table in tables if table.exists()
    ]
    return (
        get_new_rows(union_by_name(existing_ids), sessions, "session_id")
        if existing_ids
        else sessions
    )
