"""The three star schema tables, registered as Parquet tables in Spark's catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee.functions.times import month_start
from matinee.operators.reshape import conform_to_schema
from matinee.schemas import (
    MOVIES,
    STAR_TABLES,
    USERS,
    WATCH_SESSIONS,
    StarSchema,
    Table,
    ddl,
)
from matinee.session import execute_concurrently
from matinee.sources import files
from matinee.sources.scratch import allocate_scratch_folder
from matinee.sources.stored import QUARANTINE_PARTITION, StagedWrite, StoredTable

# Audit columns that track changes to a row since the last full load. They are initially null and are
# not exposed to SQL.
HISTORY_COLUMNS = {
    MOVIES.name: {"action": "string"},
    USERS.name: {},
    WATCH_SESSIONS.name: {
        "action": "string",
        "update_no": "bigint",
        "erased": "boolean",
    },
}


@dataclass(frozen=True)
class Warehouse:
    """Catalog tables named ``database.<table>``, each backed by a ``StoredTable`` in ``location/<table>``.

    Full loads overwrite them and incremental deliveries update them; reports and SQL read them by name.
    """

    spark: SparkSession
    database: str
    location: str
    tables: tuple[Table, Table, Table] = STAR_TABLES

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder."""
        return cls(
            spark,
            f"matinee_{uuid4().hex[:12]}",
            allocate_scratch_folder(spark, "warehouse"),
        )

    def without_limits(self) -> Warehouse:
        """Return the same warehouse without varchar length limits."""
        return replace(
            self, tables=tuple(replace(table, lengths={}) for table in self.tables)
        )

    def name_of(self, table: Table) -> str:
        return f"{quote_identifier(self.database)}.{table.name}"

    @property
    def movies(self) -> StoredTable:
        return self._stored(self.tables[0])

    @property
    def sessions(self) -> StoredTable:
        return self._stored(self.tables[2])

    def attach(self) -> None:
        """Register the tables in the catalog, pointing each at its current files."""
        folder = _quote_literal(files.ensure_folder(self.spark, self.location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {folder}"
        )
        for table in self.tables:
            name = self.name_of(table)
            table_location = _quote_literal(self._stored(table).location())
            varchar_columns = {
                column: f"varchar({limit})" for column, limit in table.lengths.items()
            }
            # Drop and recreate, because altering the location would lose the varchar lengths.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({ddl(table.columns | varchar_columns)}) "
                f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {table_location}"
            )

    def read(self) -> StarSchema:
        self.attach()
        return self.declared()

    def declared(self) -> StarSchema:
        """Read the tables from the catalog, as last attached by this Spark session."""
        return StarSchema(
            *(self.spark.table(self.name_of(table)) for table in self.tables)
        )

    def reload(
        self,
        star: StarSchema,
        transform: Callable[[Table, DataFrame], DataFrame] = lambda table, df: df,
    ) -> DataFrame | None:
        """Overwrite each table with the output of ``transform``, conformed to its schema by column name.

        Nothing is committed until all three are written. The sessions table is then dropped first and
        committed last, as it depends on the other two. Returns the quarantined sessions (see
        ``StoredTable.draft``).
        """

        def stage_table(table: Table, df: DataFrame) -> StagedWrite:
            conformed_df = conform_to_schema(
                transform(table, df), table.columns, QUARANTINE_PARTITION
            )
            null_history = {
                name: lit(None).cast(dtype)
                for name, dtype in HISTORY_COLUMNS[table.name].items()
            }
            return self._stored(table).draft(conformed_df.withColumns(null_history))

        staged_writes = execute_concurrently(
            self.spark, (partial(stage_table, *pair) for pair in zip(self.tables, star))
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(WATCH_SESSIONS)}")
        for staged_write in staged_writes:
            staged_write.commit()
        self.attach()
        return staged_writes[-1].set_aside

    def _stored(self, table: Table) -> StoredTable:
        month = (
            month_start(col("watched_at"))
            if table.name == WATCH_SESSIONS.name
            else None
        )
        columns = table.columns | HISTORY_COLUMNS[table.name]
        return StoredTable(self.spark, f"{self.location}/{table.name}", columns, month)


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
