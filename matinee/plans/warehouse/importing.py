"""Line-by-line CSV session import that quarantines invalid lines instead of failing the job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, size, when

from matinee.functions.labels import first_match
from matinee.functions.parsing import parse_value, split_csv_line, varchar_length
from matinee.operators.reshape import union_by_name
from matinee.schemas import SESSION_LINES, STORED_SESSIONS, Table
from matinee.session import execute_concurrently
from matinee.sources.scratch import allocate_scratch_folder, staged
from matinee.sources.tables import read_table, save_parquet


def parse_lines(lines: DataFrame, table: Table = STORED_SESSIONS) -> DataFrame:
    """Parse CSV lines into the table's typed columns, skipping empty lines and headers.

    The added ``problem`` column is ``layout`` for a malformed line, otherwise the name of the first
    column that fails validation, or null if the line is valid.
    """
    line, names = col("line"), list(table.columns)
    raw_values = {
        f"{name}_text": nullif(get("fields", i), lit(""))
        for i, name in enumerate(names)
    }
    typed_values = {
        name: parse_value(col(f"{name}_text"), dtype)
        for name, dtype in table.columns.items()
    }

    def is_invalid_field(name: str) -> Column:
        if name in table.lengths:
            return varchar_length(col(name)) > table.lengths[name]
        return col(name).isNull() & (
            col(f"{name}_text").isNotNull() | (name == table.key)
        )

    is_malformed = ~size("fields").eqNullSafe(len(names))
    problem = first_match(
        [(is_malformed, "layout"), *((is_invalid_field(name), name) for name in names)]
    )
    return (
        lines.filter((line != "") & ~line.startswith(names[0]))
        .withColumn("fields", split_csv_line(line))
        .withColumns(raw_values)
        .withColumns(typed_values)
        .select(*lines.columns, *names, problem.alias("problem"))
    )


def import_session_csv(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to ``output_dir/sessions`` and raw invalid lines to ``output_dir/quarantine``.

    Returns the union of both saved outputs. Invalid lines have only ``line_no`` and ``problem`` set.
    """
    is_valid = col("problem").isNull()
    with staged(
        parse_lines(lines).withColumn("line", when(~is_valid, col("line"))), "lines"
    ) as parsed:
        outputs = {
            "sessions": parsed.filter(is_valid).select(
                "line_no", *STORED_SESSIONS.columns
            ),
            "quarantine": parsed.filter(~is_valid).select("line_no", "line", "problem"),
        }
        writes = [
            partial(save_parquet, df, f"{output_dir}/{name}")
            for name, df in outputs.items()
        ]
        return union_by_name(execute_concurrently(lines.sparkSession, writes)).drop(
            "line"
        )


def run_import_session_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a CSV session export into typed rows and report the error for each invalid line."""
    lines = read_table(spark, data_dir, SESSION_LINES)
    return import_session_csv(lines, allocate_scratch_folder(spark, "import"))
