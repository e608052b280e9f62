"""Tests for CSV files, stored tables and the scratch directory."""

import csv
from pathlib import Path

import pytest
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, raise_error, when

from matinee.sources import files, scratch
from matinee.sources.stored import StoredTable
from tests.building import make_df_from_tuples
from tests.comparing import collect_rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
CSV_COLUMNS = {
    "title": "string",
    "id": "bigint",
    "score": "double",
    "overview": "string",
}
texts = st.text(
    st.sampled_from(',"\\\r\n\t #') | st.characters(codec="utf-8"), min_size=1
)
csv_rows = st.tuples(
    texts, st.integers(-(2**63), 2**63 - 1), st.floats(allow_nan=False), texts
)


@pytest.fixture
def table(spark, tmp_path):
    """Return a table of IDs 0 to 29 and a null, partitioned by floor(id / 10)."""
    stored_table = StoredTable(
        spark, str(tmp_path / "numbers"), {"id": "bigint"}, floor(col("id") / 10)
    )
    assert not stored_table.exists() and stored_table.read().isEmpty()
    stored_table.replace(
        make_df_from_tuples(spark, zip([*range(30), None]), id="bigint"), progress=4
    )
    return stored_table


def ids(df):
    return {value for (value,) in collect_rows(df)}


def test_partitions_are_read_and_overwritten_independently(spark, table):
    untouched_files = table.read(["0"]).inputFiles()
    snapshot_df = table.read()
    table.replace(spark.range(25, 35), table.partitions_of(spark.range(10, 40)))
    assert ids(table.read()) == {None, *range(10), *range(25, 35)}
    assert table.read(["0"]).inputFiles() == untouched_files
    assert ids(snapshot_df) == {None, *range(30)}
    assert table.progress() == 4


def test_reads_latest_table_version(spark, table):
    for progress in range(5, 14):
        table.append(spark.range(0), progress=progress)
        assert table.progress() == progress


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(failing_df.toDF("id"), progress=5)
    assert (ids(table.read()), table.progress()) == ({None, *range(30)}, 4)


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, table):
    table.append(spark.range(30, 33))
    assert table.unused_folders() == []
    table.compact()
    assert ids(table.read()) == {None, *range(33)}
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (5, 2)


def test_compaction_merges_small_appends_without_rewriting_large_folder(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), {"id": "bigint"})
    table.replace(spark.range(100_000))
    base_files = set(table.read().inputFiles())
    for i in range(1, 8):
        table.append(spark.range(-i, 1 - i, numPartitions=1))
        table.compact(most_folders=3)
        assert (
            base_files < set(table.read().inputFiles())
            and len(table.read().inputFiles()) <= len(base_files) + 2
        )
    assert ids(table.read()) == set(range(-7, 100_000))


def test_reclaim_removes_only_superseded_folders_from_current_run(
    spark, table, monkeypatch
):
    monkeypatch.setattr("matinee.sources.stored._own_changes", set())
    for _ in range(2):
        table.replace(spark.range(5), ["0"])
    assert table.changed_since(1) == ["0"] and len(table.unused_folders()) == 2
    (remaining_folder,) = table.reclaim()
    assert table.unused_folders() == [remaining_folder] and remaining_folder.endswith(
        "part=0"
    )
    assert ids(table.read()) == {None, *range(5), *range(10, 30)}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (output_file,) = scratch.materialise(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Path(checkpoint_dir.removeprefix("file:"))
        in Path(output_file.removeprefix("file:")).parents
    )


def test_scratch_cleanup_removes_only_files_created_in_context(spark):
    existing_file = scratch.materialise(spark.range(1), "kept").inputFiles()[0]
    with scratch.discarding_scratch(spark):
        scoped_file = scratch.materialise(spark.range(1), "discarded").inputFiles()[0]
    assert files.exists(spark, existing_file) and not files.exists(spark, scoped_file)
