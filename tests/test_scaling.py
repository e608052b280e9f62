"""Tests that parallelism scales with input size, regardless of the configured shuffle partitions."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from matinee.operators.sizing import smaller_tasks, estimate_num_partitions
from matinee.plans.warehouse.deliveries import initialise_session_table, upsert_sessions
from matinee.queries import all_queries
from matinee.schemas import SESSION_UPDATES
from matinee.sources import stored
from matinee.sources.tables import read_star
from matinee.sources.warehouse import Warehouse
from tests.building import make_df, make_movie, session, write_tables
from tests.measuring import measured_work

SESSION_COUNT = 20_000


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    rng = Random(1)

    def make_random_session(key: int) -> dict:
        start = datetime(2024, 2, 1) + timedelta(seconds=rng.randrange(28 * 86_400))
        return session(key, rng.randrange(400), rng.randrange(700), start)

    return write_tables(
        tmp_path_factory.mktemp("log"),
        watch_sessions=[make_random_session(key) for key in range(SESSION_COUNT)],
        session_updates=[
            {"update_no": key, **make_random_session(key)}
            for key in range(SESSION_COUNT - 50, SESSION_COUNT + 50)
        ],
        movies=[make_movie(key, genre=f"Genre {key % 100}") for key in range(700)],
        users=[{"user_id": key, "username": f"viewer {key}"} for key in range(1, 4000)],
    )


@pytest.fixture(scope="module")
def small_tasks(spark, log_dir):
    """Return a SparkSession with two shuffle partitions, targeting a sixth of watch_sessions per task."""
    spark_session = spark.newSession()
    input_bytes = Path(log_dir, "watch_sessions.parquet").stat().st_size
    spark_session.conf.set("spark.sql.shuffle.partitions", "2")
    spark_session.conf.set("spark.matinee.inputBytesPerTask", input_bytes // 6 + 1)
    return spark_session


def test_task_size_override_is_scoped_to_context(small_tasks, log_dir):
    sessions_df = read_star(small_tasks, log_dir).watch_sessions
    with smaller_tasks(small_tasks, 2):
        assert estimate_num_partitions(sessions_df) == 12
    assert estimate_num_partitions(sessions_df) == 6


def test_rewrite_uses_small_input_splits_and_restores_config(
    spark, tmp_path, monkeypatch
):
    input_path = tmp_path / "given.parquet"
    config_key = "spark.sql.files.maxPartitionBytes"
    pq.write_table(
        pa.table({"key": range(SESSION_COUNT)}), input_path, row_group_size=500
    )
    monkeypatch.setattr(
        stored, "REWRITTEN_BYTES_PER_TASK", input_path.stat().st_size // 4
    )
    table = stored.StoredTable(
        spark, str(tmp_path / "table"), {"key": "bigint"}, col("key") % 3
    )
    original_value = spark.conf.get(config_key)
    with measured_work(spark, tmp_path / "events") as metrics:
        table.replace(spark.read.parquet(str(input_path)))
    assert (
        metrics["stored"] < SESSION_COUNT / 2 and table.read().count() == SESSION_COUNT
    )
    assert spark.conf.get(config_key) == original_value


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write one movie, user and update per session, omitting user 0 and movie 1 from the dimensions."""
    keys = range(SESSION_COUNT)
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        watch_sessions=[session(key, key, key) for key in keys],
        session_updates=[{"update_no": key, **session(key + 100)} for key in keys],
        movies=[make_movie(key) for key in keys if key != 1],
        users=[{"user_id": key} for key in keys if key != 0],
    )


@pytest.fixture(scope="module")
def large_lookups(spark, wide_dir):
    """Like ``small_tasks``, but no input table is small enough to broadcast."""
    spark_session = spark.newSession()
    input_bytes = Path(wide_dir, "watch_sessions.parquet").stat().st_size
    spark_session.conf.set("spark.sql.shuffle.partitions", "2")
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    spark_session.conf.set("spark.matinee.inputBytesPerTask", input_bytes // 6 + 1)
    return spark_session


def test_resumed_after_abandoning_limits_rows_per_task(
    large_lookups, wide_dir, tmp_path
):
    with measured_work(large_lookups, tmp_path / "events") as metrics:
        actual = (
            all_queries()["resumed_after_abandoning"]
            .run(large_lookups, wide_dir)
            .collect()
        )
    assert actual == [("Drama", SESSION_COUNT - 1, 0, 0)]
    assert metrics["gathered"] < SESSION_COUNT / 2


def test_append_new_sessions_limits_rows_per_task(large_lookups, wide_dir, tmp_path):
    with measured_work(large_lookups, tmp_path / "events") as metrics:
        result_df = all_queries()["append_new_sessions"].run(large_lookups, wide_dir)
    expected = [(key, key >= SESSION_COUNT) for key in range(SESSION_COUNT + 100)]
    assert sorted(result_df.select("session_id", "appended").collect()) == expected
    assert metrics["gathered"] < SESSION_COUNT / 2


def test_upsert_shuffles_rewritten_partition_once(large_lookups, wide_dir, tmp_path):
    table = initialise_session_table(Warehouse.in_scratch(large_lookups), wide_dir)
    update_ids = range(SESSION_COUNT - 1000, SESSION_COUNT + 1000)
    updates = [{"update_no": key, **session(key, mins=None)} for key in update_ids]
    with measured_work(large_lookups, tmp_path / "events") as metrics:
        merged_df = upsert_sessions(
            table, make_df(large_lookups, SESSION_UPDATES, updates)
        )
    expected = [
        (key, None if key in update_ids else 30) for key in range(update_ids.stop)
    ]
    assert (
        sorted(merged_df.select("session_id", "watch_duration_mins").collect())
        == expected
    )
    assert metrics["shuffled"] < 2 * SESSION_COUNT


def test_erase_closed_accounts_limits_rows_per_task(large_lookups, wide_dir, tmp_path):
    with measured_work(large_lookups, tmp_path / "events") as metrics:
        result_df = all_queries()["erase_closed_accounts"].run(large_lookups, wide_dir)
    expected = [(key, key or None, key == 0) for key in range(SESSION_COUNT)]
    assert (
        sorted(result_df.select("session_id", "user_id", "erased").collect())
        == expected
    )
    assert metrics["gathered"] < SESSION_COUNT / 2
