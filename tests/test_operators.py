"""Tests comparing the scalable operators with their plain Spark or Python equivalents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from matinee.operators.ranking import first_per_key, number_sorted
from matinee.operators.reshape import conform_to_schema, explode_range
from matinee.operators.running import assign_range_buckets, with_running_aggregates
from matinee.operators.skew import HotKeys, apply_by_key, lookup_join
from matinee.sources.tables import save_parquet
from tests.building import make_df_from_tuples
from tests.comparing import sort_rows, collect_rows


@pytest.fixture
def skewed(spread):
    """Return 12,000 rows, of which one third have key 7 and another third a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spread.range(12_000).withColumn("key", key)


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null(skewed):
    hot_keys = HotKeys(skewed, "key")
    assert set(
        collect_rows(hot_keys.with_pieces(skewed).filter("_pieces > 1").select("key"))
    ) == {(7,), (None,)}
    assert not HotKeys(skewed, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spread, skewed, how):
    dimension_df = make_df_from_tuples(
        spread,
        [(key, str(key)) for key in [None, *range(300)]],
        key="int",
        name="string",
    )
    assert sort_rows(lookup_join(skewed, dimension_df, "key", how)) == sort_rows(
        skewed.join(dimension_df, "key", how)
    )


def test_lookup_join_distributes_hot_keys_across_partitions(spread, skewed):
    dimension_df = spread.range(500).select(col("id").alias("key"))
    assert get_largest_partition_share(skewed.join(dimension_df, "key", "left")) > 1 / 3
    assert (
        get_largest_partition_share(lookup_join(skewed, dimension_df, "key", "left"))
        < 1 / 4
    )


def test_large_hot_key_set_is_not_inlined_in_plan(spread, skewed, capsys):
    hot_keys = HotKeys(skewed, "key")
    hot_keys._pieces_by_hash = {
        key_hash: 3
        for (key_hash,) in collect_rows(spread.range(5000).select(xxhash64("id")))
    }
    joined_df = lookup_join(skewed, spread.range(500).toDF("key"), "key", skew=hot_keys)
    joined_df.explain()
    assert len(capsys.readouterr().out) < 5000 and joined_df.count() == 8000


def test_lookup_join_distributes_duplicate_rows_from_single_file(spread, tmp_path):
    duplicates_df = save_parquet(
        spread.range(9000, numPartitions=1).select(lit(7).alias("id")),
        f"{tmp_path}/log",
    )
    assert (
        get_largest_partition_share(lookup_join(duplicates_df, spread.range(500), "id"))
        < 1 / 3
    )


def test_salt_is_independent_of_row_order_after_shuffle(
    spread, skewed, tmp_path, capsys
):
    shuffled_df = save_parquet(skewed, f"{tmp_path}/log").distinct()
    lookup_join(shuffled_df, spread.range(500).toDF("key"), "key").explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan and "monotonically_increasing_id" not in plan


def test_first_per_key_applies_group_limit_before_shuffle(skewed, capsys):
    first_df = first_per_key(skewed, ["key"], [desc("id")])
    assert set(collect_rows(first_df.select("key", "id"))) == set(
        collect_rows(skewed.groupBy("key").max("id"))
    )
    first_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_sorted_matches_row_number(skewed, within):
    df = skewed.fillna(-1)
    order_by = ["key", desc("id")]
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert sort_rows(number_sorted(df.orderBy(*order_by), "n", within)) == sort_rows(
        expected_df
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_single_window(skewed, keys, descending):
    order_col = col("id")
    value_col = when(order_col % 5 > 0, order_col * 37 % 101)
    window = Window.partitionBy(*keys).orderBy(
        order_col.desc() if descending else order_col
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.sum(value_col).over(preceding_window),
        F.max(value_col).over(preceding_window),
    )
    aggregates = {"total": (F.sum, value_col), "top": (F.max, value_col)}
    actual_df = with_running_aggregates(
        skewed,
        keys,
        order_col,
        shiftright(order_col, 7),
        aggregates,
        descending=descending,
    )
    assert sort_rows(actual_df) == sort_rows(expected_df)


def test_only_hot_keys_are_split_into_balanced_buckets(skewed):
    def with_previous_id(df, is_hot):
        bucket_col = None
        if is_hot:
            df = assign_range_buckets(df, ["key", "id"], "slice")
            bucket_col = col("slice")
            bucket_counts = collect_rows(df.groupBy("key", "slice").count())
            assert {key for key, _, _ in bucket_counts} == {7, None}
            assert max(size for _, _, size in bucket_counts) < 2500
        return with_running_aggregates(
            df, ["key"], col("id"), bucket_col, {"last": (F.max, col("id"))}
        ).drop("slice")

    expected_df = skewed.select(
        "*", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert sort_rows(apply_by_key(skewed, "key", with_previous_id)) == sort_rows(
        expected_df
    )


def test_conform_to_schema_matches_by_name_and_nulls_invalid_casts(spark):
    rows = [("12.0", 7.995, "extra"), ("12.5", 100.0, "extra")]
    input_df = make_df_from_tuples(spark, rows, a="string", b="double", c="string")
    conformed_df = conform_to_schema(
        input_df, {"b": "decimal(4,2)", "a": "int", "absent": "date"}
    )
    assert collect_rows(conformed_df) == [(8, 12, None), (None, None, None)]


def test_explode_range(spark):
    exploded_df = explode_range(
        make_df_from_tuples(spark, [(1,), (4,), (9,)], last="int"),
        col("last"),
        "n",
        step=4,
    )
    assert sorted(collect_rows(exploded_df)) == [
        (last, n) for last in (1, 4, 9) for n in range(1, last + 1)
    ]
