"""Builders for small document and vector DataFrames. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "bor",
    "ñi",
    "ash",
    "vel",
    "dü",
    "op",
]
# Names that the operators use for their intermediate columns.
_CONFLICTING_COLUMNS = [
    "row",
    "version",
    "start",
    "offset",
    "size",
    "count",
    "node",
    "key",
    "label",
    "spans",
    "slice",
]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    partitions: int = 3,
    **columns: pa.DataType,
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples."""
    return table(
        spark, rows, partitions, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding[, topic])`` tuples."""
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        topic=pa.int32(),
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in (*_CONFLICTING_COLUMNS, *extra_columns)}
    )


def compute_expected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
