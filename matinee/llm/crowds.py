"""Link discovery and counting for dense clusters: near-duplicate groups with too many links to materialise.

Two vectors are linked if each lies within half the threshold angle of the cluster centroid, so these core
members are counted without pairwise comparison. Only the remaining (rim) members are compared, with each
other and with the core, in tiles that return one count per vector.

An outside vector can only link to a member if it lies within the cluster radius plus the threshold angle
of the centroid. All such candidates are compared with all members, in tiles that return spanning edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matinee.llm.components import EDGE_SCHEMA
from matinee.llm.steps import saved
from matinee.llm.vectors import as_matrix, l2_normalise, iter_unit_vectors_by_key
from matinee.operators.arrays import spanning_edges
from matinee.operators.skew import lookup_join

# Tightens the core bound so that rounding error cannot push two core members below the threshold.
_COSINE_MARGIN = 1e-9
# Pads a cluster's search radius by more than the rounding error of arccos.
_ANGLE_MARGIN = 1e-5


def find_cross_component_edges(
    nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return spanning edges for all links between a ``crowded`` node and another component.

    Each ``node`` must have a ``component_id``, and links only within its ``group``.
    """

    def find_candidates(clusters: pa.Table, others: pa.Table) -> pa.Table:
        max_angles = (
            clusters["radius"].to_numpy()
            + _cosines_to_angles(threshold)
            + _ANGLE_MARGIN
        )
        angles = _cosines_to_angles(
            _normalise_centroids(clusters["centre"])
            @ l2_normalise(as_matrix(others["embedding"])).T
        )
        # Compare each pair of dense clusters only once, from the lower component id to the higher.
        has_higher_id = (
            clusters["node"].to_numpy()[:, None] < others["component_id"].to_numpy()
        )
        rows, columns = np.nonzero(
            (angles <= max_angles[:, None])
            & (has_higher_id | ~others["crowded"].to_numpy())
        )
        return pa.table(
            {
                "component_id": clusters["node"].take(rows),
                "node": others["node"].take(columns),
            }
        )

    def find_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        left_vectors, right_vectors = (
            l2_normalise(as_matrix(table["embedding"])) for table in (left, right)
        )
        rows, columns = np.nonzero(left_vectors @ right_vectors.T >= threshold)
        return pa.table(
            spanning_edges(
                left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]
            )
        )

    members = nodes.filter("crowded")
    clusters = saved(
        _compute_cluster_bounds(members).withColumnRenamed("component_id", "node"),
        "extents",
    )
    candidates = _compare_all_pairs(
        clusters,
        nodes,
        "group",
        tile_size,
        find_candidates,
        "component_id long, node long",
    )
    candidates = saved(
        candidates.join(nodes.select("node", "embedding"), "node"), "near"
    )
    return _compare_all_pairs(
        members, candidates, "component_id", tile_size, find_edges, EDGE_SCHEMA
    )


def count_neighbours(members: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return each ``node`` with its exact ``partners``: the total ``copies`` of its linked cluster members.

    A cluster is the set of members sharing a ``component_id``. A task holds about twice ``tile_size`` of them.
    """
    flagged = saved(_with_core_flag(members, threshold), "crowds")
    in_core = col("in_core")
    sizes = flagged.groupBy("component_id").agg(
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        ceil(count_if(in_core) / tile_size).alias("core_sides"),
        ceil(count_if(~in_core) / tile_size).alias("rim_sides"),
    )
    members_with_sizes = lookup_join(flagged, saved(sizes, "sizes"), "component_id")
    core_counts = members_with_sizes.filter(in_core).select(
        "node", (col("core_copies") - col("copies")).alias("partners")
    )
    tiles = _replicate_to_tiles(members_with_sizes).groupBy(
        "component_id", "first_side", "second_side"
    )
    tile_counts = tiles.applyInArrow(
        lambda tile: _count_neighbours_in_tile(tile, threshold),
        "node long, partners long",
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Sum each cluster's unit vectors into an unnormalised centroid, ``centre``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for component_id, _, vectors in iter_unit_vectors_by_key(
                batch["component_id"].to_numpy(), batch["embedding"]
            ):
                yield pa.record_batch(
                    {"component_id": [component_id], "sums": [vectors.sum(axis=0)]}
                )

    return (
        members.mapInArrow(
            compute_partial_sums, "component_id long, sums array<double>"
        )
        .select("component_id", posexplode("sums").alias("axis", "total"))
        .groupBy("component_id", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("component_id")
        .agg(sort_array(collect_list(struct("axis", "total")))["total"].alias("centre"))
    )


def _normalise_centroids(centroids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise centroids. A zero centroid stays zero, so it is equidistant from all vectors."""
    matrix = as_matrix(centroids).copy()
    is_nonzero = matrix.any(axis=1)
    matrix[is_nonzero] = l2_normalise(matrix[is_nonzero])
    return matrix


def _cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _compute_cluster_bounds(members: DataFrame) -> DataFrame:
    """Return each cluster's ``group``, ``centre`` and ``radius`` (the angle to its farthest member)."""

    @arrow_udf("double")
    def angle_to_centroid(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.empty(len(embeddings))
        for _, rows, vectors in iter_unit_vectors_by_key(
            embeddings.value_lengths().to_numpy(), embeddings
        ):
            cosines[rows] = (vectors * _normalise_centroids(centroids.take(rows))).sum(
                axis=1
            )
        return pa.array(_cosines_to_angles(cosines))

    centroids = saved(_compute_centroids(members), "centres")
    return (
        lookup_join(members, centroids, "component_id")
        .withColumn("angle", angle_to_centroid("embedding", "centre"))
        .groupBy("component_id", "group")
        .agg(F.max("angle").alias("radius"))
        .join(centroids, "component_id")
    )


def _compare_all_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_size: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare all left and right nodes that share a ``key``, in tiles of about ``tile_size`` rows per side."""

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / tile_size).alias(output_col))

    def group_by_tile(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        replicated = (
            lookup_join(df, bucket_counts, key)
            .withColumn(bucket_col, pmod(xxhash64("node"), col(bucket_col)))
            .withColumn(
                other_bucket_col, explode(sequence(lit(0), col(other_bucket_col) - 1))
            )
        )
        return replicated.toDF(*replicated.columns).groupBy(key, "row", "column")

    def compare_tile(rows: pa.Table, columns: pa.Table) -> pa.Table:
        return compare(rows, columns) if len(rows) and len(columns) else pa.table({})

    bucket_counts = saved(
        count_buckets(left, "row").join(count_buckets(right, "column"), key), "sizes"
    )
    tiles = group_by_tile(left, "row", "column").cogroup(
        group_by_tile(right, "column", "row")
    )
    return tiles.applyInArrow(compare_tile, schema)


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    min_cosine = math.sqrt((1 + threshold) / 2) + _COSINE_MARGIN

    @arrow_udf("boolean")
    def is_in_core(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        in_core = np.empty(len(embeddings), bool)
        for _, rows, vectors in iter_unit_vectors_by_key(
            embeddings.value_lengths().to_numpy(), embeddings
        ):
            row_centroids = as_matrix(centroids.take(rows))
            in_core[rows] = (vectors * row_centroids).sum(
                axis=1
            ) > min_cosine * np.linalg.norm(row_centroids, axis=1)
        return pa.array(in_core)

    with_centroids = lookup_join(
        members, saved(_compute_centroids(members), "centres"), "component_id"
    )
    return with_centroids.withColumn("in_core", is_in_core("embedding", "centre")).drop(
        "centre"
    )


def _replicate_to_tiles(members_with_sizes: DataFrame) -> DataFrame:
    """Replicate each member once per bucket it is compared with. Rim buckets are numbered first."""
    in_core = col("in_core")
    rim_buckets = col("rim_sides")
    core_buckets = col("core_sides")
    node_hash = xxhash64("node")
    bucket = when(in_core, rim_buckets + pmod(node_hash, core_buckets)).otherwise(
        pmod(node_hash, rim_buckets)
    )
    other_bucket = explode(
        sequence(
            lit(0), when(in_core, rim_buckets).otherwise(rim_buckets + core_buckets) - 1
        )
    )
    return (
        members_with_sizes.filter(rim_buckets > 0)
        .select(
            "component_id",
            "node",
            "embedding",
            "copies",
            bucket.alias("side"),
            other_bucket.alias("facing"),
        )
        .withColumns(
            {
                "first_side": least("side", "facing"),
                "second_side": greatest("side", "facing"),
            }
        )
    )


def _count_neighbours_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = l2_normalise(as_matrix(tile["embedding"]))
    counts = np.zeros(len(tile), np.int64)
    buckets, other_buckets, copies = (
        tile[name].to_numpy() for name in ("side", "facing", "copies")
    )
    rows = np.flatnonzero(buckets <= other_buckets)
    columns = np.flatnonzero(buckets >= other_buckets)
    is_linked = (vectors[rows] @ vectors[columns].T >= threshold) & (
        rows[:, None] != columns
    )
    counts[rows], counts[columns] = (
        is_linked @ copies[columns],
        copies[rows] @ is_linked,
    )
    return pa.table({"node": tile["node"], "partners": counts})
