"""Iterative graph algorithms built from joins and aggregations. Each pass materialises its result."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from matinee.operators import flows
from matinee.operators.skew import fits_broadcast, lookup_join
from matinee.sources.scratch import materialise

STEPS_PER_PASS = 6
NODES_PER_BLOCK = 2**21
EDGES_PER_TILE = 2**23


def symmetrise_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each (``source``, ``target``) edge in both directions, preserving ``extra_cols``."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge)), *extra_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by an arbitrary member.

    Each pass rehashes the nodes and contracts each into its lowest-hash neighbour. Unlike minimum-id label
    propagation, this shrinks even a long chain by a constant factor, so the number of passes is logarithmic
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    source, target = col("source"), col("target")
    edges = materialise(edges.select(source, target), "edges")
    mappings = []
    for seed in count():
        source_hash = xxhash64(source, lit(seed))
        target_hash = xxhash64(target, lit(seed))
        parent = min_by(
            when(source_hash < target_hash, source).otherwise(target),
            least(source_hash, target_hash),
        )
        mapping = materialise(
            symmetrise_edges(edges).groupBy(source).agg(parent).toDF("node", "into"),
            "merges",
        )
        mappings.append(mapping)
        relabelled = lookup_join(edges, mapping.toDF("source", "one"), "source")
        relabelled = lookup_join(
            relabelled, mapping.toDF("target", "two"), "target", skew=edges
        )
        contracted = relabelled.select(
            least("one", "two"), greatest("one", "two")
        ).toDF(*edges.columns)
        edges = materialise(contracted.filter(source != target).distinct(), "edges")
        if edges.isEmpty():
            break

    components = mappings[0]
    for mapping in mappings[1:]:
        joined = lookup_join(
            components, mapping.toDF("into", "onwards"), "into", "left"
        )
        components = joined.select("node", coalesce("onwards", "into").alias("into"))
        if not fits_broadcast(mapping):
            components = materialise(components, "components")
    return materialise(components.toDF("node", "component"), "components")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with an L1 error of at most ``tolerance``.

    ``edges`` holds distinct (``source``, ``target``) pairs with a ``weight`` and no self-loops. Dangling
    nodes distribute their score uniformly. Like teleportation, this adds the same amount to every node,
    and that amount affects only the scale of the converged scores. It is therefore held constant during
    a pass, which lets several steps run as one job.

    Nodes are 64-bit integers, hash-partitioned into blocks. The edges from one block to another form a tile,
    which is never reshuffled: a step shuffles only one score array to each tile and one flow array from it.
    """
    edges = materialise(edges, "edges")
    out_weights = edges.groupBy("source").agg(
        F.sum("weight").cast("double").alias("outflow")
    )
    nodes = nodes.toDF("source").select(col("source").cast("bigint"))
    nodes = materialise(
        nodes.join(out_weights, "source", "left").fillna(0, "outflow"), "outflow"
    )
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), count_if(col("outflow") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.toDF("node", "score")

    min_tiles = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() / EDGES_PER_TILE,
    )
    graph = _BlockPartitionedGraph(
        math.ceil(max(math.sqrt(min_tiles), num_nodes / NODES_PER_BLOCK))
    )
    blocks = materialise(graph.blocks(nodes), "blocks")
    links = graph.links(edges, blocks).persist()
    try:
        # Populate the cache first: Spark only uses a cached DataFrame's partitioning once it is computed.
        links.count()
        scores = blocks.select(
            "block", array_repeat(lit(1.0), size("nodes")).alias("scores")
        )
        teleport_score = 1 - damping + damping * num_dangling / num_nodes
        scores, total = _iterate_until_converged(
            partial(graph.step, links),
            scores,
            num_nodes,
            teleport_score,
            damping,
            tolerance,
        )
    finally:
        links.unpersist()
    node_scores = blocks.join(scores.hint("shuffle_hash"), "block")
    node_scores = node_scores.select(inline_outer(arrays_zip("nodes", "scores")))
    return node_scores.select(
        col("nodes").alias("node"), (col("scores") / total).alias("score")
    )


def _iterate_until_converged(
    step: Callable[[DataFrame, float, float], DataFrame],
    scores: DataFrame,
    num_nodes: int,
    teleport_score: float,
    damping: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Iterate until the error bound after a pass is within tolerance, then return the scores and their total.

    Errors in closed cycles decay most slowly, by just the damping factor per step. When a pass converges
    at that rate, the scores are extrapolated to their limit, for as long as this speeds up convergence
    (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
    """
    decay = damping**STEPS_PER_PASS
    prev_residual = math.inf
    extrapolated = False
    can_extrapolate = True

    def extrapolate(current: Column, previous: Column) -> Column:
        return greatest((current - decay * previous) / (1 - decay), lit(0.0))

    while True:
        prev_scores = scores.select("block", col("scores").alias("before"))
        for _ in range(STEPS_PER_PASS):
            scores = step(scores, damping, teleport_score)
        scores = materialise(scores, "scores")
        total, teleport_mass, residual = (
            scores.groupBy().sum("total", "jumping", "moved").first()
        )
        if residual * 2 * damping / (1 - damping) <= tolerance * total:
            return scores, total
        rate = residual / prev_residual
        prev_residual = residual
        can_extrapolate = can_extrapolate and not (extrapolated and rate > decay)
        if extrapolated := can_extrapolate and rate > decay / 2:
            joined = scores.join(prev_scores.hint("shuffle_hash"), "block")
            scores = joined.select(
                "block", zip_with("scores", "before", extrapolate).alias("scores")
            )
            scores = materialise(scores, "scores")
        else:
            teleport_score = teleport_mass / num_nodes


class _BlockPartitionedGraph:
    """A graph partitioned into ``num_blocks`` blocks. Tiles are numbered by source block, then target block."""

    def __init__(self, num_blocks: int) -> None:
        self.width = num_blocks

    def blocks(self, nodes: DataFrame) -> DataFrame:
        partitioned = self._by_block(
            nodes.withColumn("block", self._block_of("source"))
        )
        return partitioned.groupBy("block").applyInArrow(
            flows.pack_block, flows.BLOCK_SCHEMA
        )

    def links(self, edges: DataFrame, blocks: DataFrame) -> DataFrame:
        tile_edges = edges.withColumn(
            "tile", self._block_of("source") * self.width + self._block_of("target")
        )
        tile_blocks = blocks.withColumn(
            "tile", explode(array_union(self._tiles_from(), self._tiles_into()))
        )
        tiles = (
            self._by_tile(tile_edges)
            .groupBy("tile")
            .cogroup(self._by_tile(tile_blocks).groupBy("tile"))
        )
        num_blocks = self.width
        return self._by_tile(
            tiles.applyInArrow(
                lambda edges, blocks: flows.pack_tile(edges, blocks, num_blocks),
                flows.TILE_SCHEMA,
            )
        )

    def step(
        self, links: DataFrame, scores: DataFrame, damping: float, teleport_score: float
    ) -> DataFrame:
        tile_scores = self._by_tile(
            scores.select(explode(self._tiles_from()).alias("tile"), "scores")
        )
        tiles = links.groupBy("tile").cogroup(tile_scores.groupBy("tile"))
        num_blocks = self.width
        contributions = tiles.applyInArrow(
            lambda links, tile_scores: flows.propagate_scores(
                links, tile_scores, num_blocks
            ),
            flows.FLOW_SCHEMA,
        )
        blocks = self._by_block(contributions).groupBy("block")
        return blocks.applyInArrow(
            lambda table: flows.aggregate_flows(table, damping, teleport_score),
            flows.SCORE_SCHEMA,
        )

    def _block_of(self, node_col: str) -> Column:
        return pmod(xxhash64(col(node_col).cast("bigint")), lit(self.width)).cast("int")

    def _tiles_from(self) -> Column:
        return array(
            *(
                col("block") * self.width + target_block
                for target_block in range(self.width)
            )
        )

    def _tiles_into(self) -> Column:
        return array(
            *(
                source_block * self.width + col("block")
                for source_block in range(self.width)
            )
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.width, "block")

    def _by_tile(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.width**2, "tile")
