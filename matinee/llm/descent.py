"""Near-duplicate clustering of embeddings with NN-descent.

Each vector keeps a list of its nearest known neighbours, initialised from the leaves of random
projection trees. Each pass then compares the neighbours of every vector with each other, since a
neighbour of a neighbour is likely to be one too (Dong, Charikar and Li, "Efficient k-nearest neighbor
graph construction for generic similarity measures", 2011). A list that fills up with links (neighbours at
or above the similarity threshold) doubles in capacity, so that no link is evicted.

In a very large cluster of near-duplicates, these lists would hold every pair. Their capacity is therefore
capped, and such dense clusters are handled by ``crowds``, which follows all outgoing links until the
cluster is complete and then counts its links exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from matinee.llm.components import label_components
from matinee.llm.crowds import count_neighbours, find_cross_component_edges
from matinee.llm.steps import saved
from matinee.llm.vectors import (
    l2_normalise,
    iter_unit_vectors_by_key,
    filter_valid_vectors,
)
from matinee.operators.arrays import (
    as_lists,
    flatten_lists,
    positions_in_runs,
    run_bounds,
    iter_bounded_slices,
    spanning_edges,
    rebatch_by_group,
)
from matinee.operators.graph import symmetrise_edges
from matinee.operators.reshape import union_by_name
from matinee.operators.skew import lookup_join

_NEIGHBOUR_LIST_COLUMNS = ["node", "neighbours", "cosines"]
_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, cosines array<double>"
_TREE_DEPTH = 62
_ENTRIES_PER_BATCH = 2**18

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters of the NN-descent search.

    Neighbour lists start with capacity ``list_size``, and each pass samples ``drawn`` entries to explore.
    At most about twice ``block_size`` vectors are compared at once. Whenever a pass finds no new link,
    recall is estimated against brute force on at most ``audited`` vectors. If it is below ``least_recall``,
    another ``trees`` projection trees are built. After ``max_passes``, the search stops with a warning.
    A cluster in which any list holds ``largest_list`` links is expanded and counted exactly, in tiles of
    ``tile_side``. These dense clusters are audited separately, so they cannot mask low recall elsewhere.
    """

    threshold: float = 0.98
    list_size: int = 8
    drawn: int = 4
    trees: int = 8
    block_size: int = 128
    audited: int = 2000
    least_recall: float = 0.99
    max_passes: int = 20
    largest_list: int = 256
    tile_side: int = 2048


def cluster_embeddings(
    vectors: DataFrame,
    within: str | None = None,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its component's minimum id) and ``kept``.

    Vectors link if their double-precision cosine similarity reaches the threshold and they have the same
    dimension and value of the ``within`` column. Vectors that cannot be normalised, or have a null in
    that column, get no links. Rows that share an id count as one vector and are all returned. Rows with
    a null id are kept. Other columns are ignored, and empty input returns no rows.
    """
    label = lit(0) if within is None else col(within)
    labelled = vectors.select("vec_id", "embedding", label.alias("label")).dropna(
        subset="label"
    )
    group = xxhash64("label", size("embedding")).alias("group")
    digest = struct(
        xxhash64("label", "embedding"), xxhash64("embedding", "label")
    ).alias("digest")
    valid_vectors = saved(
        filter_valid_vectors(labelled, "label").select(
            "vec_id", "embedding", group, digest
        ),
        "vectors",
    )
    # Deduplicate identical vectors into one node, identified by their minimum id.
    duplicate_groups = valid_vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    duplicate_groups = saved(duplicate_groups, "classes")
    embeddings = valid_vectors.select(col("vec_id").alias("node"), "group", "embedding")
    nodes = saved(embeddings.join(duplicate_groups.drop("digest"), "node"), "nodes")
    node_results = duplicate_groups.join(
        _run_nn_descent(nodes, descent), "node", "left"
    ).withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
    vector_results = lookup_join(
        valid_vectors.select("vec_id", "digest"), node_results, "digest"
    )
    component_id = coalesce("component_id", "node", "vec_id")
    return (
        vectors.select(col("vec_id").cast("long"))
        .join(vector_results, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _run_nn_descent(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return each linked ``node`` with its ``component_id`` and ``partners`` count, including duplicates."""
    neighbour_lists = None
    edges = []
    link_count = None
    stalled = True
    for pass_index in range(descent.max_passes):
        if stalled:
            blocks = _build_projection_blocks(nodes, descent, pass_index)
        else:
            blocks = _build_neighbourhood_blocks(
                nodes, neighbour_lists, descent, pass_index
            )
        candidates = blocks.mapInArrow(
            lambda batches: _generate_candidates(batches, descent),
            f"{_NEIGHBOUR_LIST_SCHEMA}, root long",
        )
        if neighbour_lists is not None:
            candidates = candidates.union(
                neighbour_lists.select(
                    *_NEIGHBOUR_LIST_COLUMNS, col("node").alias("root")
                )
            )
        neighbour_lists = _select_top_neighbours(candidates, descent)
        roots = explode(array_except("roots", array("node")))
        edges.append(
            neighbour_lists.select(col("node").alias("source"), roots.alias("target"))
        )

        previous_link_count = link_count
        link_count = neighbour_lists.agg(F.sum("links")).first()[0] or 0
        stalled = link_count == previous_link_count
        if stalled or pass_index + 1 == descent.max_passes:
            components = saved(
                _summarise_components(
                    nodes, neighbour_lists, union_by_name(edges), descent
                ),
                "partners",
            )
            if (
                recall := _estimate_recall(nodes, components, descent)
            ) >= descent.least_recall:
                log.info(
                    "After %d passes, the audit finds %.3f of the links.",
                    pass_index + 1,
                    recall,
                )
                return components
    log.warning("The search was ended with %.3f of the audited links.", recall)
    return components


def _summarise_components(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    edges: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Label components and count ``partners`` from the neighbour lists, or exactly in ``crowded`` ones."""
    components = label_components(edges)
    extra_copies = col("copies") - 1
    # Links are symmetric, so a deduplicated node can add its extra copies to each linked neighbour's count.
    linked_node = explode(F.slice("neighbours", 1, col("links").cast("int")))
    duplicate_links = neighbour_lists.join(
        nodes.filter(extra_copies > 0), "node"
    ).select(linked_node, extra_copies)
    link_counts = (
        neighbour_lists.select("node", "links")
        .union(duplicate_links)
        .groupBy("node")
        .agg(F.sum("links").alias("partners"))
    )
    summary = components.join(link_counts, "node").withColumn("crowded", lit(False))
    full_lists = neighbour_lists.filter(col("links") == descent.largest_list)
    if full_lists.isEmpty():
        return summary

    members = _expand_dense_clusters(nodes, components, full_lists, descent)
    exact_counts = members.join(
        count_neighbours(members, descent.threshold, descent.tile_side), "node"
    )
    return summary.join(members, "node", "left_anti").unionByName(
        exact_counts.select(*summary.columns)
    )


def _expand_dense_clusters(
    nodes: DataFrame,
    components: DataFrame,
    full_lists: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Return all nodes transitively linked to a node in ``full_lists``, with their ``component_id``."""
    visited = None
    while True:
        dense_clusters = (
            components.join(full_lists, "node", "left_semi")
            .select("component_id")
            .distinct()
        )
        dense_clusters = saved(
            dense_clusters.withColumn("crowded", lit(True)), "crowded"
        )
        labelled = nodes.join(components, "node", "left")
        labelled = labelled.withColumn("component_id", coalesce("component_id", "node"))
        labelled = saved(
            lookup_join(labelled, dense_clusters, "component_id", "left").fillna(
                False, "crowded"
            ),
            "placed",
        )
        # All links of visited members are already inside their cluster, so only new members can extend it.
        unvisited = (
            labelled if visited is None else labelled.join(visited, "node", "left_anti")
        )
        cross_edges = saved(
            find_cross_component_edges(unvisited, descent.threshold, descent.tile_side),
            "bridges",
        )
        visited = labelled.filter("crowded")
        if cross_edges.isEmpty():
            return visited
        components = label_components(
            cross_edges.union(components.select("node", "component_id"))
        )


def _build_projection_blocks(
    nodes: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Sort vectors by their random hyperplane signatures and split them into consecutive blocks."""

    @arrow_udf("array<long>")
    def compute_tree_paths(embeddings: pa.Array) -> pa.Array:
        paths = np.empty((len(embeddings), descent.trees), np.int64)
        for dimension, rows, vectors in iter_unit_vectors_by_key(
            embeddings.value_lengths().to_numpy(), embeddings
        ):
            rng = np.random.default_rng(seed)
            for tree in range(descent.trees):
                sign_bits = vectors @ rng.standard_normal((dimension, _TREE_DEPTH)) > 0
                paths[rows, tree] = sign_bits @ (1 << np.arange(_TREE_DEPTH))
        return as_lists(paths.ravel(), np.arange(len(paths) + 1) * descent.trees)

    with_paths = nodes.select(
        "*", posexplode(compute_tree_paths("embedding")).alias("tree", "path")
    )
    leaf = floor(monotonically_increasing_id() / descent.block_size)
    return with_paths.orderBy("tree", "group", "path", "node").select(
        xxhash64("tree", "group", leaf).alias("block"),
        lit(0).alias("side"),
        "node",
        "embedding",
        lit(-np.inf).alias("floor"),
    )


def _build_neighbourhood_blocks(
    nodes: DataFrame, neighbour_lists: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Build blocks from each vector and its sampled forward and reverse neighbours.

    All lists are sampled with the same hash, so the members of a dense cluster are compared around a few
    hubs instead of around every member. Such large neighbourhoods are split into buckets, with one block
    per pair of buckets. Lists that hold the maximum number of links are not sampled.
    """
    nearest = F.slice(
        "neighbours", 1, greatest("links", lit(descent.list_size)).cast("int")
    )
    hashed = transform(
        nearest, lambda node: struct(xxhash64(node, lit(seed)), node.alias("node"))
    )
    sampled = array_append(
        F.slice(sort_array(hashed), 1, descent.drawn)["node"], col("node")
    )
    active_lists = neighbour_lists.filter(col("links") < descent.largest_list)
    edges = active_lists.select(
        col("node").alias("source"), explode(sampled).alias("target")
    )
    neighbourhoods = saved(
        symmetrise_edges(edges).toDF("centre", "node").distinct(), "neighbourhoods"
    )

    bucket_counts = neighbourhoods.groupBy("centre").agg(
        ceil(count("*") / descent.block_size).cast("int").alias("sides")
    )
    num_buckets = coalesce("sides", lit(1))
    blocks = (
        lookup_join(
            neighbourhoods,
            saved(bucket_counts.filter(col("sides") > 1), "sides"),
            "centre",
            "left",
        )
        .withColumn("side", pmod(F.hash("node"), num_buckets))
        .withColumn("facing", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn(
            "block",
            xxhash64("centre", least("side", "facing"), greatest("side", "facing")),
        )
    )
    nodes_with_cutoffs = nodes.join(neighbour_lists.select("node", "floor"), "node")
    block_vectors = lookup_join(
        blocks.select("block", "side", "node"),
        nodes_with_cutoffs,
        "node",
        skew=neighbourhoods,
    )
    return (
        block_vectors.drop("group", "copies")
        .repartition("block")
        .sortWithinPartitions("block", "side")
    )


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's candidates per block: all links, plus the nearest others above its ``floor``.

    ``root`` is the smallest node connected to the vector by the links in the batch.
    """
    for batch in rebatch_by_group(batches, "block"):
        nodes, buckets, cutoffs = (
            batch[name].to_numpy() for name in ("node", "side", "floor")
        )
        values, offsets = flatten_lists(batch["embedding"])
        candidates = []
        for start, end in pairwise(run_bounds(batch["block"].to_numpy())):
            vectors = l2_normalise(
                values[offsets[start] : offsets[end]].reshape(end - start, -1)
            )
            cosines = vectors @ vectors.T
            np.fill_diagonal(cosines, -np.inf)
            if buckets[start] != buckets[end - 1]:
                cosines[buckets[start:end, None] == buckets[start:end]] = -np.inf
            block_cutoffs = cutoffs[start:end]
            if end - start > descent.list_size + 1:
                block_cutoffs = np.maximum(
                    block_cutoffs, np.sort(cosines)[:, -descent.list_size - 1]
                )
            rows, columns = np.nonzero(
                (cosines > block_cutoffs[:, None]) | (cosines >= descent.threshold)
            )
            candidates.append((start + rows, start + columns, cosines[rows, columns]))
        rows, columns, cosines = map(np.concatenate, zip(*candidates))
        runs = run_bounds(rows)
        is_linked = cosines >= descent.threshold
        source_nodes = pa.array(nodes[rows[runs[:-1]]])
        edges = spanning_edges(nodes[rows[is_linked]], nodes[columns[is_linked]])
        roots = pc.coalesce(
            edges["target"].take(pc.index_in(source_nodes, edges["source"])),
            source_nodes,
        )
        list_columns = as_lists(nodes[columns], runs), as_lists(cosines, runs)
        yield pa.record_batch(
            [source_nodes, *list_columns, roots], [*_NEIGHBOUR_LIST_COLUMNS, "root"]
        )


def _select_top_neighbours(
    candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return each node's neighbours, nearest first, with ``links``, ``floor`` (entry cutoff) and ``roots``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "node"):
            starts = run_bounds(batch["node"].to_numpy())
            entry_counts = np.diff(batch["neighbours"].offsets.to_numpy()[starts])
            for chunk in iter_bounded_slices(entry_counts, _ENTRIES_PER_BATCH):
                yield _merge_neighbour_lists(
                    batch[starts[chunk.start] : starts[chunk.stop]], descent
                )

    partitioned = candidates.repartition("node").sortWithinPartitions("node")
    schema = f"{_NEIGHBOUR_LIST_SCHEMA}, links long, floor double, roots array<long>"
    return saved(partitioned.mapInArrow(merge_partition, schema), "lists")


def _merge_neighbour_lists(
    candidates: pa.RecordBatch, descent: NNDescentConfig
) -> pa.RecordBatch:
    (neighbours, offsets), (cosines, _) = flatten_lists(
        candidates["neighbours"]
    ), flatten_lists(candidates["cosines"])
    nodes = np.repeat(candidates["node"].to_numpy(), np.diff(offsets))
    order = np.lexsort([neighbours, nodes])
    order = order[run_bounds(nodes[order], neighbours[order])[:-1]]
    order = order[np.lexsort([-cosines[order], nodes[order]])]
    runs = run_bounds(nodes[order])
    link_counts = np.add.reduceat(cosines[order] >= descent.threshold, runs[:-1])
    capacity = np.full(len(link_counts), descent.list_size)
    while (is_full := link_counts >= capacity).any():
        capacity[is_full] *= 2
    link_counts, capacity = np.minimum([link_counts, capacity], descent.largest_list)
    order = order[positions_in_runs(runs) < np.repeat(capacity, np.diff(runs))]
    runs = run_bounds(nodes[order])
    cutoffs = np.where(np.diff(runs) == capacity, cosines[order[runs[1:] - 1]], -np.inf)
    list_columns = as_lists(neighbours[order], runs), as_lists(cosines[order], runs)
    roots = as_lists(
        candidates["root"].to_numpy(), run_bounds(candidates["node"].to_numpy())
    )
    columns = [nodes[order[runs[:-1]]], *list_columns, link_counts, cutoffs, roots]
    return pa.record_batch(
        columns, [*_NEIGHBOUR_LIST_COLUMNS, "links", "floor", "roots"]
    )


def _estimate_recall(
    nodes: DataFrame, components: DataFrame, descent: NNDescentConfig
) -> float:
    """Estimate recall separately for dense cluster members and other nodes, and return the lower value."""
    dense_members = components.filter("crowded")
    strata = (
        [nodes]
        if dense_members.isEmpty()
        else [nodes.join(dense_members, "node", how) for how in ("semi", "anti")]
    )
    return min(
        _mean_recall(
            components, _sample_exact_neighbour_counts(nodes, stratum, descent)
        )
        for stratum in strata
    )


def _sample_exact_neighbour_counts(
    nodes: DataFrame, stratum: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute ``expected`` link counts by brute force for a sample of ``stratum``, omitting unlinked nodes."""
    sample = stratum.orderBy(xxhash64("node")).limit(descent.audited).toArrow()
    groups = iter_unit_vectors_by_key(sample["group"].to_numpy(), sample["embedding"])
    queries_by_group = {
        group: (sample["node"].to_numpy()[rows], vectors)
        for group, rows, vectors in groups
    }
    queries_by_group = nodes.sparkSession.sparkContext.broadcast(queries_by_group)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, rows, vectors in iter_unit_vectors_by_key(
                batch["group"].to_numpy(), batch["embedding"]
            ):
                if group in queries_by_group.value:
                    query_ids, query_vectors = queries_by_group.value[group]
                    node_ids, copies = (
                        batch[name].to_numpy()[rows] for name in ("node", "copies")
                    )
                    link_counts = 0
                    for chunk in iter_bounded_slices(
                        np.full(len(rows), len(query_ids)), _ENTRIES_PER_BATCH
                    ):
                        is_similar = (
                            query_vectors @ vectors[chunk].T >= descent.threshold
                        )
                        link_counts += (
                            is_similar & (query_ids[:, None] != node_ids[chunk])
                        ) @ copies[chunk]
                    yield pa.record_batch(
                        {"node": query_ids, "links": link_counts}
                    ).filter(link_counts > 0)

    partial_counts = nodes.mapInArrow(count_links, "node long, links long")
    return saved(
        partial_counts.groupBy("node").agg(F.sum("links").alias("expected")), "audit"
    )


def _mean_recall(actual: DataFrame, expected: DataFrame) -> float:
    """Return the mean per-node recall of the sampled nodes, or 1 if none of them has links."""
    node_recall = least(col("partners") / col("expected"), lit(1.0))
    recall_sum = (
        actual.join(broadcast(expected), "node").agg(F.sum(node_recall)).first()[0]
    )
    sample_size = expected.count()
    return (recall_sum or 0.0) / sample_size if sample_size else 1.0
