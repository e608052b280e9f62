"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from matinee.llm.small_world import NO_NODE, HnswGraph
from matinee.llm.steps import saved
from matinee.llm.vectors import as_matrix, l2_normalise, filter_valid_vectors
from matinee.operators.arrays import (
    as_lists,
    counts_to_bounds,
    positions_in_runs,
    concat_ranges,
    run_bounds,
)
from matinee.operators.ranking import top_per_group

SHARD_SIZE = 4096
DEGREE = 16
BEAM_WIDTH = 64
QUERIES_PER_BLOCK = 4096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 256
# Exceeds the float64 rounding error that summation order can introduce in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-12

# Takes a shard's graph, its vectors and a batch of queries (both L2-normalised float64), and returns
# one row of candidate nodes per query.
SearchFn = Callable[[HnswGraph, np.ndarray, np.ndarray], np.ndarray]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index with one graph per ``shard`` and ``dimension``, stored as flat arrays.

    Duplicate vectors in a shard share a node. ``vectors`` holds the node vectors, ``neighbours`` the
    adjacency lists, ``vec_ids`` each node's ids in ascending order, and ``copies`` the id count per node.
    """

    graphs: DataFrame
    shards: int

    def search(self, queries: DataFrame, k: int, beam: int = BEAM_WIDTH) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        A query never matches its own id or a vector of another dimension, and gets fewer than ``k`` rows
        only if no more vectors are eligible. Ties are broken by ascending id. Queries with an invalid
        vector or a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
        and empty input returns no rows.
        """

        def beam_search(
            graph: HnswGraph, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return graph.search(query_vectors.astype(np.float32), max(beam, k + 1))

        return self._merged(queries, k, beam_search)

    def scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Like ``search``, but exact: compare every query with every vector in double precision."""

        def brute_force_search(
            _: HnswGraph, node_vectors: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            similarities = query_vectors @ node_vectors.T
            # Keep the top k + 1, since a query may match itself, plus any ties at the cutoff.
            cutoffs = np.sort(similarities, axis=1)[:, [-min(k + 1, len(node_vectors))]]
            return np.where(
                similarities >= cutoffs - _ROUNDING_TOLERANCE,
                np.arange(len(node_vectors)),
                NO_NODE,
            )

        return self._merged(queries, k, brute_force_search)

    def _merged(self, queries: DataFrame, k: int, search_fn: SearchFn) -> DataFrame:
        """Run each query block against each shard and merge the results into a global top ``k``."""
        queries = saved(filter_valid_vectors(queries), "queries")
        num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
        query_blocks = _assign_partitions(queries, "block", num_blocks).withColumn(
            "shard", _explode_partition_ids(self.shards)
        )
        graphs = self.graphs.withColumn("block", _explode_partition_ids(num_blocks))
        query_blocks, graphs = (
            _repartition_and_group(df, "shard", "block", "dimension")
            for df in (query_blocks, graphs)
        )
        candidates = graphs.cogroup(query_blocks).applyInArrow(
            lambda graph, block: _search_shard(graph, block, k, search_fn),
            "query_id long, vec_id long, score double",
        )
        top_k = top_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    shard_size: int = SHARD_SIZE,
    degree: int = DEGREE,
    beam: int = BEAM_WIDTH,
) -> VectorIndex:
    """Index all valid vectors, hash-partitioned by id into shards of about ``shard_size``."""
    valid_vectors = saved(filter_valid_vectors(vectors), "vectors")
    num_shards = max(1, math.ceil(valid_vectors.count() / shard_size))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        unique_vectors, node_ids = np.unique(
            as_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[np.argsort(permutation)]
        node_ids = permutation[node_ids.ravel()]
        graph = HnswGraph.build(
            l2_normalise(unique_vectors).astype(np.float32), degree, beam
        )
        arrays = {
            "vectors": unique_vectors.ravel(),
            "neighbours": graph.neighbours,
            "vec_ids": ids[np.lexsort([ids, node_ids])],
            "copies": np.bincount(node_ids),
        }
        list_columns = {
            name: as_lists(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        keys = {name: shard[name][:1] for name in ("shard", "dimension")}
        return pa.table({**keys, "degree": [degree], **list_columns})

    schema = (
        f"shard int, dimension int, degree long, vectors {dict(valid_vectors.dtypes)['embedding']},"
        " neighbours array<int>, vec_ids array<long>, copies array<long>"
    )
    graphs = _repartition_and_group(
        _assign_partitions(valid_vectors, "shard", num_shards), "shard", "dimension"
    ).applyInArrow(build_shard_graph, schema)
    return VectorIndex(saved(graphs, "index"), num_shards)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return recall against the exact neighbours, counting score ties as hits, or 1 if ``exact`` is empty."""
    min_scores = exact.groupBy("query_id").agg(F.min("score").alias("floor"))
    hits = (
        approximate.join(min_scores, "query_id")
        .filter(col("score") >= col("floor"))
        .count()
    )
    expected_count = exact.count()
    return hits / expected_count if expected_count else 1.0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    recall_sample_size: int = 200,
    shard_size: int = SHARD_SIZE,
    beam: int = BEAM_WIDTH,
) -> DataFrame:
    """Index the vectors and run ``VectorIndex.search``, validating recall on a sample of the queries.

    Brute force provides the ground truth for up to ``recall_sample_size`` queries, and the beam width
    doubles until recall reaches ``min_recall``. If a beam as wide as a shard still falls short, all
    queries fall back to brute force.
    """
    index = build_index(vectors, shard_size)
    sample = saved(
        filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"))
        .limit(recall_sample_size),
        "sample",
    )
    exact = saved(index.scan(sample, k), "exact")
    while True:
        recall = compute_recall(index.search(sample, k, beam), exact)
        level = logging.INFO if recall >= min_recall else logging.WARNING
        log.log(
            level, "A beam of %d finds %.3f of the nearest neighbours.", beam, recall
        )
        if recall >= min_recall:
            return index.search(queries, k, beam)
        if beam >= shard_size:
            return index.scan(queries, k)
        beam *= 2


def _assign_partitions(
    vectors: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    return vectors.withColumns(
        {partition_col: partition_id, "dimension": size("embedding")}
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with an explicit partition count so Spark does not coalesce small, compute-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, search_fn: SearchFn
) -> pa.Table:
    """Return one shard's top ``k`` per query, scored in double precision on the original vectors."""
    if not shard.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    vectors, neighbours, ids, id_counts = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "vec_ids", "copies")
    )
    node_vectors = l2_normalise(vectors.reshape(len(id_counts), -1))
    id_offsets = counts_to_bounds(id_counts)
    graph = HnswGraph(
        node_vectors.astype(np.float32), neighbours, shard["degree"][0].as_py()
    )
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        query_vectors = l2_normalise(as_matrix(batch["embedding"]))
        candidates = search_fn(graph, node_vectors, query_vectors)
        rows = np.nonzero(candidates != NO_NODE)[0]
        nodes = candidates[candidates != NO_NODE]
        scores = np.concatenate(
            [
                (query * node_vectors[row[row != NO_NODE]]).sum(axis=1)
                for query, row in zip(query_vectors, candidates)
            ]
        )
        # Among duplicate vectors, only the first k ids other than the query's own can reach the top k.
        capped_counts = np.minimum(id_counts[nodes], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[rows], capped_counts)
        scores = np.repeat(scores, capped_counts)
        candidate_ids = ids[concat_ranges(id_offsets[nodes], capped_counts)]
        order = np.lexsort([candidate_ids, -scores, query_ids])
        order = order[candidate_ids[order] != query_ids[order]]
        top_k = order[positions_in_runs(run_bounds(query_ids[order])) < k]
        results.append(
            pa.record_batch(
                [query_ids[top_k], candidate_ids[top_k], scores[top_k]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)
