"""All-pairs similarity search within candidate buckets of any size.

Small buckets enumerate their pairs directly. Larger buckets are split into hash partitions (sides), and
each pair of sides forms a tile that returns only each member's top-k matches. Memory is bounded, but
runtime is quadratic in the number of distinct members in a bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    bit_xor,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from matinee.operators.arrays import (
    flatten_lists,
    concat_ranges,
    run_bounds,
    iter_bounded_slices,
    rebatch_by_group,
)
from matinee.operators.ranking import top_per_group
from matinee.operators.sizing import get_shuffle_partitions
from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OWNERS_PER_SIDE = 2048
ITEMS_PER_SIDE = 2**19
TILE_KEY = ("bucket", "first_side", "second_side")

_ENTRIES_PER_BATCH = 2**21
# Dense matrix multiplication is cheaper for items shared by more than this fraction of a tile's pairs.
_DENSITY_THRESHOLD = 1 / 256

# Maps (pairwise dot products, left sizes, right sizes) to a similarity matrix.
SimilarityFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def jaccard(
    shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of unweighted sets."""
    return shared / (sizes[:, None] + other_sizes - shared)


def find_bucket_candidates(
    bucketed: DataFrame,
    owner_items: DataFrame,
    similarity_fn: SimilarityFn,
    count: int,
    min_similarity: float,
) -> DataFrame:
    """Return distinct pairs with ``owner`` < ``other`` that include each owner's top ``count`` matches.

    Matches must share a ``bucket`` with the owner and reach ``min_similarity``; ties go to the smaller
    id. ``owner_items`` holds each owner's ``items`` and optional ``weights`` in one or more rows.
    ``bucketed`` holds the owner's total item count as ``size``.
    """
    duplicates = find_excess_duplicates(owner_items, count)
    bucketed = lookup_join(bucketed, duplicates.select("owner"), "owner", "left_anti")
    num_members = F.count("*").alias("members")
    num_sides = ceil(
        greatest(F.count("*") / OWNERS_PER_SIDE, F.sum("size") / ITEMS_PER_SIDE)
    )
    bucket_stats = (
        bucketed.groupBy("bucket")
        .agg(num_members, num_sides.alias("sides"))
        .filter(col("members") > 1)
    )
    bucketed = materialise(
        lookup_join(bucketed, materialise(bucket_stats, "buckets"), "bucket"), "filed"
    )

    # Enumerating a bucket this small produces no more pairs than a tile could return.
    is_small = col("members") <= 2 * count + 1
    direct_pairs = (
        bucketed.filter(is_small)
        .groupBy("bucket")
        .agg(collect_list("owner").alias("others"))
        .select(explode("others").alias("owner"), "others")
        .union(duplicates)
        .select("owner", explode("others").alias("other"))
        .filter(col("owner") != col("other"))
    )
    pairs = direct_pairs.union(
        _find_top_k_pairs(
            bucketed.filter(~is_small),
            owner_items,
            similarity_fn,
            count,
            min_similarity,
        )
    )
    ordered_pairs = pairs.select(least("owner", "other"), greatest("owner", "other"))
    return ordered_pairs.toDF("owner", "other").distinct()


def find_excess_duplicates(owner_items: DataFrame, count: int) -> DataFrame:
    """Find each ``owner`` that has more than ``count`` exact duplicates with smaller ids.

    The first ``count`` duplicates, returned as ``others``, are its top matches. The owner itself is never
    among another owner's top matches.
    """
    entries = sort_array(
        arrays_zip(
            *(name for name in ("items", "weights") if name in owner_items.columns)
        )
    )
    digest = struct(*(bit_xor(xxhash64(lit(seed), entries)) for seed in range(2)))
    digests = materialise(
        owner_items.groupBy("owner").agg(digest.alias("digest")), "digests"
    )
    lowest_ids = top_per_group(digests, ["digest"], ["owner"], count + 1)
    lowest_ids = lowest_ids.groupBy("digest").agg(collect_list("owner").alias("others"))
    duplicates = lookup_join(
        digests,
        materialise(lowest_ids.filter(size("others") > count), "first"),
        "digest",
    )
    excess = duplicates.filter(col("owner") > array_max("others"))
    top_matches = F.slice(sort_array("others"), 1, count)
    return materialise(excess.select("owner", top_matches.alias("others")), "copies")


def replicate_to_tiles(bucketed: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate each row once per side of its bucket, sorting partitions by ``TILE_KEY``, ``side`` and owner."""
    return (
        bucketed.withColumn("side", pmod(xxhash64("owner"), "sides"))
        .withColumn("facing", explode(sequence(lit(0), col("sides") - 1)))
        .withColumns(
            {
                "first_side": least("side", "facing"),
                "second_side": greatest("side", "facing"),
            }
        )
        .drop("members", "sides", "facing")
        # Tiles are compute-heavy relative to their size in bytes, so the partitions must not be coalesced.
        .repartition(num_partitions, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "side", "owner")
    )


def _find_top_k_pairs(
    bucketed: DataFrame,
    owner_items: DataFrame,
    similarity_fn: SimilarityFn,
    count: int,
    min_similarity: float,
) -> DataFrame:
    """Return each owner's top matches as (``owner``, ``other``) pairs, from buckets split into ``sides``."""

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, *TILE_KEY):
            matches = []
            for start, end in pairwise(
                run_bounds(*(batch[name].to_numpy() for name in TILE_KEY))
            ):
                matches += _top_k_in_tile(
                    batch[start:end], similarity_fn, count, min_similarity
                )
            if matches:
                yield pa.record_batch(
                    [*map(np.concatenate, zip(*matches))],
                    ["owner", "other", "similarity"],
                )

    members = lookup_join(bucketed, owner_items.drop("size"), "owner")
    tiles = replicate_to_tiles(members, get_shuffle_partitions(bucketed.sparkSession))
    matches = tiles.mapInArrow(score_tiles, "owner long, other long, similarity double")
    matches = matches.groupBy("owner", "other").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_group(
        matches, ["owner"], [desc("similarity"), "other"], count
    ).select("owner", "other")


class _TileSide:
    """Sparse owner-by-item matrix for one side of a tile, built from rows sorted by owner."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        owners, (items, offsets) = batch["owner"].to_numpy(), flatten_lists(
            batch["items"]
        )
        runs = run_bounds(owners)
        order = np.argsort(items)
        has_weights = "weights" in batch.schema.names
        self.owners = owners[runs[:-1]]
        self.sizes = np.diff(offsets[runs])
        self.places = np.repeat(np.arange(len(self.owners)), self.sizes)[order]
        self.weights = (
            flatten_lists(batch["weights"])[0][order]
            if has_weights
            else np.ones(len(items), np.float32)
        )
        runs = run_bounds(items[order])
        self.items = items[order[runs[:-1]]]
        self.starts = runs[:-1]
        self.counts = np.diff(runs)

    def entries(self, item_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given items' entry indices and, for each entry, its item's position in ``item_indices``."""
        counts = self.counts[item_indices]
        return concat_ranges(self.starts[item_indices], counts), np.repeat(
            np.arange(len(item_indices)), counts
        )

    def matrix(self, item_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.owners), len(item_indices)), self.weights.dtype)
        entries, columns = self.entries(item_indices)
        matrix[self.places[entries], columns] = self.weights[entries]
        return matrix


def _dot_products(left: _TileSide, right: _TileSide) -> np.ndarray:
    """Compute the dot product of item weights for every pair of left and right owners."""
    products = np.zeros((len(left.owners), len(right.owners)))
    common_indices = np.array(
        np.intersect1d(
            left.items, right.items, assume_unique=True, return_indices=True
        )[1:]
    )
    pair_counts = left.counts[common_indices[0]] * right.counts[common_indices[1]]
    is_dense = pair_counts > _DENSITY_THRESHOLD * products.size
    for chunk in iter_bounded_slices(
        np.full(is_dense.sum(), max(products.shape)), _ENTRIES_PER_BATCH
    ):
        left_items, right_items = common_indices[:, is_dense][:, chunk]
        products += left.matrix(left_items) @ right.matrix(right_items).T
    for chunk in iter_bounded_slices(pair_counts[~is_dense], _ENTRIES_PER_BATCH):
        left_items, right_items = common_indices[:, ~is_dense][:, chunk]
        left_entries, item_idx = left.entries(left_items)
        right_entries, left_idx = right.entries(right_items[item_idx])
        flat_idx = (
            left.places[left_entries[left_idx]] * len(right.owners)
            + right.places[right_entries]
        )
        np.add.at(
            products.ravel(),
            flat_idx,
            left.weights[left_entries[left_idx]]
            * right.weights[right_entries].astype(float),
        )
    return products


def _top_k_in_tile(
    tile: pa.RecordBatch, similarity_fn: SimilarityFn, count: int, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of owners, their top matches on the opposite side of the tile, and the similarities."""
    first_side = tile["first_side"][0].as_py()
    second_side = tile["second_side"][0].as_py()
    split_idx = np.count_nonzero(tile["side"].to_numpy() == first_side)
    if first_side != second_side and split_idx in (0, len(tile)):
        return
    left = _TileSide(tile[:split_idx])
    right = left if first_side == second_side else _TileSide(tile[split_idx:])
    similarities = similarity_fn(_dot_products(left, right), left.sizes, right.sizes)
    directions = [(left, right, similarities)]
    if left is right:
        np.fill_diagonal(similarities, -np.inf)
    else:
        directions.append((right, left, similarities.T))
    for queries, candidates, scores in directions:
        rows = np.flatnonzero(scores.max(axis=1) >= min_similarity)
        scores = np.ascontiguousarray(scores[rows])
        row_indices = np.arange(len(rows))
        for _ in range(count if len(rows) else 0):
            columns = scores.argmax(axis=1)
            best_scores = scores[row_indices, columns]
            is_match = best_scores >= min_similarity
            yield queries.owners[rows[is_match]], candidates.owners[
                columns[is_match]
            ], best_scores[is_match]
            scores[row_indices, columns] = -np.inf
