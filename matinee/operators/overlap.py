"""Exact Jaccard similarity between sets of any size, without materialising every pair as a row.

Sets are given as memberships: distinct rows of ``owner`` and ``item``, both 64-bit integers. With
films as owners and viewers as items, a self-join on the item would shuffle one row per film pair
per viewer. Instead, items are split by frequency:

* Each ordinary item gets a posting list of its owners, sorted by ascending set size. Owners are
  assigned to blocks round-robin, and each block receives, as arrays, the suffix of each list that
  starts at the block's first owner. That is at most one row per membership, and a very popular owner
  causes no skew because it sorts last in every list. Each task counts co-occurrences for its block
  and returns the qualifying pairs. Owners are shuffled as their index in the sort order, which also
  determines their set size and block.
* A heavy item, one frequent enough to dominate this step (such as an account that played the whole
  catalogue), is encoded as one bit in a per-owner bitmask. Blocks add the shared bits to their counts.
  Among sets that share only heavy items the smallest are the most similar, so only the smallest few
  per distinct mask are compared.

More data needs more blocks, and so more copies of each list. When a minimum similarity is set, each
owner therefore gets a bitmap sketch with one bit set per item. Two sketches give an upper bound on
the intersection size, so a block receives only the owners of candidate pairs. This pruning has no
false negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.operators import tiles
from matinee.operators.ranking import number_sorted, top_per_group
from matinee.operators.reshape import union_by_name
from matinee.operators.sizing import (
    maybe_repartition,
    repartition_if_large,
    estimate_num_partitions,
)
from matinee.operators.skew import fits_broadcast, lookup_join
from matinee.sources.scratch import materialise

PAIR_SCHEMA = "owner bigint, other bigint, shared bigint, similarity double"
PAIRS_PER_BLOCK = 64_000_000
OWNERS_PER_PAGE = 2048
TASKS_PER_CORE = 32

# An item is heavy if it alone would generate this many pairs per input row. There are fewer than
# sqrt(rows) such items, which bounds the list collected to the driver.
HEAVY_PAIRS_PER_MEMBER = 10
BITS_PER_WORD = 63

# Fields of a posting list entry. "home" is the block that counts the owner's pairs with larger sets.
_ENTRY_COLUMNS = ("size", "owner", "mask", "side", "home")


def _bitmap_sketch_aggregates() -> list[Column]:
    """Return aggregates that hash an owner's items into a bitmap of 64-bit words."""
    word_idx = pmod(F.hash("item"), lit(len(tiles.SKETCH_COLUMNS)))
    bit = expr("shiftleft(1L, int(xxhash64(item) & 63))")
    sketch_cols = enumerate(tiles.SKETCH_COLUMNS)
    return [
        bit_or(when(word_idx == i, bit).otherwise(0)).alias(name)
        for i, name in sketch_cols
    ]


def _top_k_per_owner(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(pairs, ["owner"], [desc("similarity"), "other"], count)


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("other").alias("owner"), col("owner").alias("other"))
    metric_cols = pairs.drop("owner", "other").columns
    return pairs.select(
        inline(array(struct("owner", "other"), reversed_pair)), *metric_cols
    )


def rank_similar_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Symmetrise one-directional pairs and return each owner's top ``count``, ranked in ``position``."""
    return _top_k_per_owner(_symmetrise_pairs(pairs), count)


def top_k_similar_sets(
    members: DataFrame, count: int, min_shared: int, min_similarity: float = 0.0
) -> DataFrame:
    """Return each owner's ``count`` nearest neighbours as ``PAIR_SCHEMA`` plus a 1-based ``position``."""
    search = Search.prepare(members, min_shared, min_similarity)
    pairs = search.block_pairs(count)
    if not search.masks_can_qualify:
        return rank_similar_pairs(pairs, count)
    # Request one extra candidate, since an owner may match itself.
    candidates = union_by_name([_symmetrise_pairs(pairs), search.mask_pairs(count + 1)])
    # Deduplicate pairs found by both the block and mask searches, keeping the higher count.
    max_aggs = (F.max(name).alias(name) for name in ("shared", "similarity"))
    return _top_k_per_owner(candidates.groupBy("owner", "other").agg(*max_aggs), count)


def find_connecting_edges(
    members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all qualifying pairs."""
    search = Search.prepare(members, min_shared, min_similarity)
    edges = (
        search.block_pairs(best=None).select("owner", "other").toDF("source", "target")
    )
    if not search.masks_can_qualify:
        return edges
    # A mask's smallest set matches everything that its other sets match, so it can carry all of the
    # mask's edges. The other sets only need to connect to it through their top match.
    build_edges = partial(
        tiles.links_in_tile, min_shared=min_shared, min_similarity=min_similarity
    )
    mask_edges = search.compare_masks(1, build_edges, "source bigint, target bigint")
    return edges.union(mask_edges).union(search.mask_pairs(1).select("owner", "other"))


@dataclass(frozen=True)
class Search:
    """Prepared inputs for a similarity search.

    ``ordinary`` holds the memberships of non-heavy items, ``pairs`` estimates how many pairs they
    generate, and ``owners`` holds each owner's set ``size`` and heavy-item ``mask``.
    """

    ordinary: DataFrame
    pairs: float
    owners: DataFrame
    heavy_items: int
    min_shared: int
    min_similarity: float

    @classmethod
    def prepare(
        cls, members: DataFrame, min_shared: int, min_similarity: float
    ) -> "Search":
        members = materialise(members, "members")
        degree = col("count")
        degrees = materialise(members.groupBy("item").count(), "degrees")
        degree_stats = degrees.agg(
            F.sum(degree), F.sum(F.pow(degree, 2)), F.max(degree)
        )
        num_rows, sum_squares, max_degree = degree_stats.fillna(0).first()
        heavy_threshold = math.sqrt(2 * HEAVY_PAIRS_PER_MEMBER * num_rows)
        heavy_rows = (
            sorted(degrees.filter(degree > heavy_threshold).collect())
            if max_degree > heavy_threshold
            else []
        )

        heavy_ids = pa.array([row.item for row in heavy_rows], pa.int64())
        item_bits = pa.table(
            {"item": heavy_ids, "bit": pa.array(range(len(heavy_rows)), pa.int64())}
        )
        with_bits = members.join(
            broadcast(members.sparkSession.createDataFrame(item_bits)), "item", "left"
        )
        bit_in_word = expr(f"shiftleft(1L, int(bit % {BITS_PER_WORD}))")
        words = (
            bit_or(
                when(
                    floor(col("bit") / BITS_PER_WORD) == word_idx, bit_in_word
                ).otherwise(0)
            )
            for word_idx in range(math.ceil(len(heavy_rows) / BITS_PER_WORD))
        )
        mask = array(*words).cast("array<bigint>")
        sketch_aggs = _bitmap_sketch_aggregates() if min_similarity > 0 else []
        owners = with_bits.groupBy("owner").agg(
            F.count("*").alias("size"), mask.alias("mask"), *sketch_aggs
        )
        owners = materialise(owners.filter(col("size") >= min_shared), "owners")

        # Only long posting lists need their length, and there are few enough to join without a shuffle.
        long_lists = materialise(
            degrees.filter(degree > min(heavy_threshold, OWNERS_PER_PAGE)), "long-lists"
        )
        ordinary = lookup_join(members, long_lists, "item", "left").filter(
            degree.isNull() | (degree <= heavy_threshold)
        )
        num_pairs = (
            max(0, sum_squares - sum(row["count"] ** 2 for row in heavy_rows)) / 2
        )
        return cls(
            ordinary, num_pairs, owners, len(heavy_rows), min_shared, min_similarity
        )

    @property
    def masks_can_qualify(self) -> bool:
        return self.heavy_items >= self.min_shared

    @property
    def _cores(self) -> int:
        return self.owners.sparkSession.sparkContext.defaultParallelism

    @property
    def _blocks(self) -> int:
        return max(self._cores, math.ceil(self.pairs / PAIRS_PER_BLOCK))

    @cached_property
    def _numbered(self) -> DataFrame:
        """The owners with a row ``number`` ordered by size and id, stored as an int where it fits."""
        dtype = "int" if self.owners.count() < 2**31 else "bigint"
        numbered = number_sorted(self.owners.orderBy("size", "owner"), "number")
        return materialise(
            numbered.withColumn("number", col("number").cast(dtype)), "numbered"
        )

    def block_pairs(self, best: int | None) -> DataFrame:
        """Return qualifying pairs that share an ordinary item: all, or at least each owner's top ``best``."""
        # Safe to collect: there are fewer than sqrt(2 * memberships) distinct sizes.
        size_starts = self._numbered.groupBy("size").agg(F.min("number")).collect()
        numbering = tiles.OwnerNumbering(
            self._blocks, *np.array(sorted(size_starts), np.int64).reshape(-1, 2).T
        )
        search_args = self.min_shared, self.min_similarity, best

        def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return tiles.iter_similar_pairs_in_block(batches, numbering, *search_args)

        pairs = (
            self.block_rows()
            .repartitionById(self._blocks, "block")
            .mapInArrow(find_pairs, PAIR_SCHEMA)
        )
        num_partitions = estimate_num_partitions(self.ordinary)
        for join_key in ("other", "owner"):
            ids = self._numbered.select(
                col("number").cast("bigint").alias(join_key), col("owner").alias("id")
            )
            pairs = (
                pairs
                if fits_broadcast(ids)
                else maybe_repartition(pairs, num_partitions, join_key)
            )
            pairs = pairs.join(ids, join_key).withColumn(join_key, col("id")).drop("id")
        return pairs.select("owner", "other", "shared", "similarity")

    def block_rows(self) -> DataFrame:
        """Return the posting list entries that each ``block`` needs, with one array per field."""
        if self.min_similarity > 0:
            return self._promising_rows()

        def find_block_start(block: Column) -> Column:
            return struct(
                block.alias("block"),
                array_position("home", block).cast("int").alias("first"),
            )

        suffixes = (
            self._lists()
            .select(
                "*", inline_outer(transform(array_distinct("home"), find_block_start))
            )
            .withColumn("length", size("size") - col("first") + 1)
            .filter(col("first") < size("size"))
        )
        fields = (
            F.slice(name, "first", "length").alias(name)
            for name in ("owner", "mask", "side")
        )
        return suffixes.select("block", *fields).withColumn("mask", flatten("mask"))

    def _promising_rows(self) -> DataFrame:
        """Return ``block_rows`` pruned to the owners of pairs that pass the sketch filter."""
        prune_args = self._blocks, self.min_shared, self.min_similarity

        def prune_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return tiles.build_candidate_lists(batches, *prune_args)

        entries = self._entries().select(
            *tiles.LIST_KEY, "owner", "size", "mask", "side", *tiles.SKETCH_COLUMNS
        )
        num_partitions = estimate_num_partitions(entries, growth=2) or self._cores
        dtype = dict(entries.dtypes)["owner"]
        return (
            entries.repartition(num_partitions, *tiles.LIST_KEY)
            .sortWithinPartitions(*tiles.LIST_KEY, "owner")
            .mapInArrow(
                prune_lists,
                f"block int, owner array<{dtype}>, mask array<bigint>, side array<tinyint>",
            )
        )

    def _entries(self) -> DataFrame:
        """Return the posting list entries of ordinary items.

        A long list is split into pages, giving one list per pair of pages. Owners from two different
        pages get ``side`` -1 or 1, and only pairs whose sides sum to 0 are counted.
        """
        num_pages = coalesce(ceil(col("count") / OWNERS_PER_PAGE), lit(1))
        side = signum(col("page") - col("facing")).cast("tinyint")
        return (
            lookup_join(self.ordinary, self._numbered, "owner")
            .withColumn("owner", col("number"))
            .withColumn("page", pmod(xxhash64("owner"), num_pages))
            .withColumn("facing", explode(sequence(lit(0), num_pages - 1)))
            .withColumns(
                {"low": least("page", "facing"), "high": greatest("page", "facing")}
            )
            .withColumn("side", side)
        )

    def _lists(self) -> DataFrame:
        """Build the posting lists, with owners sorted by set size."""
        posting_lists = (
            repartition_if_large(self._entries(), *tiles.LIST_KEY, growth=2)
            .withColumn("home", (col("owner") % self._blocks).cast("int"))
            .groupBy(*tiles.LIST_KEY)
            .agg(sort_array(collect_list(struct(*_ENTRY_COLUMNS))).alias("entries"))
        )
        return posting_lists.select(*(f"entries.{name}" for name in _ENTRY_COLUMNS))

    def compare_masks(
        self, count: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Compare each mask's smallest set with the ``count`` smallest sets of every mask, tile by tile."""
        smallest = materialise(
            top_per_group(self.owners, ["mask"], ["size", "owner"], count), "masks"
        )
        num_pages = max(1, math.ceil(smallest.count() / OWNERS_PER_PAGE))
        page = pmod(F.hash("owner"), lit(num_pages))
        pages = explode(sequence(lit(0), lit(num_pages - 1)))
        left = (
            smallest.filter(col("position") == 1)
            .withColumn("row", page)
            .withColumn("column", pages)
        )
        right = smallest.withColumn("row", pages).withColumn("column", page)
        num_partitions = min(num_pages**2, TASKS_PER_CORE * self._cores)
        left, right = (
            df.toDF(*df.columns).repartition(num_partitions, "row", "column")
            for df in (left, right)
        )
        cogrouped = left.groupBy("row", "column").cogroup(
            right.groupBy("row", "column")
        )
        return cogrouped.applyInArrow(
            lambda masks, owners: compare(masks, owners), schema
        )

    def mask_pairs(self, count: int) -> DataFrame:
        """Return pairs that qualify on heavy items alone, using the ``count`` smallest sets per overlap size."""
        find_candidates = partial(
            tiles.candidates_in_tile, min_shared=self.min_shared, count=count
        )
        candidates = self.compare_masks(
            count,
            find_candidates,
            "mask array<bigint>, other bigint, other_size bigint, shared bigint",
        )
        shortlist = top_per_group(
            candidates, ["mask", "shared"], ["other_size", "other"], count
        ).drop("position")
        similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
        return (
            lookup_join(self.owners, materialise(shortlist, "shortlist"), "mask")
            .select("owner", "other", "shared", similarity.alias("similarity"))
            .filter(
                (col("owner") != col("other"))
                & (col("similarity") >= self.min_similarity)
            )
        )
