"""MinHash search for highly similar sets when a few items appear in a large fraction of all sets.

Sets use the same input format as ``overlap``. For each of several hash orders, a set is bucketed by every
combination of three of its five lowest hashes. Similar sets are likely to share a bucket, while sets with
only one or two popular items in common never do. All sets in a bucket are compared exactly, so reported
similarities are never estimates, and the probability of missing a neighbour is independent of the number
of other sets.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.operators.buckets import jaccard, find_bucket_candidates
from matinee.operators.overlap import rank_similar_pairs
from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialise

# With these settings, sets with similarity 0.5 share a bucket with probability above 99%.
SIGNATURE_ITEMS = 3
LEADING_ITEMS = 5
HASH_ORDERS = 8

# Large sets are split across multiple rows of roughly this many items.
ITEMS_PER_PART = 4096


def approx_top_k_similar_sets(
    members: DataFrame, count: int, min_similarity: float, min_size: int
) -> DataFrame:
    """Approximate ``top_k_similar_sets`` for sets of at least ``min_size`` that share three or more items."""
    parts = partition_sets(members, min_size)
    pairs = _compute_exact_similarity(
        materialise(find_candidate_pairs(parts, count, min_similarity), "pairs"), parts
    )
    return rank_similar_pairs(pairs.filter(col("similarity") >= min_similarity), count)


def _number_of_parts(size: Column) -> Column:
    """Round the part count up to a power of two, so each part of a larger set maps to one part of a smaller set."""
    return F.pow(2, ceil(log2(ceil(size / ITEMS_PER_PART)))).cast("int")


def partition_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Hash-partition each ``owner``'s ``items`` into one row per ``part``, each with the full set ``size``."""
    members = materialise(members, "members")
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    with_sizes = lookup_join(
        members, materialise(sizes.filter(col("size") >= min_size), "sizes"), "owner"
    )
    part = pmod(F.hash("item"), _number_of_parts(col("size"))).alias("part")
    return materialise(
        with_sizes.groupBy("owner", "size", part).agg(
            collect_list("item").alias("items")
        ),
        "sets",
    )


def find_candidate_pairs(
    parts: DataFrame, count: int, min_similarity: float
) -> DataFrame:
    """Return pairs that include each set's top matches within its buckets, with the smaller set as ``owner``."""

    def bottom_k(hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, LEADING_ITEMS).alias("leading")

    def build_bucket_key(indices: tuple[int, ...]) -> Column:
        hashes = [get("leading", i) for i in range(LEADING_ITEMS)]
        return when(
            hashes[indices[-1]].isNotNull(), xxhash64(*(hashes[i] for i in indices))
        )

    signatures = (
        parts.withColumn("order", explode(sequence(lit(1), lit(HASH_ORDERS))))
        .select(
            "owner",
            "size",
            "order",
            bottom_k(transform("items", lambda item: xxhash64(item, "order"))),
        )
        .groupBy("owner", "size", "order")
        .agg(bottom_k(flatten(collect_list("leading"))))
    )
    bucket_keys = explode(
        array(
            *map(build_bucket_key, combinations(range(LEADING_ITEMS), SIGNATURE_ITEMS))
        )
    )
    bucketed = materialise(signatures, "signatures").select(
        "owner", "size", bucket_keys.alias("bucket")
    )
    candidates = find_bucket_candidates(
        bucketed.filter(col("bucket").isNotNull()),
        parts,
        jaccard,
        count,
        min_similarity,
    )
    candidates = materialise(candidates, "met")
    sizes = parts.groupBy("owner").agg(first(struct("size", "owner")))
    pairs = lookup_join(candidates, sizes.toDF("owner", "one"), "owner")
    pairs = lookup_join(pairs, sizes.toDF("other", "two"), "other", skew=candidates)
    pairs = pairs.select(
        least("one", "two").alias("smaller"), greatest("one", "two").alias("larger")
    )
    pairs = pairs.select("smaller.*", "larger.*").toDF(
        "size", "owner", "other_size", "other"
    )
    return pairs.filter(col("size") / col("other_size") >= min_similarity)


def _compute_exact_similarity(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each pair's exact Jaccard similarity by summing intersection sizes across parts."""
    part_items = parts.select("owner", "part", "items")
    other_part = explode(sequence(lit(0), _number_of_parts(col("other_size")) - 1))
    part_pairs = pairs.withColumn("other_part", other_part)
    part_pairs = part_pairs.withColumn(
        "part", col("other_part") % _number_of_parts(col("size"))
    )
    with_items = lookup_join(part_pairs, part_items, ["owner", "part"])
    with_items = lookup_join(
        with_items,
        part_items.toDF("other", "other_part", "others"),
        ["other", "other_part"],
        skew=part_pairs,
    )
    return (
        with_items.groupBy(
            "owner", "other", (col("size") + col("other_size")).alias("sizes")
        )
        .agg(F.sum(F.size(array_intersect("items", "others"))).alias("shared"))
        .withColumn("similarity", col("shared") / (col("sizes") - col("shared")))
        .drop("sizes")
    )
