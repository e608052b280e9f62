"""Near-duplicate detection with SimHash, with no false negatives within the Hamming distance threshold."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from matinee.llm.components import EDGE_SCHEMA, label_components
from matinee.llm.steps import saved
from matinee.operators.arrays import (
    positions_in_runs,
    run_bounds,
    spanning_edges,
    rebatch_by_group,
)
from matinee.operators.ranking import first_per_key
from matinee.operators.reshape import union_by_name
from matinee.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 512

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_BUCKET_KEY = ["mask", "key"]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long: the bits set in over half of the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms
    a single shingle. A null text, or one with no words, has fingerprint 0.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while block := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
        )

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py() or b"") for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return masks that include ``base_mask``, such that any ``max_distance`` other bits are unset in at least one.

    Each free bit is labelled with a non-zero vector of ``max_distance + 1`` bits, and each such vector
    defines a mask of the bits whose label has an odd dot product with it. For any ``max_distance`` labels,
    some vector is orthogonal to all of them (Pagh, "Locality-sensitive hashing without false
    negatives", 2016). Masks are signed to match Spark's long type.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not bit & base_mask
    ]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    return [
        base_mask
        + sum(bit for bit, label in labels.items() if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    largest_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so empty and null
    texts share a group. Duplicate rows are all returned. A row with a null id adds no edges and gets its
    fingerprint's component, or null if there is none. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows. ``largest_bucket`` bounds the work per task and does not
    affect the result.
    """
    if largest_bucket < 2**max_distance:
        raise ValueError("largest_bucket must be at least 2 ** max_distance.")
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = saved(
        docs.select(col("doc_id").cast("long"), fingerprint_col), "fingerprints"
    )
    fingerprints_with_id = fingerprints.filter(col("doc_id").isNotNull())
    nodes = saved(
        fingerprints_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "nodes",
    )
    edges = (
        _build_bounded_buckets(nodes, max_distance, largest_bucket)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(
            lambda batches: _find_edges_in_buckets(batches, max_distance), EDGE_SCHEMA
        )
    )
    groups = nodes.join(label_components(edges), "node", "left").select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    return lookup_join(fingerprints, groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id, plus all rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = saved(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id"), "copies"
    )
    has_id = col("doc_id").isNotNull()
    keyed_docs = docs.filter(has_id).select("doc_id", struct("*").alias("row"))
    deduplicated = first_per_key(keyed_docs, ["doc_id"], [xxhash64("row.text")]).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter(~has_id))


def _build_bounded_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket_size`` distinct fingerprints so every near-duplicate pair shares one.

    Members of an oversized bucket match on its mask, so it is split again with covering masks over the
    remaining bits. Each split more than halves the free bits, so this terminates after a few levels.
    """
    levels, masks = [], [0]
    pending = nodes.withColumn("mask", lit(0).cast("long"))
    while masks:
        child_masks = map_from_arrays(
            lit(masks), lit([covering_masks(max_distance, mask) for mask in masks])
        )
        child_mask_col = explode(
            child_masks.cast("map<long, array<long>>")[col("mask")]
        ).alias("mask")
        entries = pending.select("fingerprint", "node", child_mask_col)
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = saved(
            entries.groupBy(*_BUCKET_KEY).count().filter(col("count") > 1), "buckets"
        )
        members = saved(lookup_join(entries, bucket_sizes, _BUCKET_KEY), "members")
        is_oversized = col("count") > max_bucket_size
        levels.append(members.filter(~is_oversized).drop("count"))
        pending = members.filter(is_oversized)
        masks = [
            row.mask
            for row in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
    return union_by_name(levels)


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket, vectorised across buckets, and yield spanning edges."""
    for batch in rebatch_by_group(batches, *_BUCKET_KEY):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes = batch["node"].to_numpy()
        positions = positions_in_runs(
            run_bounds(*(batch[name].to_numpy() for name in _BUCKET_KEY))
        )
        indices, pairs = np.arange(len(positions)), []
        for lag in range(1, positions.max() + 1):
            indices = indices[positions[indices] >= lag]
            matches = indices[
                np.bitwise_count(fingerprints[indices] ^ fingerprints[indices - lag])
                <= max_distance
            ]
            pairs.append((nodes[matches], nodes[matches - lag]))
        yield spanning_edges(*map(np.concatenate, zip(*pairs)))
