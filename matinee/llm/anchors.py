"""Anchors: position-independent fingerprints shared by identical windows of text.

A window's anchor is the minimum hash of its substrings of about half its length (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Adjacent windows usually share it, so a text has far fewer anchors than
bytes. An anchor found in no other text rules out a duplicate; a shared anchor only marks a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod

from matinee.llm.suffix_array import sliding_uint64_view
from matinee.operators.arrays import (
    as_lists,
    flatten_strings,
    flatten_lists,
    run_bounds,
    iter_bounded_slices,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text hashed per block, sized to fit in the CPU cache.
_BLOCK_BYTES = 2**16
# Bytes of text whose anchors are sorted at once, on either side of the shuffle.
_BUCKET_BYTES = 2**24
# An anchor is a hot key once it would fill this fraction of a partition.
_HOT_ANCHOR_FRACTION = 1 / 16
# Hot anchor detection samples one in every N pieces, subject to a minimum sample size in bytes.
_SAMPLING_INTERVAL = 128
_MIN_SAMPLE_BYTES = 2**20


class AnchorRuns(NamedTuple):
    """Runs of ``count`` windows with the same ``anchor``, from offset ``start`` in the concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def _window_min_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum substring hash of each window. The text must be at least one window long."""
    width = 8 * max(1, length // 16)
    words = sliding_uint64_view(text)
    words *= HASH_MULTIPLIER
    words ^= words >> 29
    hashes = words[: len(text) - width + 1] * HASH_MULTIPLIER
    for offset in range(8, width, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    span, target_span = 1, length - width + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def compute_anchor_runs(texts: pa.Array, length: int) -> AnchorRuns:
    """Group consecutive windows into runs by anchor. Each text must be at least ``length`` bytes long."""
    data, bounds = flatten_strings(texts)
    block_runs = []
    for block in iter_bounded_slices(np.diff(bounds), _BLOCK_BYTES):
        hashes = _window_min_hashes(
            data[bounds[block.start] : bounds[block.stop]], length
        )
        is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_run_start[bounds[block] - bounds[block.start]] = True
        starts = np.flatnonzero(is_run_start)
        block_runs.append((starts + bounds[block.start], hashes[starts]))
    starts, hashes = map(np.concatenate, zip(*block_runs))
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    counts = (
        np.minimum(np.append(starts[1:], len(data)), bounds[rows + 1] - length + 1)
        - starts
    )
    # Minimum hashes are biased towards small values, so rehash them over the full range.
    anchors = ((hashes ^ hashes >> 29) * HASH_MULTIPLIER).view(np.int64)
    valid_runs = np.flatnonzero(counts > 0)
    return AnchorRuns(
        rows[valid_runs], starts[valid_runs], counts[valid_runs], anchors[valid_runs]
    )


def _iter_sorted_anchors(
    batch: pa.RecordBatch, length: int, id_col: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted anchors with their pieces' ``id_col`` values. An anchor unique to one piece appears once."""
    for chunk in iter_bounded_slices(
        np.diff(flatten_strings(batch["piece"])[1]), _BUCKET_BYTES // 4
    ):
        rows, _, _, anchors = compute_anchor_runs(batch["piece"][chunk], length)
        order = np.argsort(anchors)
        rows, anchors = rows[order], anchors[order]
        run_starts = run_bounds(anchors, rows)[:-1]
        yield anchors[run_starts], batch[id_col][chunk].to_numpy()[rows[run_starts]]


def crowded_anchors(pieces: DataFrame, total_bytes: int, length: int) -> np.ndarray:
    """Sample the pieces to detect hot anchors, which occur in too many documents for one task.

    They only affect how work is partitioned. Their count is bounded in proportion to the partition count.
    """
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampling_interval = min(_SAMPLING_INTERVAL, total_bytes // _MIN_SAMPLE_BYTES + 1)
    sample = pieces.filter(
        pmod(F.hash("doc_id", "offset"), lit(sampling_interval)) == 0
    )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, doc_ids in _iter_sorted_anchors(batch, length, "doc_id"):
                yield pa.record_batch({"anchor": anchors, "doc_id": doc_ids})

    doc_anchors = sample.select("doc_id", "piece").mapInArrow(
        extract_anchors, "anchor long, doc_id long"
    )
    counts = doc_anchors.distinct().groupBy("anchor").count()
    threshold = (
        counts.agg(F.sum("count")).scalar() * _HOT_ANCHOR_FRACTION / num_partitions
    )
    hot_anchors = counts.filter(col("count") > greatest(threshold, lit(32)))
    return np.array(sorted(row.anchor for row in hot_anchors.collect()), np.int64)


def find_shared_anchors(
    pieces: DataFrame, total_bytes: int, length: int, hot_anchors: Broadcast
) -> DataFrame:
    """Return arrays of each ``shard``'s ``anchors`` that occur in multiple pieces, excluding hot anchors.

    Anchors are shuffled as arrays, one per bucket, and the number of buckets scales with the text size.
    """
    num_buckets = max(1, math.ceil(total_bytes / _BUCKET_BYTES))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, shards in _iter_sorted_anchors(batch, length, "shard"):
                not_hot = ~isin_sorted(anchors, hot_anchors.value)
                anchors = anchors[not_hot]
                shards = shards[not_hot]
                bucket_ids = (anchors >> 32) * num_buckets >> 32
                bounds = run_bounds(bucket_ids)
                columns = [
                    bucket_ids[bounds[:-1]],
                    as_lists(anchors, bounds),
                    as_lists(shards, bounds),
                ]
                yield pa.record_batch(columns, ["bucket", "anchors", "shards"])

    def filter_shared(bucket: pa.Table) -> pa.Table:
        anchors, shards = (
            flatten_lists(bucket[name].combine_chunks())[0]
            for name in ("anchors", "shards")
        )
        order = np.argsort(anchors)
        counts = np.diff(run_bounds(anchors[order]))
        shared = order[np.repeat(counts > 1, counts)]
        shared = shared[np.argsort(shards[shared])]
        bounds = run_bounds(shards[shared])
        return pa.table(
            {
                "shard": shards[shared[bounds[:-1]]],
                "anchors": as_lists(anchors[shared], bounds),
            }
        )

    return (
        pieces.select("shard", "piece")
        .mapInArrow(
            assign_buckets, "bucket long, anchors array<long>, shards array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(filter_shared, "shard int, anchors array<long>")
    )


def isin_sorted(anchors: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the anchors present in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(anchors), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, anchors), mode="clip")
        == anchors
    )
