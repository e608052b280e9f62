"""Exact substring deduplication with suffix arrays: remove passages found in an earlier document.

The corpus is partitioned into shards of bounded size. A shard's suffix array and longest common prefixes
group identical windows, which resolves every window duplicated from an earlier document in that shard.

Comparing every pair of shards would be quadratic in the corpus size. Instead, unresolved windows are
sorted by anchor and resharded. Identical windows then fall in the same shard or in consecutive shards,
whose suffix arrays are merged by binary search. Text whose anchors are unique cannot be a duplicate,
so it is excluded from the suffix arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from matinee.llm.anchors import (
    HASH_MULTIPLIER,
    isin_sorted,
    crowded_anchors,
    find_shared_anchors,
    compute_anchor_runs,
)
from matinee.llm.steps import saved
from matinee.llm.suffix_array import (
    MAX_SHARD_BYTES,
    SortedWindows,
    extract_covered_bytes,
    min_owner_per_window,
    rank_windows,
)
from matinee.operators.arrays import (
    as_strings,
    counts_to_bounds,
    flatten_strings,
    concat_ranges,
    run_bounds,
    iter_bounded_slices,
)

MIN_LENGTH = 50
SHARD_BYTES = 2**18

# Approximate ratio of total bytes to bytes with shared anchors. Scales up the text assigned to a shard.
_TEXT_TO_SHARED_RATIO = 3
# Maximum number of heavily duplicated pieces to salt across shards, which bounds the broadcast size.
_SPREAD_PIECES = 1_000_000

# The version distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
_SPAN_SCHEMA = "doc_id long, version int, start int, end int"


def mark_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges duplicated from documents with a smaller id.

    A byte of the UTF-8 text is a duplicate if it is in a window of ``min_length`` bytes that also occurs
    in such a document. Spans are sorted, zero-based pairs of ``start`` and ``end`` (exclusive).

    Null and short texts have no spans, and repeats within one document are not marked. Rows that share
    an id are all returned and are not matched against each other. Rows with a null id are excluded from
    matching. Long texts are not truncated, other columns are preserved, and empty input returns no rows.
    """
    if not 8 <= min_length <= shard_bytes // 8 or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"Expected 64 <= 8 * min_length <= shard_bytes <= {MAX_SHARD_BYTES}."
        )
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        struct("*").alias("row"),
    )
    texts = keyed_docs.select(
        *_DOCUMENT_KEY, col("row.text").cast("binary").alias("text")
    )
    texts = texts.filter(col("doc_id").isNotNull() & (F.length("text") >= min_length))
    spans = saved(
        _merge_overlapping_spans(_find_repeated_spans(texts, min_length, shard_bytes)),
        "repeats",
    )
    row_with_spans = col("row").withField("repeated_spans", coalesce("spans", array()))
    return (
        keyed_docs.join(spans, _DOCUMENT_KEY, "left")
        .select(row_with_spans.alias("row"))
        .select("row.*")
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Run ``mark_repeats`` and remove the marked spans from ``text``. Null text stays null.

    If a span boundary falls inside a multi-byte character, the whole character is removed.
    """
    deduplicated_text = remove_spans(
        col("text"), col("repeated_spans"), whole_characters=True
    )
    return mark_repeats(docs, min_length).withColumn(
        "text", deduplicated_text.cast("string")
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` with ``spans`` removed. Spans must be in ascending order."""

    def remove_ranges(data: bytes, ranges: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in ranges for bound in (span["start"], span["end"])),
            len(data),
        ]
        parts = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = (
            remove_ranges(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, span_lists)
        )
        return pa.array(cleaned_texts, pa.binary(), size=len(texts))

    # Avoid serialising texts with no spans to the Python worker and back.
    data = text.cast("binary")
    has_spans = size(spans) > 0
    return when(
        has_spans, remove_spans_udf(when(has_spans, data).otherwise(lit(b"")), spans)
    ).otherwise(data)


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return spans covering all duplicate bytes. Each window belongs to at most one span."""
    pieces, total_bytes = _assign_shards(
        _pieces(texts, length, shard_bytes // 8), shard_bytes
    )
    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        crowded_anchors(pieces, total_bytes, length)
    )
    shared_anchors = saved(
        find_shared_anchors(pieces, total_bytes, length, hot_anchors), "anchors"
    )

    def process_shard(shard_pieces: pa.Table, anchor_lists: pa.Table) -> pa.Table:
        anchors = np.sort(
            np.concatenate(
                [pc.list_flatten(anchor_lists["anchors"]).to_numpy(), hot_anchors.value]
            )
        )
        (batch,) = shard_pieces.combine_chunks().to_batches()
        chunks = iter_bounded_slices(
            pc.binary_length(batch["piece"]).to_numpy(), MAX_SHARD_BYTES
        )
        return pa.concat_tables(
            _find_repeats_in_shard(batch[chunk], anchors, hot_anchors.value, length)
            for chunk in chunks
        )

    return (
        pieces.groupBy("shard")
        .cogroup(shared_anchors.groupBy("shard"))
        .applyInArrow(process_shard, f"{_SPAN_SCHEMA}, route long, passage binary")
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(
            lambda batches: _find_repeats_across_shards(batches, length, shard_bytes),
            _SPAN_SCHEMA,
        )
    )


def _pieces(texts: DataFrame, length: int, windows_per_piece: int) -> DataFrame:
    """Split long texts into overlapping pieces of at most ``windows_per_piece`` windows."""
    offset = explode(
        sequence(lit(0), F.length("text") - length, lit(windows_per_piece))
    )
    piece = substring("text", col("offset") + 1, windows_per_piece + length - 1)
    return texts.withColumn("offset", offset).select(
        *_DOCUMENT_KEY, "offset", piece.alias("piece")
    )


def _assign_shards(pieces: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the pieces with a ``shard`` column, and their total size in bytes.

    Identical pieces are co-located, so all but the first are resolved within the shard. If they would
    overflow a shard, they are salted across as many shards as needed.
    """
    pieces = pieces.withColumn("content", xxhash64("piece"))
    sizes = saved(
        pieces.groupBy("content").agg(F.sum(F.length("piece")).alias("bytes")), "pieces"
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    hot_keys = sizes.filter(col("bytes") > shard_bytes).orderBy(
        desc("bytes"), "content"
    )
    salt = pmod(xxhash64("doc_id", "offset"), ceil(col("bytes") / shard_bytes))
    shard = pmod(
        xxhash64("content", salt),
        lit(total_bytes // (_TEXT_TO_SHARED_RATIO * shard_bytes) + 1),
    )
    pieces_with_sizes = pieces.join(
        broadcast(hot_keys.limit(_SPREAD_PIECES)), "content", "left"
    )
    return (
        pieces_with_sizes.withColumn("shard", shard.cast("int")).drop(
            "content", "bytes"
        ),
        total_bytes,
    )


def _find_repeats_in_shard(
    pieces: pa.RecordBatch, shared: np.ndarray, hot_anchors: np.ndarray, length: int
) -> pa.Table:
    """Return the spans duplicated within a shard, plus unresolved spans with their ``passage`` bytes.

    Identical unresolved windows get the same partition key, ``route``: their anchor, or a hash of the
    whole window for hot anchors. A window found in several documents stays unresolved only in the first.
    """
    encoded = pieces["piece"].dictionary_encode()
    (text, bounds), dict_indices = (
        flatten_strings(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    anchor_runs = compute_anchor_runs(encoded.dictionary, length)
    shared_runs = np.flatnonzero(isin_sorted(anchor_runs.anchor, shared))
    windows = concat_ranges(
        anchor_runs.start[shared_runs], anchor_runs.count[shared_runs]
    )
    ranks = np.empty(len(text), np.int32)
    ranks[windows] = rank_windows(*extract_covered_bytes(text, windows, length), length)

    # Dictionary encoding stores identical pieces once, so expand the windows back out for each row.
    entry_bounds = np.searchsorted(anchor_runs.row[shared_runs], np.arange(len(bounds)))
    runs_per_row = np.diff(entry_bounds)[dict_indices]
    _, starts, counts, anchors = (
        column[shared_runs[concat_ranges(entry_bounds[dict_indices], runs_per_row)]]
        for column in anchor_runs
    )
    windows = concat_ranges(starts, counts)
    partition_keys = np.repeat(anchors, counts)
    rows = np.repeat(np.repeat(np.arange(len(dict_indices)), runs_per_row), counts)
    doc_ids = pieces["doc_id"].to_numpy()[rows]
    is_duplicate = min_owner_per_window(ranks[windows], doc_ids) < doc_ids

    hot_indices = np.flatnonzero(
        np.repeat(isin_sorted(anchors, hot_anchors), counts) & ~is_duplicate
    )
    partition_keys[hot_indices] = _window_hashes(text, windows[hot_indices], length)
    runs = run_bounds(
        windows - np.arange(len(windows)),
        rows,
        is_duplicate,
        partition_keys * ~is_duplicate,
    )
    run_starts = runs[:-1]
    rows = rows[run_starts]
    starts = windows[run_starts]
    sizes = np.diff(runs) + length - 1
    is_duplicate = is_duplicate[run_starts]
    doc_offsets = (
        pieces["offset"].to_numpy()[rows] + starts - bounds[dict_indices[rows]]
    )
    passage_sizes = sizes * ~is_duplicate
    return pa.table(
        {
            **_build_span_columns(pieces, rows, doc_offsets, sizes),
            "route": np.where(
                is_duplicate, doc_ids[run_starts], partition_keys[run_starts]
            ),
            "passage": as_strings(
                text[concat_ranges(starts, passage_sizes)],
                counts_to_bounds(passage_sizes),
            ),
        }
    )


def _window_hashes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + text[starts + offset]) * HASH_MULTIPLIER
    return hashes.view(np.int64)


def _build_span_columns(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict:
    key_columns = {name: source[name].to_numpy()[rows] for name in _DOCUMENT_KEY}
    return {
        **key_columns,
        "start": starts.astype(np.int32),
        "end": (starts + sizes).astype(np.int32),
    }


def _find_repeats_across_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in unresolved spans sorted by ``route`` and ``doc_id``. Resolved spans pass through."""
    carryover: dict[int, SortedWindows] = {}
    for batch in batches:
        sizes = pc.binary_length(batch["passage"]).to_numpy()
        yield batch.select(_SPAN_COLUMNS).filter(sizes == 0)
        passages = batch.filter(sizes > 0)
        for shard in iter_bounded_slices(sizes[sizes > 0], shard_bytes):
            spans, carryover = _resolve_sorted_shard(passages[shard], carryover, length)
            yield spans


def _resolve_sorted_shard(
    shard: pa.RecordBatch, carryover: dict[int, SortedWindows], length: int
) -> tuple[pa.RecordBatch, dict[int, SortedWindows]]:
    """Return a shard's duplicate spans and the merged suffix array for its last partition key.

    Only the first key can continue from previous shards, whose ``carryover`` has the smaller document ids.
    """
    passages = shard["passage"].dictionary_encode()
    text, bounds = flatten_strings(passages.dictionary)
    passage_offsets = bounds[passages.indices.to_numpy()]
    counts = pc.binary_length(shard["passage"]).to_numpy() - length + 1
    windows = concat_ranges(passage_offsets, counts)
    rows = np.repeat(np.arange(len(counts)), counts)
    doc_ids = shard["doc_id"].to_numpy()[rows]
    ranks = rank_windows(text, windows, length)
    min_doc_ids = min_owner_per_window(ranks, doc_ids)

    partition_keys = shard["route"].to_numpy()
    key_bounds = counts_to_bounds(counts)[run_bounds(partition_keys)]
    for key, key_slice in {
        partition_keys[0]: slice(*key_bounds[:2]),
        partition_keys[-1]: slice(*key_bounds[-2:]),
    }.items():
        _, unique_indices, inverse_indices = np.unique(
            ranks[key_slice], return_index=True, return_inverse=True
        )
        merged = SortedWindows(
            text,
            windows[key_slice][unique_indices],
            min_doc_ids[key_slice][unique_indices],
            length,
        )
        if key in carryover:
            merged, merged_min_ids = carryover[key].merge(merged)
            min_doc_ids[key_slice] = merged_min_ids[inverse_indices]

    duplicate_indices = np.flatnonzero(min_doc_ids < doc_ids)
    runs = run_bounds(
        duplicate_indices - np.arange(len(duplicate_indices)), rows[duplicate_indices]
    )
    run_starts = duplicate_indices[runs[:-1]]
    starts = (shard["start"].to_numpy() - passage_offsets)[rows[run_starts]] + windows[
        run_starts
    ]
    spans = _build_span_columns(
        shard, rows[run_starts], starts, np.diff(runs) + length - 1
    )
    return pa.record_batch(spans), {partition_keys[-1]: merged}


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one ``spans`` array per document."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    start, end = col("start"), col("end")
    bounds = spans.select(
        *_DOCUMENT_KEY,
        when(lag(end).over(window_spec) >= start, None).otherwise(start).alias("start"),
        when(lead(start).over(window_spec) <= end, None).otherwise(end).alias("end"),
    )
    bounds_per_doc = bounds.groupBy(*_DOCUMENT_KEY).agg(
        *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return bounds_per_doc.select(
        *_DOCUMENT_KEY, arrays_zip("start", "end").alias("spans")
    )
