"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import hashlib
import os
import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import repeats
from matinee.llm.anchors import compute_anchor_runs
from matinee.llm.queries import read, run_repeated_passages
from matinee.llm.repeats import mark_repeats, remove_repeats
from matinee.llm.suffix_array import (
    SortedWindows,
    build_lcp_array,
    rank_windows,
    build_suffix_array,
)
from matinee.operators.arrays import concat_ranges
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=200).map(
    bytes
)


def compute_duplicate_byte_masks(
    rows: list[tuple], length: int = 50
) -> list[np.ndarray]:
    """Return a mask for each row, marking bytes in windows that also occur under a smaller doc_id."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    masks = [np.zeros(len(data), bool) for _, data in encoded_rows]
    for mask, (doc_id, data) in zip(masks, encoded_rows):
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if min_id_by_window[data[start : start + length]] < doc_id:
                mask[start : start + length] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[dict]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def assert_spans_match_reference(spark, rows, length=50, **options):
    marked_df = mark_repeats(documents(spark, rows), length, **options).drop("source")
    expected = [
        (*row, mask_to_spans(mask))
        for row, mask in zip(rows, compute_duplicate_byte_masks(rows, length))
    ]
    assert sort_rows(marked_df) == sort_rows(expected)


@settings(deadline=None)
@given(
    SMALL_ALPHABET_BYTES | SMALL_ALPHABET_BYTES.map(lambda data: data[:7] * 30),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_naive_sort(data, limit):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffix_pairs = pairwise(
        [b"", *(data[start : start + limit] for start in suffix_array)]
    )
    assert build_lcp_array(text, suffix_array, limit).tolist() == [
        len(os.path.commonprefix(pair)) for pair in suffix_pairs
    ]


@settings(deadline=None)
@given(
    st.lists(
        SMALL_ALPHABET_BYTES.map(lambda data: data + b"end"), min_size=2, max_size=4
    )
)
def test_shard_merge_tracks_first_document_for_each_window(shards):
    merged, min_id_by_window = None, {}
    for doc_id, data in enumerate(shards):
        text = np.frombuffer(data, np.uint8)
        _, starts = np.unique(
            rank_windows(text, np.arange(len(data) - 2), 3), return_index=True
        )
        shard = SortedWindows(text, starts, np.full(len(starts), doc_id), 3)
        merged, actual = merged.merge(shard) if merged else (shard, shard.holders)
        assert actual.tolist() == [
            min_id_by_window.setdefault(data[start : start + 3], doc_id)
            for start in starts
        ]
    assert [
        merged.text[start : start + 3].tobytes() for start in merged.starts
    ] == sorted(min_id_by_window)


@settings(deadline=None)
@given(
    st.lists(
        SMALL_ALPHABET_BYTES.map(lambda data: data[:40] * 2 + bytes(20)),
        min_size=1,
        max_size=4,
    )
)
def test_each_window_has_one_anchor_shared_by_identical_windows(texts):
    runs = compute_anchor_runs(pa.array(texts), 20)
    data = b"".join(texts)
    starts = concat_ranges(runs.start, runs.count)
    anchors = np.repeat(runs.anchor, runs.count)
    windows = [data[start : start + 20] for start in starts]
    assert windows == [
        text[start : start + 20] for text in texts for start in range(len(text) - 19)
    ]
    assert len(set(zip(windows, anchors))) == len(set(windows))


def test_finds_duplicate_passages_across_many_small_shards(spread):
    rng = random.Random(1)
    passages = [prose(seed, 4 + seed) for seed in range(30)]
    texts = [
        " ".join(rng.choice([*passages, prose(100 + n, 20)]) for _ in range(n % 9))
        for n in range(150)
    ]
    texts.append(" ".join(passages) * 20)
    assert_spans_match_reference(
        spread,
        list(zip(rng.sample(range(-500, 500), len(texts)), texts)),
        shard_bytes=1024,
    )


def test_boilerplate_triggers_skew_handling_with_exact_results(spread, monkeypatch):
    hot_anchors = []
    find_hot_anchors = repeats.crowded_anchors
    monkeypatch.setattr(
        repeats,
        "crowded_anchors",
        lambda *args: hot_anchors.append(find_hot_anchors(*args)) or hot_anchors[0],
    )
    line = prose(0, 30)[:44]
    assert_spans_match_reference(
        spread,
        [(n, f"{prose(n, 2)} {line} {prose(-n, 2)}") for n in range(600)],
        shard_bytes=512,
    )
    assert len(hot_anchors[0]) > 0


def test_two_character_alphabet_matches_reference(spread):
    rng = random.Random(2)
    rows = [
        (n // 2, "".join(rng.choices("aé", k=rng.randrange(60)))) for n in range(300)
    ]
    assert_spans_match_reference(spread, rows, length=16, shard_bytes=128)


def test_edge_case_rows_match_reference(spark):
    text, other = prose(1, 40), prose(2, 40)
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (3, text * 2),
        (3, text * 2),
        (4, text),
        (4, other),
        (None, other),
    ]
    assert_spans_match_reference(
        spark,
        [
            *rows,
            (5, "x" * 49),
            (6, "x" * 50),
            (7, "x" * 49),
            (8, "x" * 51),
            (9, other[:70]),
        ],
    )


def test_long_repetitive_text_is_marked_only_in_later_documents(spark):
    text = "again and " * 300_000
    marked_df = mark_repeats(
        documents(spark, [(1, text), (2, f"Once{text[5:]}")])
    ).orderBy("doc_id")
    assert collect_rows(marked_df.select("repeated_spans")) == [
        ([],),
        ([{"start": 4, "end": len(text) - 1}],),
    ]


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    # The two accented characters share their first UTF-8 byte, so the duplicate span includes it.
    docs = documents(spark, [(1, "-" * 60 + "é"), (2, "-" * 60 + "è stays"), (3, None)])
    docs = with_conflicting_columns(docs, "repeated_spans")
    result_df = remove_repeats(docs)
    assert result_df.columns == docs.columns
    assert collect_rows(result_df.orderBy("doc_id").select("text", "version")) == [
        ("-" * 60 + "é", "theirs"),
        (" stays", "theirs"),
        (None, "theirs"),
    ]


def test_empty_input_produces_empty_output(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_returns_removal_stats_and_hash_of_remaining_text(spark, small_dir):
    rows = collect_rows(read(spark, small_dir, "documents").select("doc_id", "text"))
    expected = []
    for (doc_id, text), mask in zip(rows, compute_duplicate_byte_masks(rows)):
        retained_bytes = np.frombuffer(text.encode(), np.uint8)[~mask].tobytes()
        num_spans = sum(is_removed for is_removed, _ in groupby(mask.tolist()))
        expected.append(
            (
                doc_id,
                len(mask),
                int(mask.sum()),
                num_spans,
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sort_rows(run_repeated_passages(spark, small_dir)) == sort_rows(expected)
