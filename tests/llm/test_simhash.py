"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import simhash
from matinee.llm.queries import read, run_simhash_groups
from matinee.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from matinee.operators.arrays import spanning_edges
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    documents,
    prose,
    compute_expected_components,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    similar_pairs = (
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    )
    return compute_expected_components(fingerprints, similar_pairs)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_hamming_distance_globally_and_within_bucket(distance):
    for parent_mask in (0, covering_masks(distance)[0]):
        masks = covering_masks(distance, parent_mask)
        free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, distance)
        )
        assert all(
            mask & parent_mask == parent_mask and (mask != parent_mask or not free_bits)
            for mask in masks
        )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_link_each_node_to_component_minimum(edges):
    edge_columns = spanning_edges(
        *np.array(edges, np.int64).reshape(-1, 2).T
    ).to_pydict()
    root_by_node = compute_expected_components(range(-20, 21), edges)
    assert dict(zip(*edge_columns.values())) == {
        node: root for node, root in root_by_node.items() if node != root
    }


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_rows(read(spark, medium_dir, "documents").select("doc_id", "text"))
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in compute_reference_clusters(fingerprints).items()
    ]
    assert sorted(collect_rows(run_simhash_groups(spark, medium_dir))) == sorted(
        expected
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É a b\x0bc\x1cd e",
        "a b c d",
        "x " * 9,
        prose(1, 40_000),
    ]
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    actual = collect_rows(docs.select(simhash.fingerprint(docs["text"])))
    assert [value % 2**64 for (value,) in actual] == list(map(plain_fingerprint, texts))


def test_splitting_large_buckets_preserves_clusters(shuffling, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, words: text.cast("long"))
    rng = random.Random(3)
    base_hash = rng.getrandbits(63)
    variants = [
        base_hash ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), 5))
        for _ in range(400)
    ]
    fingerprints = dict(
        enumerate(
            [
                *variants,
                *variants[:1] * 1500,
                *(2**bits - 1 for bits in range(0, 30, 2)),
            ]
        )
    )
    docs = documents(
        shuffling, [(doc_id, str(value)) for doc_id, value in fingerprints.items()]
    )
    clusters_df = find_near_duplicate_groups(docs, largest_bucket=8).select(
        "doc_id", "component_id"
    )
    expected = compute_reference_clusters(fingerprints)
    assert (
        dict(collect_rows(clusters_df)) == expected
        and 20 < len(set(expected.values())) < 380
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose(1, 3000)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (2, None),
        (3, ""),
        (None, text),
        (9, prose(2, 50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "component_id")) == [
        (n, "theirs") for n in (2, 5, 9, None)
    ]


def test_empty_input_produces_no_clusters(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
