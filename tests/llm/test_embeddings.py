"""Test embedding clustering and nearest-neighbour search against brute-force cosine similarity."""

import logging
import math
from collections import defaultdict

import numpy as np
import pytest

from matinee.llm.descent import NNDescentConfig, cluster_embeddings
from matinee.llm.nearest import build_index, find_nearest_neighbours
from matinee.llm.queries import read, run_embedding_groups, run_nearest_neighbours
from matinee.llm.small_world import NO_NODE, HnswGraph
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    compute_expected_components,
    vectors,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def compute_cosine_matrix(points) -> np.ndarray:
    """Return pairwise cosine similarities of the points cast to float32, with -inf on the diagonal."""
    points = np.array(points, np.float32).astype(float)
    norms = np.linalg.norm(points, axis=1)
    return points @ points.T / np.outer(norms, norms) - np.diag(
        np.full(len(points), np.inf)
    )


def generate_clustered_points(
    seed: int, sizes: list[int], cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.standard_normal((len(sizes), 24)), sizes, axis=0)
    return centres + cluster_std * rng.standard_normal(centres.shape)


def compute_expected_groups(points, topics) -> list[tuple]:
    adjacency = (compute_cosine_matrix(points) >= 0.98) & np.equal.outer(topics, topics)
    groups = compute_expected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), group, n == group) for n, group in groups.items()
    ]


def test_finds_all_edges_in_dense_sparse_and_duplicate_clusters(shuffling):
    points = np.vstack(
        [
            generate_clustered_points(1, [300, 2, 2, 3, *[1] * 200], 0.05),
            generate_clustered_points(2, [40, 9], 0.13),
        ]
    )
    points = np.vstack([points, points[[0] * 40], points[[400] * 3]])
    topics = (np.arange(len(points)) % 7 == 0).astype(int)
    df = vectors(shuffling, zip(range(len(points)), points.tolist(), topics.tolist()))
    assert sorted(
        collect_rows(cluster_embeddings(df, "topic"))
    ) == compute_expected_groups(points, topics)


def test_nn_descent_recovers_from_poor_initialisation_and_logs_low_recall(
    spark, caplog
):
    points = generate_clustered_points(3, [60, *[4] * 20], 0.05)
    df = vectors(spark, enumerate(points.tolist()))
    expected = compute_expected_groups(points, np.zeros(len(points)))
    assert (
        sorted(
            collect_rows(
                cluster_embeddings(
                    df, descent=NNDescentConfig(trees=2, block_size=8, max_passes=1)
                )
            )
        )
        != expected
    )
    assert "search was ended with 0." in caplog.text
    full_recall_config = NNDescentConfig(trees=2, block_size=8, least_recall=1)
    assert (
        sorted(collect_rows(cluster_embeddings(df, descent=full_recall_config)))
        == expected
    )


@pytest.mark.parametrize(
    "scatter", [0.01, 0.08, 0.14], ids=["all core", "core and rim", "all rim"]
)
def test_counts_are_exact_for_clusters_larger_than_neighbour_lists(spark, scatter):
    points = generate_clustered_points(7, [200, 90, 5, *[1] * 30], scatter)
    points = np.vstack([points, points[[0] * 20], points[[250] * 2]])
    short_list_config = NNDescentConfig(largest_list=16, tile_side=32, least_recall=1)
    result = cluster_embeddings(
        vectors(spark, enumerate(points.tolist())), descent=short_list_config
    )
    assert sorted(collect_rows(result)) == compute_expected_groups(
        points, np.zeros(len(points))
    )


def test_edges_beyond_neighbour_list_capacity_still_connect_clusters(shuffling):
    # Forty tight clusters on a circle, each connected to the next. Their overall mean is the zero vector.
    angles = np.add.outer(np.arange(40) * math.tau / 40, np.arange(12) * 1e-4).ravel()
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    result = cluster_embeddings(
        vectors(shuffling, enumerate(points.tolist())),
        descent=NNDescentConfig(largest_list=8),
    )
    assert sorted(collect_rows(result)) == [
        (n, 35, 0, n == 0) for n in range(len(points))
    ]


def test_single_edge_merges_vector_or_cluster_into_large_cluster(shuffling):
    def make_unit_vector(axis, angle):
        return math.cos(angle) * np.eye(24)[0] + math.sin(angle) * np.eye(24)[axis]

    # Vectors within 0.2003 radians share an edge. Each chain starts in the first cluster; one ends in the second.
    chain_points = [
        make_unit_vector(axis, angle)
        for axis in range(1, 24)
        for angle in (0.05, 0.245, 0.44)
    ]
    centres = np.repeat(
        [make_unit_vector(1, 0), make_unit_vector(1, 0.49)], 300, axis=0
    )
    points = np.vstack(
        [
            centres + 0.002 * np.random.default_rng(8).standard_normal(centres.shape),
            chain_points,
        ]
    )
    points = np.vstack([points, points[-2:], points[-2:]])
    topics = (np.arange(len(points)) >= len(points) - 2).astype(int)
    df = vectors(shuffling, zip(range(len(points)), points.tolist(), topics.tolist()))
    single_pass_config = NNDescentConfig(
        trees=2, block_size=16, largest_list=16, tile_side=128, max_passes=1
    )
    assert sorted(
        collect_rows(cluster_embeddings(df, "topic", single_pass_config))
    ) == compute_expected_groups(points, topics)


def test_large_cluster_does_not_mask_low_recall_of_other_vectors(spark, caplog):
    points = np.vstack(
        [
            generate_clustered_points(9, [1900], 0.01),
            generate_clustered_points(10, [12], 0.05),
        ]
    )
    single_pass_config = NNDescentConfig(
        trees=3, block_size=6, largest_list=12, max_passes=1
    )
    cluster_embeddings(
        vectors(spark, enumerate(points.tolist())), descent=single_pass_config
    )
    assert "search was ended with 0." in caplog.text


def test_invalid_vectors_have_no_edges(spark):
    rows = [
        (vec_id, embedding, 1) for vec_id, embedding in enumerate(INVALID_VECTORS * 2)
    ]
    rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2, 0], 1),
        (None, [1, 2], 1),
    ]
    connected_rows = [(30, [1, 2], 1), (30, [1, 2], 1), (31, [1e30, 2e30], 1)]
    result = cluster_embeddings(
        with_conflicting_columns(
            vectors(spark, rows + connected_rows), "kept", "group"
        ),
        "topic",
    )
    expected = (
        [(row[0], 0, row[0], True) for row in rows]
        + [(30, 1, 30, True)] * 2
        + [(31, 1, 30, False)]
    )
    assert sort_rows(result) == sort_rows(expected)


def test_embedding_groups_query_matches_reference(spark, small_dir):
    _, points, topics = zip(
        *collect_rows(read(spark, small_dir, "embeddings").orderBy("vec_id"))
    )
    assert sorted(
        collect_rows(run_embedding_groups(spark, small_dir))
    ) == compute_expected_groups(points, topics)


def compute_recall(result, points, query_ids) -> float:
    similarities = compute_cosine_matrix(points)
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result)):
        neighbours[query_id].append((-score, vec_id))
        assert (rank, score) == (
            len(neighbours[query_id]),
            pytest.approx(similarities[query_id, vec_id], abs=1e-14),
        )
    assert list(neighbours) == list(query_ids) and all(
        ranking == sorted(ranking) for ranking in neighbours.values()
    )
    exact_top_k = np.argsort(-similarities.round(13), axis=1, kind="stable")[:, :5]
    return np.mean(
        [
            [vec_id in exact_top_k[query_id] for _, vec_id in neighbours[query_id]]
            for query_id in query_ids
        ]
    )


def test_hnsw_graph_has_expected_layers_and_no_duplicate_edges():
    points = generate_clustered_points(4, [200, *[1] * 400], 0.01)
    graph = HnswGraph.build(
        (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32), 8, 32
    )
    assert [layer.shape for layer in graph.layers] == [(9, 8), (75, 8), (600, 16)]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE].tolist()
            assert 0 < len(neighbours) == len(set(neighbours) - {node}) and max(
                neighbours
            ) < len(layer)
    assert (
        graph.search(graph.points[200:], 32)[:, 0] == np.arange(200, 600)
    ).mean() > 0.98


def test_shard_merge_breaks_ties_by_smallest_id(spread):
    points = np.vstack(
        [generate_clustered_points(5, [300, *[1] * 1200], 0.05), np.ones((600, 24))]
    )
    df = vectors(spread, enumerate(points.tolist()))
    index = build_index(df, shard_size=500)
    queries = df.filter("vec_id % 20 = 0")
    assert index.graphs.selectExpr("count(*)", "sum(size(vec_ids))").first() == (
        5,
        len(points),
    )
    assert (
        compute_recall(index.search(queries, 5), points, range(0, len(points), 20))
        > 0.98
    )
    assert (
        compute_recall(index.scan(queries, 5), points, range(0, len(points), 20)) == 1
    )


def test_widens_beam_until_target_recall_is_reached(spark, caplog):
    caplog.set_level(logging.INFO, "matinee")
    points = np.random.default_rng(6).standard_normal((1500, 128))
    df = vectors(spark, enumerate(points.tolist()))
    result = find_nearest_neighbours(
        df.filter("vec_id >= 50"), df.filter("vec_id < 50"), 5, beam=6
    )
    assert compute_recall(result, points, range(50)) > 0.9
    assert [record.levelname for record in caplog.records][-2:] == ["WARNING", "INFO"]


def test_ranks_near_duplicates_beyond_float32_precision(spark):
    points = generate_clustered_points(11, [400], 5e-5)
    df = vectors(spark, enumerate(points.tolist()))
    queries = df.filter("vec_id < 20")
    assert compute_recall(build_index(df).scan(queries, 5), points, range(20)) == 1
    assert (
        compute_recall(
            find_nearest_neighbours(df, queries, 5, shard_size=400), points, range(20)
        )
        >= 0.95
    )


def test_search_excludes_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (None, [1, 0]),
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [0, 2]),
        (12, [1, 0, 0]),
    ]
    df = with_conflicting_columns(vectors(spark, rows), "score", "rank", "shard")
    assert sorted(collect_rows(find_nearest_neighbours(df, df, 5))) == [
        (10, 1, 11, 0.0),
        (11, 1, 10, 0.0),
    ]


def test_nearest_neighbours_query_meets_target_recall(spark, small_dir):
    _, points, _ = zip(
        *collect_rows(read(spark, small_dir, "embeddings").orderBy("vec_id"))
    )
    assert (
        compute_recall(
            run_nearest_neighbours(spark, small_dir), points, range(0, len(points), 50)
        )
        >= 0.9
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    assert (
        cluster_embeddings(empty_df, "topic").collect()
        == find_nearest_neighbours(empty_df, empty_df, 5).collect()
        == []
    )
