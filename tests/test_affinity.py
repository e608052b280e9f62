"""Test similarity search and graph algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matinee.operators import communities, minhash, overlap, tiles
from matinee.operators.graph import connected_components, page_rank
from matinee.operators.overlap import top_k_similar_sets, find_connecting_edges
from matinee.plans.affinity.audiences import (
    detect_film_communities,
    run_film_communities,
    run_similar_viewers,
    find_similar_viewers,
)
from matinee.plans.affinity.paths import run_film_influence_rank
from matinee.schemas import RAW_MOVIES, WATCH_SESSIONS
from tests.building import make_df, session, make_df_from_tuples
from tests.comparing import query_duckdb, collect_rows
from tests.measuring import measured_work

USER_MOVIE_PAIRS_SQL = """
    SELECT DISTINCT user_id, movie_id FROM watch_sessions WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""


def create_membership_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df_from_tuples(spark, rows, owner="bigint", item="bigint")


def compute_similar_pairs(sets, min_shared, min_similarity):
    for owner, other in permutations(sets, 2):
        shared = len(sets[owner] & sets[other])
        similarity = (
            shared / (len(sets[owner]) + len(sets[other]) - shared) if shared else 0
        )
        if shared >= min_shared and similarity >= min_similarity:
            yield owner, other, shared, similarity


def compute_top_neighbours(sets, count, min_shared, min_similarity=0.0):
    rank_by_owner = Counter()
    ranked = []
    for pair in sorted(
        compute_similar_pairs(sets, min_shared, min_similarity),
        key=lambda p: (-p[3], p[1]),
    ):
        rank_by_owner[pair[0]] += 1
        ranked.append((*pair, rank_by_owner[pair[0]]))
    return sorted(row for row in ranked if row[-1] <= count)


def components(edges):
    component_by_node = {}
    for source, target, *_ in edges:
        if target not in component_by_node.get(source, ()):
            merged = component_by_node.get(source, {source}) | component_by_node.get(
                target, {target}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def generate_random_sets(heavy_items: int) -> dict[int, set[int]]:
    """Generate small random sets, plus heavy hitters (negative item IDs) that appear in most sets."""
    rng = Random(heavy_items)
    return {
        owner: {
            *rng.sample(range(150), rng.randint(0, 7)),
            *(item for item in range(-heavy_items, 0) if rng.random() < 0.75),
        }
        for owner in range(-200, 200)
    }


@pytest.mark.parametrize("heavy_items", [0, 1, 2, 5, 70])
def test_top_k_similar_sets_matches_brute_force(shuffling, monkeypatch, heavy_items):
    monkeypatch.setattr(overlap, "HEAVY_PAIRS_PER_MEMBER", 1)
    sets = generate_random_sets(heavy_items)
    assert sorted(
        collect_rows(top_k_similar_sets(create_membership_df(shuffling, sets), 5, 2))
    ) == compute_top_neighbours(sets, 5, 2)


def test_top_k_similar_sets_with_multiple_blocks_pages_and_bitmask_words(
    shuffling, monkeypatch
):
    monkeypatch.setattr(overlap, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(overlap, "OWNERS_PER_PAGE", 6)
    monkeypatch.setattr(overlap, "BITS_PER_WORD", 3)
    sets = generate_random_sets(5)
    assert sorted(
        collect_rows(top_k_similar_sets(create_membership_df(shuffling, sets), 5, 2))
    ) == compute_top_neighbours(sets, 5, 2)


@pytest.mark.parametrize(
    "heavy_items, min_similarity", [(0, 0.2), (3, 0.45), (5, 0.55)]
)
def test_connecting_edges_preserve_connected_components(
    spark, heavy_items, min_similarity
):
    sets = generate_random_sets(heavy_items)
    edges = collect_rows(
        find_connecting_edges(create_membership_df(spark, sets), 2, min_similarity)
    )
    assert components(edges) == components(
        compute_similar_pairs(sets, 2, min_similarity)
    )


def test_edge_count_is_linear_when_viewers_watch_every_film(spark):
    sets = {film: {1, 2, 3} for film in range(30_000)}
    assert find_connecting_edges(
        create_membership_df(spark, sets), 3, 0.2
    ).count() < 2 * len(sets)


def test_heavy_hitters_do_not_cause_pair_explosion(spark):
    num_films = 3000
    sets = {film: {*range(-40, 0), film // 3} for film in range(num_films)}
    search = overlap.Search.prepare(create_membership_df(spark, sets), 2, 0.0)
    assert (search.heavy_items, search.pairs) == (40, num_films // 3 * 3**2 / 2)
    assert search.mask_pairs(6).count() < 6 * num_films
    neighbours_df = (
        top_k_similar_sets(create_membership_df(spark, sets), 5, 2)
        .where("owner = 2999")
        .orderBy("position")
    )
    assert collect_rows(neighbours_df.select("other", "shared")) == [
        (2997, 41),
        (2998, 41),
        (0, 40),
        (1, 40),
        (2, 40),
    ]


def test_block_rows_are_bounded_by_input_size_and_pruned_by_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "PAIRS_PER_BLOCK", 1)
    membership_df = create_membership_df(spark, generate_random_sets(0))
    unpruned, pruned = (
        overlap.Search.prepare(membership_df, 1, min_similarity)
        .block_rows()
        .selectExpr("count(*)", "sum(size(owner))")
        .first()
        for min_similarity in (0.0, 0.9)
    )
    assert unpruned[0] < membership_df.count() and pruned[1] < unpruned[1] / 2


def test_block_result_is_independent_of_batch_size(monkeypatch):
    def make_item_batch(*owners):
        fields = {"size": 900, "mask": 1, "side": 0, "home": 0}
        array_columns = {
            name: [[value] * len(owners)] for name, value in fields.items()
        }
        return pa.record_batch({"block": [0], "owner": [owners], **array_columns})

    monkeypatch.setattr(tiles, "BYTES_PER_STEP", 1000)
    monkeypatch.setattr(tiles, "PAIRS_PER_STEP", 5)
    pairs = tiles.find_similar_pairs_in_block(
        iter([make_item_batch(1, 2), make_item_batch(1, 2, 3)] * 20), 3, 0.0, 1
    ).to_pylist()
    assert [(pair["owner"], pair["other"], pair["shared"]) for pair in pairs] == [
        (1, 2, 41),
        (1, 3, 21),
    ]


def assert_neighbour_recall(actual_rows, sets):
    exact_similarities = {
        pair[:2]: pair[3] for pair in compute_similar_pairs(sets, 1, 0.4)
    }
    neighbours = defaultdict(list)
    for owner, position, other, similarity in sorted(actual_rows):
        assert similarity == exact_similarities[owner, other]
        neighbours[owner].append((-similarity, other))
        assert position == len(neighbours[owner]) <= 5
    assert all(ranking == sorted(set(ranking)) for ranking in neighbours.values())

    exact_top1 = {row[0]: row[3] for row in compute_top_neighbours(sets, 1, 1, 0.5)}
    hits = [
        owner
        for owner in exact_top1
        if neighbours[owner] and -neighbours[owner][0][0] == exact_top1[owner]
    ]
    assert len(hits) >= 0.95 * len(exact_top1) > 0


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_similar_viewers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    user_films = query_duckdb(
        data_dir,
        f"SELECT user_id, list(movie_id) FROM ({USER_MOVIE_PAIRS_SQL}) GROUP BY 1 HAVING count(*) >= 5",
    )
    sets = {user: set(films) for user, films in user_films}
    assert_neighbour_recall(collect_rows(run_similar_viewers(spark, data_dir)), sets)


def test_similar_viewers_require_five_distinct_non_null_films(spark):
    films_by_user = {
        1: [1, 2, 3, 4, 5],
        2: [1, 2, 3, 4, 6, 6],
        3: [1, 2, 3, 4, 4, None],
        None: [1, 2, 3, 4, 5],
    }
    pairs = [(user, film) for user, films in films_by_user.items() for film in films]
    sessions_df = make_df(
        spark,
        WATCH_SESSIONS,
        [session(session_id, *pair) for session_id, pair in enumerate(pairs)] * 2,
    )
    assert sorted(collect_rows(find_similar_viewers(sessions_df))) == [
        (1, 1, 2, 4 / 6),
        (2, 1, 1, 4 / 6),
    ]


def test_minhash_handles_identical_skewed_and_large_sets(shuffling):
    rng = Random(5)
    identical_sets = {owner: {10, 11, 12, 13, 14} for owner in range(150)}
    skewed_sets = {
        owner: {1, 2, 3, *rng.sample(range(100, 400), 2)} for owner in range(150, 450)
    }
    large_sets = {
        500 + offset: set(range(1000, 999 + minhash.ITEMS_PER_PART + offset))
        for offset in range(3)
    }
    sets = identical_sets | skewed_sets | large_sets
    neighbours_df = minhash.approx_top_k_similar_sets(
        create_membership_df(shuffling, sets | {-1: {1, 2, 3}}), 5, 0.4, 5
    )
    assert sorted(collect_rows(neighbours_df)) == compute_top_neighbours(
        sets, 5, 1, 0.4
    )


def test_minhash_top1_recall_on_large_skewed_dataset(spark):
    rng = np.random.default_rng(3)
    num_viewers = 30_000
    sampling_keys = rng.exponential(size=(num_viewers, 100)) * np.arange(1, 101) ** 1.3
    watch_matrix = (
        sampling_keys.argsort(axis=1).argsort(axis=1)
        < rng.integers(12, 25, (num_viewers, 1))
    ).astype(float)
    membership_df = spark.createDataFrame(
        pa.table([*map(np.array, watch_matrix.nonzero())], ["owner", "item"])
    )
    neighbours_df = minhash.approx_top_k_similar_sets(membership_df, 5, 0.4, 5).where(
        "position = 1 AND owner < 500"
    )
    approx_top1 = dict(collect_rows(neighbours_df.select("owner", "similarity")))

    shared = watch_matrix[:500] @ watch_matrix.T
    sizes = watch_matrix.sum(axis=1)
    np.fill_diagonal(shared, 0)
    exact_top1 = (shared / (sizes[:500, None] + sizes - shared)).max(axis=1)
    errors = np.array(
        [
            exact_top1[owner] - approx_top1.get(owner, 0)
            for owner in np.flatnonzero(exact_top1 >= 0.5)
        ]
    )
    assert np.mean(errors <= 0.05) >= 0.9 and np.mean(errors == 0) >= 0.99


def test_candidate_pairs_scale_linearly_with_viewers_on_skewed_data(spark):
    def count_candidates_per_viewer(num_viewers):
        rng = Random(num_viewers)
        sets = {
            owner: {-1, -2, *rng.sample(range(12), 4)} for owner in range(num_viewers)
        }
        return (
            minhash.find_candidate_pairs(
                minhash.partition_sets(create_membership_df(spark, sets), 5), 5, 0.4
            ).count()
            / num_viewers
        )

    assert count_candidates_per_viewer(12_000) < 1.3 * count_candidates_per_viewer(1000)


@pytest.mark.parametrize("settings", ["spark", "shuffling"])
def test_connected_components_of_long_chain_star_and_pair(request, settings):
    spark = request.getfixturevalue(settings)
    edges = [(node, node + 1) for node in range(200)]
    edges += [(-1, node) for node in range(1000, 2500)] + [(2**63 - 1, -(2**63))] * 2
    nodes_by_component = defaultdict(set)
    for node, component_id in collect_rows(
        connected_components(
            make_df_from_tuples(spark, edges, source="bigint", target="bigint")
        )
    ):
        nodes_by_component[component_id].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components(edges)


def solve_page_rank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_film_influence_rank(shuffling, awkward_dir):
    transitions_sql = """
        SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY watched_at, session_id) AS later
        FROM (SELECT DISTINCT * FROM watch_sessions)
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND watched_at IS NOT NULL
    """
    films = [
        film
        for (film,) in query_duckdb(
            awkward_dir, f"SELECT DISTINCT movie_id FROM ({transitions_sql})"
        )
    ]
    transitions = query_duckdb(
        awkward_dir,
        f"SELECT *, count(*) FROM ({transitions_sql}) WHERE movie_id <> later GROUP BY ALL",
    )
    scores = dict(collect_rows(run_film_influence_rank(shuffling, awkward_dir)))
    assert scores == pytest.approx(solve_page_rank(films, transitions), rel=1e-8)


def test_page_rank_with_hub_dangling_and_isolated_nodes(shuffling):
    nodes = list(range(-1, 1500))
    edges = [(0, node, 1 + node % 3) for node in range(1, 1500)] + [
        (1, 2, 5),
        (2, 0, 1),
    ]
    ranks_df = page_rank(
        make_df_from_tuples(shuffling, zip(nodes), node="bigint"),
        make_df_from_tuples(
            shuffling, edges, source="bigint", target="bigint", weight="bigint"
        ),
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        solve_page_rank(nodes, edges), rel=1e-8
    )


def test_recovers_planted_communities_despite_universally_watched_film(spark):
    rng = Random(2)
    pairs = [
        (user, film)
        for user in range(120)
        for film in [-1, *rng.sample(range(user % 4, 80, 4), 8)]
    ]
    edge_cases = [(None, 1), (1, None), pairs[0]]
    sessions_df = make_df(
        spark,
        WATCH_SESSIONS,
        [
            session(session_id, *pair)
            for session_id, pair in enumerate(pairs + edge_cases)
        ],
    )
    rows = collect_rows(detect_film_communities(sessions_df))
    assert len(rows) == 120 + 81
    label_pairs = {
        (member % 4, community) for _, member, community, _, _ in rows if member >= 0
    }
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 4
    assert {row[3:] for row in rows} == {(30, 20), (30, 21)}


def test_community_modularity_exceeds_threshold(spark, small_dir):
    community_by_node = {
        row[:2]: row[2] for row in collect_rows(run_film_communities(spark, small_dir))
    }
    edge_labels = [
        (community_by_node["viewer", user], community_by_node["film", film])
        for user, film in query_duckdb(small_dir, USER_MOVIE_PAIRS_SQL)
    ]
    viewer_degrees, film_degrees = (Counter(side) for side in zip(*edge_labels))
    internal_fraction = sum(
        viewer_label == film_label for viewer_label, film_label in edge_labels
    ) / len(edge_labels)
    expected_fraction = (
        sum(viewer_degrees[label] * film_degrees[label] for label in viewer_degrees)
        / len(edge_labels) ** 2
    )
    assert internal_fraction - expected_fraction > 0.3


def create_movies_with_word_counts(spark, word_counts):
    # The overviews are synthetic test data.
    overviews = (
        " ".join(f"w{word}" for word in np.repeat(range(len(row)), row))
        for row in word_counts
    )
    rows = (
        {"source_order": movie_id, "id": movie_id, "title": "F", "overview": text}
        for movie_id, text in enumerate(overviews)
    )
    return make_df(spark, RAW_MOVIES, rows)


def test_page_rank_shuffles_edges_once_across_iterations(shuffling, tmp_path):
    rng, nodes = Random(7), list(range(206))
    edges = [
        (source, target, 1 + target % 3)
        for source in range(200)
        for target in rng.sample(nodes, 80)
        if source != target
    ]
    edges += [
        (200, 201, 1),
        (201, 200, 1),
        (202, 203, 1),
        (203, 204, 1),
        (204, 205, 1),
        (205, 202, 1),
    ]
    edges_df = make_df_from_tuples(
        shuffling, edges, source="bigint", target="bigint", weight="bigint"
    )
    with measured_work(shuffling, tmp_path / "events") as metrics:
        scores = dict(
            collect_rows(
                page_rank(
                    make_df_from_tuples(shuffling, zip(nodes), node="bigint"), edges_df
                )
            )
        )
    assert scores == pytest.approx(solve_page_rank(nodes, edges), abs=1e-9)
    assert metrics["shuffled"] < 2 * len(edges)


def test_block_rows_use_compact_schema(spark):
    payload_df = (
        overlap.Search.prepare(
            create_membership_df(spark, generate_random_sets(0)), 2, 0.0
        )
        .block_rows()
        .drop("block")
    )
    assert dict(payload_df.drop("mask").dtypes) == {
        "owner": "array<int>",
        "side": "array<tinyint>",
    }
    assert payload_df.where("size(mask) > 0").isEmpty()


def test_ties_between_different_sized_sets_prefer_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PAIRS_PER_PART", 200)
    rng = Random(8)
    sets = {
        owner * 2**40: set(rng.sample(range(14), rng.randint(2, 9)))
        for owner in range(-60, 60)
    }
    assert sorted(
        collect_rows(top_k_similar_sets(create_membership_df(spark, sets), 5, 2))
    ) == compute_top_neighbours(sets, 5, 2)


def test_connected_components_are_independent_of_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PAIRS_PER_PART", 20)
    sets = {owner * 2**40: items for owner, items in generate_random_sets(0).items()}
    edges = collect_rows(
        find_connecting_edges(create_membership_df(spark, sets), 2, 0.2)
    )
    assert components(edges) == components(compute_similar_pairs(sets, 2, 0.2))


def test_community_assignment_shuffles_each_edge_once(shuffling, tmp_path):
    rng = Random(9)
    edges_df = create_membership_df(
        shuffling, {owner: rng.sample(range(300), 60) for owner in range(200)}
    )
    graph = communities._BipartiteGraph(edges_df)
    initial_labels_df = graph.degrees["item"].selectExpr("*", "item AS community")
    with measured_work(shuffling, tmp_path / "events") as metrics:
        assert graph.choose("owner", initial_labels_df).count() == 200
    assert metrics["shuffled"] < 1.5 * graph.size


def test_sets_with_no_possible_match_are_pruned_from_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PAIRS_PER_BLOCK", 5000)
    rng = Random(6)
    membership_df = create_membership_df(
        spark, {owner: rng.sample(range(2000), 15) for owner in range(3000)}
    )
    num_block_entries = (
        overlap.Search.prepare(membership_df, 3, 0.2)
        .block_rows()
        .selectExpr("sum(size(owner))")
        .first()[0]
    )
    assert num_block_entries < membership_df.count()


def test_sketch_pruning_keeps_edges_at_threshold_regardless_of_saturation(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "OWNERS_PER_PAGE", 1)
    sets = {}
    for shared in (3, 10, 40, 300):
        for index, offset in enumerate((0, 2 * shared, 4 * shared + 1)):
            sets[10 * shared + index] = {
                1000 * shared + offset + item for item in range(3 * shared)
            }
    edges = collect_rows(
        find_connecting_edges(create_membership_df(spark, sets), 3, 0.2)
    )
    assert sorted(edges) == [(30, 31), (100, 101), (400, 401), (3000, 3001)]
