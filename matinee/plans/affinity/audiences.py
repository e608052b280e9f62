"""Film and viewer similarity based on watch history. Rewatches and duplicate rows are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from matinee.operators.communities import detect_bipartite_communities
from matinee.operators.graph import connected_components
from matinee.operators.minhash import approx_top_k_similar_sets
from matinee.operators.overlap import top_k_similar_sets, find_connecting_edges
from matinee.operators.reshape import union_by_name
from matinee.operators.skew import lookup_join
from matinee.plans.viewing import filter_not_null, get_distinct_viewer_films
from matinee.schemas import WATCH_SESSIONS
from matinee.sources.tables import read_table


def _build_set_memberships(
    sessions: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    return (
        get_distinct_viewer_films(sessions)
        .select(owner_col, item_col)
        .toDF("owner", "item")
    )


def also_watched(sessions: DataFrame, count: int = 5, min_shared: int = 2) -> DataFrame:
    """Return the most similar films for each film, by exact Jaccard similarity of their audiences."""
    neighbours = top_k_similar_sets(
        _build_set_memberships(sessions, "movie_id", "user_id"), count, min_shared
    )
    return neighbours.select("owner", "position", "other", "shared", "similarity").toDF(
        "movie_id", "position", "other_movie_id", "shared_viewers", "similarity"
    )


def find_similar_viewers(
    sessions: DataFrame, count: int = 5, min_similarity: float = 0.4, min_films: int = 5
) -> DataFrame:
    """Return each viewer's approximate nearest neighbours. Similarities are exact, but a neighbour may be missed."""
    memberships = _build_set_memberships(sessions, "user_id", "movie_id")
    neighbours = approx_top_k_similar_sets(
        memberships, count, min_similarity, min_films
    )
    return neighbours.select("owner", "position", "other", "similarity").toDF(
        "user_id", "position", "other_user_id", "similarity"
    )


def cluster_movies(
    sessions: DataFrame, min_shared: int = 3, min_similarity: float = 0.2
) -> DataFrame:
    """Cluster films into connected components by audience overlap, each labelled with its lowest film id."""
    edges = find_connecting_edges(
        _build_set_memberships(sessions, "movie_id", "user_id"),
        min_shared,
        min_similarity,
    )
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    clustered_films = lookup_join(components, clusters, "component").withColumnRenamed(
        "node", "movie_id"
    )
    films = (
        filter_not_null(sessions, "user_id", "movie_id").select("movie_id").distinct()
    )
    return films.join(clustered_films, "movie_id", "left").select(
        "movie_id",
        coalesce("lowest", "movie_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def detect_film_communities(sessions: DataFrame) -> DataFrame:
    """Detect taste communities in the bipartite viewer-film graph.

    Return one row per viewer and per film, with its ``kind``, ``member_id`` and ``community_id``, and
    the number of ``viewers`` and ``films`` in that community.
    """
    labels_by_kind = zip(
        ("viewer", "film"),
        detect_bipartite_communities(get_distinct_viewer_films(sessions)),
    )
    members = union_by_name(
        labels.toDF("member_id", "community_id").withColumn("kind", lit(kind))
        for kind, labels in labels_by_kind
    )
    community_sizes = members.groupBy("community_id").agg(
        count_if(col("kind") == "viewer").alias("viewers"),
        count_if(col("kind") == "film").alias("films"),
    )
    return lookup_join(members, community_sizes, "community_id").select(
        "kind", "member_id", *community_sizes.columns
    )


def run_also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five related films for each film, based on audience overlap."""
    return also_watched(read_table(spark, data_dir, WATCH_SESSIONS))


def run_similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewers with similar watch histories."""
    return find_similar_viewers(read_table(spark, data_dir, WATCH_SESSIONS))


def run_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films by audience overlap."""
    return cluster_movies(read_table(spark, data_dir, WATCH_SESSIONS))


def run_film_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign viewers and films to taste communities."""
    return detect_film_communities(read_table(spark, data_dir, WATCH_SESSIONS))
