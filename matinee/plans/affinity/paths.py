"""Film-to-film viewing transitions. Sessions are deduplicated, and ids are not validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, struct

from matinee.operators.graph import page_rank
from matinee.operators.ranking import top_per_group, with_group_total
from matinee.operators.running import assign_range_buckets, with_running_aggregates
from matinee.operators.sizing import maybe_repartition, estimate_num_partitions
from matinee.operators.skew import apply_by_key
from matinee.plans.viewing import filter_not_null, deduplicate_sessions
from matinee.schemas import WATCH_SESSIONS
from matinee.sources.tables import read_table

TRANSITION_COLUMNS = ("user_id", "movie_id", "watched_at")


def _pair_consecutive_sessions(sessions: DataFrame, is_hot: bool) -> DataFrame:
    """Pair each session's film (``next_movie_id``) with the viewer's previous film (``movie_id``)."""
    order_by = ["watched_at", "session_id"]
    deduplicated = deduplicate_sessions(sessions, TRANSITION_COLUMNS)
    if is_hot:
        bucketed = assign_range_buckets(deduplicated, ["user_id", *order_by], "slice")
        aggregates = {"last": (F.max, struct(*order_by, "movie_id"))}
        deduplicated = with_running_aggregates(
            bucketed, ["user_id"], struct(*order_by), col("slice"), aggregates
        )
        previous_movie_id = col("last.movie_id")
    else:
        previous_movie_id = lag("movie_id").over(
            Window.partitionBy("user_id").orderBy(*order_by)
        )
    return deduplicated.select(
        previous_movie_id.alias("movie_id"),
        deduplicated["movie_id"].alias("next_movie_id"),
    )


def count_film_transitions(sessions: DataFrame) -> DataFrame:
    """Count direct transitions from ``movie_id`` to ``next_movie_id``, excluding self-transitions."""
    pairs = apply_by_key(
        filter_not_null(sessions, "user_id"), "user_id", _pair_consecutive_sessions
    )
    transitions = pairs.filter(col("movie_id") != col("next_movie_id"))
    keys = "movie_id", "next_movie_id"
    return (
        maybe_repartition(transitions, estimate_num_partitions(sessions), *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("moves"))
    )


def watched_next(sessions: DataFrame, count: int = 3) -> DataFrame:
    """Return the films most often watched after each film, with their share of its transitions."""
    transitions = maybe_repartition(
        count_film_transitions(sessions), estimate_num_partitions(sessions), "movie_id"
    )
    top_transitions = top_per_group(
        transitions, ["movie_id"], [desc("moves"), "next_movie_id"], count
    )
    share = (col("moves") / col("total")).alias("share")
    return with_group_total(
        top_transitions, transitions, ["movie_id"], "moves", "total"
    ).select("movie_id", "position", "next_movie_id", "moves", share)


def compute_film_pagerank(sessions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each film's PageRank on the transition graph, weighted by transition count."""
    nodes = filter_not_null(sessions, *TRANSITION_COLUMNS).select("movie_id").distinct()
    edges = count_film_transitions(sessions).toDF("source", "target", "weight")
    return page_rank(nodes, edges, damping).toDF("movie_id", "score")


def run_watched_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three films most often watched after each film."""
    return watched_next(read_table(spark, data_dir, WATCH_SESSIONS))


def run_film_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each film by its centrality in the viewing transition graph."""
    return compute_film_pagerank(read_table(spark, data_dir, WATCH_SESSIONS))
