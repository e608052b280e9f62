"""Recommend unwatched films using a mixture model of genre preference and film popularity.

A film's score is P(genre | viewer) * P(film | genre). All viewers therefore share the same ranking
within a genre, and films from genres a viewer has not watched follow the overall ranking. A viewer's
top films must be near the top of these few rankings, so the exact top N can be found without scoring
every viewer against the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from matinee.functions.labels import UNKNOWN_GENRE
from matinee.functions.times import start_of_day
from matinee.operators.ranking import number_sorted, top_per_group
from matinee.operators.reshape import explode_range
from matinee.operators.sizing import maybe_repartition, estimate_num_partitions
from matinee.operators.skew import apply_by_key, lookup_join
from matinee.plans.viewing import get_distinct_viewer_films, with_genre
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_tables

# Each chart (popularity ranking) is keyed by its genre hash. This id denotes the chart across all genres.
OVERALL_CHART_ID = 0
# Size multiplier for partitioning: history rows are compact, and each fans out to several candidates.
CANDIDATE_GROWTH_FACTOR = 8


def _rank_films_by_viewers(history: DataFrame) -> DataFrame:
    """Rank films by viewer count within their genre's ``chart`` and the overall chart."""
    film_counts = history.groupBy("movie_id", "genre").agg(
        F.count("*").alias("viewers")
    )
    genre_counts = history.groupBy("genre").agg(F.count("*").alias("genre_viewers"))
    entries = lookup_join(
        film_counts, materialise(genre_counts, "genres"), "genre"
    ).withColumn("chart", explode(array("genre", lit(OVERALL_CHART_ID))))
    ranked = number_sorted(
        entries.orderBy("chart", desc("viewers"), "movie_id"), "rank", ["chart"]
    )
    return materialise(ranked.drop("genre"), "charts")


def recommend_films(
    sessions: DataFrame,
    movies: DataFrame,
    cutoff: date = date(2024, 12, 1),
    count: int = 10,
    prior_strength: float = 3.0,
) -> DataFrame:
    """Return each viewer's top ``count`` unwatched films, among those with any views before ``cutoff``.

    Each viewer's genre preferences are smoothed towards the global distribution, using
    ``prior_strength`` as a pseudo-count of films.
    """
    train_sessions = sessions.filter(col("watched_at") < start_of_day(cutoff))
    film_genres = movies.select(
        "movie_id", xxhash64(coalesce("genre", lit(UNKNOWN_GENRE))).alias("genre")
    )
    history = materialise(
        with_genre(
            get_distinct_viewer_films(train_sessions), film_genres, train_sessions
        ),
        "history",
    )

    seen_count = col("seen")
    rankings = _rank_films_by_viewers(history)
    genre_affinity = when(col("chart") == OVERALL_CHART_ID, 0).otherwise(
        seen_count / col("genre_viewers")
    )
    weight = col("viewers") * (
        genre_affinity + prior_strength / max(history.count(), 1)
    )
    score = col("weight") / (seen_count + prior_strength)

    def recommend_unwatched(watched: DataFrame, is_hot: bool) -> DataFrame:
        viewer_totals = watched.groupBy("user_id").agg(F.count("*").alias("seen"))
        # Viewers only skip films they have watched, so truncate the rankings to keep the join small.
        max_rank = (viewer_totals.agg(F.max(seen_count)).first()[0] or 0) + count
        top_ranked = materialise(rankings.filter(col("rank") <= max_rank), "charts")
        preferences = (
            watched.select(
                "user_id", explode(array("genre", lit(OVERALL_CHART_ID))).alias("chart")
            )
            .groupBy("user_id", "chart")
            .agg(F.count("*").alias("seen"))
        )
        if is_hot:
            entries = lookup_join(
                explode_range(preferences, seen_count + count, "rank"),
                top_ranked,
                ["chart", "rank"],
            )
        else:
            candidate_ranks = preferences.withColumn(
                "rank", explode(sequence(lit(1), seen_count + count))
            )
            entries = lookup_join(candidate_ranks, top_ranked, ["chart", "rank"])
            entries = maybe_repartition(
                entries,
                estimate_num_partitions(history, CANDIDATE_GROWTH_FACTOR),
                "user_id",
            )
        candidates = (
            entries.groupBy("user_id", "movie_id")
            .agg(F.max(weight).alias("weight"))
            .join(watched, ["user_id", "movie_id"], "left_anti")
        )
        top_films = top_per_group(
            candidates, ["user_id"], [desc("weight"), "movie_id"], count
        )
        return top_films.join(viewer_totals, "user_id").select(
            "user_id", "position", "movie_id", score.alias("score")
        )

    return apply_by_key(
        history, "user_id", recommend_unwatched, growth=CANDIDATE_GROWTH_FACTOR
    )


def run_recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unwatched films for each viewer."""
    return recommend_films(*read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES))
