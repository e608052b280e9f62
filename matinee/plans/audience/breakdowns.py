"""Viewing metrics by region and age group. Rows are not deduplicated, and nulls form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from matinee.functions.times import WEEKDAYS
from matinee.operators.ranking import top_per_group, with_group_total
from matinee.operators.sizing import maybe_repartition, estimate_num_partitions
from matinee.operators.skew import lookup_join
from matinee.plans.viewing import (
    filter_not_null,
    build_session_aggregates,
    sums,
    with_genre,
)
from matinee.schemas import USERS, WATCH_SESSIONS, StarSchema
from matinee.sources.tables import read_star, read_tables

AUDIENCE_COLUMNS = ("region", "age_group")
HOURS_PER_DAY = 24


def get_top_films_by_audience(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the most watched films per region and age group, with their share of that segment's watches."""
    sessions = filter_not_null(star.watch_sessions, "movie_id").select(
        "user_id", "movie_id"
    )
    watch_counts = (
        lookup_join(
            sessions, star.users.select("user_id", *AUDIENCE_COLUMNS), "user_id"
        )
        .groupBy(*AUDIENCE_COLUMNS, "movie_id")
        .agg(F.count("*").alias("watches"))
        .join(star.movies.select("movie_id", "title"), "movie_id")
    )
    top_films = top_per_group(
        watch_counts, AUDIENCE_COLUMNS, [desc("watches"), "movie_id"], count
    )
    share = (col("watches") / col("total")).alias("share")
    return with_group_total(
        top_films, watch_counts, AUDIENCE_COLUMNS, "watches", "total"
    ).select(*AUDIENCE_COLUMNS, "position", "movie_id", "title", "watches", share)


def audience_cube(star: StarSchema) -> DataFrame:
    """Compute totals and exact distinct viewer counts for every subset of genre, region and age group.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for region and 1 for age group.
    A viewer has one region and one age group, so viewer counts are additive across those dimensions;
    only genre needs a per-viewer rollup.
    """
    measures = ("watches", "completed_count", "total_mins")
    sessions = star.watch_sessions.select(
        "user_id", "movie_id", "completed", "watch_duration_mins"
    )
    enriched = maybe_repartition(
        with_genre(filter_not_null(sessions, "user_id"), star.movies),
        estimate_num_partitions(sessions),
        "user_id",
    )
    # Unlike grouping sets, explode preserves the partitioning by user_id.
    per_viewer = (
        enriched.withColumn("all_genres", explode(lit([0, 1])))
        .withColumn("genre", when(col("all_genres") == 0, col("genre")))
        .groupBy("user_id", "all_genres", "genre")
        .agg(*build_session_aggregates("watches"))
    )
    genre_keys = ["all_genres", "genre"]
    grouping_sets = [
        [*genre_keys, *AUDIENCE_COLUMNS],
        [*genre_keys, "region"],
        [*genre_keys, "age_group"],
        genre_keys,
    ]
    return (
        per_viewer.join(star.users, "user_id")
        .groupBy(*genre_keys, *AUDIENCE_COLUMNS)
        .agg(*sums(*measures), F.count("*").alias("viewers"))
        .groupingSets(grouping_sets, *genre_keys, *AUDIENCE_COLUMNS)
        .agg(grouping_id().alias("left_out"), *sums(*measures, "viewers"))
        .withColumn("level", (col("all_genres") * 4 + col("left_out")).cast("int"))
        .select("level", "genre", *AUDIENCE_COLUMNS, *measures, "viewers")
    )


def weekday_hour_heatmap(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Count sessions per region in all 168 cells of weekday and stored ``watch_hour``, including zeros."""
    hour_of_week = F.weekday(col("watched_at").cast("date")) * HOURS_PER_DAY + col(
        "watch_hour"
    )
    session_cells = (
        filter_not_null(sessions, "watched_at")
        .filter(col("watch_hour").between(0, HOURS_PER_DAY - 1))
        .select("user_id", hour_of_week.alias("cell"))
    )
    all_cells = sequence(lit(0), lit(len(WEEKDAYS) * HOURS_PER_DAY - 1))
    weekday = (col("cell") / HOURS_PER_DAY).cast("int")
    session_count = coalesce(col("grid")[col("cell")], lit(0))
    return (
        lookup_join(session_cells, users.select("user_id", "region"), "user_id")
        .groupBy("region", "cell")
        .count()
        .groupBy("region")
        .agg(
            map_from_entries(collect_list(struct("cell", "count"))).alias("grid"),
            F.sum("count").alias("total"),
        )
        .withColumn("cell", explode(all_cells))
        .select(
            "region",
            get(lit(list(WEEKDAYS)), weekday).alias("watch_day"),
            (col("cell") % HOURS_PER_DAY).alias("watch_hour"),
            session_count.alias("sessions"),
            (session_count / col("total")).alias("share"),
        )
    )


def run_top_films_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most watched films for each region and age group."""
    return get_top_films_by_audience(read_star(spark, data_dir))


def run_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing by genre, region and age group at every rollup level."""
    return audience_cube(read_star(spark, data_dir))


def run_weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's sessions for every hour of the week."""
    return weekday_hour_heatmap(*read_tables(spark, data_dir, WATCH_SESSIONS, USERS))
