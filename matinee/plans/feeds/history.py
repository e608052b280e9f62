"""Film attribute history across crawls: SCD Type 2 versions and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from matinee.functions.times import month_start
from matinee.operators.ranking import first_per_key
from matinee.operators.reshape import union_by_name
from matinee.operators.skew import lookup_join
from matinee.plans.viewing import filter_not_null, deduplicate_sessions
from matinee.schemas import FEED_PAGES, WATCH_SESSIONS
from matinee.sources.feeds import feed_records
from matinee.sources.scratch import allocate_scratch_folder
from matinee.sources.stored import StoredTable
from matinee.sources.tables import read_table, read_tables

TRACKED_COLUMNS = {"title": "string", "vote_average": "double"}
OBSERVATION_COLUMNS = {"movie_id": "bigint", "crawl_date": "date", **TRACKED_COLUMNS}
HISTORY_COLUMNS = {
    "movie_id": "bigint",
    "version": "int",
    **TRACKED_COLUMNS,
    "valid_from": "date",
    "valid_to": "date",
}


def extract_observations(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per film and crawl, keeping the first record across all feeds."""
    records = filter_not_null(feed_records(pages, ["id", *fields]), "id")
    deduplicated = first_per_key(
        records, ["id", "crawl_date"], ["response_id", "position"]
    )
    return deduplicated.select(col("id").alias("movie_id"), "crawl_date", *fields)


def _build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version for each change in a film's tracked columns, valid until the next."""
    film_window = Window.partitionBy("movie_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        observations.withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(film_window)),
        )
        .filter(~col("unchanged"))
        .withColumn("version", row_number().over(film_window))
        .withColumn("valid_to", lead("valid_from").over(film_window))
    )


def update_catalogue_history(pages: DataFrame, output_dir: str) -> DataFrame:
    """Merge whole crawls into the SCD Type 2 history of film titles and ratings, and return all versions.

    Observations are also stored, so a crawl can arrive late or be reprocessed after more of its pages
    have landed. Versions are recomputed from the earliest input crawl. ``valid_to`` is exclusive.
    """
    spark = pages.sparkSession
    crawl_date = col("crawl_date")
    observations = StoredTable(
        spark, f"{output_dir}/observations", OBSERVATION_COLUMNS, crawl_date
    )
    history = StoredTable(spark, f"{output_dir}/history", HISTORY_COLUMNS)
    (min_date,) = pages.agg(F.min(crawl_date)).first()
    if min_date is not None:
        observations.replace(
            extract_observations(pages, list(TRACKED_COLUMNS)),
            observations.partitions_of(pages),
        )
        prior_versions = history.read().filter(col("valid_from") < min_date)
        recent = (
            observations.read()
            .filter(crawl_date >= min_date)
            .withColumnRenamed("crawl_date", "valid_from")
        )
        history.replace(_build_scd2_versions(union_by_name([prior_versions, recent])))
    return history.read()


def sessions_with_rating_as_of(sessions: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each session to its film's rating and popularity from the latest crawl on or before its date.

    Observations in effect during a month are collected into one small array per film, so the join does
    not fan out and the sessions of a hot ``movie_id`` never need to be sorted in a single partition.
    """
    observation = struct("crawl_date", "vote_average", "popularity")
    last_month = lit(pages.agg(month_start(F.max("crawl_date"))).first()[0]).cast(
        "date"
    )
    next_crawl_date = lead("crawl_date").over(
        Window.partitionBy("movie_id").orderBy("crawl_date")
    )
    effective_months = sequence(
        month_start(col("crawl_date")), "until", expr("INTERVAL 1 MONTH")
    )
    monthly_observations = (
        extract_observations(pages, ["vote_average", "popularity"])
        .withColumn("until", coalesce(month_start(next_crawl_date), last_month))
        .withColumn("month", explode(effective_months))
        .groupBy("movie_id", "month")
        .agg(collect_list(observation).alias("timeline"))
    )
    join_month = least(month_start(col("watched_at")), last_month)
    watch_date = col("watched_at").cast("date")
    latest_observation = array_max(
        F.filter("timeline", lambda obs: obs["crawl_date"] <= watch_date)
    )
    deduplicated = deduplicate_sessions(sessions, [], ["movie_id", "watched_at"])
    keyed_sessions, hot_key_source = (
        df.withColumn("month", join_month) for df in (deduplicated, sessions)
    )
    return (
        lookup_join(
            keyed_sessions,
            monthly_observations,
            ["movie_id", "month"],
            "left",
            hot_key_source,
        )
        .withColumn("latest", latest_observation)
        .select(*deduplicated.columns, "latest.*")
    )


def run_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each film's title and rating history, with validity date ranges."""
    return update_catalogue_history(
        read_table(spark, data_dir, FEED_PAGES),
        allocate_scratch_folder(spark, "history"),
    )


def run_sessions_with_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sessions with point-in-time film scores, avoiding look-ahead bias."""
    return sessions_with_rating_as_of(
        *read_tables(spark, data_dir, WATCH_SESSIONS, FEED_PAGES)
    )
