"""Changes in each feed's chart rankings between consecutive crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, lead, posexplode, when

from matinee.operators.ranking import first_per_key, number_sorted
from matinee.operators.skew import lookup_join
from matinee.plans.viewing import filter_not_null
from matinee.schemas import FEED_PAGES
from matinee.sources.feeds import ORDER_IN_FEED, feed_records
from matinee.sources.scratch import materialise
from matinee.sources.tables import read_table

CHART_KEY = ("category", "crawl_date")


def compute_chart_ranks(pages: DataFrame) -> DataFrame:
    """Rank the distinct films in each feed and crawl by first occurrence, starting at 1."""
    records = filter_not_null(feed_records(pages, ["id"]), "id").withColumnRenamed(
        "id", "movie_id"
    )
    deduplicated = first_per_key(records, [*CHART_KEY, "movie_id"], ORDER_IN_FEED)
    ordered = deduplicated.orderBy(*CHART_KEY, *ORDER_IN_FEED).select(
        *CHART_KEY, "movie_id"
    )
    return number_sorted(ordered, "rank", CHART_KEY)


def feed_chart_moves(pages: DataFrame) -> DataFrame:
    """Classify each film as entered, left, up, down or same relative to the feed's previous chart."""
    ranks = compute_chart_ranks(pages)
    feed_window = Window.partitionBy("category").orderBy("crawl_date")
    charts = (
        ranks.select(*CHART_KEY)
        .distinct()
        .withColumn("has_earlier", lag("crawl_date").over(feed_window).isNotNull())
        .withColumn("next_date", lead("crawl_date").over(feed_window))
    )

    # Emit each rank as current for its own chart (except the feed's first) and as previous for the next.
    comparison_dates = array(when(col("has_earlier"), col("crawl_date")), "next_date")
    current_rank = col("chart_rank")
    previous_rank = col("previous_rank")
    return (
        lookup_join(ranks, materialise(charts, "charts"), CHART_KEY)
        .select(
            "category",
            "movie_id",
            "rank",
            posexplode(comparison_dates).alias("age", "day"),
        )
        .filter(col("day").isNotNull())
        .groupBy("category", col("day").alias("crawl_date"), "movie_id")
        .agg(
            F.max(when(col("age") == 0, col("rank"))).alias("chart_rank"),
            F.max(when(col("age") == 1, col("rank"))).alias("previous_rank"),
        )
        .withColumn(
            "move",
            when(previous_rank.isNull(), "entered")
            .when(current_rank.isNull(), "left")
            .when(current_rank < previous_rank, "up")
            .when(current_rank > previous_rank, "down")
            .otherwise("same"),
        )
    )


def run_feed_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's chart entries, exits and rank changes between crawls."""
    return feed_chart_moves(read_table(spark, data_dir, FEED_PAGES))
