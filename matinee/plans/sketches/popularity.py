"""Single-pass movie popularity estimates, with memory use independent of catalogue size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from matinee.functions.labels import TIER_QUANTILES, popularity_tier
from matinee.functions.times import month_start
from matinee.plans.viewing import filter_not_null
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.tables import read_table


def approx_popularity_tiers(movies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Assign each movie a tier using approximate quantiles with relative rank error ``1 / accuracy``."""
    (thresholds,) = movies.agg(
        percentile_approx("popularity", TIER_QUANTILES, accuracy)
    ).first()
    medium, high = thresholds or (None, None)
    dtype = movies.schema["popularity"].dataType
    return movies.select(
        "movie_id",
        "popularity",
        lit(medium).cast(dtype).alias("p33"),
        lit(high).cast(dtype).alias("p66"),
        popularity_tier(col("popularity"), medium, high).alias("popularity_tier"),
    )


def approx_most_watched(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all movies with at least ``min_share`` of a month's watches, and possibly some just below.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the rows. It is sized
    for an error of ``min_share / 10``, and the threshold is lowered by that to avoid false negatives.
    """
    max_error = min_share / 10
    num_counters = math.ceil(3.5 / max_error)
    k = math.ceil(1 / (min_share - 2 * max_error))
    top_k = call_function("approx_top_k", col("movie_id"), lit(k), lit(num_counters))
    return (
        filter_not_null(sessions, "movie_id", "watched_at")
        .groupBy(month_start(col("watched_at")).alias("month_start"))
        .agg(top_k.alias("leaders"), count("*").alias("month_watches"))
        .select(
            "month_start",
            inline("leaders").alias("movie_id", "watches"),
            "month_watches",
        )
        .filter(col("watches") >= (min_share - max_error) * col("month_watches"))
    )


def run_approx_popularity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity tiers from a quantile sketch when exact thresholds are not required."""
    return approx_popularity_tiers(read_table(spark, data_dir, MOVIES))


def run_approx_most_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with about one percent or more of a month's watches."""
    return approx_most_watched(read_table(spark, data_dir, WATCH_SESSIONS))
