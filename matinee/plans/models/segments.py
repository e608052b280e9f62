"""Segment viewers by genre distribution using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from matinee.functions.draws import DEFAULT_SEED
from matinee.operators.ranking import number_sorted
from matinee.operators.skew import lookup_join
from matinee.plans.viewing import filter_not_null, with_genre, deduplicate_sessions
from matinee.schemas import MOVIES, WATCH_SESSIONS
from matinee.sources.scratch import materialise, allocate_scratch_folder
from matinee.sources.tables import read_tables


def compute_genre_shares(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each watched genre's ``share`` of a viewer's total ``sessions``."""
    return (
        with_genre(
            deduplicate_sessions(sessions, ["user_id", "movie_id"]),
            filter_not_null(movies, "genre"),
            sessions,
        )
        .groupBy("user_id", "genre")
        .count()
        .withColumn("sessions", F.sum("count").over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            "sessions",
            "genre",
            (col("count") / col("sessions")).alias("share"),
        )
    )


def _build_sparse_vectors(genre_shares: DataFrame) -> DataFrame:
    """Encode each viewer's genre shares as a sparse ``features`` vector."""
    genre_index = number_sorted(
        genre_shares.select("genre").distinct().orderBy("genre"), "number"
    )
    entry = struct((col("number") - 1).cast("int").alias("index"), "share")
    grouped = lookup_join(genre_shares, genre_index, "genre").groupBy("user_id")
    entries = sort_array(collect_list(entry))
    # No SQL function builds a sparse vector, so write the underlying struct and read it back as VectorUDT.
    vector_struct = struct(
        lit(0), lit(genre_index.count()), entries["index"], entries["share"]
    )
    serialised_vector = vector_struct.cast(VectorUDT.sqlType().simpleString()).alias(
        "features"
    )
    scratch_path = allocate_scratch_folder(genre_shares.sparkSession, "vectors")
    grouped.agg(serialised_vector).write.parquet(scratch_path)
    schema = StructType().add("user_id", "long").add("features", VectorUDT())
    return genre_shares.sparkSession.read.schema(schema).parquet(scratch_path)


def segment_viewers(
    sessions: DataFrame,
    movies: DataFrame,
    num_segments: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each viewer to a ``segment`` and compute the Euclidean ``distance`` to its centroid."""
    genre_shares = materialise(compute_genre_shares(sessions, movies), "mixes")
    if genre_shares.isEmpty():
        assignments = genre_shares.withColumn("segment", lit(0))
    else:
        viewer_features = _build_sparse_vectors(genre_shares)
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        assignments = kmeans.fit(viewer_features).transform(viewer_features)
    members = materialise(
        genre_shares.join(assignments.select("user_id", "segment"), "user_id"),
        "segments",
    )

    # Each viewer's shares sum to 1, so the sum of shares in a segment equals its viewer count.
    share = col("share")
    mean = col("mean")
    segment_window = Window.partitionBy("segment")
    centroids = (
        members.groupBy("segment", "genre")
        .agg((F.sum(share) / F.sum(F.sum(share)).over(segment_window)).alias("mean"))
        .withColumn("square_from_zero", F.sum(mean * mean).over(segment_window))
    )
    squared_distance = F.round(
        F.max("square_from_zero") + F.sum(share * (share - 2 * mean)), 14
    )
    return (
        lookup_join(members, materialise(centroids, "means"), ["segment", "genre"])
        .groupBy("user_id", "sessions", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )


def run_viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into at most eight segments by the genres they watch."""
    return segment_viewers(*read_tables(spark, data_dir, WATCH_SESSIONS, MOVIES))
