"""Shared helpers for validating embeddings and normalising them for cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from matinee.operators.arrays import flatten_lists
from matinee.operators.ranking import first_per_key


def filter_valid_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``, keeping the ``embedding`` that sorts first.

    A row is invalid if its id is null, or its embedding is null, empty, all zeros, or has a null or
    non-finite component.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_df = vectors.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding", *extra_cols
    )
    return first_per_key(valid_df, ["vec_id"], ["embedding", *extra_cols])


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of the same dimension to a matrix with one row per vector."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return flatten_lists(embeddings)[0].reshape(len(embeddings), -1)


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, so that dot products are cosine similarities."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=-1, keepdims=True))


def iter_unit_vectors_by_key(
    keys: np.ndarray, embeddings: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each key with its row indices and unit vectors. Dimensions must match within a key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, indices in zip(unique_keys.tolist(), np.split(order, starts[1:])):
        yield key, indices, l2_normalise(as_matrix(embeddings.take(indices)))
