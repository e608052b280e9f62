"""Change detection between an incoming batch and an existing table.

The existing rows are first filtered to the incoming keys, so a batch small enough to broadcast never
shuffles the existing table. Larger batches are joined in partitions of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from matinee.operators.sizing import maybe_repartition, estimate_num_partitions
from matinee.operators.skew import get_broadcast_threshold

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
_KEY_BYTES = 16


def _find_matching_rows(
    existing: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, int | None]:
    """Return the ``semi_join_on_key`` result and its partition count, or None if not repartitioned by key."""
    keys = incoming.select(key)
    min_key, max_key, num_keys = keys.agg(F.min(key), F.max(key), count(key)).first()
    in_range = existing.filter(col(key).between(lit(min_key), lit(max_key)))
    if num_keys * _KEY_BYTES <= get_broadcast_threshold(keys.sparkSession):
        return in_range.join(broadcast(keys), key, "left_semi"), None
    num_partitions = estimate_num_partitions(existing.select(key).union(keys))
    # Use an inner join: the optimiser would push a semi join or an anti join below the repartition.
    distinct_keys = maybe_repartition(keys, num_partitions, key).distinct()
    return (
        maybe_repartition(in_range, num_partitions, key).join(
            distinct_keys.hint("shuffle_hash") if num_partitions else distinct_keys, key
        ),
        num_partitions,
    )


def semi_join_on_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose integer key appears in ``incoming``.

    Only the incoming key range is scanned. When keys increase over time, Parquet statistics let the scan
    skip most of the existing table.
    """
    return _find_matching_rows(existing, incoming, key)[0]


def get_new_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    matched_keys, num_partitions = _find_matching_rows(
        existing.select(key), incoming, key
    )
    joined = maybe_repartition(incoming, num_partitions, key).join(
        matched_keys.withColumn("_seen", lit(True)), key, "left"
    )
    return joined.filter(col("_seen").isNull()).drop("_seen")


def with_previous(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Add ``previous`` to each incoming row: the existing row with the same unique key, or null if it is new."""
    matches, num_partitions = _find_matching_rows(existing, incoming, key)
    previous_rows = matches.select(key, struct("*").alias("previous"))
    return maybe_repartition(incoming, num_partitions, key).join(
        previous_rows, key, "left"
    )


def is_newer(version_col: str) -> Column:
    """Return true if a row has a higher version than ``previous``, or if either version is null."""
    return coalesce(col(version_col) > col("previous")[version_col], lit(True))


def derive_change_action(compare_cols: Sequence[str]) -> Column:
    """Derive a row's ``action``, keeping that of ``previous`` if it is set.

    Otherwise, mark new rows as inserted and changed rows as updated, using a null-safe comparison.
    """
    previous = col("previous")
    is_unchanged = struct(*compare_cols) == struct(
        *(previous[name].alias(name) for name in compare_cols)
    )
    return coalesce(
        previous["action"],
        when(previous.isNull(), INSERTED).when(~is_unchanged, UPDATED),
    )
