"""Hot key detection and data skew mitigation."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from matinee.operators.sizing import (
    maybe_repartition,
    get_shuffle_partitions,
    estimate_num_partitions,
)

# A key is hot once it would fill more than a quarter of an average shuffle partition, unless it has
# so few rows that splitting them would cost more than it saves.
SPLITS_PER_PARTITION = 4
MIN_HOT_KEY_ROWS_CONF = ("spark.matinee.smallestHotGroup", "10000")
# Keys are counted in a sample, sized so that the smallest hot key has about this many rows.
_SAMPLED_ROWS = 100


class HotKeys:
    """The hot values of the given key columns of ``df``, estimated on first use and cached.

    Keys are stored as hashes, which handles both nulls and composite keys. A hash collision only
    splits a group unnecessarily. A DataFrame small enough to broadcast has no hot keys.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self.keys = keys
        self._all_columns = df
        self._rows = df.select(*keys)

    @cached_property
    def _pieces_by_hash(self) -> dict[int, int]:
        """The number of salt buckets for each hot key hash.

        Fewer than ``num_splits`` keys can each hold more than ``1 / num_splits`` of the rows, so the
        collected result is bounded by the partition count, regardless of key cardinality.
        """
        if fits_broadcast(self._all_columns):
            return {}
        conf = self._rows.sparkSession.conf
        partitions = max(
            get_shuffle_partitions(self._rows.sparkSession),
            estimate_num_partitions(self._all_columns) or 1,
        )
        num_splits = SPLITS_PER_PARTITION * partitions
        sample = self._rows.sample(
            min(1.0, _SAMPLED_ROWS / int(conf.get(*MIN_HOT_KEY_ROWS_CONF))), seed=0
        )
        key_counts = sample.groupBy(self._hash().alias("hash")).agg(
            count("*").alias("size")
        )
        load = col("size") / key_counts.agg(F.sum("size")).scalar() * num_splits
        hot_keys = (
            key_counts.filter(
                col("size") >= _SAMPLED_ROWS - 3 * math.sqrt(_SAMPLED_ROWS)
            )
            .select(load.alias("load"), "hash")
            .filter(col("load") > 1)
        )
        return {row.hash: math.ceil(row.load) for row in hot_keys.collect()}

    def __bool__(self) -> bool:
        return bool(self._pieces_by_hash)

    def _hash(self) -> Column:
        # Cast first: hashes depend on the data type, which may differ on the other side of a join.
        return xxhash64(*(col(key).try_cast(dtype) for key, dtype in self._rows.dtypes))

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of salt buckets for each row's key: 1 unless the key is hot."""
        if not self:
            return df.withColumn("_pieces", lit(1))
        arrow_table = pa.table(
            list(zip(*self._pieces_by_hash.items())), ["_hash", "_pieces"]
        )
        salt_counts = broadcast(df.sparkSession.createDataFrame(arrow_table))
        return (
            df.join(salt_counts, self._hash() == col("_hash"), "left")
            .drop("_hash")
            .fillna(1, "_pieces")
        )


def apply_by_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    in_ranges: bool = False,
    growth: float = 1,
) -> DataFrame:
    """Apply a per-key transform separately to regular and hot keys, and union the results.

    Regular keys are repartitioned in a single shuffle, which all later aggregations and windows on the
    key reuse. Hot keys stay distributed, and the transform's second argument tells it to keep them so.
    The partition count scales with input size times ``growth``, the transform's row expansion factor.
    ``in_ranges`` selects range partitioning instead of hash partitioning.
    """
    hot_keys = HotKeys(df, key)
    tagged = hot_keys.with_pieces(df)
    is_hot = col("_pieces") > 1
    regular = tagged.filter(~is_hot).drop("_pieces")
    num_partitions = estimate_num_partitions(df, growth)
    repartition = regular.repartitionByRange if in_ranges else regular.repartition
    regular = transform(
        repartition(num_partitions, key) if num_partitions else repartition(key), False
    )
    return (
        regular.unionByName(transform(tagged.filter(is_hot).drop("_pieces"), True))
        if hot_keys
        else regular
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def _row_fingerprint(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries and can separate exact duplicates.

    Row position is deterministic when reading directly from files. After a shuffle, only the
    partition id is.
    """
    has_stable_order = (
        df.inputFiles() and "Exchange" not in df._jdf.queryExecution().simpleString()
    )
    return F.hash(
        *df.columns,
        monotonically_increasing_id() if has_stable_order else spark_partition_id(),
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per join key.

    A dimension within the broadcast threshold is broadcast. Otherwise each hot key, including null,
    is salted across several partitions, and only the dimension rows of hot keys are replicated.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. To avoid computing the facts twice,
    pass ``skew``: either their hot keys or a cheaper DataFrame with the same key distribution.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)

    hot_keys = (
        skew
        if isinstance(skew, HotKeys)
        else HotKeys(facts if skew is None else skew, *keys)
    )
    partitions = estimate_num_partitions(facts)

    def shuffle_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return maybe_repartition(left, partitions, *keys).join(
            maybe_repartition(right, partitions, *keys), keys, how
        )

    if not hot_keys:
        return shuffle_join(facts, dimension, keys)

    salted = hot_keys.with_pieces(facts.withColumn("_salt", _row_fingerprint(facts)))
    salt_values = explode(sequence(lit(0), col("_pieces") - 1))
    replicated_dim = hot_keys.with_pieces(dimension).withColumn("_salt", salt_values)
    joined = shuffle_join(
        salted.withColumn("_salt", pmod("_salt", "_pieces")),
        replicated_dim,
        [*keys, "_salt"],
    )
    return joined.drop("_salt", "_pieces")
