"""Deterministic random sampling, where each value is a pure function of a seed, a salt and a row's key.

Unlike ``rand``, the result does not depend on partitioning or row order, so a retried task, a later run
and any other tool with MD5 all get the same value. Use a different salt for each column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    conv,
    get,
    lit,
    md5,
    shiftright,
    substring,
)

from matinee.functions.labels import first_match

DEFAULT_SEED = 42


def seeded_hash(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 32 bits of the MD5 of ``seed:salt:key``. A null key is treated as an empty string."""
    hash_input = concat_ws("", lit(f"{seed}:{salt}:"), key.cast("string"))
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint")


def uniform_index(hash_value: Column, num_choices: int) -> Column:
    """Scale a 32-bit hash to ``0 .. num_choices - 1``, as ``floor(hash_value * num_choices / 2**32)``."""
    if num_choices < 2**31:
        return shiftright(hash_value * num_choices, 32)
    return call_function(
        "div", hash_value.cast("decimal(10,0)") * num_choices, lit(2**32)
    )


def uniform_choice(hash_value: Column, values: Sequence[object]) -> Column:
    return get(lit(list(values)), uniform_index(hash_value, len(values)).cast("int"))


def weighted_index(hash_value: Column, weights: Sequence[int]) -> Column:
    """Sample an index into ``weights`` with probability proportional to its weight."""
    sample = uniform_index(hash_value, sum(weights))
    return first_match(
        (sample < bound, index) for index, bound in enumerate(accumulate(weights))
    )


def bernoulli(hash_value: Column, probability: Column) -> Column:
    return hash_value / 2**32 < probability
