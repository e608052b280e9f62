"""Mask usernames and timestamps in shared data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.draws import DEFAULT_SEED, seeded_hash, uniform_index
from matinee.functions.labels import user_label
from matinee.functions.times import minutes, timestamp_text
from matinee.schemas import USERS, WATCH_SESSIONS
from matinee.sources.tables import read_table


def mask_usernames(users: DataFrame) -> DataFrame:
    """Replace each username with a label derived from the user id."""
    label = user_label(col("user_id")).alias("label")
    return users.select("user_id", label, "age_group", "region")


def shift_session_times(
    sessions: DataFrame, max_days: int = 90, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift timestamps back by a fixed per-user offset, preserving the gaps between a user's sessions.

    Anyone who knows the seed can undo the shift, so use a secret seed for production exports.
    """

    def draw_offset(salt: str, num_values: int) -> Column:
        return uniform_index(seeded_hash(col("user_id"), salt, seed), num_values)

    offset_hours = draw_offset("days", max_days + 1) * 24 + draw_offset("hours", 24)
    shifted = col("watched_at") - minutes(
        offset_hours * 60 + draw_offset("minutes", 60)
    )
    return sessions.select(
        "session_id", "user_id", timestamp_text(shifted).alias("shifted_at")
    )


def run_user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with masked usernames."""
    return mask_usernames(read_table(spark, data_dir, USERS))


def run_shift_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with masked timestamps."""
    return shift_session_times(read_table(spark, data_dir, WATCH_SESSIONS))
