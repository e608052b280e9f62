"""Convert a chat log into training texts, dropping snapshots that are prefixes of a longer conversation.

A service that logs the full history with each request stores a conversation once per turn. Every
conversation prefix gets a rolling hash, and a conversation is dropped if its own hash matches a proper
prefix of another one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    max_by,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from matinee.llm.steps import saved
from matinee.operators.running import assign_range_buckets, with_running_aggregates
from matinee.operators.skew import lookup_join

TURNS_PER_PART = 1024

_TURN_KEY = ["conv_id", "place"]
# Two independent 64-bit halves make up a rolling hash.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, so it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the ``start``
    and ``end`` character offsets (zero-based, end exclusive) of the trained role's messages, including the
    closing marker. A conversation longer than ``turns_per_part`` turns continues in parts 1, 2 and so on.

    Among identical conversations, the one with the smallest id is kept. Duplicate rows count once. Null
    turn numbers sort last, and ties are broken by MD5 digest. A null text is treated as empty, a null
    role becomes ``unknown``, and turns with a null ``conv_id`` are dropped.
    Texts are never truncated, other columns are ignored, and an empty log returns no rows.
    """
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    digest = unhex(md5(concat_ws(":", length(role), role, text)))
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"), "turn", digest.alias("digest")
    )
    messages = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )
    prefixes = _compute_prefix_hashes(messages.select(*_TURN_KEY).distinct())
    maximal = saved(_find_maximal_conversations(prefixes), "maximal")
    is_long = col("length") > turns_per_part
    # Only the text of long conversations is shuffled a second time, to assign part numbers.
    single_part = lookup_join(
        messages, maximal.filter(~is_long), "conv_id", "left_semi"
    ).withColumn("part", lit(0))
    part_lookup = lookup_join(
        prefixes, saved(maximal.filter(is_long), "long"), "conv_id", "left_semi"
    ).select(*_TURN_KEY, floor(col("position") / turns_per_part).alias("part"))
    multi_part = lookup_join(messages, saved(part_lookup, "parts"), _TURN_KEY)
    return _render(single_part, template).union(_render(multi_part, template))


def _turn_hash_term(half: str) -> Column:
    """Return the term that a turn XORs into one half of the rolling hash."""
    return xxhash64(lit(half), "position", "place.digest")


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's zero-based ``position`` and inclusive prefix hash, using evenly sized range buckets."""
    bucketed = assign_range_buckets(turns, _TURN_KEY, "slice")

    def add_running_aggregates(df: DataFrame, aggregates: dict) -> DataFrame:
        aggregated = with_running_aggregates(
            df, ["conv_id"], col("place"), col("slice"), aggregates
        )
        return aggregated.fillna(0, list(aggregates))

    with_position = add_running_aggregates(bucketed, {"position": (F.sum, lit(1))})
    preceding = add_running_aggregates(
        with_position, {half: (bit_xor, _turn_hash_term(half)) for half in _HASH_HALVES}
    )
    hashes = (
        col(half).bitwiseXOR(_turn_hash_term(half)).alias(half) for half in _HASH_HALVES
    )
    return saved(preceding.select(*_TURN_KEY, "position", *hashes), "beginnings")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` and the ``length`` of each distinct conversation that no other extends."""
    hashes = (max_by(half, "position").alias(half) for half in _HASH_HALVES)
    conversations = prefixes.groupBy("conv_id").agg(count("*").alias("length"), *hashes)
    deduplicated = conversations.groupBy(*_HASH_HALVES, "length").agg(
        F.min("conv_id").alias("conv_id")
    )
    # Materialise, or Spark pushes the join below the aggregation and sends all copies of a conversation to one task.
    deduplicated = saved(deduplicated, "conversations")
    # XORing a turn back out of its prefix hash gives the hash of the preceding prefix.
    preceding = prefixes.select(
        *(
            col(half).bitwiseXOR(_turn_hash_term(half)).alias(half)
            for half in _HASH_HALVES
        )
    )
    return deduplicated.join(
        preceding.distinct(), list(_HASH_HALVES), "left_anti"
    ).select("conv_id", "length")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(
        lit(template.opening), template.defuse(translate("role", "\n", " ")), lit("\n")
    )
    body = concat(template.defuse(col("text")), lit(f"{template.closing}\n"))
    is_trained_role = col("role") == template.trained_role
    turn = struct(
        "place",
        header.alias("header"),
        body.alias("body"),
        is_trained_role.alias("trained"),
    )
    parts = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_set(turn)).alias("turns")
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), (end - 1).alias("end"))
        )
        spans = when(turn["trained"], updated_spans).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    span_state = aggregate(
        "turns",
        struct(lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )
    texts = transform("turns", lambda turn: concat(turn["header"], turn["body"]))
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(texts, "").alias("text"),
        span_state["spans"].alias("trained_spans"),
    )
