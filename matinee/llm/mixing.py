"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for a few epochs. A document's
virtual finish time is its queue's cumulative word count, including that document, divided by the source's
target. Selecting documents by finish time until the budget is spent keeps every prefix of the mix in
proportion, to within one document per source (Demers, Keshav and Shenker, "Analysis and simulation of a
fair queueing algorithm", 1989).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from matinee.llm.steps import saved
from matinee.operators.ranking import first_per_key, number_sorted
from matinee.operators.running import assign_range_buckets, with_running_aggregates
from matinee.operators.skew import lookup_join

MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _source_key() -> Column:
    # Null struct fields compare as equal, so wrapping a source or id in a struct gives a null-safe join key.
    return struct("source").alias("queue")


def _document_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("version")).alias(
        "document"
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``weight_cycle`` over the sorted sources, nulls last."""
    sources = number_sorted(
        docs.select("source").distinct().orderBy(asc_nulls_last("source")), "place"
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source", weights[(col("place") - 1) % len(weight_cycle)].alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix: all ``documents`` with their sizes, and the ``draws`` sampled from them."""

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_words = self.draws.groupBy("document").agg(F.sum("size").alias("taken"))
        return self.documents.join(sampled_words, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "queue.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mix in order, including repeats, with each row's starting word offset as ``mix_offset``."""
        offsets = self.draws.groupBy("document").agg(
            collect_list("mix_offset").alias("offsets")
        )
        unique_docs = first_per_key(
            docs.select(_document_key(), struct("*").alias("row")),
            ["document"],
            ["document"],
        )
        sampled = unique_docs.join(offsets, "document").select(
            "row", explode("offsets").alias("offset")
        )
        row_with_offset = col("row").withField("mix_offset", col("offset"))
        return (
            sampled.select(row_with_offset.alias("row"))
            .select("row.*")
            .orderBy("mix_offset")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget_share`` of the total word count, allocated by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the
    other sources by weight. Documents are never split; the last is included if its midpoint is within budget.

    Null is treated as a regular source, and a source without a positive weight gets a target of 0. Texts
    with no words are never sampled. Rows are deduplicated by id, source and text. Ties in finish time
    go to the smaller id. Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = docs.select(
        _source_key(), _document_key(), word_count(col("text")).alias("size")
    ).distinct()
    shuffled = saved(
        doc_sizes.withColumn("lot", xxhash64("document", lit(seed))), "sizes"
    )
    sources = shuffled.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = saved(sources.join(source_weights, "queue", "left"), "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn(
        "target", _target_word_count(sources, budget, max_epochs)
    )

    queued = _with_running_word_count(
        shuffled.filter(col("size") > 0), ["queue"], "lot", "ahead"
    )
    epochs = (
        lookup_join(queued, sources.filter(col("target") > 0), "queue", skew=shuffled)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("ahead", col("ahead") + col("epoch") * col("source_size"))
    )
    finish_time = (col("ahead") + col("size")) / col("target")
    # Stop sampling a source once it reaches its target, even if other sources leave budget unused.
    scheduled = epochs.filter(col("ahead") < col("target")).select(
        "document", "size", finish_time.alias("finish")
    )
    draws = _with_running_word_count(scheduled, [], "finish", "mix_offset")
    within_budget = col("mix_offset") + col("size") / 2 <= budget
    return MixPlan(lookup_join(shuffled, sources, "queue"), draws.filter(within_budget))


def _with_running_word_count(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the total size of preceding documents, using range buckets so no source is summed in a single task."""
    bucketed = assign_range_buckets(df, [*keys, order_col, "document"], "slice")
    aggregates = {output_col: (F.sum, col("size"))}
    return with_running_aggregates(
        bucketed, keys, struct(order_col, "document"), col("slice"), aggregates
    ).fillna({output_col: 0})


def _target_word_count(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the word budget across sources by weighted water-filling, capping each at its limit.

    Sources saturate in order of limit divided by weight. Assuming the wrong number of saturated sources
    always underestimates the words per unit of weight, so the correct value is the maximum over all cases.
    """
    limit = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    weighted = sources.filter(weight.isNotNull()).withColumn("full_at", limit / weight)
    total_limit = weighted.agg(F.sum(limit)).scalar()
    suffix_sums = with_running_aggregates(
        assign_range_buckets(weighted, ["full_at", "queue"], "slice"),
        [],
        struct("full_at", "queue"),
        col("slice"),
        {"later_limits": (F.sum, limit), "later_weights": (F.sum, weight)},
        descending=True,
    ).fillna(0, ["later_limits", "later_weights"])
    remaining_budget = budget - (total_limit - limit - col("later_limits"))
    words_per_weight = suffix_sums.select(
        (remaining_budget / (weight + col("later_weights"))).alias("level")
    ).agg(F.max("level"))
    return least(
        limit, coalesce(weight * (words_per_weight.first()[0] or 0.0), lit(0.0))
    )
