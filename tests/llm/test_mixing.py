"""Test source mixing against per-source targets from an iterative reference allocation."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from matinee.llm.mixing import assign_cyclic_weights, plan_mix
from matinee.llm.queries import read, run_source_mix
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import documents, prose, table, with_conflicting_columns


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def assert_reaches_targets(usage, rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        num_words = len((text or "").encode().split())
        sizes[source], max_doc_sizes[source] = sizes[source] + num_words, max(
            max_doc_sizes[source], num_words
        )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_expected_targets(
        sizes,
        {source: n % 3 + 1 for n, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    usage_rows = collect_rows(usage)
    assert Counter(row[0] for row in usage_rows) == Counter(row[0] for row in rows)
    for _, size, source_size, target, num_words, source in usage_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert num_words in (0, size, 2 * size, 3 * size)
        sampled_words[source] += num_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )
    assert abs(sampled_words.total() - sizes.total()) <= max(max_doc_sizes.values()) / 2
    return targets


@pytest.fixture(scope="module")
def uneven_rows():
    """Rows with skewed sources: one dominant, two too small for their weight, one with no words and one null."""
    rng = random.Random(1)
    sources = (
        ["hot"] * 1500 + ["Zeta"] * 300 + ["tiny"] * 4 + ["été"] * 130 + [None] * 200
    )
    rows = [
        (doc_id, prose(doc_id, rng.randrange(12)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "void"),
        (None, "without an id", "hot"),
        (-2, prose(0, 150), "hot"),
    ]


def test_every_prefix_of_mix_preserves_source_proportions(spread, uneven_rows):
    docs = with_conflicting_columns(
        documents(spread, [*uneven_rows, *uneven_rows[:9]]), "mix_offset", "target"
    )
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    targets = assert_reaches_targets(mix.usage(), uneven_rows)

    mixed_docs = mix.apply(docs)
    cumulative_words = Counter()
    assert mixed_docs.columns == docs.columns
    for text, source, offset in collect_rows(
        mixed_docs.select("text", "source", "mix_offset")
    ):
        assert offset == cumulative_words.total()
        assert (
            abs(
                cumulative_words[source]
                - offset * targets[source] / sum(targets.values())
            )
            < 200
        )
        cumulative_words[source] += len(text.encode().split())
    assert cumulative_words == Counter(
        dict(collect_rows(mix.usage().groupBy("source").sum("taken")))
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, spread, uneven_rows
):
    def sample_docs(session, rows, seed):
        weights = table(
            session,
            [("hot", 1.0), (None, 0.0)],
            source=pa.string(),
            weight=pa.float64(),
        )
        usage = plan_mix(
            documents(session, rows), weights, budget_share=0.25, seed=seed
        ).usage()
        return sort_rows(usage.filter("taken > 0").select("doc_id", "source"))

    baseline = sample_docs(spark, uneven_rows, 1)
    assert (
        baseline
        == sample_docs(spread, uneven_rows[::-1], 1)
        != sample_docs(spark, uneven_rows, 2)
    )
    assert {source for _, source in baseline} == {"hot"}


def test_source_mix_query_reaches_targets(spark, medium_dir):
    rows = collect_rows(
        read(spark, medium_dir, "documents").select("doc_id", "text", "source")
    )
    assert_reaches_targets(run_source_mix(spark, medium_dir), rows)


@pytest.mark.parametrize(
    "rows, usage", [([], []), ([(1, "", None)], [(1, 0, 0, 0.0, 0, None)])]
)
def test_samples_nothing_when_corpus_has_no_words(spark, rows, usage):
    docs = documents(spark, rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1,)))
    assert (collect_rows(mix.usage()), mix.apply(docs).collect()) == (usage, [])
