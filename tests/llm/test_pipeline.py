"""Test that each corpus pipeline stage applies its transformation to the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, inline

import corpus_pipeline
from matinee.llm.queries import read
from matinee.llm.steps import saved
from tests.comparing import collect_rows
from tests.llm.corpora import documents, table, with_conflicting_columns

JUNK, COPY, NEAR_COPY, QUOTING = range(9001, 9005)


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the pipeline input, with a few synthetic documents added, and the output of each stage."""
    docs = read(spark, medium_dir, "documents")
    high_quality_df = docs.join(
        read(spark, medium_dir, "labels").filter("quality = 1"), "doc_id"
    )
    (longest_text,) = high_quality_df.orderBy(desc("n_chars")).select("text").first()
    words = longest_text.split(" ")
    quoting_text = " ".join([*words[300:100:-1], *words[500:560], *words[900:700:-1]])
    synthetic_rows = [
        (JUNK, "BUY!! NOW!! " * 200),
        (COPY, longest_text),
        (NEAR_COPY, f"{longest_text} too"),
        (QUOTING, quoting_text),
    ]
    edge_case_rows = [
        (9005, None),
        (9006, ""),
        synthetic_rows[-1],
        (None, " ".join(words[1500:1000:-1])),
    ]
    docs = docs.unionByName(
        documents(spark, synthetic_rows + edge_case_rows), allowMissingColumns=True
    )
    stage_dfs = [with_conflicting_columns(docs)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(saved(stage(spark, stage_dfs[-1], medium_dir), name))
    return stage_dfs


def collect_texts_by_doc_id(docs) -> dict:
    return dict(collect_rows(docs.select("doc_id", "text")))


def test_all_stages_except_last_preserve_schema(stages):
    assert all(docs.dtypes == stages[0].dtypes for docs in stages[:-1])


def test_quality_filter_drops_junk_and_keeps_high_quality_text(
    spark, medium_dir, stages
):
    retained_ids = collect_texts_by_doc_id(stages[1]).keys()
    assert retained_ids & {JUNK, 9005, 9006, COPY, QUOTING, None} == {
        COPY,
        QUOTING,
        None,
    }
    confusion = Counter(
        (label, doc_id in retained_ids)
        for doc_id, label, _ in collect_rows(read(spark, medium_dir, "labels"))
    )
    assert (
        confusion[1, True] > 30 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_removes_exact_and_near_duplicates(stages):
    before = collect_texts_by_doc_id(stages[1])
    after = collect_texts_by_doc_id(stages[2])
    assert after.items() < before.items() and not after.keys() & {COPY, NEAR_COPY}
    assert (
        stages[2].count() == len(set(after.values())) > 0.95 * len(set(before.values()))
    )


def test_removes_duplicate_passage(stages):
    before = collect_texts_by_doc_id(stages[2])
    after = collect_texts_by_doc_id(stages[3])
    assert (
        before.keys() == after.keys()
        and stages[3].filter("n_chars <> length(text)").isEmpty()
    )
    assert len(before[QUOTING].split(" ")) - len(after[QUOTING].split(" ")) in range(
        58, 64
    )


def test_mixing_resamples_documents_and_packing_includes_every_sample(stages):
    sample_counts = Counter(
        doc_id for (doc_id,) in collect_rows(stages[4].select("doc_id"))
    )
    assert collect_texts_by_doc_id(stages[4]).items() < collect_texts_by_doc_id(
        stages[3]
    ).items() and set(sample_counts.values()) == {1, 2, 3}
    first_pieces_df = stages[5].select(inline("pieces")).filter("start = 0")
    assert (
        Counter(doc_id for (doc_id,) in collect_rows(first_pieces_df.select("doc_id")))
        == sample_counts
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
