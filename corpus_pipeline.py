"""Convert raw documents into packed training sequences in five stages, persisting a table between stages.

Every stage processes texts of any length without truncation and returns an empty table for empty input.
All but the last preserve their input columns, regardless of name.

Run it as ``spark-submit corpus_pipeline.py <input folder> <output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from matinee.llm.quality import fit_quality
from matinee.llm.queries import (
    DECISION_THRESHOLD,
    in_fold,
    read,
    plan_default_mix,
    pack_default_sequences,
)
from matinee.llm.repeats import remove_repeats
from matinee.llm.simhash import drop_near_duplicates
from matinee.llm.steps import saved
from matinee.session import build_session
from matinee.sources.scratch import discarding_scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. A quarter of the labels is held out.

    Null and blank texts are rejected. Duplicate rows and rows with a null id are scored like any other.
    """
    model = fit_quality(docs, read(spark, sf_dir, "labels").filter(~in_fold(2, 4)))
    return docs.filter(model.score(col("text")) >= DECISION_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping a single row with the smallest id in each SimHash cluster.

    Null and empty texts form one cluster. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    Every row is kept, even if its text becomes empty. Null texts and rows with a null id are unchanged.
    """
    deduplicated = remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return _restrict_to_input_columns(docs, deduplicated)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, and return them in training order.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count once.
    """
    return _restrict_to_input_columns(docs, plan_default_mix(docs).apply(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids, its pieces and their document ids.

    Each copy of a document is packed separately. A null or empty text yields only the end-of-text token.
    """
    return pack_default_sequences(docs).withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality_classifier", keep_good_text),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, which must also contain ``labels``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


def _restrict_to_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.drop(*set(result.columns) - set(docs.columns))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the training sequences, which must not exist"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with discarding_scratch(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
