"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from matinee.llm.chats import format_chats
from matinee.llm.descent import cluster_embeddings
from matinee.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from matinee.llm.nearest import find_nearest_neighbours
from matinee.llm.packing import pack_sequences, build_piece_index
from matinee.llm.quality import fit_quality
from matinee.llm.repeats import mark_repeats, remove_spans
from matinee.llm.simhash import find_near_duplicate_groups
from matinee.llm.token_counts import count_tokens
from matinee.llm.toxicity import fit_toxicity
from matinee.llm.vocabulary import tokenizer_path

DECISION_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_default_sequences(docs: DataFrame) -> DataFrame:
    return pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, fit_fn: Callable, is_held_out: Column
) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    model = fit_fn(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def run_harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    return build_piece_index(pack_default_sequences(read(spark, data_dir, "documents")))


def run_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and cluster within its label, at a cosine similarity threshold of 0.98."""
    return cluster_embeddings(read(spark, data_dir, "embeddings"), within="label")


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels."""
    return _fit_and_predict(spark, data_dir, fit_toxicity, in_fold(1, 3))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    token_counts = count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return token_counts.select("doc_id", "n_tokens")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document when source weights cycle through 1, 2 and 3."""
    return plan_default_mix(read(spark, data_dir, "documents")).usage()


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans of 50+ bytes duplicated from earlier ones, and hash the remaining text."""
    spans = col("repeated_spans")
    text = coalesce("text", lit(""))
    removed_bytes = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return mark_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(text, spans), 256).alias("kept_sha256"),
    )


def run_chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping duplicates and prefixes of other conversations."""
    return format_chats(read(spark, data_dir, "conversations"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels."""
    return _fit_and_predict(spark, data_dir, fit_quality, in_fold(2, 4))
