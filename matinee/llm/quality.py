"""Score text quality by comparing compressed sizes under dictionaries trained on good and bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from matinee.llm.examples import (
    EXAMPLES_PER_CLASS,
    Calibration,
    fit_calibration,
    sample_labelled_examples,
)

DICTIONARY_BYTES = 2**18
BLOCKS_PER_DICTIONARY = 8192

# Compress in blocks, since back-references within a long text soon outweigh any dictionary.
_BLOCK_BYTES = 512
# In texts around this length, a one-byte difference in compressed size is noise.
_SHORT_TEXT_BYTES = 200
_COMPRESSION_LEVEL = 3


def compressed_size_difference(
    text: Column, good_dict: bytes, bad_dict: bytes
) -> Column:
    """Return the full text's compressed size with ``bad_dict`` minus its size with ``good_dict``."""

    def build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
        )

    @arrow_udf("long")
    def bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_good = build_compressor(good_dict).compress
        compress_bad = build_compressor(bad_dict).compress

        def compute_size_difference(data: bytes) -> int:
            blocks = (
                data[start : start + _BLOCK_BYTES]
                for start in range(0, len(data), _BLOCK_BYTES)
            )
            return sum(
                len(compress_bad(block)) - len(compress_good(block)) for block in blocks
            )

        for texts in batches:
            yield pa.array(
                [compute_size_difference(text.as_py() or b"") for text in texts],
                pa.int64(),
            )

    return bytes_saved(text.cast("binary"))


def _compression_features(
    text: Column, good_dict: bytes, bad_dict: bytes
) -> list[Column]:
    """Return the percentage size difference and a term that shrinks short texts' scores to a fitted prior."""
    smoothed_length = coalesce(octet_length(text), lit(0)) + _SHORT_TEXT_BYTES
    return [
        100 * compressed_size_difference(text, good_dict, bad_dict) / smoothed_length,
        _SHORT_TEXT_BYTES / smoothed_length,
    ]


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null or whitespace-only text scores 0."""
        features = _compression_features(
            text, self.good_dictionary, self.bad_dictionary
        )
        return when(
            text.rlike(r"\S"), self.calibration.probability(features)
        ).otherwise(0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = EXAMPLES_PER_CLASS,
) -> QualityModel:
    """Fit a quality model on at most ``per_class`` documents from each class in ``labels``: good (1), bad (0).

    Two thirds of the examples train the dictionaries and the rest calibrate the score. A class with no
    examples gets an empty dictionary; with no examples at all, texts score 0.5. Texts are deduplicated,
    null and conflicting labels are dropped, and other columns are ignored.
    """
    examples = sample_labelled_examples(docs, labels, label, per_class)
    is_calibration = col("fold") == 0
    good_dict, bad_dict = (
        _train_dictionary(examples.filter(~is_calibration & (col("label") == value)))
        for value in (1, 0)
    )
    calibration_set = examples.filter(is_calibration & col("text").rlike(r"\S"))
    return QualityModel(
        good_dict,
        bad_dict,
        fit_calibration(
            calibration_set.select(
                "label", *_compression_features(col("text"), good_dict, bad_dict)
            )
        ),
    )


def _train_dictionary(examples: DataFrame) -> bytes:
    """Train a dictionary on at most ``BLOCKS_PER_DICTIONARY`` blocks, sampled about evenly across texts."""
    start = explode(sequence(lit(1), length("data"), lit(_BLOCK_BYTES)))
    blocks = (
        examples.filter(col("text") != "")
        .select(col("text").cast("binary").alias("data"))
        .withColumn("start", start)
        .withColumn("block", substring("data", col("start"), _BLOCK_BYTES))
        .groupBy("block")
        .agg(F.min(crc32("block") * length("data")).alias("lot"))
    )
    samples = (
        blocks.orderBy("lot", "block")
        .limit(BLOCKS_PER_DICTIONARY)
        .toArrow()["block"]
        .to_pylist()
    )
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()
