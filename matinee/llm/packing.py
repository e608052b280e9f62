"""Pack tokenised documents into training sequences using harmonic bin packing.

A piece longer than ``capacity / (k + 1)`` and no longer than ``capacity / k`` is in size class ``k``, and
a sequence of that class holds ``k`` pieces (Lee and Lee, "A simple on-line bin-packing algorithm",
1985). A piece's placement does not depend on the lengths of other pieces, so each task packs its
partition in a streaming pass, with one open sequence per class and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.steps import broadcast_per_worker
from matinee.llm.vocabulary import ID_BYTES, TextEncoder

SEQUENCE_LENGTH = 4096
MAX_PADDING_FRACTION = 0.04

_SEQUENCES_PER_BATCH = 128
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(
    num_tokens: int, capacity: int, max_padding_fraction: float
) -> Iterator[int]:
    """Yield piece lengths for a document so that no slot is more than ``max_padding_fraction`` padding.

    A remainder that would exceed the limit is split to fill a slot of the next size class exactly,
    which leaves a much shorter remainder.
    """
    while num_tokens:
        size_class = capacity // num_tokens
        fits = size_class and num_tokens >= (1 - max_padding_fraction) * (
            capacity // size_class
        )
        length = num_tokens if fits else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield each size class's bins as they fill, then pack the remaining pieces first-fit decreasing."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    remaining = sorted(
        chain.from_iterable(open_bins.values()), key=lambda piece: -piece.length
    )
    while remaining:
        candidates = remaining
        remaining = []
        mixed_bin = []
        free_space = capacity
        for piece in candidates:
            if piece.length <= free_space:
                mixed_bin.append(piece)
                free_space -= piece.length
            else:
                remaining.append(piece)
        yield mixed_bin


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding_fraction: float = MAX_PADDING_FRACTION,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``token_ids`` and its document ``pieces``.

    ``eos_id`` is appended to each document's tokens, so a null or empty text yields only that id. Every
    row is a separate document, even if its id is duplicated or null. ``token_ids`` holds little-endian
    32-bit integers, padded to ``capacity`` unless the token count is a power of two. Each piece has
    ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens`` and ``offset`` (in the sequence).

    Other columns are ignored, and empty input returns no sequences.
    ``max_padding_fraction`` trades splits for padding: at 1, only documents longer than a sequence are split.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = broadcast_per_worker(docs.sparkSession, TextEncoder(tokenizer_json))
    eos_bytes, pad_bytes = (
        token_id.to_bytes(ID_BYTES, "little") for token_id in (eos_id, pad_id)
    )

    def tokenise_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
            ):
                ids += eos_bytes
                start, num_tokens = 0, len(ids) // ID_BYTES
                for length in piece_lengths(num_tokens, capacity, max_padding_fraction):
                    piece_token_ids = ids[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    yield Piece(doc_id, start, length, num_tokens, piece_token_ids)
                    start += length

    def build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
        piece_metadata, num_tokens = [], 0
        for piece in pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, num_tokens)
            )
            num_tokens += piece.length
        padding = (
            b"" if num_tokens.bit_count() == 1 else pad_bytes * (capacity - num_tokens)
        )
        ids = b"".join([*(piece.ids for piece in pieces), padding])
        return {"sequence_id": sequence_id, "token_ids": ids, "pieces": piece_metadata}

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            pack_harmonic_bins(tokenise_and_split(batches), capacity),
            TaskContext.get().partitionId() << 32,
        )
        while rows := [
            build_sequence_row(*sequence)
            for sequence in islice(sequences, _SEQUENCES_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with ``ids_crc32``, the checksum of its token ids as stored in the sequence."""
    start, size = ((col(name) * ID_BYTES).cast("int") for name in ("offset", "length"))
    checksum = crc32(substring("token_ids", start + 1, size)).alias("ids_crc32")
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
