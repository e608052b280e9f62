"""Test that sequence packing preserves the exact tokens of every document."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import vocabulary
from matinee.llm.packing import Piece, pack_harmonic_bins, pack_sequences, piece_lengths
from matinee.llm.queries import PACKING_TOKENIZER, read, run_harmonic_packing
from matinee.llm.vocabulary import TextEncoder, tokenizer_path
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "it's",
    "'",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "ΟΔΟΣ",
    "İ",
    "12",
    "e",
]
EDGE_CASE_FRAGMENTS += [
    "<|ENDOFTEXT|>",
    "Word",
    "J",
    "\u030c",
    "S",
    "É",
    ".",
    ",",
    "!!",
    "%",
]


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_WORDS", 20)
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert actual == [encode_token_ids(reference_tokenizer, text) for text in texts]

    assert_encodings_match()


@given(
    st.integers(1, 20_000),
    st.sampled_from([64, 1000, 4096]),
    st.sampled_from([0, 0.04, 1]),
)
def test_piece_lengths_sum_to_token_count_and_fill_slots(num_tokens, capacity, slack):
    lengths = list(piece_lengths(num_tokens, capacity, slack))
    assert sum(lengths) == num_tokens and len(lengths) <= num_tokens // capacity + (
        1 if slack == 1 else 5
    )
    assert all(
        length >= (1 - slack) * (capacity // (capacity // length)) for length in lengths
    )


def test_bins_hold_fixed_count_per_size_class_and_mix_only_leftovers():
    lengths = [30, 60, 26, 50, 33, 45, 9, 40, 28]
    bins = pack_harmonic_bins(
        (Piece(None, 0, length, length, b"") for length in lengths), 100
    )
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [60],
        [30, 26, 33],
        [50, 45],
        [40, 28, 9],
    ]


def test_edge_case_documents_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 3000)),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, " \n"),
    ]
    rows += [(doc_id, prose(doc_id, doc_id)) for doc_id in range(6, 60)]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "sequence_id")
    sequences = collect_rows(
        pack_sequences(
            docs, tokenizer_path(PACKING_TOKENIZER), 2, capacity=128, pad_id=7
        )
    )
    assert len({sequence_id for sequence_id, _, _ in sequences}) == len(sequences)

    actual = []
    for _, token_bytes, pieces in sequences:
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        offset = 0
        for piece in pieces:
            assert piece["offset"] == offset
            indexed_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            actual += [(piece["doc_id"], *token) for token in indexed_tokens]
            offset += piece["length"]
        assert offset <= 128 and ids[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (128 - offset)
        )
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_token_ids(tokenizer, text), 2])
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_packing_query_indexes_every_token_with_little_padding(
    spark, medium_dir, tokenizer
):
    texts = collect_rows(read(spark, medium_dir, "documents").select("doc_id", "text"))
    ids_by_doc = {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        for doc_id, text in texts
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, crc, num_tokens, sequence_id, _ in sorted(
        collect_rows(run_harmonic_packing(spark, medium_dir))
    ):
        assert (start, num_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert crc == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.98 * 4096 * len(sequence_lengths)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(
            documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 2
        ).collect()
        == []
    )
