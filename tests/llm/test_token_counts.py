"""Test token counts against two reference unigram tokenizers that perform full tokenization."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers

from matinee.llm.queries import COUNTING_TOKENIZER, read, run_token_counts
from matinee.llm.token_counts import UnigramCounter, count_tokens
from matinee.llm.vocabulary import tokenizer_path
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter(Path(tokenizer_path(COUNTING_TOKENIZER)).read_bytes())


@pytest.fixture(scope="module")
def plain_count(counter):
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*reserved_tokens, *counter.scores.items()], 0, byte_fallback=True
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return lambda text: len(tokenizer.encode(text or "").ids)


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from([" ", "   ", "\n", "the", "ing", "▁", "🦓", "é"])
        | st.text(max_size=4)
    )
)
def test_count_matches_reference_tokenizer(counter, plain_count, parts):
    assert counter.count("".join(parts)) == plain_count("".join(parts))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁?", min_size=2, max_size=3),
        st.sampled_from([-0.5, -1.0, -1.5, -2.0]),
    ),
    st.text("ab ?", max_size=30),
)
def test_ties_and_consecutive_unknowns_match_sentencepiece(multichar_pieces, text):
    # The synthetic vocabulary has few distinct scores so that many segmentations tie.
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in {"a": -0.5, "b": -0.5, "▁": -0.5, **multichar_pieces}.items():
        model.pieces.add(piece=piece, score=score)
    model_bytes = model.SerializeToString()
    assert UnigramCounter(model_bytes).count(text) == len(
        SentencePieceProcessor(model_proto=model_bytes).encode(text)
    )


def test_counts_tokens_for_edge_case_rows(spark, plain_count):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "a b"),
        (3, "a b"),
        (4, prose(1, 50_000)),
        (5, "z" * 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    assert counts_df.columns == docs.columns
    expected = [(doc_id, plain_count(text)) for doc_id, text in rows]
    assert sort_rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(expected)
    assert (
        count_tokens(docs.limit(0), tokenizer_path(COUNTING_TOKENIZER)).collect() == []
    )


def test_query_matches_unigram_counts_and_approximates_bpe(
    spark, small_dir, plain_count
):
    texts = dict(
        collect_rows(read(spark, small_dir, "documents").select("doc_id", "text"))
    )
    counts = dict(collect_rows(run_token_counts(spark, small_dir)))
    assert counts == {doc_id: plain_count(text) for doc_id, text in texts.items()}
    bpe_token_ids = SentencePieceProcessor(
        model_file=tokenizer_path(COUNTING_TOKENIZER)
    ).encode(list(texts.values()))
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.05)
