"""Compute unigram tokenizer token counts without materialising the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from matinee.llm.steps import broadcast_per_worker

# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

# SentencePiece normalisation replaces each space with U+2581.
_WORD = re.compile("▁*[^▁]+|▁+")
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32


class _TokenCountCache(dict):
    """A bounded cache of token counts per word. Evicts the newest entries, as frequent words appear early."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self._count = count

    def __missing__(self, word: str) -> int:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self._count(word)
        if len(self) >= _REMEMBERED_WORDS:
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        return self.setdefault(word, self._count(word))


class UnigramCounter:
    """Count the tokens in the highest-scoring segmentation of a text under a SentencePiece vocabulary.

    Ties are broken in favour of the longer final piece. Consecutive unknown characters count as one
    token, or as one per byte if the vocabulary supports byte fallback.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def scores(self) -> dict[str, float]:
        """The log-probability of each non-reserved piece.

        Byte-pair encoding (BPE) models store ranks instead. These are converted to log-probabilities
        using Zipf's law and rounded so that their floating-point sums are exact.
        """
        model = self._processor
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        raw_scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
        if not all(score.is_integer() for score in raw_scores.values()):
            return raw_scores
        ranked = enumerate(sorted(raw_scores, key=raw_scores.get, reverse=True), 1)
        total = sum(1 / rank for rank in range(1, len(raw_scores) + 1))
        return {
            piece: round(-math.log(rank * total) * 64) / 64 for rank, piece in ranked
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _has_byte_pieces(self) -> bool:
        return any(map(self._processor.is_byte, range(len(self._processor))))

    @cached_property
    def _count_word(self) -> Callable[[str], int] | None:
        """A memoised per-word counter, or None if tokens can span words, making counts non-additive."""
        is_additive = all(map(_WORD.fullmatch, self.scores)) and "▁" in self.scores
        return _TokenCountCache(self._viterbi).__getitem__ if is_additive else None

    def count(self, text: str) -> int:
        normalised = self._processor.normalize(text)
        if self._count_word:
            return sum(map(self._count_word, _WORD.findall(normalised)))
        return self._viterbi(normalised)

    def _viterbi(self, text: str) -> int:
        """Run Viterbi, tracking only the best score and its token count at each position.

        The automaton yields matches by end position, longest first, so updating only on a strictly
        better score reproduces the tokenizer's tie-breaking.
        """
        matches, unknown_positions = self._automaton.iter(text), set()
        if not self._alphabet.issuperset(text):
            unknown_positions = {
                pos for pos, char in enumerate(text) if char not in self._alphabet
            }
            unknown_matches = [
                (pos, (1, self._unknown_score)) for pos in unknown_positions
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Index i represents the prefix text[: i + 1]; index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for end, (length, score) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                increment = 1
                if length == 1 and end in unknown_positions:
                    increment = (
                        len(text[end].encode())
                        if self._has_byte_pieces
                        else end - 1 not in unknown_ends
                    )
                    unknown_ends.add(end)
                best_scores[end], counts[end] = score, counts[end - length] + increment
        return counts[len(text) - 1]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``n_tokens`` column computed with a SentencePiece model, replacing any existing one.

    Null and empty texts have 0 tokens, and long texts are not truncated. Duplicate rows and all other
    columns are preserved. An empty input produces an empty result.
    """
    get_counter = broadcast_per_worker(
        docs.sparkSession, UnigramCounter(Path(model_file).read_bytes())
    )

    @arrow_udf("long")
    def unigram_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_counter().count(text.as_py() or "") for text in texts], pa.int64()
        )

    return docs.withColumn("n_tokens", unigram_count(make_valid_utf8("text")))
