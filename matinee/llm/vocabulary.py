"""Finding tokenizer files, and encoding texts with them inside tasks."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matinee.operators.arrays import as_strings, flatten_strings, iter_bounded_slices

ID_BYTES = 4

_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_BYTES_PER_BATCH = 2**22
_WORDS_PER_BATCH = 256
_TRAILING_PUNCTUATION = '.,:;!?)]*#%&$"'

# How tokenizers that mark word ends prepare a text: they lower its case, and split it by a published
# pattern into runs of letters, digits and runs of other signs, without the white space.
_LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the given folder, or else in the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Whether a word's ids depend neither on its neighbours and closing marks, nor on its capitals."""
    normalising = (definition["normalizer"] or {}).get("normalizers")
    splitting = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
    bracketed = all(
        re.fullmatch(r"<\S+>", token["content"]) for token in definition["added_tokens"]
    )
    return (
        normalising == _LOWERCASE_NORMALISERS
        and splitting == [_SPLIT_PRE_TOKENIZER]
        and bracketed
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Two parts for each word: its letters, lowered, and the marks after them; or else itself and nothing."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    plain = pc.utf8_is_alpha(stems)
    data, bounds = flatten_strings(pc.if_else(plain, pc.ascii_lower(words), words))
    cuts = np.repeat(bounds, 2)[:-1]
    cuts[1::2] += pc.binary_length(pc.if_else(plain, stems, words)).to_numpy()
    return as_strings(data, cuts).view(pa.string())


class TextEncoder:
    """Texts to token ids, as little-endian 32-bit numbers, by the JSON definition of a tokenizer.

    Where the tokenizer allows it, each distinct word is encoded once and then remembered.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._known: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of some non-null texts."""
        for part in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            if self._by_word:
                yield from self._encode_by_word(texts[part])
            else:
                yield from self._encode_whole(texts[part].to_pylist())

    def _encode_whole(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _WORDS_PER_BATCH):
            some = texts[start : start + _WORDS_PER_BATCH]
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids, bounds = flatten_strings(
            self._look_up(parts.dictionary).take(parts.indices)
        )
        ids, bounds = flatten_strings(as_strings(ids, bounds[::2]).take(words.indices))
        for start, end in pairwise(bounds[split.offsets.to_numpy()]):
            yield ids[start:end].tobytes()

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        words = distinct.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, words)), pa.binary())
        new_words = words[ids.is_null().to_numpy(zero_copy_only=False)].tolist()
        new_ids = list(self._encode_whole(new_words))
        # Frequent words come early, so it is the latest ones that make room.
        for _ in range(
            min(len(self._known), len(self._known) + len(new_words) - _REMEMBERED_WORDS)
        ):
            self._known.popitem()
        self._known.update(
            new
            for new in zip(new_words, new_ids)
            if len(new[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return pc.replace_with_mask(ids, ids.is_null(), pa.array(new_ids, pa.binary()))
