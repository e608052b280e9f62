"""Normalisation of obfuscated spellings that evade word list matching."""

from __future__ import annotations

import re
import unicodedata

# Maps Cyrillic and Greek letters to visually similar Latin letters.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij")),
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij")),
    **dict(zip("һԁԛԝӏ", "hdqwl")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
}
# Maps leetspeak digits and symbols to the letters they replace within a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SUBSTITUTIONS |= {"@": "a", "$": "s", "!": "i"}

_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_WORD_PATTERN = re.compile(r"(?<!\S)[^\s0-9@$!]*[0-9@$!]\S*")
# Symbols treated as punctuation rather than leetspeak: a long run, an exclamation, or a mention prefix.
_PUNCTUATION = re.compile(r"[@$!]{3,}|!!|!$|^[!@]")


class _CharNormalisationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category[0] in "LMN" or character in LEET_SUBSTITUTIONS:
            self[code_point] = HOMOGLYPHS.get(character, character.casefold())
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


_CHAR_NORMALISATION_TABLE = _CharNormalisationTable()


def _decode_leetspeak(match: re.Match) -> str:
    parts = _PUNCTUATION.split(match[0])
    return " ".join(
        part.translate(_LEET_TABLE) if part.strip("0123456789@$!") else part
        for part in parts
    )


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, decoding homoglyphs and leetspeak and removing invisible characters.

    Accents are preserved because they distinguish words in many languages. Numbers are also preserved.
    """
    normalised = unicodedata.normalize("NFKC", text).translate(
        _CHAR_NORMALISATION_TABLE
    )
    return _LEET_WORD_PATTERN.sub(_decode_leetspeak, normalised).split()
