"""Score toxicity by term density, using a weighted lexicon extended from labelled examples."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    sqrt,
    substring,
    when,
    xxhash64,
)

from matinee.llm.examples import (
    EXAMPLES_PER_CLASS,
    FOLDS,
    Calibration,
    fit_calibration,
    sample_labelled_examples,
)
from matinee.llm.folding import normalise_words
from matinee.llm.steps import saved
from matinee.operators.logistic import sigmoid
from matinee.operators.reshape import union_by_name

# Seed lexicon of common English insults. Terms that also have harmless meanings get a lower weight.
INSULTS = {
    **dict.fromkeys(
        ["asshole", "cretin", "dumbass", "idiot", "imbecile", "moron", "scumbag"], 1.0
    ),
    **dict.fromkeys(["go to hell", "kill yourself", "piece of shit"], 1.0),
    **dict.fromkeys(
        ["bastard", "dumb", "jerk", "loser", "pathetic", "scum", "shut up", "stupid"],
        0.7,
    ),
}
# Allowlist of harmless phrases that contain a potentially insulting word.
ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)
MAX_LEARNED_TERMS = 20_000
# A term ending in this wildcard is a stem and matches any word with that prefix.
SUFFIX_WILDCARD = "*"
STEM_LENGTHS = (5, 7)

# Priors: about one word in a thousand is toxic, and a toxic word is _TOXIC_RATE_RATIO times as
# frequent in toxic texts as in clean ones.
_TOXIC_TERM_PRIOR = 1e-3
_TOXIC_RATE_RATIO = 50
_MIN_TERM_WEIGHT = 0.05
# Smoothing constant added to the word count, so that one match does not inflate a short text's score.
_SHORT_TEXT_WORDS = 100
# Pseudo-examples for calibration: a text with no matches is clean, and one with 10% density is toxic.
_PRIOR_EXAMPLES = [(0, 0.0), (1, math.sqrt(10))] * 2


class Lexicon:
    """Weighted words, stems and phrases, matched in a single pass over normalised text."""

    def __init__(self, weights: Mapping[str, float], allowlist: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in {**weights, **dict.fromkeys(allowlist)}.items():
            if words := normalise_words(phrase):
                pattern = (
                    " "
                    + " ".join(words)
                    + ("" if phrase.endswith(SUFFIX_WILDCARD) else " ")
                )
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the weight per hundred words of whole-word matches outside allowlisted phrases.

        If several terms start at the same word, only the highest weight counts.
        """
        if not len(self._automaton):
            return 0.0
        words = normalise_words(text)
        matches = list(self._automaton.iter(f" {' '.join(words)} "))
        allowed_spans = sorted(
            (end - size, end) for end, (size, weight) in matches if weight is None
        )
        starts = [start for start, _ in allowed_spans]
        max_ends = [-1, *accumulate((end for _, end in allowed_spans), max)]
        weight_by_start: dict[int, float] = {}
        for end, (size, weight) in matches:
            if max_ends[bisect_right(starts, end - size)] < end:
                weight_by_start[end - size] = max(
                    weight, weight_by_start.get(end - size, weight)
                )
        return 100 * sum(weight_by_start.values()) / (len(words) + _SHORT_TEXT_WORDS)


def term_density(
    text: Column,
    weights: Mapping[str, float],
    allowlist: Sequence[str] = ALLOWED_PHRASES,
) -> Column:
    """Compute ``Lexicon.density`` over the full text, returning 0 for nulls."""

    @arrow_udf("double")
    def lexicon_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(weights, allowlist)
        for texts in batches:
            yield pa.array(
                [lexicon.density(text.as_py() or "") for text in texts], pa.float64()
            )

    return lexicon_density(make_valid_utf8(text))


@dataclass(frozen=True)
class ToxicityModel:
    weights: Mapping[str, float]
    exceptions: Sequence[str]
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored as having no matches."""
        return self.calibration.probability(
            [sqrt(term_density(text, self.weights, self.exceptions))]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    known: Mapping[str, float] = INSULTS,
    allowlist: Sequence[str] = ALLOWED_PHRASES,
    per_class: int = EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Fit a model that extends ``known`` using up to ``per_class`` documents per label (1 toxic, 0 clean).

    Calibration uses out-of-fold scores: each fold is scored with a lexicon learned from the others.
    With no examples, only the known terms are used. Texts are deduplicated, null and conflicting
    labels are dropped, and other columns are ignored.
    """
    examples = sample_labelled_examples(docs, labels, label, per_class)
    term_counts = _count_term_occurrences(examples)
    fold_dfs = []
    for fold in range(FOLDS):
        weights = {**_learn_terms(term_counts, set(range(FOLDS)) - {fold}), **known}
        density = term_density(col("text"), weights, allowlist)
        fold_dfs.append(
            examples.filter(col("fold") == fold).select(
                "label", sqrt(density).alias("root")
            )
        )
    weights = {**_learn_terms(term_counts, set(range(FOLDS))), **known}
    return ToxicityModel(
        weights, allowlist, fit_calibration(union_by_name(fold_dfs), _PRIOR_EXAMPLES)
    )


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``term``, as arrays indexed by fold.

    Occurrences are deduplicated by context (the previous and next word). Otherwise every rare word in
    a widely copied toxic text would itself appear toxic.
    """

    def extract_term_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                occurrences = set()
                for example in batch.slice(start, 256).to_pylist():
                    words = ["", *normalise_words(example["text"]), ""]
                    contexts = dict(
                        zip(words[1:-1], map(str.__add__, words, words[2:]))
                    )
                    group = example["label"], example["fold"]
                    occurrences.update(
                        (term, crc32(ctx.encode()), *group)
                        for term, ctx in contexts.items()
                    )
                if occurrences:
                    yield pa.record_batch(
                        list(zip(*occurrences)), ["term", "setting", "label", "fold"]
                    )

    def count_by_fold(label: int) -> Column:
        return array(
            *(
                count_if((col("label") == label) & (col("fold") == n))
                for n in range(FOLDS)
            )
        )

    occurrences = examples.mapInArrow(
        extract_term_contexts, "term string, setting long, label long, fold long"
    )
    deduplicated = occurrences.groupBy("term", "setting", "label").agg(
        min_by("fold", xxhash64("setting", "fold")).alias("fold")
    )
    word_counts = deduplicated.groupBy("term").agg(
        count_by_fold(1).alias("toxic"), count_by_fold(0).alias("clean")
    )
    word_counts = saved(word_counts, "words")
    return word_counts.union(saved(_count_stem_occurrences(word_counts), "stems"))


def _count_stem_occurrences(word_counts: DataFrame) -> DataFrame:
    """Aggregate per-fold word counts by stem (prefix), so that unseen word forms can be matched.

    Toxic counts exclude each stem's most frequent form, since one word is no evidence for the others.
    """
    term = col("term")
    stems = (
        when(F.length(term) >= length, substring(term, 1, length))
        for length in STEM_LENGTHS
    )
    toxic, clean = (
        [col(name)[fold] for fold in range(FOLDS)] for name in ("toxic", "clean")
    )
    return (
        word_counts.withColumn("stem", explode(array_compact(array(*stems))))
        .groupBy(concat("stem", lit(SUFFIX_WILDCARD)).alias("term"))
        .agg(
            array(*(F.sum(count) - F.max(count) for count in toxic)).alias("toxic"),
            array(*map(F.sum, clean)).alias("clean"),
        )
        .filter(array_max("toxic") > 0)
    )


def _learn_terms(term_counts: DataFrame, folds: set[int]) -> dict[str, float]:
    """Return the top ``MAX_LEARNED_TERMS`` terms in ``folds``, weighted by their probability of being toxic."""
    toxic, clean = (
        sum(col(name)[fold] for fold in folds) for name in ("toxic", "clean")
    )
    word_counts = term_counts.filter(~col("term").endswith(SUFFIX_WILDCARD))
    total_toxic, total_clean = word_counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not total_toxic or not total_clean:
        return {}
    log_normaliser = math.log(
        (_TOXIC_RATE_RATIO * total_toxic + total_clean) / (total_toxic + total_clean)
    )
    log_likelihood_ratio = (
        toxic * math.log(_TOXIC_RATE_RATIO) - (toxic + clean) * log_normaliser
    )
    terms = term_counts.select(
        "term",
        sigmoid(log_likelihood_ratio + math.log(_TOXIC_TERM_PRIOR)).alias("weight"),
    )
    candidates = terms.filter(col("weight") >= _MIN_TERM_WEIGHT)
    return dict(
        candidates.orderBy(desc("weight"), "term").limit(MAX_LEARNED_TERMS).collect()
    )
