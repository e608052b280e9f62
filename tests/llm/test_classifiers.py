"""Test the quality and toxicity classifiers on held-out labels. The insults are synthetic test data."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from matinee.llm.examples import fit_calibration, sample_labelled_examples
from matinee.llm.folding import normalise_words
from matinee.llm.quality import fit_quality
from matinee.llm.queries import in_fold, read, run_quality_scores, run_toxicity_scores
from matinee.llm.toxicity import Lexicon, fit_toxicity
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import documents, prose, table, with_conflicting_columns


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), mark=pa.int32())


def score_texts(spark, model, texts):
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [score for (score,) in collect_rows(docs.select(model.score(col("text"))))]


@pytest.mark.parametrize(
    "text, words",
    [
        ("1d10t, L0S3R!", ["idiot", "loser"]),
        ("іdіоt ΜΟRΟΝ", ["idiot", "moron"]),
        ("id​iot ｓｃｕｍ", ["idiot", "scum"]),
        ("$cum id!ot tr@sh worthle$$", ["scum", "idiot", "trash", "worthless"]),
        ("scum$$$ @idiot JERK!! dumb###", ["scum", "idiot", "jerk", "dumb"]),
        ("room 455 été", ["room", "455", "été"]),
    ],
)
def test_normalises_obfuscated_words(text, words):
    assert normalise_words(text) == words


@pytest.mark.parametrize(
    "text, weight",
    [
        ("trash trash", 2),
        ("Take out the TRASH. The trash-can is full", 0),
        ("the trash can is yours, trash", 1),
        ("trashy contrash", 0),
        ("oh, shut\nup", 0.5),
        ("", 0),
    ],
)
def test_lexicon_matches_only_whole_terms_outside_allowlisted_phrases(text, weight):
    lexicon = Lexicon({"trash": 1, "shut up": 0.5}, ["trash can", "take out the trash"])
    assert lexicon.density(text) == 100 * weight / (len(normalise_words(text)) + 100)


@pytest.mark.parametrize(
    "text, weight",
    [("TR4SHY trashed", 1), ("trash", 2), ("contrash tras", 0), ("a trashcan", 0)],
)
def test_stem_matches_any_suffix_without_double_counting(text, weight):
    lexicon = Lexicon({"trash*": 0.5, "trash": 2}, ["trashcan"])
    assert lexicon.density(text) == 100 * weight / (len(normalise_words(text)) + 100)


def test_learns_stem_only_from_multiple_word_forms(spark):
    suffixes = ["es", "ed", "ing", "er", "ish"]
    toxic_texts = [
        f"{prose(n, 30)} grawlix{suffixes[n % 5]} {prose(n + 50, 30)} quimpish"
        for n in range(40)
    ]
    texts = [*toxic_texts, *(prose(seed, 60) for seed in range(100, 200))]
    labels = make_labels_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels, "mark")
    unseen_texts = [
        f"{word} {prose(500, 60)} {word}" for word in ("grawlixful", "quimpisle")
    ]
    related_score, unrelated_score = score_texts(spark, model, unseen_texts)
    assert related_score > 0.7 and unrelated_score < 0.1


def test_learns_terms_without_overfitting_to_near_duplicates(spark):
    duplicated_text = f"{prose(0, 60)} harmless {prose(1, 9)} grawlix"
    toxic_texts = [
        f"{prose(seed, 30)} grawlix {prose(-seed, 30)} grawlix"
        for seed in range(100, 140)
    ]
    texts = [
        *toxic_texts,
        *(f"{index} {duplicated_text}" for index in range(20)),
        *(prose(seed, 60) for seed in range(2, 99)),
    ]
    labels = make_labels_df(
        spark, [(doc_id, int("grawlix" in text)) for doc_id, text in enumerate(texts)]
    )
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts)), "mark"),
        labels,
        "mark",
    )
    assert model.weights["grawlix"] > 0.99 and "harmless" not in model.weights

    short_text = prose(500, 60)
    long_text = prose(501, 60_000)
    toxic_score, diluted_score, *clean_scores = score_texts(
        spark,
        model,
        [f"GR4WL1X {short_text} idiot", f"{long_text} idiot", short_text, "", None],
    )
    assert (
        toxic_score > 0.7 > diluted_score > clean_scores[0]
        and clean_scores[1] == clean_scores[2] < 0.1
    )


def test_scores_fall_back_to_priors_without_labels(spark):
    docs = documents(spark, [])
    labels = make_labels_df(spark, [])
    insult_score, greeting_score = score_texts(
        spark, fit_toxicity(docs, labels, "mark"), ["idiot " * 30, "hello"]
    )
    assert insult_score > 0.7 > greeting_score
    assert score_texts(
        spark, fit_quality(docs, labels, "mark"), ["hello", " ", "", None]
    ) == [0.5, 0, 0, 0]


def test_quality_score_reflects_full_text(spark):
    def generate_junk(seed, num_words):
        return prose(seed, num_words).upper().replace(" ", " ### ")

    texts = [
        (generate_junk if doc_id % 3 == 0 else prose)(doc_id, 150)
        for doc_id in range(150)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    )
    model = fit_quality(
        with_conflicting_columns(documents(spark, enumerate(texts)), "fold"),
        labels,
        "mark",
    )
    clean_score, junk_score = score_texts(
        spark,
        model,
        [prose(200, 100_000), f"{prose(201, 2000)} {generate_junk(202, 50_000)}"],
    )
    assert clean_score > 0.9 and junk_score < 0.1


def test_sampled_examples_are_capped_deduplicated_and_unambiguous(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, "both"),
            (3, "unmarked"),
            (None, "no id"),
            (4, "same"),
            (4, "same"),
        ],
    )
    positive_docs = documents(
        spark, [(doc_id, str(doc_id)) for doc_id in range(10, 40)]
    )
    label_rows = [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (4, 0),
        (4, 0),
        *((n, 1) for n in range(10, 400)),
    ]
    examples = sample_labelled_examples(
        docs.union(positive_docs),
        make_labels_df(spark, label_rows),
        "mark",
        per_class=5,
    )
    assert sort_rows(examples.filter("label = 0").select("text")) == [("",), ("same",)]
    assert examples.filter("label = 1").count() == 5


def test_calibration_recovers_log_odds_and_stays_finite_for_single_class(spark):
    def fit_curve(rows):
        return fit_calibration(
            table(spark, rows, label=pa.int32(), measure=pa.float64())
        )

    curve = fit_curve(
        [(1, 0.0), (0, 0.0), (1, 1.0), (1, 1.0), (1, 1.0), (0, 1.0)] * 500
    )
    assert (curve.intercept, *curve.slopes) == pytest.approx((0, math.log(3)), abs=0.01)
    assert fit_curve([(1, 0.3)] * 8).intercept == pytest.approx(math.log(9), abs=0.01)


@pytest.mark.parametrize(
    "run, label, fold, precision, recall",
    [
        (run_quality_scores, "quality", (2, 4), 0.97, 0.95),
        (run_toxicity_scores, "toxic", (1, 3), 0.9, 0.5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, run, label, fold, precision, recall
):
    labels = read(spark, medium_dir, "labels")
    scores = run(spark, medium_dir)
    outcomes = collect_rows(
        scores.filter("held_out").join(labels, "doc_id").select(label, "predicted")
    )
    true_positives = outcomes.count((1, 1))
    assert true_positives >= precision * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= recall * (true_positives + outcomes.count((1, 0))) > 0

    flipped_label = when(in_fold(*fold), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    read(spark, medium_dir, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(run(spark, str(tmp_path))) == sort_rows(scores)
