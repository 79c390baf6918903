"""Tests for the toxicity and language classifiers on unseen text, and for training set sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rallyframe.llm.language import fit_language_model, identify_languages
from rallyframe.llm.sampling import sample_texts
from rallyframe.llm.subwords import SubwordHasher
from rallyframe.llm.toxicity import fit_logit_scale, fit_toxicity_model, score_toxicity
from rallyframe.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_DOCS, create_docs_df, with_conflicting_columns

# Synthetic languages with overlapping syllables, and synthetic insults.
SYLLABLES = {
    "aa": "ka ri to mu sen la po".split(),
    "bb": "sch ung ber tz ein la po".split(),
    "cc": "eau qué lon ri oi ber po".split(),
}
INSULTS = ["blorthead", "snivwit", "grubnozzle"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_sentence(
    language: str, seed: int, num_words: int, extra_word: str = ""
) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    words.insert(rng.randrange(num_words), extra_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    toxic = [n % 5 == 0 for n in range(400)]
    texts = [
        generate_sentence("aa", n, 40, INSULTS[n % 3] * is_toxic)
        for n, is_toxic in enumerate(toxic)
    ]
    edge_case_labels = [(0, 1), (5, 0), (1, None), (None, 1), (-7, 1), (9_000, 0)]
    labels = [*enumerate(map(int, toxic)), *edge_case_labels]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS]), "toxic"
    )
    return fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), steps=4_000
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_sentence(lang, n, 150), lang) for lang in SYLLABLES for n in range(60)
    ]
    rows += [(None, "aa"), ("", "bb"), ("text without a label", None), *[rows[0]] * 100]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    return fit_language_model(docs_df, steps=4_000)


def test_toxicity_model_generalizes_to_unseen_text_and_misspellings(
    spark, toxicity_model
):
    extra_words = ["", "Snivwit!", "", "blorthed", "", "grubnozzzle"] * 20
    docs_df = create_docs_df(
        spark,
        [
            (n, generate_sentence("aa", -n - 500, 25, w))
            for n, w in enumerate(extra_words)
        ],
    )
    scored_rows = score_toxicity(docs_df, toxicity_model).orderBy("doc_id").collect()
    assert [row.predicted for row in scored_rows] == [
        int(bool(word)) for word in extra_words
    ]


@pytest.mark.parametrize("sharpness", [0.5, 1, 2])
def test_calibration_recovers_logit_scale_with_label_noise(sharpness):
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 3, 20_000)
    toxic = rng.random(len(logits)) < 1 / (1 + np.exp(-sharpness * logits))
    toxic[::70] ^= True
    scale = fit_logit_scale(
        np.column_stack([np.zeros(len(logits)), logits]), toxic.astype(int)
    )
    assert scale == pytest.approx(sharpness)


def test_detects_toxicity_at_end_of_long_text(spark, toxicity_model):
    clean_text = generate_sentence("aa", 1_000, 400_000)
    docs_df = create_docs_df(
        spark, [(0, clean_text), (1, clean_text + " snivwit" * 12_000)]
    )
    scored_df = score_toxicity(docs_df, toxicity_model).select("doc_id", "predicted")
    assert dict(scored_df.collect()) == {0: 0, 1: 1}


def test_scores_toxicity_for_all_edge_case_rows(spark, toxicity_model):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS), "score")
    rows = score_toxicity(docs_df, toxicity_model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.predicted for row in rows if not row.text} == {0}
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_empty_training_set_yields_default_predictions(spark):
    docs_df = create_docs_df(spark, [(1, "some text")])
    empty_df = create_docs_df(spark, [])
    toxicity_classifier = fit_toxicity_model(
        empty_df, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    language_classifier = fit_language_model(
        empty_df.selectExpr("*", "string(NULL) AS lang")
    )
    assert score_toxicity(docs_df, toxicity_classifier).first()[2:] == (0.5, 0)
    assert identify_languages(docs_df, language_classifier).first()[2:] == (
        "und",
        1.0,
        False,
    )
    assert score_toxicity(empty_df, toxicity_classifier).collect() == []
    assert identify_languages(empty_df, language_classifier).collect() == []


def test_identifies_language_of_unseen_text_without_rejecting_it(spark, language_model):
    rows = [
        (generate_sentence(lang, -n - 100, 20), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    scored_df = identify_languages(
        create_small_dataframe(spark, rows, "text string, lang string"), language_model
    )
    assert scored_df.where("lang_pred != lang OR rejected").collect() == []


def test_label_noise_does_not_cause_false_rejections(spark):
    true_labels = list(SYLLABLES) * 100
    noisy_labels = [
        true_labels[n - 1] if n % 14 == 0 else lang
        for n, lang in enumerate(true_labels)
    ]
    rows = [
        (generate_sentence(lang, n, 100), noisy_labels[n], lang)
        for n, lang in enumerate(true_labels)
    ]
    docs_df = create_small_dataframe(
        spark, rows, "text string, lang string, truth string"
    )
    scored_df = identify_languages(docs_df, fit_language_model(docs_df, steps=4_000))
    assert scored_df.where("lang_pred != truth OR rejected").collect() == []


def test_scores_of_very_short_texts_are_calibrated(spark, language_model):
    rows = [
        (generate_sentence(lang, n + 100, 1 + n % 2), lang)
        for lang in SYLLABLES
        for n in range(700)
    ]
    docs_df = create_small_dataframe(spark, rows, "text string, lang string")
    scored_df = identify_languages(docs_df, language_model, min_score=0.8)
    pdf = scored_df.selectExpr(
        "score", "rejected", "lang = lang_pred AS right"
    ).toPandas()
    assert pdf.score.mean() == pytest.approx(pdf.right.mean(), abs=0.06)
    assert pdf[pdf.rejected].right.mean() < 0.7 < 0.9 < pdf[~pdf.rejected].right.mean()


def test_rejects_non_alphabetic_text_and_unknown_languages(spark, language_model):
    texts = [
        None,
        "",
        "12 + 3 = 15 \U0001f3be",
        "это совсем другой язык",
        "日本語のテキスト",
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS]), "rejected"
    )
    rows_by_id = {
        row.doc_id: row for row in identify_languages(docs_df, language_model).collect()
    }
    assert all(rows_by_id[i].rejected for i in range(5))
    assert {(rows_by_id[i].lang_pred, rows_by_id[i].score) for i in range(3)} == {
        ("und", 0)
    }
    assert {rows_by_id[3].lang_pred, rows_by_id[4].lang_pred} <= set(SYLLABLES)
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(f"common {n:05d}", "a") for n in range(3_000)] + [
        ("common 00000", "a")
    ] * 1_500
    rows += [(f"scarce {n:05d}", "b") for n in range(150)] + [
        ("x" * 10_000, "b"),
        ("y", None),
    ]
    examples_df = create_small_dataframe(spark, rows, "text string, label string")
    sample = sample_texts(examples_df, max_rows=200, max_bytes=20_000)
    assert len(set(sample["text"].to_pylist())) == len(sample) == 200
    assert 70 < Counter(sample["label"].to_pylist())["b"] < 150
    assert sample_texts(examples_df.repartition(7), 200, 20_000) == sample
    assert sample_texts(examples_df, 200, max_bytes=1_200) == sample[:100]


def test_scoring_and_training_use_same_subword_features():
    hasher = SubwordHasher(2, 4, 10)
    texts = pa.array(["Ab, ab c", "", "é ü ... xyzzy"])
    embeddings = np.random.default_rng(0).normal(size=(2**10, 3))
    means, counts = hasher.average(texts, embeddings)
    assert counts.tolist() == [6 + 6 + 3, 0, 3 + 3 + 15]
    expected = [
        weights @ embeddings[buckets] for buckets, weights in hasher.bags(texts)
    ]
    assert means == pytest.approx(np.array(expected), abs=1e-6)
