"""Language identification using a bag of subword embeddings, with low-confidence rejection."""

from dataclasses import dataclass, replace
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm.sampling import holdout_mask, sample_texts
from rallyframe.llm.subwords import (
    CHUNK_BYTES,
    SubwordHasher,
    softmax,
    train_classifier,
)
from rallyframe.llm.text import text_or_empty, with_computed_columns

UNDETERMINED = "und"
SUBWORDS = SubwordHasher(shortest=2, longest=4, bucket_bits=19)

# Passage lengths in words. Texts are split so that training and calibration cover short inputs.
_TRAINING_PASSAGE_WORDS = (4, 16, 64)
_CALIBRATION_PASSAGE_WORDS = (1, 2, 4, 8, 16, 32, 128)
# Cap the subword count used as evidence, or mixed-language texts would get overconfident scores.
_EVIDENCE_CAP = 500


@dataclass(frozen=True)
class Calibration:
    """Converts logits to probabilities whose confidence increases with the subword count.

    ``noise`` is the fraction of labels assumed to be unrelated to their text. Without it, a few
    mislabelled examples would lower the confidence of every prediction.
    """

    sharpness: float = 1.0
    growth: float = 0.0
    noise: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        evidence = np.clip(subword_counts, 1, _EVIDENCE_CAP) / _EVIDENCE_CAP
        probs = softmax(logits * (self.sharpness * evidence**self.growth)[:, None])
        return np.minimum((1 - self.noise) * probs + self.noise / logits.shape[1], 1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``table`` holds each bucket's logits and a 0/1 seen-in-training flag."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    calibration: Calibration


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 4 * 2**20,
    dimension: int = 16,
    steps: int = 15_000,
    rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``, ignoring rows with a null ``lang``.

    The model is fitted on a sample of at most ``max_rows`` distinct whole texts and ``max_bytes``
    bytes, balanced across languages. Every fifth text of each language is held out to calibrate the
    scores. With no labelled text, the only language is ``und``.
    """
    examples = docs.select(
        text_or_empty().alias("text"), F.expr("string(lang) AS label")
    )
    sample = sample_texts(examples, max_rows, max_bytes)
    class_names, classes = np.unique(sample["label"].to_pylist(), return_inverse=True)
    languages = tuple(map(str, class_names)) or (UNDETERMINED,)
    is_holdout = holdout_mask(classes)

    def build_passages(
        mask: np.ndarray, lengths: tuple[int, ...]
    ) -> tuple[pa.Array, np.ndarray]:
        return _split_into_passages(
            sample["text"].filter(mask).to_pylist(), classes[mask], lengths
        )

    training_data = build_passages(~is_holdout, _TRAINING_PASSAGE_WORDS)
    classifier = train_classifier(
        SUBWORDS, *training_data, len(languages), dimension, steps, rate, seed
    )
    seen = classifier.embeddings.any(axis=1) | (len(languages) == 1)
    table = np.asfortranarray(np.column_stack([classifier.bucket_logits(), seen]))
    calibration = Calibration()
    texts, labels = build_passages(is_holdout, _CALIBRATION_PASSAGE_WORDS)
    if len(texts):
        means, counts = SUBWORDS.average(texts, table)
        logits = means[:, :-1] + classifier.bias
        coverage = means[:, -1]
        calibration = _fit_calibration(logits, coverage, counts, labels)
    return LanguageModel(languages, table, classifier.bias, calibration)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A null text, or one without letters, is labelled ``und``, scores 0 and is rejected. Any other
    text gets its most probable language, with ties broken by name. A prediction is rejected if it
    scores below ``min_score`` (by default, if it is more likely wrong than right), or if too few of
    the text's subwords were seen in training, as happens with an unknown script.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])
    bias, calibration = model.bias, model.calibration
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)

    def predict(texts: pa.Array) -> dict:
        means, counts = SUBWORDS.average(texts, broadcast_table.value)
        probs = calibration.probabilities(means[:, :-1] + bias, counts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.where(has_letter, probs.max(axis=1), 0.0)
        low_confidence = (scores < min_score) | (
            means[:, -1] < calibration.min_familiarity
        )
        return {
            "lang_pred": language_names.take(
                np.where(has_letter, probs.argmax(axis=1), len(language_names) - 1)
            ),
            "score": scores,
            "rejected": low_confidence | ~has_letter,
        }

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(docs, predict, schema, chunk_size=CHUNK_BYTES)


def _split_into_passages(
    texts: list[str], classes: np.ndarray, lengths: tuple[int, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Split each text into labelled passages whose word counts cycle through ``lengths``."""
    passages = []
    labels = []
    length_cycle = cycle(lengths)
    for text, label in zip(texts, classes, strict=True):
        words, start = text.split(), 0
        while start < len(words):
            stop = start + next(length_cycle)
            passages.append(" ".join(words[start:stop]))
            labels.append(label)
            start = stop
    return pa.array(passages, pa.string()), np.array(labels, int)


def _fit_calibration(
    logits: np.ndarray, coverage: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Calibration:
    """Fit temperature scaling by grid search, maximizing the likelihood of held-out passages."""

    def log_likelihood(candidate: Calibration) -> float:
        return np.log(
            candidate.probabilities(logits, counts)[np.arange(len(labels)), labels]
        ).sum()

    grid = product(
        np.geomspace(0.25, 16, 13), np.linspace(0, 1, 5), (0.001, 0.01, 0.03, 0.1)
    )
    best = max((Calibration(*params) for params in grid), key=log_likelihood)
    # Unseen words in a known language lower subword coverage slightly, while an unknown script
    # lowers it to almost zero, so the threshold is set at half the typical coverage.
    typical_coverage = np.median(coverage[counts >= np.median(counts)])
    return replace(best, min_familiarity=typical_coverage / 2)
