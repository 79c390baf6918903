"""PII detection and masking using weak supervision, with no hand-labelled spans.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene, 1979). The resulting soft labels train a
span classifier that also uses shape and context features (Ratner et al., "Data Programming", 2016).
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.arrays import from_lists
from rallyframe.llm.pii_spans import KINDS, LABELERS, Span, find_spans, votes_on
from rallyframe.llm.text import chunk_slices, text_or_empty, with_computed_columns
from rallyframe.sources.workspace import materialize, scratch_scope

_RESULT_SCHEMA = """
    spans array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>,
    masked string
"""
_FEATURES, _FEATURE_BUCKETS = 5, 2**16
# Prior accuracy of each labeler, and the prior's strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Clip accuracies: the labelers are correlated, so their agreement overstates their reliability.
_ACCURACY_RANGE = (0.55, 0.95)
# Keep the class prior below 0.5 so a candidate without evidence is more likely non-PII.
_CLASS_PRIOR_RANGE = (0.1, 0.4)
_EM_STEPS = 50
_TRAINING_STEPS = 150
_RATE = 0.3
_PENALTY = 1.0
_VOTE_DROPOUT = 0.2


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and a logistic regression over votes and span features."""

    accuracies: dict[str, float]
    bias: float
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def scores(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        feature_logits = self.feature_weights[features].sum(axis=1)
        return _sigmoid(self.bias + votes @ self.vote_weights + feature_logits)


def fit_pii_model(
    docs: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> PiiModel:
    """Estimate labeler accuracies over all candidate spans and train the span classifier.

    Candidates are deduplicated on votes and features, so duplicate pages carry no extra weight.
    Accuracy estimation only needs a count per vote pattern, and there are at most
    ``3 ** len(LABELERS)`` patterns. The classifier trains on at most ``max_examples`` candidates.
    If there are no candidates, all votes are weighted equally.
    """

    def extract_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                spans = [
                    span
                    for *_, doc_spans in find_spans(batch["text"][chunk])
                    for span in doc_spans
                ]
                votes = pa.array(map(votes_on, spans), pa.list_(pa.int8()))
                features = pa.array(map(_extract_features, spans), pa.list_(pa.int32()))
                yield pa.record_batch({"votes": votes, "features": features})

    texts_df = docs.select(text_or_empty().alias("text"))
    with scratch_scope(docs.sparkSession):
        candidates_df = texts_df.mapInArrow(
            extract_candidates, "votes array<tinyint>, features array<int>"
        )
        candidates_df = materialize(candidates_df.distinct())
        vote_patterns = (
            candidates_df.groupBy("votes").count().orderBy("votes").toArrow()
        )
        counts = vote_patterns["count"].to_numpy()
        sample_key = F.pmod(
            F.xxhash64("votes", "features"), F.lit(max(1, int(counts.sum())))
        )
        sampled_df = candidates_df.filter(sample_key < max_examples).orderBy(
            sample_key, "features", "votes"
        )
        examples = sampled_df.limit(max_examples).toArrow()

    accuracies, class_prior = estimate_accuracies(
        from_lists(vote_patterns, "votes", [len(LABELERS)]), counts
    )
    model = PiiModel(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)),
        float(_log_odds(class_prior)),
        _log_odds(accuracies),
        np.zeros(_FEATURE_BUCKETS),
    )
    votes = from_lists(examples, "votes", [len(LABELERS)])
    _train(model, votes, from_lists(examples, "features", [_FEATURES]), seed)
    return model


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add the detected PII ``spans`` and a ``masked`` text with each span replaced by ``[KIND]``.

    Offsets are in code points, end exclusive, and spans are sorted by start and then kind. Base
    kinds are always included; other kinds need a score of at least ``threshold``. Overlapping spans
    are masked as one. Text without spans is unchanged, and null text has no spans and stays null.
    """

    def detect_and_mask(texts: pa.Array) -> dict:
        detected = [[] for _ in range(len(texts))]
        masked = [None] * len(texts)
        for row_idx, text, spans in find_spans(texts):
            votes, features = (
                np.array(list(map(func, spans)))
                for func in (votes_on, _extract_features)
            )
            detected[row_idx] = [
                (KINDS[span.kind].name, span.start, span.end, span.is_base, score)
                for span, score in zip(
                    spans, model.scores(votes, features).tolist(), strict=True
                )
                if span.is_base or score >= threshold
            ]
            if detected[row_idx]:
                masked[row_idx] = _mask_spans(text, detected[row_idx])
        return {"spans": detected, "masked": masked}

    return with_computed_columns(docs, detect_and_mask, _RESULT_SCHEMA).withColumn(
        "masked", F.coalesce("masked", "text")
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each labeler's accuracy on non-abstaining votes, and the PII class prior, using EM.

    Each row of ``votes`` is a pattern of 1 (PII), -1 (not PII) and 0 (abstain), and ``counts``
    holds the frequency of each pattern.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    class_prior = _CLASS_PRIOR_RANGE[1]
    votes_cast = counts @ (votes != 0)
    for _ in range(_EM_STEPS):
        expected_pii = counts * _sigmoid(
            _log_odds(class_prior) + votes @ _log_odds(accuracies)
        )
        expected_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (
            votes < 0
        )
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            votes_cast + _PRIOR_VOTES
        )
        accuracies = np.clip(accuracies, *_ACCURACY_RANGE)
        class_prior = np.clip(
            (expected_pii.sum() + 1) / (counts.sum() + 2), *_CLASS_PRIOR_RANGE
        )
    return accuracies, class_prior


def _train(model: PiiModel, votes: np.ndarray, features: np.ndarray, seed: int) -> None:
    """Fit the model in place with AdaGrad, targeting its initial vote-only soft labels.

    Dropout is applied to the votes at each step, so shape and context features learn to compensate
    when a labeler misses a span. An L2 penalty regularises the weights toward their initial values.
    """
    rng = np.random.default_rng(seed)
    targets = model.scores(votes, features)
    weights = [model.vote_weights, model.feature_weights]
    initial_weights = [w.copy() for w in weights]
    grad_sq_sums = [np.ones_like(w) for w in weights]
    for _ in range(_TRAINING_STEPS):
        retained_votes = votes * (rng.random(votes.shape) >= _VOTE_DROPOUT)
        errors = model.scores(retained_votes, features) - targets
        feature_grad = np.bincount(
            features.ravel(), np.repeat(errors, _FEATURES), _FEATURE_BUCKETS
        )
        grads = [errors @ retained_votes, feature_grad]
        for weight, initial, grad_sq_sum, grad in zip(
            weights, initial_weights, grad_sq_sums, grads, strict=True
        ):
            grad = grad + _PENALTY * (weight - initial)
            grad_sq_sum += grad**2
            weight -= _RATE * grad / np.sqrt(grad_sq_sum)


def _extract_features(span: Span) -> list[int]:
    """Hash the span's shape, length and context words, each crossed with its kind, into buckets."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "0", span.text))
    shape = re.sub(r"[a0]{3,}", "x", shape)
    log_length = len(span.text).bit_length()
    values = (shape, log_length, span.before[-1:], span.before[-2:-1], span.after)
    return [
        zlib.crc32(f"{span.kind} {feature_idx} {value}".encode()) % _FEATURE_BUCKETS
        for feature_idx, value in enumerate(values)
    ]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
