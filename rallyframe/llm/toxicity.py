"""Document toxicity scoring with a bag of subword embeddings."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm.sampling import holdout_mask, sample_ids, sample_texts
from rallyframe.llm.subwords import (
    CHUNK_BYTES,
    BagClassifier,
    SubwordHasher,
    softmax,
    train_classifier,
)
from rallyframe.llm.text import text_or_empty, with_computed_columns

SUBWORDS = SubwordHasher(shortest=3, longest=6, bucket_bits=20)

# Calibration search grid: logit scale factors, and assumed fractions of random labels.
_LOGIT_SCALES = np.geomspace(0.25, 4, 9)
_LABEL_NOISE_RATES = (0.001, 0.01, 0.03, 0.1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 16 * 2**20,
    dimension: int = 8,
    steps: int = 12_000,
    rate: float = 1.0,
    seed: int = 0,
) -> BagClassifier:
    """Train a classifier on documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    The model is fitted on a sample of at most ``max_rows`` untruncated texts and ``max_bytes``
    bytes, class-balanced if there are enough examples. Null labels and labels without a document
    are ignored, examples are deduplicated, and a document with conflicting labels counts as toxic.
    With no training examples, every text scores 0.5.

    The model's confidence depends on the number of steps and on text length. The logits are
    therefore calibrated using a preliminary fit with a 20% holdout, so that scores are
    probabilities under the sample's class distribution.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(
        F.broadcast(sample_ids(valid_labels, max_rows)), "doc_id"
    ).drop("doc_id")
    sample = sample_texts(examples, max_rows, max_bytes)
    sampled_texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    train_args = (2, dimension, steps, rate, seed)
    logit_scale = 1.0
    if (is_holdout := holdout_mask(targets)).any():
        calibration_model = train_classifier(
            SUBWORDS,
            sampled_texts.filter(~is_holdout),
            targets[~is_holdout],
            *train_args,
        )
        logit_scale = fit_logit_scale(
            calibration_model.logits(sampled_texts.filter(is_holdout)),
            targets[is_holdout],
        )
    model = train_classifier(SUBWORDS, sampled_texts, targets, *train_args)
    return replace(
        model, output=logit_scale * model.output, bias=logit_scale * model.bias
    )


def fit_logit_scale(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the logit scale that best fits the holdout labels, allowing for label noise."""

    def log_posterior(params: tuple[float, float]) -> float:
        scale, noise_rate = params
        label_probs = softmax(scale * logits)[np.arange(len(labels)), labels]
        # The last term is a prior that keeps the scale near 1 for small samples.
        return (
            np.log((1 - noise_rate) * label_probs + noise_rate / 2).sum()
            - np.log(scale) ** 2 / 2
        )

    return float(max(product(_LOGIT_SCALES, _LABEL_NOISE_RATES), key=log_posterior)[0])


def score_toxicity(
    docs: DataFrame, model: BagClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    The score depends only on the document's full text. A null or empty text is scored from the
    model's bias alone. Rows are scored independently, with no shuffle.
    """
    subwords, bias = model.subwords, model.bias
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(model.bucket_logits())

    def score_batch(texts: pa.Array) -> dict:
        logits, _ = subwords.average(texts, broadcast_logits.value)
        scores = softmax(logits + bias)[:, 1]
        return {"score": scores, "predicted": (scores >= threshold).astype("int32")}

    return with_computed_columns(
        docs, score_batch, "score double, predicted int", chunk_size=CHUNK_BYTES
    )
