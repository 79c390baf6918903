"""A fastText-style classifier: mean-pooled hashed subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). An
out-of-vocabulary word still gets a vector from the character n-grams it shares with known words.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rallyframe.llm import ragged
from rallyframe.llm.hashing import combine_hashes, mix_hash
from rallyframe.llm.text import chunk_slices

# A chunk's subwords use about fifty times as much memory as its text.
CHUNK_BYTES = 2**20
_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»‘’“”„…¡¿"
_OUTPUT_LEARNING_RATE = 0.01
_MIN_CONTRAST = 0.1

Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes the character n-grams of each lowercased, space-padded word into buckets."""

    shortest: int
    longest: int
    bucket_bits: int

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram buckets and per-word offsets, ignoring surrounding punctuation."""
        trimmed = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
        padded = pc.if_else(
            pc.equal(trimmed, ""), "", pc.binary_join_element_wise("", trimmed, "", " ")
        )
        utf32_bytes = ragged.to_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(
            utf32_bytes + bytes(4 * self.longest), np.uint32
        ).astype(np.uint64)
        offsets = ragged.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        n_chars = offsets[-1]

        ngram_sizes = np.arange(self.shortest, self.longest + 1)
        buckets = np.empty((n_chars, len(ngram_sizes)), np.int32)
        hashes = mix_hash(code_points[:n_chars])
        for size in range(1, self.longest + 1):
            if size >= self.shortest:
                buckets[:, size - self.shortest] = hashes >> (64 - self.bucket_bits)
            hashes = combine_hashes(hashes, code_points[size : size + n_chars])
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n_chars)
        ngrams_per_char = np.clip(
            remaining_chars - self.shortest + 1, 0, len(ngram_sizes)
        )
        return (
            buckets[remaining_chars[:, None] >= ngram_sizes],
            ragged.lengths_to_offsets(ngrams_per_char)[offsets],
        )

    def _split(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return word ids with per-text offsets, and buckets with offsets per distinct word."""
        word_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        return (
            word_ids,
            ragged.list_offsets(word_lists),
            *self.of_words(words.dictionary),
        )

    def average(
        self, texts: pa.Array, table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean ``table`` row over each text's subwords, and each text's subword count."""
        word_ids, text_offsets, buckets, word_offsets = self._split(texts)
        counts = ragged.segment_sums(np.diff(word_offsets)[word_ids], text_offsets)
        totals = [
            ragged.segment_sums(
                ragged.segment_sums(column[buckets], word_offsets, float)[word_ids],
                text_offsets,
                float,
            )
            for column in table.T
        ]
        return np.column_stack(totals) / np.maximum(counts, 1)[:, None], counts

    def bags(self, texts: pa.Array) -> list[Bag]:
        """Return each text's distinct buckets and their relative frequencies."""
        bags = []
        for chunk in chunk_slices(texts, CHUNK_BYTES):
            word_ids, text_offsets, buckets, word_offsets = self._split(texts[chunk])
            starts = word_offsets[word_ids]
            lengths = np.diff(word_offsets)[word_ids]
            for start, end in pairwise(text_offsets):
                text_buckets = buckets[
                    ragged.concat_ranges(starts[start:end], lengths[start:end])
                ]
                distinct_buckets, counts = np.unique(text_buckets, return_counts=True)
                bags.append(
                    (
                        distinct_buckets,
                        (counts / max(len(text_buckets), 1)).astype(np.float32),
                    )
                )
        return bags


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class BagClassifier:
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bucket_logits(self) -> np.ndarray:
        """Project the embeddings through the output layer.

        The projection commutes with averaging and has fewer columns than the embeddings.
        """
        return np.asfortranarray(self.embeddings @ self.output)

    def logits(self, texts: pa.Array) -> np.ndarray:
        table = self.bucket_logits()
        chunks = chunk_slices(texts, CHUNK_BYTES)
        means = [self.subwords.average(texts[chunk], table)[0] for chunk in chunks]
        return np.concatenate(means) + self.bias


def train_classifier(
    hasher: SubwordHasher,
    texts: pa.Array,
    labels: np.ndarray,
    n_classes: int,
    embedding_dim: int,
    min_steps: int,
    rate: float,
    seed: int,
) -> BagClassifier:
    """Jointly train the embeddings and output layer with SGD, one text per step.

    Training runs full epochs until at least ``min_steps`` steps are done, while the learning rate
    decays linearly to zero. Embeddings are initialized to zero and stay zero for unseen subwords.
    With no training texts, all classes remain equally likely.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**hasher.bucket_bits, embedding_dim), np.float32)
    output = rng.normal(size=(embedding_dim, n_classes)).astype(np.float32)
    output /= np.linalg.norm(output, axis=0)
    bias = np.zeros(n_classes, np.float32)
    if bags := hasher.bags(texts):
        step_sizes = rate * _compute_bucket_learning_rates(
            bags, labels, len(embeddings)
        )
        epochs = [
            rng.permutation(len(bags)) for _ in range(math.ceil(min_steps / len(bags)))
        ]
        order = np.concatenate(epochs)
        for step, example in enumerate(order):
            buckets, freqs = bags[example]
            vectors = embeddings.take(buckets, axis=0)
            hidden = freqs @ vectors
            error = softmax(hidden @ output + bias)
            error[labels[example]] -= 1
            error *= 1 - step / len(order)
            embeddings[buckets] = vectors - np.outer(
                freqs * step_sizes[buckets], output @ error
            )
            output -= (
                _OUTPUT_LEARNING_RATE
                * np.outer(hidden, error)
                / math.sqrt(1 + hidden @ hidden)
            )
            bias -= _OUTPUT_LEARNING_RATE * error
    return BagClassifier(hasher, embeddings, output, bias)


def _compute_bucket_learning_rates(
    bags: list[Bag], labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return per-bucket learning rates, higher for buckets that better discriminate the labels.

    With a uniform rate, averaging dilutes the few discriminative words and the model overfits to
    the others. A bucket's contrast is the log ratio between its highest and lowest normalized
    document frequency across labels, minus one standard error for each. The rates are scaled so
    that one step moves an average text's vector by roughly its error.
    """
    highest = np.full(n_buckets, -np.inf, np.float32)
    lowest = np.full(n_buckets, np.inf, np.float32)
    total_count = sum(len(buckets) for buckets, _ in bags) + 1
    for label in np.unique(labels):
        doc_freqs = np.zeros(n_buckets, np.float32)
        for example in np.flatnonzero(labels == label):
            doc_freqs[bags[example][0]] += 1
        label_fraction = (doc_freqs.sum() + 1) / total_count
        log_freq = np.log1p(doc_freqs / label_fraction)
        std_error = (doc_freqs + 1) ** -0.5
        highest = np.maximum(highest, log_freq - std_error)
        lowest = np.minimum(lowest, log_freq + std_error)
    rates = np.maximum(highest - lowest, _MIN_CONTRAST) ** 2
    return rates / (
        float(np.mean([freqs**2 @ rates[buckets] for buckets, freqs in bags])) or 1
    )
