"""Text tokenization that encodes each distinct word only once.

Most words in a corpus are repeats. When the tokenizer definition guarantees that no token crosses
a word boundary, each Python worker caches the token ids of the words it has seen.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rallyframe.llm import ragged
from rallyframe.llm.text import chunk_slices, is_space

Built = TypeVar("Built")
Spans = tuple[pa.Array, np.ndarray]

TEXT_BATCH_BYTES = 2**23
_MAX_CACHE_BYTES = 2**26
_TOKENIZER_CALL_BYTES = 2**13

# Tokenizer pipeline steps whose output for a word does not depend on the surrounding text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class WorkerCache(Generic[Built]):
    """Broadcasts a tokenizer definition and lazily builds one object from it per worker."""

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, factory: Callable[[str], Built]
    ):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        # Fail fast on the driver if the file is invalid, before any job starts.
        factory(definition)
        self._slot = spark.sparkContext.broadcast({"definition": definition})
        self._build = factory

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["definition"])
        return cache["built"]


class Encoder:
    """Encodes texts with the tokenizers library, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cut = _choose_safe_splitter(json.loads(definition))
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        spans, text_offsets = self._cut(texts.cast(pa.string()))
        spans = spans.dictionary_encode()
        id_lists, positions = self._look_up(spans.dictionary)
        id_lists = id_lists.take(positions[spans.indices.to_numpy()])
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()[text_offsets].astype(int)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_spans(self, spans: pa.Array) -> pa.ListArray:
        """Encode each span independently and return its token ids."""
        ids, lengths = [], []
        for chunk in chunk_slices(spans, _TOKENIZER_CALL_BYTES):
            words = spans[chunk].to_pylist()
            encoded = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
            )
        return ragged.to_lists(
            np.concatenate(ids), ragged.lengths_to_offsets(np.concatenate(lengths))
        )

    def _look_up(self, spans: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Look up distinct spans in the cache, encoding and caching any misses.

        Returns the token id lists in arbitrary order, and each span's position among them.
        """
        results = [pa.array([], pa.list_(pa.int32()))]
        positions = np.full(len(spans), -1, np.int32)

        def append_results(span_indices: np.ndarray, id_lists: pa.ListArray) -> None:
            positions[span_indices] = sum(map(len, results)) + np.arange(
                len(span_indices)
            )
            results.append(id_lists)

        cached_spans = pa.chunked_array(
            [keys for keys, _ in self._remembered], pa.string()
        )
        matches = pc.index_in(cached_spans, spans).combine_chunks()
        offset = 0
        for _, id_lists in self._remembered:
            chunk_matches = matches[offset : offset + len(id_lists)]
            append_results(
                chunk_matches.drop_null().to_numpy(),
                id_lists.filter(chunk_matches.is_valid()),
            )
            offset += len(id_lists)
        if len(missing := np.flatnonzero(positions < 0)):
            new_spans = spans.take(missing)
            append_results(missing, self.encode_spans(new_spans))
            self._remembered.append((new_spans, results[-1]))
        if (
            sum(keys.nbytes + values.nbytes for keys, values in self._remembered)
            > _MAX_CACHE_BYTES
        ):
            self._remembered = []
        return pa.concat_arrays(results), positions


def _flatten_steps(step: dict | None, key: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step[key]:
            yield from _flatten_steps(child, key)
    elif step:
        yield step


def _choose_safe_splitter(spec: dict) -> Callable[[pa.Array], Spans]:
    """Return the finest-grained text splitter known to preserve this tokenizer's output."""
    pretokenizer = next(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"), {})
    is_local = all(
        step in _LOCAL_NORMALIZERS
        for step in _flatten_steps(spec["normalizer"], "normalizers")
    )
    for token in spec["added_tokens"]:
        is_local &= not (
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
        )
    if is_local and pretokenizer in _SPACE_DROPPING_PRETOKENIZERS:
        return _split_words
    if (
        is_local
        and pretokenizer.get("use_regex")
        and not pretokenizer["add_prefix_space"]
    ):
        return _split_before_whitespace
    return _keep_whole_texts


def _keep_whole_texts(texts: pa.Array) -> Spans:
    return texts, np.arange(len(texts) + 1)


def _split_words(texts: pa.Array) -> Spans:
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.flatten(), ragged.list_offsets(word_lists)


def _split_before_whitespace(texts: pa.Array) -> Spans:
    """Split before whitespace that follows visible ASCII or a character from U+00C0 to U+07FF."""
    data, text_starts = ragged.to_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space(data[1:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_binaries(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, text_starts
    )
