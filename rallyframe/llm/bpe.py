"""Byte-pair encoding (BPE) and decoding with the vocabulary from a ``tokenizer.json`` file.

Normalization and pre-tokenization are delegated to the tokenizers library so that its Unicode
tables apply. Merging is implemented here: each task collects the new words in its partition,
several megabytes of text at a time, and applies each merge rank to all of them in one step.
"""

import json
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.llm import ragged
from rallyframe.llm.merging import MergeTable, PairIndex
from rallyframe.llm.text import chunk_slices, with_computed_columns
from rallyframe.llm.tokenizing import TEXT_BATCH_BYTES, Encoder, WorkerCache

_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_SPLIT_BATCH_BYTES = 2**17
_DECODE_BATCH_IDS = 2**18


def encode_texts(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column that matches the tokenizers library's encoding of the full text.

    No special tokens are added, but those present in the text are recognized. Truncation and
    padding are disabled. Null or empty text produces no ids. No shuffle is required. ``decode``
    also adds the output of `decode_ids`, without the memory cost of a second worker per task.
    """
    encoder = WorkerCache(docs.sparkSession, tokenizer_path, PairIndexEncoder)
    decoder = (
        WorkerCache(docs.sparkSession, tokenizer_path, Decoder) if decode else None
    )

    def encode_batch(texts: pa.Array) -> dict:
        ids = ragged.to_lists(*encoder.get().encode(texts))
        return {
            "token_ids": ids,
            "decoded": decoder.get().decode(ids) if decoder else None,
        }

    output_schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return with_computed_columns(
        docs, encode_batch, output_schema, chunk_size=TEXT_BATCH_BYTES
    )


def decode_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    decoder = WorkerCache(docs.sparkSession, tokenizer_path, Decoder)

    def decode_batch(ids: pa.ListArray) -> dict:
        return {"decoded": decoder.get().decode(ids)}

    return with_computed_columns(
        docs, decode_batch, "decoded string", F.col("token_ids")
    )


class PairIndexEncoder(Encoder):
    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"Expected a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        for token in added_tokens:
            is_normalized = token["normalized"] and spec["normalizer"]
            if (
                is_normalized
                or token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
            ):
                raise ValueError(
                    f"Expected {token['content']} to be matched just as it is written"
                )

        vocabulary = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._table = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_ids = _build_char_id_lookup(vocabulary, "")
        self._final_ids = _build_char_id_lookup(
            vocabulary, model.get("end_of_word_suffix") or ""
        )
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_spans(self, spans: pa.Array) -> pa.ListArray:
        symbol_chunks = [
            self._spell(spans[chunk])
            for chunk in chunk_slices(spans, _SPLIT_BATCH_BYTES)
        ]
        symbols, word_lengths, span_lengths = map(
            np.concatenate, zip(*symbol_chunks, strict=True)
        )
        in_vocab = symbols >= 0
        offsets = ragged.lengths_to_offsets(
            ragged.segment_sums(in_vocab, ragged.lengths_to_offsets(word_lengths))
        )
        ids, word_offsets = PairIndex(
            self._table, symbols[in_vocab], offsets
        ).merge_all()
        return ragged.to_lists(
            ids, word_offsets[ragged.lengths_to_offsets(span_lengths)]
        )

    def _spell(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return character ids (-1 if unknown), characters per word and words per span."""
        words = []
        span_lengths = []
        added_id_by_index = {}
        for parts in self._split(spans):
            for part in parts:
                if isinstance(part, int):
                    added_id_by_index[len(words)], part = part, "?"
                words.append(part)
            span_lengths.append(len(parts))
        word_lengths = np.fromiter(map(len, words), int, len(words))
        last_char_indices = np.cumsum(word_lengths) - 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        symbols[last_char_indices] = self._final_ids[code_points[last_char_indices]]
        symbols[last_char_indices[list(added_id_by_index)]] = list(
            added_id_by_index.values()
        )
        return symbols, word_lengths, np.array(span_lengths)

    def _split(self, spans: pa.Array) -> Iterator[list[str | int]]:
        """Pre-tokenize each span into words and added-token ids. Merges never cross words."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        for span in spans.to_numpy(zero_copy_only=False):
            parts = []
            for i, part in enumerate(self._added.split(span)):
                if i % 2:
                    parts.append(self._added_ids[part])
                elif part := normalizer.normalize_str(part) if normalizer else part:
                    words = (
                        pre_tokenizer.pre_tokenize_str(part)
                        if pre_tokenizer
                        else [(part, None)]
                    )
                    parts += [word for word, _ in words]
            yield parts


class Decoder:
    """Decodes token ids as bytes (byte-level decoder) or as space-separated tokens (no decoder)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._byte_level = spec["decoder"] is not None
        if self._byte_level and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("Expected a byte-level decoder or none")
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        char_to_byte = _build_char_to_byte_map() if self._byte_level else {}
        # The extra entry after the last id is a null sentinel for unknown ids.
        tokens = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_encoded = all(char in char_to_byte for char in token)
            tokens[token_id] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        chunks = chunk_slices(id_lists, _DECODE_BATCH_IDS)
        return pa.concat_arrays(
            [self._decode_chunk(id_lists[chunk]) for chunk in chunks]
        )

    def _decode_chunk(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = ragged.list_offsets(id_lists)
        if tokens.null_count:
            offsets = ragged.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = ragged.to_lists(tokens.drop_null(), offsets)
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus ``suffix``, or -1 if unknown."""
    ids = np.full(sys.maxunicode + 1, -1, np.int32)
    for token, token_id in vocabulary.items():
        if token and token[1:] == suffix:
            ids[ord(token[0])] = token_id
    return ids


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level BPE alphabet to byte values.

    Printable Latin-1 bytes map to themselves; the rest use consecutive code points from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped
