"""Substring deduplication by recompression: remove passages that occur in an earlier document.

1. Recompress each block and count the windows' high-level symbols across the corpus.
2. Skip windows whose symbol occurs only once, since they cannot be duplicates. Verify the remaining
   candidates with a fingerprint of all their words, and find each fingerprint's earliest document.
3. In each block, remove the words of windows that occur in an earlier document.

A false match requires two different windows to collide on both the bucket hash and a separate
64-bit hash. Bucket size does not grow with the corpus, so the probability is about 1e-13 per
window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rallyframe.llm import ragged
from rallyframe.llm.corpus import BLOCK_BYTES, HashBuckets, Corpus, look_up, get_texts
from rallyframe.llm.hashing import hash_windows, mix_hash
from rallyframe.llm.parcels import MESSAGE_SCHEMA, Route
from rallyframe.llm.recompression import window_symbols
from rallyframe.llm.text import Words, chunk_slices

_RESULT_SCHEMA = """
    text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>
"""
# Recompression makes many passes over its arrays, so they should fit in the CPU cache.
_RECOMPRESSION_BATCH_BYTES = 2**17


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every ``width``-word window that also occurs under a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``removed``, the half-open ranges of removed word indices.
    Each word is removed with its trailing whitespace, and the rest of the text is unchanged.
    Windows are matched against the original input, and words are compared exactly.

    A null text stays null and has no words. Duplicates within a document or between rows with the
    same id are kept, since neither is earlier. Rows with a null id are left unchanged and never
    cause removals from other rows.
    """
    if width < 1:
        raise ValueError("A window has at least one word")
    corpus = Corpus(docs, block_bytes)
    blocks = corpus.blocks("doc_id", "others")
    route = corpus.buckets.route
    symbol_counts = blocks.count_hashes(partial(_symbol_occurrences, width))
    candidates = blocks.map_with(
        symbol_counts,
        partial(_emit_candidate_windows, width, corpus.buckets),
        MESSAGE_SCHEMA,
    )
    repeats = route.deliver(candidates).applyInArrow(
        lambda group: _emit_first_doc_ids(route, group), MESSAGE_SCHEMA
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(corpus.rows.schema["others"])
    deduplicated_df = blocks.map_with(repeats, partial(_cut, width, route), schema)
    return corpus.restore(deduplicated_df, "n_words", "n_removed", "removed")


def _iter_recompressed_chunks(
    block: pa.Table, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the word hashes and each window's start, ``doc_id`` and symbol."""
    block = block.filter(block["doc_id"].is_valid())
    texts = get_texts(block)
    doc_ids = block["doc_id"].to_numpy()
    for chunk in (
        chunk_slices(texts, _RECOMPRESSION_BATCH_BYTES) if len(texts) else [slice(0)]
    ):
        words = Words(texts[chunk])
        hashes = words.hashes()
        starts = words.window_starts(width)
        window_doc_ids = doc_ids[chunk][ragged.parent_indices(words.offsets)[starts]]
        yield hashes, starts, window_doc_ids, window_symbols(hashes, starts, width)


def _symbol_occurrences(width: int, block: pa.Table) -> np.ndarray:
    """Return one symbol per run of consecutive windows with the same symbol and ``doc_id``."""
    is_run_start = ragged.differs_from_previous
    chunks = _iter_recompressed_chunks(block, width)
    return np.concatenate(
        [
            symbols[is_run_start(symbols) | is_run_start(ids)]
            for _, _, ids, symbols in chunks
        ]
    )


def _emit_candidate_windows(
    width: int, buckets: HashBuckets, block: pa.Table, shared: pa.Table
) -> pa.Table:
    """Emit the fingerprint and min and max ``doc_id`` of each window whose symbol is not unique."""
    chunk_columns = []
    for word_hashes, starts, doc_ids, symbols in _iter_recompressed_chunks(
        block, width
    ):
        prefix_sums = np.insert(np.cumsum(word_hashes), 0, 0)
        bucket_ids = buckets.of(
            mix_hash(prefix_sums[starts + width] - prefix_sums[starts])
        ).astype(np.int32)
        chunk_columns.append(
            (symbols, bucket_ids, hash_windows(word_hashes, width)[starts], doc_ids)
        )
    symbols, *columns = map(np.concatenate, zip(*chunk_columns, strict=True))
    run_offsets = ragged.run_offsets(symbols)
    is_candidate = np.repeat(
        buckets.counts(symbols[run_offsets[:-1]], shared) > 1, np.diff(run_offsets)
    )
    windows = pa.table(
        [column[is_candidate] for column in columns], ["bucket", "print", "doc_id"]
    )
    distinct_windows = (
        windows.group_by(["bucket", "print"], use_threads=False)
        .aggregate([("doc_id", "min"), ("doc_id", "max")])
        .sort_by("bucket")
    )
    bucket_ids, fingerprints, min_ids, max_ids = (
        column.to_numpy() for column in distinct_windows.columns
    )
    # Delta-encode the max id against the min id, since the difference is usually zero.
    return buckets.route.pack(
        block["block"], bucket_ids, fingerprints, min_ids, max_ids - min_ids
    )


def _emit_first_doc_ids(route: Route, messages: pa.Table) -> pa.Table:
    """Send each window's earliest ``doc_id`` to the blocks that contain it in a later document."""
    block_ids, fingerprints, min_ids, id_deltas = route.unpack(
        messages, np.uint64, np.int64, np.int64
    )
    encoded = pa.array(fingerprints).dictionary_encode()
    indices = encoded.indices.to_numpy()
    earliest_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest_ids, indices, min_ids)
    is_repeat = min_ids + id_deltas > earliest_ids[indices]
    return route.pack(
        messages["receiver"],
        block_ids[is_repeat],
        fingerprints[is_repeat],
        earliest_ids[indices[is_repeat]],
    )


def _cut(width: int, route: Route, block: pa.Table, repeats: pa.Table) -> pa.Table:
    _, fingerprints, earliest_ids = route.unpack(repeats, np.uint64, np.int64)
    words = Words(get_texts(block))
    int64_info = np.iinfo(np.int64)
    starts = words.window_starts(width)
    word_docs = ragged.parent_indices(words.offsets)
    earliest_ids = look_up(
        hash_windows(words.hashes(), width)[starts],
        fingerprints,
        earliest_ids,
        int64_info.max,
    )
    starts = starts[
        earliest_ids
        < block["doc_id"].fill_null(int64_info.min).to_numpy()[word_docs[starts]]
    ]

    # Merge adjacent or overlapping windows within a document into a single word range.
    is_range_start = ragged.differs_from_previous(word_docs[starts])
    is_range_start[1:] |= np.diff(starts) > width
    range_starts = starts[is_range_start]
    range_ends = starts[np.roll(is_range_start, -1)] + width
    range_docs = word_docs[range_starts]
    doc_offsets = np.searchsorted(range_docs, np.arange(len(block) + 1))
    removed = {
        "start": range_starts - words.offsets[range_docs],
        "end": range_ends - words.offsets[range_docs],
    }

    next_word_starts = np.append(words.starts, len(words.data))[range_ends]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_starts[range_docs + 1])
        - words.starts[range_starts]
    )
    boundaries = np.column_stack(
        [words.starts[range_starts], words.starts[range_starts] + byte_lengths]
    ).reshape(-1)
    run_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    retained_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    texts = ragged.to_binaries(
        retained_bytes,
        words.text_starts - ragged.lengths_to_offsets(byte_lengths)[doc_offsets],
    )
    return pa.table(
        {
            "text": pc.if_else(block["text"].is_valid(), texts.view(pa.string()), None),
            "n_words": np.diff(words.offsets),
            "n_removed": ragged.segment_sums(range_ends - range_starts, doc_offsets),
            "removed": ragged.to_lists(
                pa.record_batch(removed).to_struct_array(), doc_offsets
            ),
            "others": block["others"],
        }
    )
