"""Build per-document word shingle sets and summarize them for a similarity join."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rallyframe.llm import ragged
from rallyframe.llm.corpus import HashBuckets, get_texts
from rallyframe.llm.count_tree import count_vector
from rallyframe.llm.hashing import hash_windows
from rallyframe.llm.text import Words, chunk_slices

SHINGLE_SETS_SCHEMA = """
    row bigint, doc_id bigint, size bigint, digest binary, n_shared bigint, shared binary,
    point binary, prefix array<bigint>, extremes array<bigint>
"""
_SET_SUMMARY_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "point": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "extremes": pa.list_(pa.int64()),
    }
)
_HASH_BATCH_BYTES = 2**18


def build_shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus the per-text offsets."""
    texts, shingle_sets = get_texts(block), []
    for chunk in chunk_slices(texts, _HASH_BATCH_BYTES):
        words = Words(pc.ascii_lower(texts[chunk]))
        hashes = words.hashes()
        shingles = hash_windows(hashes, width)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                shingle_sets.append(
                    doc_shingles[ragged.differs_from_previous(doc_shingles)]
                )
            else:
                full_text_shingle = (
                    [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
                )
                shingle_sets.append(np.array(full_text_shingle, np.uint64))
    return np.concatenate(shingle_sets), ragged.lengths_to_offsets(
        [len(s) for s in shingle_sets]
    )


def describe_sets(
    width: int, percent: int, buckets: HashBuckets, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Return one `SHINGLE_SETS_SCHEMA` row per document, given each shingle's document frequency.

    A shingle unique to one document can never be in an intersection, so it counts towards ``size``
    but is not stored. If too few shingles remain for any match, ``digest`` and all later columns
    are null.

    ``digest`` is a hash of the full set, and ``point`` counts the ``shared`` shingles by group.
    ``prefix`` holds the rarest shingles in order, for prefix filtering: two similar sets always
    have a prefix shingle in common. They are also likely to have the same ``extremes``, the
    minimum and maximum hash.
    """
    shingles, offsets = build_shingle_sets(block, width)
    doc_freqs = buckets.counts(shingles, answers)
    sizes = np.diff(offsets)
    min_overlap = -(-percent * sizes // 100)
    prefix_sizes = ragged.segment_sums(doc_freqs > 1, offsets) - min_overlap + 1
    summaries = [{}] * len(block)
    for doc in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        is_shared = doc_freqs[doc_slice] > 1
        shared = shingles[doc_slice][is_shared]
        prefix_indices = np.argsort(doc_freqs[doc_slice][is_shared], kind="stable")[
            : prefix_sizes[doc]
        ]
        summaries[doc] = {
            "digest": xxhash.xxh3_128_digest(shingles[doc_slice]),
            "n_shared": len(shared),
            "shared": shared.tobytes(),
            "point": count_vector(shared).tobytes(),
            "prefix": shared[prefix_indices].view(np.int64),
            "extremes": shared[[0, -1]].view(np.int64),
        }
    summary_table = pa.Table.from_pylist(summaries, _SET_SUMMARY_SCHEMA)
    columns = {"row": block["row"], "doc_id": block["doc_id"], "size": sizes}
    return pa.table(
        columns
        | dict(zip(summary_table.column_names, summary_table.columns, strict=True))
    )
