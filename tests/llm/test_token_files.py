"""Test that token IDs round-trip through Simple-8b encoding and token files in document order."""

import shutil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyframe.llm import simple8b
from rallyframe.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    to_sorted_tuples,
    encode_with_reference_tokenizer,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

DOCS = [(i * 7 % 100, generate_text(i, 5 * i)) for i in range(100)] + EDGE_CASE_DOCS


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=12),
    st.randoms(),
)
def test_simple8b_round_trips_arbitrary_ranges(segments, rng):
    ids = [0, 2**32 - 1]
    for bit_width, length in segments:
        ids += (
            np.random.default_rng(length).integers(2**bit_width, size=length).tolist()
        )
    encoded = simple8b.encode(np.array(ids, np.uint32))
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert simple8b.decode(encoded, 0, len(ids)).tolist() == ids
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop]


def test_simple8b_packs_max_ids_per_word():
    words = simple8b.encode(np.array([0, 1, 2] * 10 + [1_000] * 994, np.uint32)).words
    packed_30x2_bits = 3 << 60 | int("111001" * 10, 2)
    packed_6x10_bits = 10 << 60 | int(f"{1_001:010b}" * 6, 2)
    assert words[:2].tolist() == [packed_30x2_bits, packed_6x10_bits]


def test_rare_large_ids_are_escaped():
    ids = np.arange(4_096, dtype=np.uint32) % 6
    ids[::30] = 3_000_000_000
    encoded = simple8b.encode(ids)
    assert encoded.escapes.tolist() == ids[::30].tolist()
    assert len(encoded.words) < len(ids) / 19


@pytest.mark.parametrize("shard_text_bytes", [2**23, 4_000])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, nothing_is_small, shard_text_bytes
):
    output_dir = str(tmp_path / "token files 100%")
    docs_df = with_conflicting_columns(
        create_docs_df(spark, DOCS), "start", "text_hash"
    )
    write_token_files(docs_df, output_dir, get_tokenizer_path(), 2, shard_text_bytes)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]
    encoded = encode_with_reference_tokenizer([text for _, text in DOCS])
    expected = [(doc_id, [*ids, 2]) for (doc_id, _), ids in zip(DOCS, encoded)]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in DOCS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None] * 3 + non_null_ids
    lengths = [len(ids) for _, ids in actual]
    assert [row.n_tokens for row in rows] == lengths
    assert [row.start for row in rows] == np.cumsum([0, *lengths[:-1]]).tolist()


def test_ignores_orphaned_shards_and_detects_corruption(spark, tmp_path):
    docs_df = create_docs_df(spark, [(1, "one document")])
    write_token_files(docs_df, str(tmp_path), get_tokenizer_path(), 2)
    (shard_path,) = (tmp_path / "shards").iterdir()
    shutil.copy(shard_path, shard_path.with_name("0000000-00000-lostattempt.s8b"))
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), get_tokenizer_path(), 2)
    # Deliberately corrupt the last byte.
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(shard_path.read_bytes()[:-1] + b"\x01")


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(create_docs_df(spark, []), str(tmp_path), get_tokenizer_path(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
