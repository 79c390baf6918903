"""Test recompression-based substring deduplication against a brute-force index of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rallyframe.llm.hashing import mix_hash
from rallyframe.llm.recompression import window_symbols
from rallyframe.llm.substrings import remove_repeated_passages
from rallyframe.llm.text import Words
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def build_overlapping_corpus() -> list[tuple]:
    """Build documents from shared passages, single-word runs, periodic patterns and random text."""
    rng = random.Random(0)
    source_words = generate_text(0, 400).split()
    docs = []
    for doc_id in range(120):
        start = rng.randrange(len(source_words))
        segments = [
            " ".join(source_words[start : start + rng.randrange(70)]),
            "la " * rng.randrange(60),
            "tick tock " * rng.randrange(30),
            generate_text(doc_id, rng.randrange(30), vocabulary=2),
            generate_text(1_000 + doc_id, rng.randrange(30)),
        ]
        docs.append((doc_id, "\n".join(rng.sample(segments, rng.randint(1, 5)))))
    rng.shuffle(docs)
    return docs + EDGE_CASE_DOCS


@pytest.mark.parametrize(
    "width, block_bytes", [(13, 2**23), (13, 9_000), (50, 2**16), (1, 2**16)]
)
def test_substring_dedup_matches_brute_force(spark, width, block_bytes):
    docs = build_overlapping_corpus()
    deduped_rows = remove_repeated_passages(
        create_docs_df(spark, docs), width, block_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, brute_force.split_words(r.text))
        for r in deduped_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.remove_duplicate_substrings(docs, width)
    )
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in deduped_rows
    )


def test_preserves_remaining_text_and_other_columns(spark):
    docs = [(1, " a\tb  c \n"), (2, "x\ny  a b\tc\nz "), (3, None), (4, "a b c")]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs), "n_words")
    deduped_rows = (
        remove_repeated_passages(docs_df, width=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped_rows] == [" a\tb  c \n", "x\ny  z ", None, ""]
    assert [list(map(tuple, row.removed)) for row in deduped_rows] == [
        [],
        [(2, 5)],
        [],
        [(0, 3)],
    ]
    assert all(
        row[name] == name for row in deduped_rows for name in ("block", "others", "a.b")
    )
    assert [row.n_words for row in deduped_rows] == [3, 6, 0, 3]


@pytest.mark.parametrize("docs", [[], [(None, "only row")]])
def test_corpus_without_full_windows_is_unchanged(spark, docs):
    deduped_df = remove_repeated_passages(create_docs_df(spark, docs)).select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(deduped_df.collect()) == docs


def compute_window_symbols(words, width: int) -> np.ndarray:
    hashes = mix_hash(np.array(words, np.uint64) + 1)
    return window_symbols(hashes, np.arange(len(words) - width + 1), width)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=40)] * 3)
def test_window_symbol_is_independent_of_context(prefix, window, suffix):
    symbol_in_context = compute_window_symbols(prefix + window + suffix, len(window))[
        len(prefix)
    ]
    assert symbol_in_context == compute_window_symbols(window, len(window))[0]


def test_distinct_symbol_count_is_well_below_window_count():
    assert len(set(compute_window_symbols(range(20_000), 13))) < 20_000 / 2
    assert len(set(compute_window_symbols(range(20_000), 50))) < 20_000 / 6


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n\x0b\x1c", max_size=90), max_size=8))
def test_word_splits_match_brute_force_and_hashes_are_one_to_one(texts):
    words = Words(pa.array(texts, pa.string()))
    decoded_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    words_by_text = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [brute_force.split_words(text) for text in texts]
    assert (
        len(set(zip(decoded_words, words.hashes())))
        == len(set(decoded_words))
        == len(set(words.hashes()))
    )
