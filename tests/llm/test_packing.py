"""Tests that sequence packing includes each token once, fills context windows and balances steps."""

import random
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rallyframe.llm.packing import TIERS, balance_steps, pack_into_tiers, pack_documents
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    to_sorted_tuples,
    encode_with_reference_tokenizer,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

DOCS = [(i, generate_text(i, 7 * i)) for i in range(120)] + EDGE_CASE_DOCS


@pytest.mark.parametrize("pool_tokens", [2**22, 20_000])
def test_packs_each_token_exactly_once(spark, pool_tokens):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, DOCS), "sequence_id", "pieces"
    )
    sequences = pack_documents(
        docs_df, get_tokenizer_path(), 1, pool_tokens=pool_tokens
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids, end = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for doc_id, doc_tokens, start, length, offset in sequence.pieces:
            assert offset == end and length > 0
            end += length
            actual.update(
                (doc_id, doc_tokens, *pair)
                for pair in enumerate(ids[offset:end], start)
            )
        assert end == len(ids) == sequence.n_tokens <= sequence.window

    expected = Counter()
    for (doc_id, _), ids in zip(
        DOCS, encode_with_reference_tokenizer([text for _, text in DOCS])
    ):
        expected.update((doc_id, len(ids) + 1, *pair) for pair in enumerate([*ids, 1]))
    assert actual == expected
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    step_windows = {(row.step_id, row.window) for row in sequences}
    assert len(step_windows) == len(dict(step_windows))


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs_df = create_docs_df(spark, DOCS[:60], partitions=1)
    results = [
        pack_documents(
            docs_df.sortWithinPartitions(F.rand(seed)), get_tokenizer_path(), 1
        ).collect()
        for seed in (1, 2)
    ]
    assert to_sorted_tuples(results[0]) == to_sorted_tuples(results[1])


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(create_docs_df(spark, []), get_tokenizer_path(), 1).collect()
        == []
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 5_000), max_size=80))
def test_only_last_sequence_may_be_partially_filled(lengths):
    sequences = pack_into_tiers(lengths, TIERS)
    token_counts = [
        sum(piece.length for piece in sequence.pieces) for sequence in sequences
    ]
    assert sum(token_counts) == sum(lengths)
    assert token_counts[:-1] == [sequence.window for sequence in sequences[:-1]]


def test_fills_long_windows_with_whole_documents_from_shorter_tiers():
    sequences = pack_into_tiers([48, 1500, 200, 500, 56, 1024], TIERS)
    layout = [
        (window, [piece.length for piece in pieces]) for window, pieces in sequences
    ]
    assert layout == [(2048, [1500, 500, 48]), (1024, [1024]), (256, [200, 56])]


def test_balances_load_across_devices_within_each_step():
    rng = random.Random(0)
    sequences = pack_into_tiers(
        [1 + int(rng.lognormvariate(6, 1)) for _ in range(5_000)], TIERS
    )
    costs = defaultdict(Counter)
    token_counts = Counter()
    for sequence, step, rank in balance_steps(sequences, 2048, 8, count()):
        costs[step][rank] += sequence.attention_cost()
        token_counts[step, rank] += sequence.window
    total_cost = sum(sum(step_costs.values()) for step_costs in costs.values())
    assert (
        total_cost / sum(8 * max(step_costs.values()) for step_costs in costs.values())
        > 0.95
    )
    assert max(token_counts.values()) == 2048
