"""Tests that a two-stage (relayed) shuffle matches a direct shuffle while using far fewer rows."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest

from rallyframe.llm import parcels
from rallyframe.llm.corpus import Corpus
from rallyframe.llm.jaccard import find_near_duplicates
from rallyframe.llm.parcels import Route, forward
from rallyframe.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)

BLOCK_BYTES = 9_000
DOCS = [
    (i, replace_random_words(generate_text(i % 25, 90), i, i % 3)) for i in range(100)
]
DOCS += EDGE_CASE_DOCS


@pytest.fixture(autouse=True)
def always_relayed(monkeypatch):
    monkeypatch.setattr(parcels, "MOST_DIRECT_GROUPS", 0)


def group_by_receiver(batches: Iterable[pa.Table]) -> dict[int, pa.Table]:
    table = pa.concat_tables(batches)
    receivers = table["receiver"].to_numpy()
    return {
        receiver: table.filter(receivers == receiver)
        for receiver in set(receivers.tolist())
    }


@pytest.mark.parametrize("groups", [2, 49, 50, 200])
def test_all_to_all_shuffle_delivers_every_entry_with_bounded_fan_in(groups):
    route = Route.between(groups)
    group_ids = np.arange(groups)
    by_relay = group_by_receiver(
        route.pack(
            pa.chunked_array([[n]]),
            group_ids,
            n * groups + group_ids,
            np.uint32(group_ids),
        )
        for n in range(groups)
    )
    by_receiver = group_by_receiver(map(forward, by_relay.values()))
    assert sorted(by_receiver) == group_ids.tolist()
    for receiver, table in by_receiver.items():
        entries = sorted(zip(*route.unpack(table, np.int64, np.uint32)))
        assert entries == [(n, n * groups + receiver, receiver) for n in range(groups)]
    assert max(map(len, [*by_relay.values(), *by_receiver.values()])) < groups**0.5 + 1


def test_relayed_substring_deduplication_matches_brute_force(spark):
    docs_df = create_docs_df(spark, DOCS)
    assert Corpus(docs_df, BLOCK_BYTES).buckets.route.stride > 3
    rows = remove_repeated_passages(docs_df, 13, BLOCK_BYTES).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, brute_force.split_words(r.text))
        for r in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.remove_duplicate_substrings(DOCS, 13)
    )


def test_relayed_components_match_brute_force(spark):
    components_df = find_near_duplicates(
        create_docs_df(spark, DOCS), block_bytes=BLOCK_BYTES
    )
    actual = components_df.select("doc_id", "n_shingles", "component_id").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.find_connected_components(DOCS)
    )
