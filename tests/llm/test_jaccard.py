"""Tests that near-duplicate components match an all-pairs comparison under any partitioning."""

import random
from collections import Counter

import numpy as np
import pytest

from rallyframe.llm import jaccard
from rallyframe.llm.components import connected_components
from rallyframe.llm.count_tree import CountTree, count_vector, is_similar
from rallyframe.llm.jaccard import find_near_duplicates
from rallyframe.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def build_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicates around the threshold, an edit chain, and templated and low-vocab texts."""
    base = generate_text(1, 120)
    template = generate_text(2, 90)
    chain = [generate_text(3, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *[base] * 30,
        *[
            replace_random_words(base, seed, 1 + seed % 5, vocabulary=3)
            for seed in range(120)
        ],
        *chain,
        *[
            f"{template} {generate_text(100 + seed, 6 + seed % 20)}"
            for seed in range(50)
        ],
        *[
            generate_text(200 + seed, 4 + seed % 50, vocabulary=2)
            for seed in range(100)
        ],
        *["Short Text", "short\ttext", "short text too", "É a", "é a"],
        # A Jaccard similarity of 4/5 exactly meets the threshold; 3/4 falls below it.
        *["a b c d e f g h", "a b c d e f g h i", "k l m n o p q", "k l m n o p q r"],
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def assert_matches_brute_force(spark, docs, width=5, percent=80, **kwargs):
    rows = find_near_duplicates(
        create_docs_df(spark, docs), width, percent, **kwargs
    ).collect()
    expected = brute_force.find_connected_components(docs, width, percent)
    actual = [(row.doc_id, row.n_shingles, row.component_id) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    return rows


def test_components_match_brute_force(spark):
    rows = assert_matches_brute_force(spark, build_near_duplicate_corpus())
    canonical_rows = [
        row for row in rows if row.is_first and row.component_id is not None
    ]
    assert all(row.doc_id == row.component_id for row in canonical_rows)
    # Two different texts share a doc_id, so they form two components with the same component_id.
    expected = {row.component_id: 1 for row in rows if row.component_id is not None} | {
        9_101: 2
    }
    assert Counter(row.component_id for row in canonical_rows) == expected


def test_small_tile_and_block_sizes_match_brute_force(spark, nothing_is_small):
    assert_matches_brute_force(
        spark, build_near_duplicate_corpus(), block_bytes=20_000, tile_size=3
    )


def test_open_group_search_alone_finds_all_edges(spark):
    docs = build_near_duplicate_corpus()[:90]
    assert_matches_brute_force(spark, docs, width=3, percent=55, tile_size=1)


def test_large_near_duplicate_group_avoids_pairwise_search(spark, monkeypatch):
    row_counts = []
    original_search = jaccard._search_open_groups

    def search_spy(*args):
        result_df = original_search(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(jaccard, "_search_open_groups", search_spy)
    docs = [
        (i, replace_random_words(generate_text(1, 150), i, 1)) for i in range(3_000)
    ]
    components_df = find_near_duplicates(create_docs_df(spark, docs), tile_size=32)
    assert {row.component_id for row in components_df.collect()} == {0}
    assert row_counts[0] < len(docs)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(2, "a b"), (1, "A B")]), "Component_ID"
    )
    result_df = find_near_duplicates(docs_df)
    assert result_df.columns == [
        *docs_df.columns[:-1],
        "n_shingles",
        "component_id",
        "is_first",
    ]
    for row in result_df.collect():
        assert (row["row"], row["size"], row["a.b"], row.component_id) == (
            "row",
            "size",
            "a.b",
            1,
        )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    tokens = rng.integers(2**63, size=400, dtype=np.uint64)
    spans = zip(rng.integers(300, size=300), rng.integers(20, 100, size=300))
    token_sets = [tokens[start : start + size] for start, size in spans]
    points = np.array([count_vector(s) for s in token_sets])
    sizes = np.array(list(map(len, token_sets)))
    upper_bounds = np.minimum(points[:, None], points).sum(axis=2)
    expected = set(
        zip(*np.nonzero(is_similar(upper_bounds, sizes[:, None], sizes, 80)))
    )
    assert set(zip(*CountTree(points, sizes).search(points, sizes, 80))) == expected
    assert len(token_sets) < len(expected) < len(token_sets) ** 2 / 10


@pytest.mark.parametrize("links_per_task", [200, 10**6])
def test_connected_components_handles_long_chain_and_large_star(spark, links_per_task):
    edges = (
        [(i, i + 1) for i in range(500)]
        + [(-1, -i) for i in range(2, 600)]
        + [(900, 901)]
    )
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint")
    nodes_by_component = {}
    for node, component in connected_components(edges_df, links_per_task).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(-599, 0)), list(range(501)), [900, 901]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
