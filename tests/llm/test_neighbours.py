"""Tests for the learned nearest-neighbour index against brute-force search."""

import numpy as np
import pytest

from rallyframe.llm.neighbours import (
    build_index,
    replicate_to_cells,
    probes_for_recall,
    search,
)
from rallyframe.llm.routing import partition_graph, l2_normalize, build_knn_graph
from rallyframe.sources.tables import create_small_dataframe
from tests.llm.support import with_conflicting_columns


def create_vectors_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def generate_clustered_points(num_points: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 24))
    return centres[np.arange(num_points) % num_clusters] + 0.4 * rng.normal(
        size=(num_points, 24)
    )


def find_exact_neighbours(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        ranked_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("clusters, most_probes", [(40, 8), (4_000, 40)])
def test_calibrated_probe_count_meets_target_recall(spark, clusters, most_probes):
    points = generate_clustered_points(4_000, clusters)
    vectors_df = create_vectors_df(spark, enumerate(points))
    index = build_index(vectors_df, max_sample=2_500)
    probes = probes_for_recall(index, k=10)
    actual = search(index, vectors_df.filter("vec_id % 20 = 0"), 10, probes).collect()
    expected = {
        (row[0], *row[2:])
        for row in find_exact_neighbours(points, range(0, 4_000, 20), 10)
    }
    assert len(actual) == len(expected) and index.sizes.sum() == len(points)
    assert len(expected & {(row[0], *row[2:]) for row in actual}) >= 0.9 * len(expected)
    assert probes <= most_probes < index.router.partitions


def test_probing_all_partitions_is_exact_with_duplicates_and_small_blocks(spark):
    points = generate_clustered_points(600, 10)
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, enumerate(points))
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 4 = 0"),
        7,
        64,
        block_rows=50,
    )
    assert sorted(map(tuple, result_df.collect())) == find_exact_neighbours(
        points, range(0, 600, 4), 7
    )


def test_splits_oversized_partitions_to_limit_rows_scanned(spark):
    points = generate_clustered_points(8_000, 200)
    vectors_df = create_vectors_df(spark, enumerate(points))
    index = build_index(vectors_df, parts=4, partition_rows=150, max_sample=1_500)
    assert index.router.partitions >= 8_000 / 150 and index.sizes.sum() == len(points)
    probes = probes_for_recall(index, k=10)
    actual = search(index, vectors_df.filter("vec_id % 21 = 0"), 10, probes).collect()
    expected = {
        (row[0], *row[2:])
        for row in find_exact_neighbours(points, range(0, 8_000, 21), 10)
    }
    assert len(expected & {(row[0], *row[2:]) for row in actual}) >= 0.9 * len(expected)
    assert probes * index.sizes.max() < len(points) / 8


def test_partition_of_identical_vectors_is_not_split_and_search_is_exact(spark):
    points = np.ones((90, 3))
    vectors_df = create_vectors_df(spark, enumerate(points))
    index = build_index(vectors_df, partition_rows=10)
    result_df = search(
        index, vectors_df.filter("vec_id < 3"), 5, probes=1, block_rows=20
    )
    assert index.sizes.tolist() == [90]
    assert sorted(map(tuple, result_df.collect())) == find_exact_neighbours(
        points, range(3), 5
    )


def test_replicates_rows_only_for_queries_probing_their_partition(spark):
    index = build_index(
        create_vectors_df(spark, enumerate(generate_clustered_points(600, 16))), parts=4
    )
    probes_df = index.rows.selectExpr(
        "vec_id", "embedding", "int(vec_id < 30) AS partition"
    )
    _, replicated_df = replicate_to_cells(index, probes_df, block_rows=100)
    partition_counts = dict(replicated_df.groupBy("partition").count().collect())
    assert partition_counts == {0: 6 * index.sizes[0], 1: index.sizes[1]}


def test_probes_more_partitions_until_enough_candidates(spark):
    vectors_df = create_vectors_df(spark, enumerate(generate_clustered_points(300, 8)))
    assert (
        search(
            build_index(vectors_df), vectors_df.filter("vec_id < 5"), 200, probes=1
        ).count()
        == 1_000
    )


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [0.0, 1.0]),
        (3, [5.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows), "score", "shard", "rank"
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id != 2"), 20, probes=1
    )
    expected = [(1, 1, 2, 3.0), (1, 2, 3, 2.0), (3, 1, 1, 2.0), (3, 2, 2, 0.0)]
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df)
    assert search(index, vectors_df, 5, probes_for_recall(index, 5)).collect() == []


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = build_knn_graph(l2_normalize(generate_clustered_points(1_603, 16)), 10)
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {200, 201}
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.05
