"""Tests for k-means clustering and the training sets that use its cluster labels."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from rallyframe.ml import kmeans
from rallyframe.operators.profiles import CLUSTER_FEATURES, Profiles
from rallyframe.operators.training_sets import replicate_rows
from rallyframe.queries import clusters, clusters_sql
from tests import brute_force
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

POINT = list(POINT)


def compute_squared_distances(points, centroids):
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def create_points_df(spark, points):
    return spark.createDataFrame(
        pd.DataFrame(points, columns=POINT, dtype=float).assign(name="A")
    )


@pytest.fixture(scope="module")
def points(tables):
    return brute_force.load_prepared_rows(tables)[POINT].to_numpy(float)


@pytest.fixture(scope="module")
def refined(spark, tables):
    return (
        clusters.kmeans_from_profiles(spark, tables)
        .toPandas()
        .sort_values("profile_id")
    )


@pytest.fixture(scope="module")
def clustered(spark, tables):
    return clusters.player_cluster_table(spark, tables).toPandas()


def test_refined_profiles_match_reference_lloyd_algorithm(tables, points, refined):
    centroids_sql = "SELECT ht, classe, age, ace, df, nb_set FROM start_profiles ORDER BY profile_id"
    centroids = run_sql(centroids_sql, tables).to_pandas().to_numpy()
    iterations = 0
    centroid_shift = np.inf
    while centroid_shift > 0.0001 * points.var(axis=0).mean():
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
        prev_centroids = centroids.copy()
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        iterations = iterations + 1
        centroid_shift = np.square(centroids - prev_centroids).sum()
    distances = compute_squared_distances(points, centroids)
    assert set(refined.rounds) == {iterations}
    assert_allclose(refined[POINT], centroids, atol=1e-9)
    assert list(refined.row_count) == list(
        np.bincount(distances.argmin(axis=1), minlength=20)
    )
    assert_allclose(
        refined.inertia,
        np.bincount(distances.argmin(1), distances.min(1), 20),
        atol=1e-6,
    )


def test_cluster_assignments_have_converged(points, refined, clustered):
    coordinates = clustered[POINT].astype(float)
    labels = clustered.cluster.to_numpy()
    distances = compute_squared_distances(
        coordinates.to_numpy(), coordinates.groupby(labels).mean().to_numpy()
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert len(clustered) == len(points) and set(labels) == set(range(20))
    assert clustered.groupby(POINT).cluster.nunique().max() == 1
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert assigned_distances.sum() <= 1.5 * refined.inertia.sum()


def test_elbow_curve(spark, tables, points, refined):
    curve = clusters.kmeans_elbow(spark, tables).toPandas()
    inertia = curve.groupby("k").inertia.first()
    assert list(inertia.index) == list(range(1, 50)) and set(curve.point_count) == {
        len(points)
    }
    for k, fit in curve.groupby("k"):
        assert sorted(fit.cluster) == list(range(k))
        assert inertia[k] == pytest.approx(
            compute_squared_distances(points, fit[POINT].to_numpy()).min(1).sum()
        )
    assert_allclose(curve[curve.k == 1][POINT].iloc[0], points.mean(axis=0))
    assert all(inertia[2 * k] < inertia[k] for k in range(1, 25))
    assert inertia[20] <= 1.5 * refined.inertia.sum()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (clusters.ace_training_set, clusters_sql.ACE_TRAINING_ROWS_WITHOUT_CLUSTER),
        (clusters.win_training_set, clusters_sql.WIN_TRAINING_ROWS_WITHOUT_CLUSTER),
        (
            clusters.rivalry_training_set,
            clusters_sql.RIVALRY_TRAINING_ROWS_WITHOUT_CLUSTER,
        ),
    ],
    ids=["ace", "win", "rivalry"],
)
def test_training_sets_contain_joined_rows_with_matching_cluster_labels(
    spark, tables, clustered, query, sql
):
    actual = query(spark, tables).toArrow()
    expected = run_sql(sql, tables)
    assert_same_rows(actual.select(expected.column_names), expected)
    lookup_columns = ["advers", "age", "cluster"]
    valid_assignments = set(clustered[lookup_columns].itertuples(index=False))
    assert (
        set(actual.to_pandas()[lookup_columns].itertuples(index=False))
        <= valid_assignments
    )


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    true_labels = np.arange(600) % 3
    samples = 40 * true_labels[:, None] + np.random.default_rng(1).normal(size=(600, 6))
    results = [
        kmeans.cluster_players(
            create_points_df(spark, rows).repartition(num_partitions), k=3
        )
        for rows, num_partitions in ((samples, 1), (samples[::-1], 7))
    ]
    assert_same_rows(*results)
    assert (
        len(
            {
                (round(ht / 40), label)
                for ht, label in collect_sorted_tuples(results[0], "ht", "cluster")
            }
        )
        == 3
    )


def test_small_outlier_cluster_gets_initial_centroid(spark):
    samples = np.random.default_rng(2).normal(size=(100_000, 6))
    samples[:3] += 200
    with kmeans.PointCloud(create_points_df(spark, samples)) as cloud:
        (initial_centroids,) = cloud.starts([4], seed=0, attempts=10)
    assert_allclose(
        initial_centroids[initial_centroids[:, 0].argmax()], samples[:3].mean(axis=0)
    )


def test_k_is_capped_at_distinct_point_count(spark):
    curve_df = kmeans.elbow_curve(
        create_points_df(spark, np.outer([0, 0, 0, 7, 10, 10], np.eye(6)[0]))
    )
    assert dict(collect_sorted_tuples(curve_df, "k", "inertia")) == pytest.approx(
        {1: 127.5, 2: 6, 3: 0}
    )


def test_empty_cluster_is_preserved_or_reinitialized(spark):
    initial_centroids = np.array([[0.0] * 6, [99.0] * 6])
    with kmeans.PointCloud(create_points_df(spark, np.eye(6))) as cloud:
        (preserved,), (reinitialized,) = [
            cloud.refine([initial_centroids], plain_lloyd)
            for plain_lloyd in (True, False)
        ]
    assert list(preserved.counts) == [6, 0] and preserved.centres[1, 0] == 99
    assert reinitialized.counts.all()


def test_ties_resolve_to_lowest_profile_id(spark):
    profiles = Profiles([4, 9], np.array([[2.0] * 6, [0.0] * 6]))
    midpoint_df = create_points_df(spark, [[1.0] * 6])
    assert collect_sorted_tuples(profiles.assign(midpoint_df), "profile_id") == [(4,)]
    counts = collect_sorted_tuples(
        kmeans.refine_profiles(midpoint_df, profiles), "profile_id", "row_count"
    )
    assert counts == [(4, 1), (9, 0)]


def test_rows_are_replicated_in_chunks(spark):
    df = spark.createDataFrame(
        [("a", 7), ("b", 3), ("c", None)], "name string, copies bigint"
    )
    assert (
        collect_sorted_tuples(replicate_rows(df, run=3)) == [("a",)] * 7 + [("b",)] * 3
    )


def test_row_replicas_are_distributed_across_partitions(spark):
    replicated_df = replicate_rows(
        spark.createDataFrame([("a", 2_000_000)], "name string, copies bigint")
    )
    counts_df = (
        replicated_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [count for _, count in collect_sorted_tuples(counts_df)]
    assert sum(partition_sizes) == 2_000_000 and max(partition_sizes) < 400_000
