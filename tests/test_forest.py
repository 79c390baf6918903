"""Test that trees match a brute-force search and forests do not depend on how work is partitioned."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from rallyframe.ml import forest as forest_module
from rallyframe.ml import large_nodes
from rallyframe.ml.design import Design
from rallyframe.ml.forest import RandomForest, bootstrap
from rallyframe.ml.trees import TrainingBlock, gain
from rallyframe.plans.models import SET_CATEGORIES
from rallyframe.sources import workspace
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_tuples


def fit_brute_force_tree(features, labels, weights, depth):
    """Return each row's fitted value. Columns 0 and 1 are numeric and column 2 is categorical."""
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    splits = [
        features[:, column] <= value
        for column in (0, 1)
        for value in set(features[:, column])
    ]
    splits += [features[:, 2] == value for value in set(features[:, 2])]
    splits = [left_mask for left_mask in splits if not left_mask.all()]
    if not depth or not splits:
        return predictions

    def fit_children(left_mask, remaining_depth):
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_brute_force_tree(
                features[mask], labels[mask], weights[mask], remaining_depth
            )
        return predictions

    return fit_children(
        min(
            splits,
            key=lambda left_mask: weights @ (fit_children(left_mask, 0) - labels) ** 2,
        ),
        depth - 1,
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), size=st.integers(1, 40), depth=st.integers(0, 8))
def test_batched_trees_match_brute_force(seed, size, depth):
    rng = np.random.default_rng(seed)
    features = rng.integers(5, size=(size, 3)).astype(float)
    labels = rng.normal(size=size)
    bootstrap_weights = rng.integers(1, 4, size=(3, size))
    block = TrainingBlock(features, 2)
    expected = sum(
        fit_brute_force_tree(features, labels, weights, depth)
        for weights in bootstrap_weights
    )
    trees = block.grow(labels, (labels * 2**30).astype(int), bootstrap_weights, depth)
    assert_allclose(block.total_prediction(trees), expected, atol=1e-9)


def test_bootstrap_weights_are_poisson_with_mean_equal_to_copies(spark):
    samples = brute_force.generate_synthetic_rows(300).iloc[
        [*range(6, 300), *[0] * 5, *[6] * 999]
    ]
    design = Design.build(spark.createDataFrame(samples), "y", SET_CATEGORIES)
    for copies in (1, 5, 1000):
        single_row_design = replace(
            design, rows=design.rows.filter(f"copies = {copies}").limit(1)
        )
        weights = [
            weight
            for (weight,) in collect_sorted_tuples(
                bootstrap(single_row_design, 4000, seed=0), "weight"
            )
        ]
        weights += [0] * (4000 - len(weights))
        assert_allclose([np.mean(weights), np.var(weights)], copies, rtol=0.1)


def test_unsplittable_node_is_leaf_in_distributed_and_local_training(spark):
    samples = (
        brute_force.generate_synthetic_rows(10).iloc[[0] * 50].assign(y=np.arange(50.0))
    )
    train_df = spark.createDataFrame(samples)
    edge_case_df = spark.createDataFrame(samples[:2].assign(name=["Unknown", None]))
    distributed_df, local_df = (
        RandomForest("y", SET_CATEGORIES, trees=2, node_rows=node_rows)
        .fit(train_df)
        .transform(edge_case_df)
        for node_rows in (10, 100)
    )
    assert_same_rows(distributed_df, local_df)
    predictions = dict(collect_sorted_tuples(distributed_df, "name", "prediction"))
    assert predictions == {"Unknown": pytest.approx(24.5, abs=5), None: None}


def test_large_nodes_do_not_materialize_rows_per_tree(spark, monkeypatch):
    train_df = spark.createDataFrame(brute_force.generate_synthetic_rows(1200))
    design = Design.build(train_df, "y", SET_CATEGORIES)
    written_counts = []
    original_write = workspace._write_and_read

    def spy_write(*args, **kwargs):
        written_df = original_write(*args, **kwargs)
        written_counts.append(written_df.count())
        return written_df

    forest = RandomForest("y", SET_CATEGORIES, trees=4, max_depth=3)
    expected_df = forest.fit_design(design).transform(train_df)
    monkeypatch.setattr(workspace, "_write_and_read", spy_write)
    monkeypatch.setattr(large_nodes, "_SPAN_ROWS", 200, raising=False)
    model = replace(forest, node_rows=600).fit_design(design)
    assert_same_rows(model.transform(train_df), expected_df, tolerance=1e-12)
    assert model.settings["cut_depth"] and max(written_counts) <= 1200


def test_split_search_skips_pure_nodes_and_rank_equivalent_features(monkeypatch):
    candidate_counts = []

    def spy_gain(*sums):
        candidate_counts.append(len(sums[0]))
        return gain(*sums)

    monkeypatch.setattr("rallyframe.ml.trees.gain", spy_gain)
    values = np.arange(100.0)
    labels = np.arange(100) // 50
    block = TrainingBlock(np.column_stack([values, values**2]), 2)
    trees = block.grow(
        labels.astype(float), labels, np.ones((1, 100), int), max_depth=5
    )
    assert (
        list(block.total_prediction(trees)) == list(labels)
        and sum(candidate_counts) == 100
    )


def test_categorical_split_skips_rows_of_other_categories(monkeypatch):
    evaluated_counts = []
    original_goes_right = TrainingBlock._goes_right

    def spy_goes_right(block, rows, nodes, splits):
        evaluated_counts.append(len(rows))
        return original_goes_right(block, rows, nodes, splits)

    players = np.arange(2000) % 100
    block = TrainingBlock(np.column_stack([np.zeros(2000), players]), 1)
    with monkeypatch.context() as patch:
        patch.setattr(TrainingBlock, "_goes_right", spy_goes_right)
        trees = block.grow(
            players.astype(float), players, np.ones((1, 2000), int), max_depth=100
        )
    assert (
        list(block.total_prediction(trees)) == list(players)
        and sum(evaluated_counts) == 0
    )


@pytest.mark.parametrize("depth", [3, 12])
def test_trees_with_high_cardinality_feature_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    features = np.column_stack(
        [rng.integers(9, size=(160, 2)), np.arange(160) % 70]
    ).astype(float)
    labels = rng.normal(size=160)
    bootstrap_weights = rng.integers(1, 4, size=(2, 160))
    block = TrainingBlock(features, 2)
    expected = sum(
        fit_brute_force_tree(features, labels, weights, depth)
        for weights in bootstrap_weights
    )
    trees = block.grow(labels, (labels * 2**30).astype(int), bootstrap_weights, depth)
    assert_allclose(block.total_prediction(trees), expected, atol=1e-9)


def test_large_node_splits_off_many_categories_in_few_iterations(spark, monkeypatch):
    # A few outlier players each have a distinct label, and no numeric feature separates them.
    samples = brute_force.generate_synthetic_rows(3000).assign(y=0.0)
    outlier_indices = samples.index[10:130]
    samples.loc[outlier_indices, "name"] = [f"Odd {i % 20}" for i in outlier_indices]
    samples.loc[outlier_indices, "y"] = 5.0 + outlier_indices % 20
    train_df = spark.createDataFrame(samples)
    calls = []
    original_best_cuts = forest_module.best_cuts
    design = Design.build(train_df, "y", SET_CATEGORIES)
    forest = RandomForest("y", SET_CATEGORIES, 2)

    def spy_best_cuts(*args):
        calls.append(args)
        return original_best_cuts(*args)

    monkeypatch.setattr(forest_module, "best_cuts", spy_best_cuts)
    monkeypatch.setattr(large_nodes, "_SPAN_ROWS", 1000)
    model = replace(forest, node_rows=1500).fit_design(design)
    assert model.settings["cut_depth"] >= 18 and len(calls) <= 5
    assert_same_rows(
        model.transform(train_df), forest.fit_design(design).transform(train_df), 1e-12
    )


def test_trees_in_same_task_share_training_data(spark, monkeypatch):
    train_df = spark.createDataFrame(brute_force.generate_synthetic_rows(60))
    trees_per_slot = 4
    design = Design.build(train_df, "y", SET_CATEGORIES)
    shuffled_bytes = []
    original_by_slot = forest_module._by_slot

    def spy_by_slot(blocks_df, slots, loads):
        shuffled_bytes.append(blocks_df.selectExpr("sum(length(inputs))").first()[0])
        return original_by_slot(blocks_df, slots, loads)

    monkeypatch.setattr(forest_module, "_by_slot", spy_by_slot)
    forest = RandomForest(
        "y", SET_CATEGORIES, trees_per_slot * spark.sparkContext.defaultParallelism
    )
    branches_df = forest.fit_design(design).tables["branches"]
    monkeypatch.setattr(forest_module, "_TREES_PER_SLOT", 1, raising=False)
    assert_same_rows(
        branches_df, forest.fit_design(design).tables["branches"], tolerance=0
    )
    assert shuffled_bytes[0] < shuffled_bytes[1] / 2


def test_bootstrap_fast_path_matches_search_fallback(spark, monkeypatch):
    samples = brute_force.generate_synthetic_rows(60).iloc[
        np.arange(60).repeat(np.arange(60) % 6 + 1)
    ]
    design = Design.build(spark.createDataFrame(samples), "y", SET_CATEGORIES)
    fast_path_df = bootstrap(design, 200, seed=0)
    monkeypatch.setattr(forest_module, "_USUAL_COPIES", 0)
    assert_same_rows(fast_path_df, bootstrap(design, 200, seed=0), tolerance=0)
