"""Tests for the neural network and SGD regression with broadcast and table-backed weights."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rallyframe.ml import blocks, weights
from rallyframe.ml.design import DENSE_WIDTH, HEADER_WIDTH, Design, Rows
from rallyframe.ml.layers import ACTIVATIONS
from rallyframe.ml.network import (
    NeuralNetwork,
    _MiniBatchTrainer,
    squared_error_and_gradient,
)
from rallyframe.ml.sgd import SGDRegression
from rallyframe.ml.solvers import optimize
from rallyframe.plans.models import SET_CATEGORIES
from rallyframe.sources import workspace
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_tuples

SYNTHETIC_ROWS = brute_force.generate_synthetic_rows(3000)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(SYNTHETIC_ROWS)


@pytest.fixture(scope="module")
def design(rows):
    return Design.build(rows, "y", SET_CATEGORIES)


@pytest.fixture
def several_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 1000)


def compute_linear_baseline_mse():
    predictions = brute_force.predict_ridge_from_rows(
        SYNTHETIC_ROWS, SYNTHETIC_ROWS, "y", SET_CATEGORIES, 0
    )
    return np.mean((predictions - SYNTHETIC_ROWS.y) ** 2)


@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_gradient_matches_finite_differences(activation):
    rng = np.random.default_rng(0)
    activation_fn = ACTIVATIONS[activation]
    block = Rows(
        places=np.arange(HEADER_WIDTH + 6),
        codes=HEADER_WIDTH + rng.integers(3, size=(2, 30)) + [[0], [3]],
        dense=rng.normal(size=(DENSE_WIDTH, 30)),
        label=rng.normal(size=30),
        copies=rng.integers(1, 4, 30).astype(float),
        fold=np.ones(30),
    )
    params = rng.normal(size=(HEADER_WIDTH + 6, 3))
    loss_diffs = [
        (
            squared_error_and_gradient(block, params + step, activation_fn)[0]
            - squared_error_and_gradient(block, params - step, activation_fn)[0]
        )
        for step in 1e-6 * np.eye(params.size).reshape(-1, *params.shape)
    ]
    _, gradient = squared_error_and_gradient(block, params, activation_fn)
    assert_allclose(gradient.ravel(), np.divide(loss_diffs, 2e-6), atol=1e-4)


@pytest.mark.parametrize("block_rows", [2_000, 40_000])
def test_steps_and_penalty_per_row_are_independent_of_block_size(block_rows):
    block = Rows(
        places=np.arange(HEADER_WIDTH + 1),
        codes=np.full((1, block_rows), HEADER_WIDTH),
        dense=np.zeros((DENSE_WIDTH, block_rows)),
        **dict(
            zip(("label", "copies", "fold"), np.outer([0, 1, 1], np.ones(block_rows)))
        ),
    )
    # This weight has a zero error gradient, so only the L2 penalty updates it, once per step.
    state = np.zeros((HEADER_WIDTH + 1, 2))
    state[HEADER_WIDTH, 0] = 1
    learning_rates = np.full((1, 40_000 // block_rows), 0.01)
    _MiniBatchTrainer("sgd", ACTIVATIONS["tanh"], 1.0, 0, 0, learning_rates)(
        block, state, 0
    )
    weight, velocity = 1.0, 0.0
    for _ in range(40_000 // 200):
        velocity = 0.9 * velocity + weight / 200
        weight -= 0.01 * (0.9 * velocity + weight / 200)
    assert state[HEADER_WIDTH, 0] == pytest.approx(weight)


def test_weight_table_scan_does_not_shuffle_training_rows(
    design, several_blocks, monkeypatch
):
    monkeypatch.setattr(weights, "MOST_BROADCAST_VALUES", 0)
    shuffled_columns = []
    original_from_table = weights.TableWeights.from_table

    def record_shuffled_columns(node):
        if node.nodeName() == "Exchange":
            shuffled_columns.extend(node.schema().fieldNames())
        for i in range(node.children().size()):
            record_shuffled_columns(node.children().apply(i))

    def from_table_spy(space, table, shape):
        plan = table._jdf.queryExecution().executedPlan()
        record_shuffled_columns(
            plan.executedPlan() if "Adaptive" in plan.nodeName() else plan
        )
        return original_from_table(space, table, shape)

    monkeypatch.setattr(weights.TableWeights, "from_table", from_table_spy)
    with design.open(units=1) as space:
        design.uses(space)
    assert "weights" in shuffled_columns and "payload" not in shuffled_columns


def test_weight_table_join_count_does_not_grow_with_lbfgs_history(
    rows, design, monkeypatch
):
    network = NeuralNetwork("y", SET_CATEGORIES, hidden_units=2, max_iterations=4)
    monkeypatch.setattr(optimize, "_REMEMBERED_STEPS", 2)
    expected = network.fit_design(design).transform(rows)
    joins_by_array_count = {}
    original_apply = weights.TableWeights._apply

    def apply_spy(function, arrays, schema):
        result_df = original_apply(function, arrays, schema)
        plan = result_df._jdf.queryExecution().optimizedPlan().toString()
        joins_by_array_count[len(arrays)] = max(
            plan.count("Join Inner"), joins_by_array_count.get(len(arrays), 0)
        )
        return result_df

    monkeypatch.setattr(weights, "MOST_BROADCAST_VALUES", 0)
    monkeypatch.setattr(weights.TableWeights, "_apply", staticmethod(apply_spy))
    assert_same_rows(network.fit_design(design).transform(rows), expected)
    # With a full history, the dot products read five arrays, the trial step seven and the update eight.
    assert max(joins_by_array_count) == 8 and [
        joins_by_array_count[5],
        joins_by_array_count[7],
        joins_by_array_count[8],
    ] == [0, 0, 1]


def test_rejects_unknown_solver():
    with pytest.raises(ValueError, match="solver"):
        NeuralNetwork("y", SET_CATEGORIES, solver="newton")


def test_full_batch_gradients_are_independent_of_block_size(rows, design, monkeypatch):
    network = NeuralNetwork("y", SET_CATEGORIES, hidden_units=3, max_iterations=3)
    expected = network.fit_design(design).transform(rows)
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 600)
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    assert_same_rows(network.fit_design(design).transform(rows), expected)


@pytest.mark.parametrize(
    "estimator",
    [
        NeuralNetwork("y", SET_CATEGORIES, hidden_units=2, max_iterations=2),
        SGDRegression("y", SET_CATEGORIES, max_epochs=2),
    ],
    ids=["network", "sgd"],
)
def test_table_weights_match_broadcast_weights(
    rows, design, several_blocks, monkeypatch, estimator
):
    expected = estimator.fit_design(design).transform(rows)
    monkeypatch.setattr(weights, "MOST_BROADCAST_VALUES", 0)
    monkeypatch.delattr(weights.BroadcastWeights, "scan")
    assert_same_rows(estimator.fit_design(design).transform(rows), expected)


def test_scan_returns_same_sums_after_cache_is_cleared(spark, design, several_blocks):
    with design.open(units=1) as space:
        expected = design.uses(space)
        spark.catalog.clearCache()
        assert (design.uses(space) == expected).all() and expected[0] == len(
            SYNTHETIC_ROWS
        )


def test_scan_collects_wide_update_only_once(design, several_blocks, monkeypatch):
    collected_tables = []
    original_to_arrow = type(design.rows).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(design.rows), "toArrow", to_arrow_spy)
    ones = np.ones((design.places, 1, 2**18 // design.places))
    with design.open(units=ones.shape[-1]) as space:
        (block_count,), update = space.scan(
            lambda _, block_weights: (1.0, block_weights), ones
        )
    assert block_count == 3 and (update[:HEADER_WIDTH] == 3).all()
    assert sum(table.nbytes for table in collected_tables) < 1.1 * ones.nbytes


@pytest.mark.parametrize("solver", ["lbfgs", "adam"])
def test_wide_model_trains_folds_sequentially_with_same_errors(
    rows, monkeypatch, solver
):
    network = NeuralNetwork(
        "y", SET_CATEGORIES, hidden_units=2, solver=solver, max_iterations=2
    )
    cv_design = Design.build(rows.filter("fold < 3"), "y", SET_CATEGORIES, fold="fold")
    expected = network.held_out_errors(cv_design)
    folds_per_scan = set()
    original_scan = weights.BroadcastWeights.scan

    def scan_spy(space, kernel, array):
        folds_per_scan.add(array.shape[1])
        return original_scan(space, kernel, array)

    monkeypatch.setattr(weights.BroadcastWeights, "scan", scan_spy)
    monkeypatch.setattr("rallyframe.ml.network.MOST_SHARED_VALUES", 1, raising=False)
    assert network.held_out_errors(cv_design) == pytest.approx(expected, rel=1e-10)
    assert folds_per_scan == {1}


@pytest.fixture
def shard_weights(monkeypatch):
    def enable_sharding():
        monkeypatch.setattr(weights, "MOST_COLLECTED_VALUES", 0)
        monkeypatch.setattr(weights, "_VALUES_PER_SHARD", 25)
        monkeypatch.setattr(weights, "_MOST_REDONE_STEPS", 7)
        monkeypatch.delattr(weights.BroadcastWeights, "scan")

    return enable_sharding


@pytest.mark.parametrize("solver", ["lbfgs", "adam"])
def test_sharded_weights_match_broadcast_weights(
    rows, design, several_blocks, shard_weights, solver
):
    network = NeuralNetwork(
        "y", SET_CATEGORIES, hidden_units=2, solver=solver, max_iterations=3
    )
    expected = network.fit_design(design).transform(rows)
    shard_weights()
    assert_same_rows(network.fit_design(design).transform(rows), expected)


def test_wide_updates_stay_distributed_and_survive_unpersist(design, several_blocks):
    units = 2**19 // design.places
    with design.open(units) as space:
        ones = space.create(lambda indices: np.ones((len(indices), 1, units)))
        (block_count,), update = space.scan(
            lambda _, block_weights: (1.0, block_weights), ones
        )
        assert block_count == 3 and not isinstance(update, np.ndarray)
        for array in (ones, update):
            array.stored.records.unpersist(blocking=True)
        assert (space.head(update, HEADER_WIDTH) == 3).all()


@pytest.fixture
def weight_plans(monkeypatch):
    """Capture the physical plan of every per-level weight table written during a test."""
    plans = []
    original_write = workspace._write_and_read

    def write_spy(df, *args):
        if {"level", "weights"} <= set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "_write_and_read", write_spy)
    return plans


def test_sharded_sgd_fit_does_not_broadcast_weights_or_levels(
    rows, design, several_blocks, shard_weights, weight_plans
):
    sgd = SGDRegression("y", SET_CATEGORIES, max_epochs=2)
    expected = sgd.fit_design(design).transform(rows)
    shard_weights()
    assert_same_rows(sgd.fit_design(design).transform(rows), expected)
    assert weight_plans and not any("Broadcast" in plan for plan in weight_plans)


def test_sharded_sgd_update_does_not_broadcast_model(rows, shard_weights, weight_plans):
    sgd = SGDRegression("y", SET_CATEGORIES, max_epochs=1)
    update_df = rows.filter("name > 'P0-2'")
    model = sgd.fit(rows.filter("name LIKE 'P0%'"))
    expected = sgd.update(model, update_df).transform(rows)
    shard_weights()
    assert_same_rows(sgd.update(model, update_df).transform(rows), expected)
    assert weight_plans and not any("Broadcast" in plan for plan in weight_plans)
