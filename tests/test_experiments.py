"""End-to-end tests for the experiment job, using enough rows for a meaningful holdout set."""

import pytest
from rallyframe.queries import experiments, inputs, streams
from tests import brute_force
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("experiments"))


def test_streaming_training_processes_each_row_once_and_generalizes(
    spark, larger_tables
):
    rows = brute_force.load_split_rows(larger_tables)
    updates = (
        streams.stream_set_model_updates(spark, larger_tables)
        .toPandas()
        .sort_values("batch")
    )
    assert list(updates.rows_seen) == list(updates.batch_rows.cumsum())
    assert len(updates) == 3 and updates.rows_seen.max() == len(rows)
    assert (updates.mse_before[1:] < rows.nb_set.var() / 2).all()
