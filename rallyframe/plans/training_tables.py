"""Steps that transform the feature table into the shared input for the training tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rallyframe.ml.kmeans import cluster_players
from rallyframe.operators.preparation import prepare_features
from rallyframe.operators.profiles import CLUSTER_FEATURES
from rallyframe.operators.training_sets import ROW_COLUMNS, with_partners
from rallyframe.schemas import CLUSTER_TABLE_SCHEMA
from rallyframe.sources.delimited import write_delimited
from rallyframe.sources.workspace import materialize

_PARTNERED_COLUMNS = tuple(dict.fromkeys([*ROW_COLUMNS, *CLUSTER_FEATURES]))
_MODEL_COLUMNS = (*_PARTNERED_COLUMNS, "hand", "df", "result")


def prepare_model_input(
    features: DataFrame, columns: Sequence[str] = _MODEL_COLUMNS
) -> DataFrame:
    """Prepare the features, select the model columns and materialize the result."""
    return materialize(prepare_features(features).selectExpr(*columns))


def write_cluster_table(clustered: DataFrame, path: str) -> DataFrame:
    """Write the opponent cluster lookup table: name, age and cluster of every prepared row."""
    return write_delimited(clustered.select(*CLUSTER_TABLE_SCHEMA), path)


def build_partnered_rows(features: DataFrame, seed: int = 0) -> DataFrame:
    """Cluster the prepared rows and join each row to its opponent's clusters."""
    prepared = prepare_model_input(features, _PARTNERED_COLUMNS)
    return with_partners(prepared, cluster_players(prepared, seed=seed))
