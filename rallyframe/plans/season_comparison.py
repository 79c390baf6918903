"""End-to-end pipeline from season files to a comparison of the set-count models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rallyframe.ml.evaluation import compare_models
from rallyframe.ml.kmeans import cluster_players
from rallyframe.operators.baselines import build_feature_table
from rallyframe.operators.training_sets import numbered_rivalry_rows, with_partners
from rallyframe.plans.cleaning import parse_and_quarantine_season_files
from rallyframe.plans.experiments import labelled_split
from rallyframe.plans.models import SET_COUNT_MODELS
from rallyframe.plans.training_tables import prepare_model_input, write_cluster_table
from rallyframe.schemas import SEASONS
from rallyframe.sources.delimited import write_delimited
from rallyframe.sources.season_files import STANDARD_CONVENTION, Convention
from rallyframe.sources.tables import store
from rallyframe.sources.text_files import read_lines
from rallyframe.sources.workspace import scratch_scope


def compare_models_from_season_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Sequence[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Build the rivalry table with row IDs and evaluate six models on it.

    Overwrites ``quarantine``, ``features``, ``clusters``, ``rivalry_rows`` and ``comparison``, and
    returns ``comparison``. The experiment and tuning jobs also accept ``rivalry_rows`` as input.
    """
    with scratch_scope(spark):
        matches = parse_and_quarantine_season_files(
            read_lines(spark, input_dir), output_dir, seasons, convention
        )
        prepared = prepare_model_input(
            write_delimited(build_feature_table(matches), f"{output_dir}/features")
        )
        clusters = write_cluster_table(
            cluster_players(prepared), f"{output_dir}/clusters"
        )
        rivalry_rows = numbered_rivalry_rows(with_partners(prepared, clusters))
        split = labelled_split(store(rivalry_rows, f"{output_dir}/rivalry_rows"))
        comparison = compare_models(split, "nb_set", SET_COUNT_MODELS).selectExpr(
            "model",
            f"{matches.count()}L AS match_rows",
            f"{prepared.count()}L AS complete_sides",
            "* EXCEPT (model)",
        )
        return store(comparison, f"{output_dir}/comparison")
