"""Queries for player clusters and the training tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from rallyframe.ml import kmeans
from rallyframe.operators import describe, profiles, training_sets
from rallyframe.operators.preparation import complete_sides, prepare_features
from rallyframe.plans.training_tables import (
    prepare_model_input,
    build_partnered_rows,
    write_cluster_table,
)
from rallyframe.queries import inputs
from rallyframe.sources.delimited import write_delimited
from rallyframe.sources.workspace import generate_output_path


def player_cluster_table(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group player-match rows into 20 clusters and write the opponent cluster lookup table."""
    clustered = kmeans.cluster_players(
        prepare_model_input(inputs.load_features(spark, data_dir)), seed=seed
    )
    write_cluster_table(clustered, generate_output_path(spark, "clusters"))
    return clustered


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means for every k from 1 to 49 and return the elbow curve for choosing k."""
    return kmeans.elbow_curve(prepare_features(inputs.load_features(spark, data_dir)))


def kmeans_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the predefined player profiles, preserving their IDs."""
    prepared = prepare_features(inputs.load_features(spark, data_dir))
    return kmeans.refine_profiles(prepared, inputs.load_profiles(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and members of each predefined player profile."""
    prepared = prepare_features(inputs.load_features(spark, data_dir))
    return profiles.describe_profiles(prepared, inputs.load_profiles(spark, data_dir))


def cluster_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head statistics between the predefined player profiles."""
    matches = inputs.load_matches(spark, data_dir)
    return profiles.profile_matchups(matches, inputs.load_profiles(spark, data_dir))


def same_match_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ace training table with the opponent's profile taken from the same match."""
    matches = inputs.load_matches(spark, data_dir)
    return profiles.same_match_training_set(
        matches, inputs.load_profiles(spark, data_dir)
    )


def _build_profile_cluster_table(
    spark: SparkSession, data_dir: str, prepared: DataFrame
) -> DataFrame:
    points = prepared.selectExpr("name AS advers", *profiles.CLUSTER_FEATURES)
    return inputs.load_profiles(spark, data_dir).assign(points, name="cluster")


def cluster_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each column of the cluster table, per predefined player profile."""
    prepared = prepare_features(inputs.load_features(spark, data_dir))
    return describe.count_non_null_by_group(
        _build_profile_cluster_table(spark, data_dir, prepared), "cluster"
    )


def join_opponent_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the prepared rows to their opponents' predefined profiles."""
    prepared = prepare_model_input(inputs.load_features(spark, data_dir))
    return training_sets.outer_join_clusters(
        prepared, _build_profile_cluster_table(spark, data_dir, prepared)
    )


def ace_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows of frequent players, each with its opponent's cluster."""
    rows = training_sets.ace_training_set(
        build_partnered_rows(inputs.load_features(spark, data_dir))
    )
    return write_delimited(rows, generate_output_path(spark, "ace-training"))


def win_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows of frequent pairs, each with its opponent's cluster and the pair's count."""
    rows = training_sets.win_training_set(
        build_partnered_rows(inputs.load_features(spark, data_dir))
    )
    return write_delimited(rows, generate_output_path(spark, "win-training"))


def rivalry_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of pairs that have at least eight rows with an opponent cluster."""
    return training_sets.rivalry_training_set(
        build_partnered_rows(inputs.load_features(spark, data_dir))
    )


def opponent_age_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out per opponent for the join on name and age."""
    return training_sets.partner_join_report(
        complete_sides(inputs.load_matches(spark, data_dir))
    )


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per season remaining after each stage of building the training tables."""
    return training_sets.row_funnel(inputs.load_matches(spark, data_dir))
