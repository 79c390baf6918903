"""Exact and approximate descriptive statistics reports."""

from pyspark.sql import DataFrame, SparkSession

from rallyframe.operators import correlation, describe, sketches
from rallyframe.operators.preparation import fill_missing_seeds
from rallyframe.plans.exploration import run_exploration
from rallyframe.queries import inputs
from rallyframe.sources.workspace import generate_output_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration pipeline and list the eight reports it writes."""
    return run_exploration(
        inputs.load_matches(spark, data_dir), generate_output_path(spark, "exploration")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature table, counting non-null values per column and complete rows."""
    return describe.profile_columns(inputs.load_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of numeric features using pairwise-complete rows."""
    return correlation.correlation_matrix(
        fill_missing_seeds(inputs.load_features(spark, data_dir))
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's distinct values in sorted order, with their frequencies."""
    return describe.category_levels(inputs.load_sides(spark, data_dir))


def serve_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of double faults and log-transformed aces."""
    return describe.compute_histograms(inputs.load_sides(spark, data_dir))


def surface_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize serve statistics and match length by surface and level, with subtotals."""
    return describe.surface_level_summary(inputs.load_sides(spark, data_dir))


def set_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of set counts per match format, with average durations."""
    return describe.set_count_distribution(inputs.load_matches(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of the models' numeric columns for each season."""
    return sketches.approx_quantiles_by_season(inputs.load_sides(spark, data_dir))


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative player and pair cardinality, which sets encoding width."""
    return sketches.approx_distinct_counts(inputs.load_sides(spark, data_dir))


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who account for at least 0.2% of all player-match rows."""
    return sketches.approx_frequent_players(inputs.load_sides(spark, data_dir))
