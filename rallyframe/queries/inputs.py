"""Helpers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rallyframe.operators.baselines import build_feature_table
from rallyframe.operators.profiles import Profiles
from rallyframe.operators.sides import named_sides
from rallyframe.sources.tables import read_parquet
from rallyframe.sources.text_files import unpack_lines
from rallyframe.sources.workspace import generate_output_path


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet")


def unpack_archive(spark: SparkSession, data_dir: str, archive_name: str) -> str:
    """Extract an archive table of lines to text files in a new directory and return its path."""
    output_dir = generate_output_path(spark, archive_name)
    unpack_lines(table(spark, data_dir, archive_name), output_dir)
    return output_dir


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tour_matches")


def load_archives(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: table(spark, data_dir, f"{name}_matches") for name in ("tour", "qual")
    }


def load_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_sides(load_matches(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_table(load_matches(spark, data_dir))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "match_feed")


def load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled rivalry table, dropping rows with missing values."""
    return table(spark, data_dir, "rivalry_rows").dropna()


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "forecast_requests")


def load_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return Profiles.from_table(table(spark, data_dir, "start_profiles"))
