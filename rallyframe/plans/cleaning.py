"""Jobs that ingest source files, quarantine invalid records and build the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rallyframe.operators import quality
from rallyframe.operators.baselines import build_feature_table
from rallyframe.schemas import (
    FEATURES_SCHEMA,
    LABELLED_ROWS_SCHEMA,
    SEASONS,
    SchemaDict,
)
from rallyframe.sources import records, season_files
from rallyframe.sources.delimited import write_delimited
from rallyframe.sources.season_files import STANDARD_CONVENTION, Convention
from rallyframe.sources.tables import store
from rallyframe.sources.text_files import mark_first_lines, read_lines
from rallyframe.sources.workspace import materialize


def parse_and_quarantine_season_files(
    lines: DataFrame, output_dir: str, seasons: Sequence[int], convention: Convention
) -> DataFrame:
    """Parse season file lines into matches, writing rejected records to ``quarantine``."""
    parsed = materialize(season_files.parse_season_records(lines, seasons, convention))
    season_files.require_seasons(parsed, seasons)
    store(season_files.get_rejected_records(parsed), f"{output_dir}/quarantine")
    return season_files.get_valid_matches(parsed).drop("file_name")


def load_season_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Sequence[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Load all season files under ``input_dir`` into the matches table and return it.

    Overwrites ``matches``, partitioned by season, and ``quarantine``. If a season has no file, the
    job fails before anything is written.
    """
    matches = parse_and_quarantine_season_files(
        read_lines(spark, input_dir), output_dir, seasons, convention
    )
    rebalanced = matches.hint("rebalance", "annee")
    return store(rebalanced, f"{output_dir}/matches", partition_by=["annee"])


def build_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Sequence[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Write the semicolon-delimited ``features`` table from season files and read it back."""
    matches = parse_and_quarantine_season_files(
        read_lines(spark, input_dir), output_dir, seasons, convention
    )
    return write_delimited(build_feature_table(matches), f"{output_dir}/features")


def audit_season_files(
    spark: SparkSession,
    input_dir: str,
    seasons: Sequence[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Dry-run a load and report the outcome for each file under ``input_dir``."""
    lines = mark_first_lines(read_lines(spark, input_dir))
    return season_files.audit_files(lines, seasons, convention)


def read_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    schema: SchemaDict = LABELLED_ROWS_SCHEMA,
) -> DataFrame:
    """Read semicolon-delimited exports from other tools, writing rejected lines to ``quarantine``.

    These exports start with an unnamed index column, format 3 as ``3.0`` and spell out booleans.
    """
    lines = read_lines(spark, input_dir).filter("line != ''").drop("header")
    parsed = records.clear_valid_raw_lines(records.parse_records(lines, schema, ";"))
    parsed = mark_first_lines(materialize(parsed)).filter("NOT is_first")
    store(records.rejected(parsed), f"{output_dir}/quarantine")
    return parsed.filter("reason IS NULL").selectExpr("file_name", *schema)


def import_features(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Convert an external feature export into the ``features`` table that the models read."""
    exported = read_exports(
        spark, input_dir, output_dir, {"row_id": "bigint", **FEATURES_SCHEMA}
    )
    return write_delimited(
        exported.selectExpr(*FEATURES_SCHEMA), f"{output_dir}/features"
    )


def validate_matches(matches: DataFrame, output_dir: str) -> DataFrame:
    """Split matches into ``clean`` and ``quarantine``, and count failures by season and rule."""
    validated = quality.with_failed_rules(matches)
    store(validated.filter("size(failed_rules) > 0"), f"{output_dir}/quarantine")
    store(
        validated.filter("size(failed_rules) = 0").drop("failed_rules"),
        f"{output_dir}/clean",
    )
    return quality.build_validation_report(matches)
