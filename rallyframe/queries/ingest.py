"""Ingestion, validation and maintenance queries for the match tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.operators import baselines, quality
from rallyframe.operators.sides import named_sides, union_archives
from rallyframe.plans import cleaning, maintenance
from rallyframe.queries import inputs
from rallyframe.sources import season_files
from rallyframe.sources.season_table import SeasonTable
from rallyframe.sources.text_files import read_archive_lines
from rallyframe.sources.workspace import generate_output_path


def load_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files into one typed match table, quarantining invalid lines and files."""
    input_dir = inputs.unpack_archive(spark, data_dir, "season_lines")
    return cleaning.load_season_files(
        spark, input_dir, generate_output_path(spark, "load")
    )


def season_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning pipeline end to end, from season files to the stored feature table."""
    input_dir = inputs.unpack_archive(spark, data_dir, "season_lines")
    return cleaning.build_features(
        spark, input_dir, generate_output_path(spark, "cleaning")
    )


def season_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's load status and count its invalid lines by reason."""
    lines_df = read_archive_lines(inputs.table(spark, data_dir, "season_lines"))
    return season_files.audit_files(
        lines_df, convention=season_files.EXACT_HEADER_CONVENTION
    )


def infer_season_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per season from the raw text to detect schema drift before loading."""
    lines_df = read_archive_lines(inputs.table(spark, data_dir, "season_lines"))
    return season_files.infer_column_types(
        lines_df, convention=season_files.EXACT_HEADER_CONVENTION
    )


def read_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read semicolon-delimited exports of labelled rows, quarantining invalid lines."""
    input_dir = inputs.unpack_archive(spark, data_dir, "export_lines")
    return cleaning.read_exports(
        spark, input_dir, generate_output_path(spark, "exports")
    )


def stack_match_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main-tour and qualifying archives by column name."""
    return union_archives(inputs.load_archives(spark, data_dir))


def merge_match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matches partitioned by season, then merge in the feed's upserts and deletes."""
    output_dir = generate_output_path(spark, "merge")
    table = SeasonTable(spark, f"{output_dir}/matches")
    table.overwrite(inputs.load_matches(spark, data_dir))
    return maintenance.merge_feed(table, inputs.load_feed(spark, data_dir), output_dir)


def append_newest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store career aggregates for earlier seasons, then add the latest season incrementally."""
    matches_df = inputs.load_matches(spark, data_dir)
    latest_season = matches_df.agg(F.max("annee")).first()[0] or 0
    career_store = maintenance.CareerStore(
        spark, generate_output_path(spark, "careers")
    )
    career_store.add_seasons(
        matches_df.filter(F.col("annee") < latest_season), through=latest_season - 1
    )
    return maintenance.append_season(career_store, matches_df, latest_season)


def corrected_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the season means, then update those affected by feed corrections."""
    matches_df = inputs.load_matches(spark, data_dir)
    table = maintenance.season_means_table(
        spark, generate_output_path(spark, "season-means")
    )
    table.upsert(baselines.season_means(named_sides(matches_df)), batch=0)
    return maintenance.correct_season_means(
        table, matches_df, inputs.load_feed(spark, data_dir), batch=1
    )


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine matches that fail validation and count the failures by season and rule."""
    matches_df = inputs.load_matches(spark, data_dir)
    return cleaning.validate_matches(
        matches_df, generate_output_path(spark, "validation")
    )


def repeated_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate match keys, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_keys(inputs.load_matches(spark, data_dir))


def player_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that map to multiple player IDs and IDs that map to multiple names."""
    return quality.find_name_conflicts(inputs.load_matches(spark, data_dir))
