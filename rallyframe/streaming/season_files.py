"""Streaming ingestion of season files into the player-match table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rallyframe.operators.sides import player_sides
from rallyframe.schemas import SEASONS, PLAYER_MATCH_SCHEMA
from rallyframe.sources.season_files import (
    STANDARD_CONVENTION,
    Convention,
    get_valid_matches,
    get_rejected_records,
    parse_season_records,
)
from rallyframe.sources.text_files import with_headers
from rallyframe.streaming.replay import read_text_stream
from rallyframe.streaming.sinks import AppendTable, start_stream


def get_player_matches_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, f"{output_dir}/sides", partition_by=["annee"])


def ingest_season_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Sequence[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream new files into the ``sides`` and ``quarantine`` tables. Files must land atomically."""
    player_matches_table = get_player_matches_table(spark, output_dir)
    quarantine_table = AppendTable(spark, f"{output_dir}/quarantine")

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_season_records(
            with_headers(batch_df, input_dir), seasons, convention
        )

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(get_rejected_records(parsed_df), batch_id)
        sides_df = player_sides(get_valid_matches(parsed_df), shared=["file_name"])
        player_matches_table.append(
            sides_df.selectExpr("file_name", *PLAYER_MATCH_SCHEMA), batch_id
        )

    return start_stream(
        read_text_stream(spark, input_dir),
        output_dir,
        write_batch,
        interval,
        parse=parse_batch,
    )
