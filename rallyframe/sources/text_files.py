"""Read input text files as lines annotated with their source file and its header."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.operators.joins import lookup_join
from rallyframe.sources.files import HadoopFileSystem
from rallyframe.sources.workspace import materialize

# Split on line feeds only, so carriage returns inside quoted fields are preserved.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_LINES_PER_PART = 1_000_000
_BYTE_ORDER_MARK = "\ufeff"


def unpack_lines(
    lines_df: DataFrame,
    output_dir: str,
    subfolders: Sequence[str] = (),
    lines_per_part: int = _LINES_PER_PART,
) -> None:
    """Write an archive of ``(file_name, line_no, line)`` rows as text files in a new directory.

    Each file is written under ``file_name=<escaped name>`` to prevent path traversal. Large files
    are split into parts that each repeat the header and are written by separate tasks.
    `read_lines` restores the original file names. ``subfolders`` lists additional partition
    columns.
    """
    chunked_df = lines_df.withColumn("part", F.expr(f"line_no div {lines_per_part}"))
    partition_cols = [*subfolders, "file_name", "part"]
    headers_df = (
        chunked_df.select(*partition_cols)
        .distinct()
        .join(
            lines_df.filter("line_no = 1").select("file_name", "line"),
            "file_name",
            "left",
        )
        .selectExpr(*partition_cols, "1L AS line_no", "coalesce(line, '') AS line")
    )
    # Reading strips one byte order mark per file and one trailing carriage return per line. When
    # these are part of the archived text, write an extra one so they survive the round trip.
    line = F.col("line")
    has_bom = (F.col("line_no") == 1) & line.startswith(_BYTE_ORDER_MARK)
    extra_bom = F.when(has_bom, _BYTE_ORDER_MARK).otherwise("")
    extra_cr = F.when(line.endswith("\r"), "\r").otherwise("")
    (
        chunked_df.filter("line_no > 1")
        .unionByName(headers_df)
        .withColumn("file_name", F.url_encode("file_name"))
        .repartition("file_name", "part")
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, F.concat(extra_bom, "line", extra_cr).alias("line"))
        .write.partitionBy(*partition_cols)
        .text(output_dir)
    )


def read_archive_lines(lines_df: DataFrame) -> DataFrame:
    """Return an archive's lines with ``header`` and ``is_first`` columns, without unpacking it."""
    headers_df = materialize(
        lines_df.filter("line_no = 1").selectExpr("file_name", "line AS header")
    )
    return lookup_join(lines_df, headers_df, ["file_name"], "left").selectExpr(
        "file_name", "header", "line_no = 1 AS is_first", "line"
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read all files in a directory as lines. See `with_headers` for the schema."""
    return with_headers(
        with_file_metadata(spark.read.text(input_dir, **TEXT_OPTIONS)), input_dir
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.selectExpr(
        "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
    )


def _extract_file_name(spark: SparkSession, input_dir: str) -> Column:
    """Return ``path`` relative to ``input_dir``, or the original name of an unpacked file."""
    root_pattern = re.escape(HadoopFileSystem(spark).absolute(input_dir).rstrip("/"))
    decoded_path = F.expr("url_decode(replace(path, '+', '%2B'))")
    relative_path = F.regexp_replace(
        decoded_path, f"^[^/]*(//[^/]*)?{root_pattern}/", ""
    )
    encoded_name = F.regexp_extract(relative_path, "(?:^|/)file_name=([^/]+)/part=", 1)
    original_name = F.url_decode(F.replace(encoded_name, F.lit("%25"), F.lit("%")))
    return F.when(encoded_name == "", relative_path).otherwise(original_name)


def with_headers(lines_df: DataFrame, input_dir: str) -> DataFrame:
    """Join lines to their file's header, returning ``(path, line, file_name, header, is_header)``.

    The input must come directly from a scan of ``input_dir``. Files are read in splits, never
    whole. Lines get increasing IDs within a split, so a file's header is the line with the lowest
    ID in the split that starts at byte 0.
    """
    headers_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
        .filter("split_start = 0")
        .groupBy("path")
        .agg(F.min_by("line", "position").alias("header"))
        .withColumn("file_name", _extract_file_name(lines_df.sparkSession, input_dir))
    )
    joined_df = lookup_join(lines_df.select("path", "line"), headers_df, ["path"])
    return joined_df.selectExpr("*", "line = header AS is_header")


def mark_first_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_first``, which is true for exactly one occurrence of each file's header line."""
    is_first = (
        "row_number() OVER (PARTITION BY path ORDER BY is_header) = 1 AS is_first"
    )
    non_header_df = lines_df.filter("NOT is_header").selectExpr(
        "*", "false AS is_first"
    )
    return non_header_df.union(lines_df.filter("is_header").selectExpr("*", is_first))
