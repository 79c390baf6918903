"""Select, parse and validate yearly match CSV files.

Input lines come from `rallyframe.sources.text_files.read_lines`.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.schemas import SEASON_FILE_SCHEMA, SEASONS
from rallyframe.sources import records
from rallyframe.sources.text_files import mark_first_lines

HEADER = ",".join(SEASON_FILE_SCHEMA)
WRONG_HEADER = "wrong_header"

_IS_DATA_LINE = "NOT is_first AND line != ''"


class MissingSeasonError(FileNotFoundError):
    """Raised when a requested season has no file."""


@dataclass(frozen=True)
class Convention:
    """A tour's file naming (``<prefix>matches_<year>.csv``) and ASCII header case sensitivity."""

    prefix: str = ""
    ignore_header_case: bool = True


STANDARD_CONVENTION = Convention()
EXACT_HEADER_CONVENTION = Convention(ignore_header_case=False)


def _is_valid_header(column: str, convention: Convention) -> Column:
    if convention.ignore_header_case:
        return F.col(column).rlike(rf"(?i)\A{HEADER}\z")
    return F.col(column) == HEADER


def with_file_status(
    lines_df: DataFrame, seasons: Iterable[int], convention: Convention
) -> DataFrame:
    """Add each file's ``status``: ``ignored``, ``refused`` (invalid header) or ``loaded``.

    Also add ``annee``, the year in the file name, or null if it is not named like a season file.
    """
    pattern = rf"(?:^|/){re.escape(convention.prefix)}matches_([0-9]{{4}})\.csv\z"
    year = F.nullif(F.regexp_extract("file_name", pattern, 1), F.lit("")).cast("int")
    header_status = F.when(_is_valid_header("header", convention), "loaded").otherwise(
        "refused"
    )
    status = F.when(F.col("annee").isin(list(seasons)), header_status).otherwise(
        "ignored"
    )
    return (
        lines_df.withColumn("annee", year).withColumn("status", status).drop("header")
    )


def parse_season_records(
    lines_df: DataFrame,
    seasons: Iterable[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Return the parsed lines of loaded files and the headers of rejected files."""
    filtered_df = with_file_status(lines_df, seasons, convention).filter(
        "status = 'loaded' AND line != '' OR status = 'refused' AND is_header"
    )
    reason = F.expr(f"IF(status = 'refused', '{WRONG_HEADER}', reason)")
    parsed_df = records.parse_records(filtered_df, SEASON_FILE_SCHEMA, ",").withColumn(
        "reason", reason
    )
    return records.clear_valid_raw_lines(parsed_df)


def get_valid_matches(parsed_df: DataFrame) -> DataFrame:
    """Return the valid matches from `parse_season_records`, with source file name and year."""
    return parsed_df.filter("reason IS NULL").selectExpr(
        "file_name", *SEASON_FILE_SCHEMA, "annee"
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from `parse_season_records` and each rejected file's header."""
    return records.rejected(
        mark_first_lines(parsed_df).filter("is_first = (status = 'refused')")
    )


def require_seasons(parsed_df: DataFrame, seasons: Iterable[int] = SEASONS) -> None:
    """Raise an error listing any seasons with no file in the `parse_season_records` output."""
    found_seasons = parsed_df.filter("is_header").agg(F.collect_set("annee")).first()[0]
    missing_seasons = sorted(set(seasons) - set(found_seasons))
    if missing_seasons:
        raise MissingSeasonError(
            f"No season file for {', '.join(map(str, missing_seasons))}"
        )


def audit_files(
    lines_df: DataFrame,
    seasons: Iterable[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Report each file's load status and its malformed line counts by rejection reason.

    The input must come from `mark_first_lines` or from an archive, so that it has ``is_first``.
    """

    def build_count_expr(condition: str) -> str:
        return f"IF(status = 'loaded', count_if({_IS_DATA_LINE} AND {condition}), NULL)"

    return (
        records.parse_records(
            with_file_status(lines_df, seasons, convention), SEASON_FILE_SCHEMA, ","
        )
        .groupBy("file_name", "annee", "status")
        .agg(
            *to_aliased_columns(
                data_lines=f"count_if({_IS_DATA_LINE})",
                wrong_width=build_count_expr(f"reason = '{records.WRONG_WIDTH}'"),
                bad_value=build_count_expr(f"reason = '{records.BAD_VALUE}'"),
                accepted=build_count_expr("reason IS NULL"),
            )
        )
    )


def infer_column_types(
    lines_df: DataFrame,
    seasons: Iterable[int] = SEASONS,
    convention: Convention = STANDARD_CONVENTION,
) -> DataFrame:
    """Count values by format for each column and season, and infer the narrowest data type.

    An integer column with missing values is inferred as double, matching readers that lack
    nullable integers.
    """
    string_schema = dict.fromkeys(SEASON_FILE_SCHEMA, "string")
    quoted_names = ", ".join(f"'{name}'" for name in SEASON_FILE_SCHEMA)
    shape = r"""CASE WHEN field IS NULL OR field = 'NaN' THEN 'missing'
                     WHEN field NOT RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' THEN 'text'
                     WHEN contains(field, '.') THEN 'decimal' ELSE 'whole' END"""
    count_exprs = {
        f"{category}_fields": f"count_if(shape = '{category}')"
        for category in ("missing", "whole", "decimal", "text")
    }
    return (
        with_file_status(lines_df, seasons, convention)
        .filter((F.col("status") == "loaded") & ~_is_valid_header("line", convention))
        .filter(records.has_expected_field_count(SEASON_FILE_SCHEMA, ","))
        .select("annee", records.split_fields(string_schema, ",").alias("fields"))
        .selectExpr("annee", "posexplode_outer(array(fields.*)) AS (position, field)")
        .withColumn("shape", F.expr(shape))
        .groupBy("annee", "position")
        .agg(*to_aliased_columns(**count_exprs))
        .selectExpr(
            "annee",
            f"array({quoted_names})[position] AS column_name",
            "position",
            *count_exprs,
            """CASE WHEN text_fields > 0 THEN 'string'
                    WHEN decimal_fields + missing_fields > 0 THEN 'double'
                    ELSE 'bigint' END AS inferred_type""",
        )
    )
