"""Parse delimited text into typed records, with a rejection reason for each malformed line.

Spark's CSV reader cannot distinguish a wrong field count from an invalid value, and it rejects
``32.0`` as an integer. Each line is therefore validated against a regex built from the schema
first, and ``from_csv`` is only used to split it.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyframe.schemas import SchemaDict, to_ddl

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

_INTEGER_TYPES = ("int", "bigint")
_INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?|NaN"
_VALUE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN",
    "boolean": "(?i:true|false)",
}


def _build_field_pattern(dtype: str, separator: str) -> str:
    if dtype == "string":
        return f'(?:"(?:[^"]++|"")*+"|[^"{separator}][^{separator}]*+|)'
    return f'(?>{_VALUE_PATTERNS[dtype]}|"(?:{_VALUE_PATTERNS[dtype]})?"|)'


def _matches_schema(schema: SchemaDict, separator: str) -> Column:
    escaped_sep = re.escape(separator)
    pattern = escaped_sep.join(
        _build_field_pattern(dtype, escaped_sep) for dtype in schema.values()
    )
    return F.col("line").rlike(rf"\A{pattern}\z")


def has_expected_field_count(schema: SchemaDict, separator: str) -> Column:
    """Check whether ``line`` has exactly one field for each column in the schema."""
    return _matches_schema(dict.fromkeys(schema, "string"), separator)


def split_fields(schema: SchemaDict, separator: str) -> Column:
    """Split ``line`` into a struct of unquoted, untrimmed fields. Empty fields become null."""
    return F.from_csv("line", to_ddl(schema), {"sep": separator, "escape": '"'})


def _build_cast_expr(name: str, dtype: str) -> str:
    field = f"fields.`{name}`"
    if dtype in _INTEGER_TYPES:
        return f"try_cast(substring_index({field}, '.', 1) AS {dtype})"
    return f"nanvl({field}, NULL)" if dtype == "double" else field


def parse_records(lines_df: DataFrame, schema: SchemaDict, separator: str) -> DataFrame:
    """Parse ``line`` into the schema's columns and add a rejection ``reason`` (null if valid)."""
    integer_cols = [name for name, dtype in schema.items() if dtype in _INTEGER_TYPES]
    read_schema = {**schema, **dict.fromkeys(integer_cols, "string")}
    overflow_checks = [
        f"fields.`{name}` != 'NaN' AND {_build_cast_expr(name, schema[name])} IS NULL"
        for name in integer_cols
    ]
    is_rejected = F.expr(" OR ".join(["fields IS NULL", *overflow_checks]))
    reason = F.when(has_expected_field_count(schema, separator), BAD_VALUE).otherwise(
        WRONG_WIDTH
    )
    fields = F.when(
        _matches_schema(schema, separator), split_fields(read_schema, separator)
    )
    return (
        lines_df.withColumn("fields", fields)
        .withColumn("reason", F.when(is_rejected, reason))
        .selectExpr(
            *lines_df.columns,
            "reason",
            *[
                f"{_build_cast_expr(name, dtype)} AS `{name}`"
                for name, dtype in schema.items()
            ],
        )
    )


def clear_valid_raw_lines(parsed_df: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid records to avoid storing their data twice."""
    return parsed_df.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records for a quarantine table."""
    return parsed_df.filter("reason IS NOT NULL").select("file_name", "reason", "line")
