"""Helpers for building small DataFrames and comparing results. All names in test data are fictional."""

import datetime
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rallyframe.schemas import MATCHES_SCHEMA, SEASON_FILE_SCHEMA, SchemaDict, to_ddl
from rallyframe.sources.tables import create_small_dataframe

COMPLETE_MATCH = {
    **dict.fromkeys(MATCHES_SCHEMA),
    "tourney_id": "2000-1",
    "tourney_name": "Harbour Open",
    "surface": "Hard",
    "draw_size": 32,
    "tourney_level": "A",
    "tourney_date": 20000103,
    "match_num": 1,
    **{"winner_name": "A", "winner_hand": "R", "winner_ht": 185.0, "winner_ioc": "XAA"},
    **{"loser_name": "B", "loser_hand": "L", "loser_ht": 178.0, "loser_ioc": "XBB"},
    **{"winner_age": 24.5, "loser_age": 27.0},
    **{"score": "6-4 6-4", "best_of": 3, "round": "F", "minutes": 80.0},
    **{"w_ace": 5.0, "w_df": 1.0, "l_ace": 3.0, "l_df": 2.0},
    "annee": 2000,
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_df(
    spark: SparkSession, schema: SchemaDict, rows: Iterable[Mapping]
) -> DataFrame:
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def create_matches_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a DataFrame with one match per mapping, each overriding the COMPLETE_MATCH defaults."""
    return create_df(
        spark,
        MATCHES_SCHEMA,
        [{**COMPLETE_MATCH, **override} for override in overrides],
    )


def make_feed_message(
    feed_id: int, hour: float = 0, delay: float = 0, voided: bool = False, **overrides
) -> dict:
    """Build a message sent `hour` hours into Monday 2022-01-03 (UTC) and received `delay` hours later."""
    sent_at = datetime.datetime(2022, 1, 3, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hour
    )
    timestamps = {
        "sent_at": sent_at,
        "received_at": sent_at + datetime.timedelta(hours=delay),
    }
    return {
        **COMPLETE_MATCH,
        **overrides,
        **timestamps,
        "feed_id": feed_id,
        "voided": voided,
    }


def make_match_line(**overrides: str) -> str:
    """Format COMPLETE_MATCH as a season file CSV line, overriding the given fields with raw text."""
    values = [overrides.get(name, COMPLETE_MATCH[name]) for name in SEASON_FILE_SCHEMA]
    return ",".join("" if value is None else str(value) for value in values)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder rows that differ in them."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [round(value + 1.234e-7, 5) for value in floats], floats


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = [
        [(f.name, f.type) for f in table.schema] for table in tables
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows, expected_rows = [
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert all(
                _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
            ), f"{row} != {expected_row}"


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Run the query and return each shuffle's columns and row count. Requires a non-AQE plan."""
    df.collect()
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    shuffle_stats = []
    while plan_nodes:
        node = plan_nodes.pop()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_stats.append((list(node.schema().fieldNames()), records_written))
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_stats
