"""Shared fixtures for the Spark session and the query test datasets."""

import random
import shutil
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from rallyframe.session import build_session
from tests.support import get_data_dir

# Synthetic edge cases: empty and blank strings, delimiters, a newline and characters whose
# UTF-16 sort order differs from their code point order.
_EDGE_CASE_VALUES = {
    pa.string(): [None, "", " ", 'a"b;\nc\\', "\U0001f3be", "ｚ'"],
    pa.float64(): [None, float("nan"), 0.0],
}
_DIRTY_TABLE_KEYS = {
    "tour_matches": None,
    "qual_matches": None,
    "rivalry_rows": "row_id",
    "match_feed": "feed_id",
    "forecast_requests": "request_id",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the path to a dataset large enough for meaningful holdout evaluation."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_tables(tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the tables, injecting edge cases and skew (one match is a third of ``tour_matches``)."""
    output_dir = tmp_path_factory.mktemp("rough")
    for name in ("season_lines", "export_lines", "start_profiles"):
        shutil.copyfile(f"{tables}/{name}.parquet", output_dir / f"{name}.parquet")
    for name, key_col in _DIRTY_TABLE_KEYS.items():
        table = pq.read_table(f"{tables}/{name}.parquet")
        rows = table.to_pylist()
        for i, row in enumerate(rows[1:]):
            rng = random.Random(row[key_col] if key_col else i)
            for field in table.schema:
                if field.type in _EDGE_CASE_VALUES and rng.random() < 0.01:
                    row[field.name] = rng.choice(_EDGE_CASE_VALUES[field.type])
        if name == "tour_matches":
            rows += [rows[0]] * (len(rows) // 2)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
