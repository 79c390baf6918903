"""Tests for generic estimator tuning and the pipeline from season files to model comparison."""

import numpy as np
import pytest

from rallyframe.cli import main
from rallyframe.plans.season_comparison import compare_models_from_season_files
from rallyframe.queries import ingest_sql, inputs
from rallyframe.sources.season_files import HEADER
from tests import brute_force
from tests.support import make_match_line, run_sql, collect_sorted_tuples, write_lines

SYNTHETIC_ROWS = brute_force.generate_synthetic_rows(300).drop(columns="fold")


def test_compare_command_writes_sequential_row_ids_and_model_comparison(
    spark, larger_tables, tmp_path
):
    main(
        [
            "compare",
            inputs.unpack_archive(spark, larger_tables, "season_lines"),
            str(tmp_path),
        ]
    )
    rivalry_pdf = spark.read.parquet(f"{tmp_path}/rivalry_rows").toPandas()
    sort_columns = "tourney_id name advers win ace nb_set age ht surface tourney_level classe minutes"
    sorted_pdf = rivalry_pdf.sort_values([*sort_columns.split(), "cluster", "row_id"])
    assert (
        list(sorted_pdf.row_id) == list(range(len(rivalry_pdf)))
        and rivalry_pdf.iloc[:, 1:].duplicated().any()
    )
    comparison_pdf = spark.read.parquet(f"{tmp_path}/comparison").toPandas()
    assert (
        len(comparison_pdf) == 6 and (comparison_pdf.mae**2 <= comparison_pdf.mse).all()
    )
    assert set(comparison_pdf.train_rows + comparison_pdf.test_rows) == {
        len(rivalry_pdf)
    }
    assert set(comparison_pdf.match_rows) == {
        len(run_sql(ingest_sql.LOAD_SEASON_FILES, larger_tables))
    }


def test_comparison_returns_null_metrics_with_too_few_matches(spark, tmp_path):
    write_lines(tmp_path / "files/matches_2000.csv", [HEADER, make_match_line()])
    comparison_df = compare_models_from_season_files(
        spark, f"{tmp_path}/files", f"{tmp_path}/out", [2000]
    )
    assert (
        collect_sorted_tuples(comparison_df.drop("model"))
        == [(1, 2, 0, 0, None, None, None)] * 6
    )
