"""End-to-end tests for the exploration job."""

import pytest

from rallyframe.plans import exploration
from rallyframe.queries import inputs, reports
from tests.support import create_matches_df, collect_sorted_tuples


def test_exploration_writes_eight_reports(spark, tables):
    report_df = reports.exploration_report(spark, tables)
    row_counts = dict(collect_sorted_tuples(report_df, "report", "row_count"))
    assert (
        len(row_counts) == 8
        and row_counts["correlation_matrix"] == 676
        and row_counts["profile_columns"] == 37
    )
    assert (
        row_counts["ace_ols_coefficients"]
        == 2 * row_counts["win_logit_coefficients"] + 1
    )
    assert set(collect_sorted_tuples(report_df, "feature_rows")) == {
        (inputs.load_sides(spark, tables).count(),)
    }


def test_failed_report_does_not_block_features_or_other_reports(spark, tmp_path):
    def build_failing_report(features_df):
        return {
            "broken": features_df.selectExpr(
                "int(raise_error('stopped by the test')) AS value"
            )
        }

    analyses = (build_failing_report, exploration.ANALYSES[0])
    with pytest.raises(Exception, match="stopped by the test"):
        exploration.run_exploration(
            create_matches_df(spark, {}), str(tmp_path), analyses
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/features"), "seed"
    ) == [(None,), (None,)]
    assert spark.read.parquet(f"{tmp_path}/profile_columns").count() == 37
