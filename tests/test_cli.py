"""Test that CLI jobs can be chained through their output tables."""

import pytest

from rallyframe.cli import main
from rallyframe.operators.baselines import build_feature_table
from rallyframe.schemas import FEED_SCHEMA
from rallyframe.sources.season_files import HEADER
from rallyframe.streaming.feed import get_matches_table
from tests.support import (
    make_match_line,
    make_feed_message,
    create_df,
    collect_sorted_tuples,
    write_lines,
)


def test_load_merge_and_validate(spark, tmp_path, capsys):
    input_dir, output_dir, feed_dir = [
        str(tmp_path / name) for name in ("files", "out", "messages")
    ]
    write_lines(
        tmp_path / "files/tour_matches_2000.csv", [HEADER.title(), make_match_line()]
    )
    create_df(
        spark,
        FEED_SCHEMA,
        [make_feed_message(1, minutes=95), make_feed_message(2, match_num=2)],
    ).write.parquet(feed_dir)

    main(["load", input_dir, output_dir, "--seasons", "2000", "--prefix", "tour_"])
    main(["merge", f"{output_dir}/matches", feed_dir, str(tmp_path / "merge")])
    main(["validate", f"{tmp_path}/merge/merged", str(tmp_path / "checked")])
    clean_df = spark.read.parquet(f"{tmp_path}/checked/clean")
    assert collect_sorted_tuples(clean_df, "match_num", "minutes") == [(1, 95), (2, 80)]
    assert "missing_key" in capsys.readouterr().out

    main(["history", f"{tmp_path}/merge/merged", "B", str(tmp_path)])
    history_df = spark.read.parquet(f"{tmp_path}/history")
    assert collect_sorted_tuples(history_df, "name", "minutes", "minutes_car") == [
        ("B", 80, 87.5),
        ("B", 95, 87.5),
    ]

    main(["watch-feed", feed_dir, str(tmp_path / "live")])
    assert get_matches_table(spark, str(tmp_path / "live")).read().count() == 2


def test_query_output_is_written_under_query_name(spark, tables, tmp_path):
    main(["query", "serve_histograms", tables, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/serve_histograms").count() == 20
    with pytest.raises(SystemExit, match="head_to_head"):
        main(["query", "nonsense", tables, str(tmp_path)])
