"""Test batch and streaming table updates for failure recovery, idempotency and out-of-order input."""

import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from rallyframe.operators.baselines import season_means
from rallyframe.operators.sides import named_sides
from rallyframe.plans import cleaning, maintenance
from rallyframe.schemas import FEED_SCHEMA, MATCHES_SCHEMA, to_ddl
from rallyframe.sources.keyed_table import KeyedTable
from rallyframe.sources.season_files import HEADER
from rallyframe.sources.season_table import SeasonTable
from rallyframe.streaming import feed, rivalries, season_files
from rallyframe.streaming.models import keep_model_current, get_updates_table
from rallyframe.streaming.replay import read_parquet_stream
from rallyframe.streaming.sinks import AppendTable
from tests.brute_force import generate_synthetic_rows
from tests.support import (
    COMPLETE_MATCH,
    make_match_line,
    create_matches_df,
    make_feed_message,
    create_df,
    collect_sorted_tuples,
    write_lines,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directory, then run a streaming job over all available input."""

    def append_and_run(job, *rows, schema=FEED_SCHEMA):
        if rows:
            create_df(spark, schema, rows).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", to_ddl(schema))
        job(stream_df, str(tmp_path)).awaitTermination()

    return append_and_run


def inject_failure_after(monkeypatch, target, method_name):
    """Fail the job once, after a write succeeds but before the stream commits the micro-batch."""
    original_write = getattr(target, method_name)

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original_write)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, method_name, write_and_fail)


def test_merge_applies_partition_moves_and_deletes_idempotently(spark, tmp_path):
    table = SeasonTable(spark, f"{tmp_path}/matches")
    voided_match = {"match_num": 2, "annee": 2001}
    unchanged_match = {"match_num": None, "annee": 2005}
    table.overwrite(
        create_matches_df(spark, {}, {}, voided_match, unchanged_match, unchanged_match)
    )
    messages = [
        make_feed_message(1, hour=5, annee=2002),
        make_feed_message(2, hour=1, annee=2003),
        make_feed_message(3, match_num=2),
        make_feed_message(4, match_num=2, voided=True),
        make_feed_message(5, match_num=9, voided=True),
        make_feed_message(6, match_num=None, voided=True),
    ]
    for _ in range(2):
        merged_df = maintenance.merge_feed(
            table, create_df(spark, FEED_SCHEMA, messages), str(tmp_path)
        )
        assert collect_sorted_tuples(merged_df, "annee", "match_num") == [
            (2002, 1),
            (2005, None),
            (2005, None),
        ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "feed_id", "reason") == [
        (6, "missing_key")
    ]
    assert len(list(tmp_path.glob("matches/*/annee=2005"))) == 1


def test_add_seasons_is_idempotent(spark, tmp_path):
    career_store = maintenance.CareerStore(spark, str(tmp_path))
    career_store.add_seasons(create_matches_df(spark, {}), through=2000)
    for _ in range(2):
        career_store.add_seasons(
            create_matches_df(spark, {"annee": 2001, "loser_name": "C", "w_ace": 9}),
            2001,
        )
        actual = collect_sorted_tuples(
            career_store.means(), "name", "career_sides", "ace_car"
        )
        assert actual == [("A", 2, 7), ("B", 1, 3), ("C", 1, 3)]


def test_corrections_delete_player_seasons_with_no_remaining_matches(spark, tmp_path):
    matches_df = create_matches_df(
        spark, {}, {"match_num": 2, "loser_name": "C", "w_ace": 9}
    )
    table = maintenance.season_means_table(spark, str(tmp_path))
    table.upsert(season_means(named_sides(matches_df)), 0)
    tombstone_df = create_df(spark, FEED_SCHEMA, [make_feed_message(1, voided=True)])
    affected_df = maintenance.correct_season_means(table, matches_df, tombstone_df, 1)
    assert collect_sorted_tuples(
        affected_df, "name", "sides_before", "sides_after"
    ) == [("A", 2, 1), ("B", 1, 0)]
    assert collect_sorted_tuples(table.read(), "name", "sides", "ace_sea") == [
        ("A", 1, 9),
        ("C", 1, 3),
    ]


def test_validation_routes_each_row_to_clean_or_quarantine(spark, tmp_path):
    cleaning.validate_matches(
        create_matches_df(spark, {}, {"minutes": 0, "w_df": -1}), str(tmp_path)
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/clean"), "minutes"
    ) == [(80,)]
    failed_rules = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "failed_rules"
    )
    assert failed_rules == [(["not_positive", "negative_count"],)]


def test_stale_version_does_not_overwrite_tombstone(spark, tmp_path, deliver):
    tombstone = make_feed_message(2, hour=9, voided=True)
    null_key_message = make_feed_message(3, tourney_id=None)
    deliver(feed.upsert_matches, tombstone, null_key_message)
    deliver(
        feed.upsert_matches, make_feed_message(4, hour=1), tombstone, null_key_message
    )
    matches_df = feed.get_matches_table(spark, str(tmp_path)).read()
    assert collect_sorted_tuples(matches_df, "feed_id", "voided", "messages") == [
        (2, True, 2)
    ]
    assert collect_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/quarantine").read(), "feed_id"
    ) == [(3,)]
    assert "RocksDB" in (tmp_path / "_progress/offsets/0").read_text()


def test_season_means_exclude_superseded_versions_after_failure(
    spark, tmp_path, deliver, monkeypatch
):
    run_stream = partial(deliver, feed.track_season_means)
    run_stream(
        make_feed_message(1, w_ace=1e17),
        make_feed_message(2, match_num=2, loser_name="C"),
    )
    inject_failure_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(make_feed_message(3, hour=1, loser_name="D", w_ace=2))
    run_stream(make_feed_message(4, hour=2, loser_name="E", w_ace=1))
    means_df = feed.get_means_table(spark, str(tmp_path)).read()
    assert collect_sorted_tuples(means_df, "name", "sides", "ace_sea") == [
        ("A", 2, 3),
        ("C", 1, 3),
        ("E", 1, 3),
    ]


def test_weekly_counts_use_utc_and_count_retried_batch_once(
    spark, tmp_path, deliver, monkeypatch, configure
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    deliver(
        feed.count_by_week,
        make_feed_message(1, hour=-0.001),
        make_feed_message(2, delay=168),
    )
    inject_failure_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException):
        deliver(
            feed.count_by_week,
            make_feed_message(2, delay=168),
            make_feed_message(3, delay=168.001),
            make_feed_message(4),
        )
    deliver(feed.count_by_week)
    assert sorted(
        collect_sorted_tuples(feed.read_weekly_activity(spark, str(tmp_path)))
    ) == [
        (datetime.date(2021, 12, 27), 1, 0, 0, 8, 80),
        (datetime.date(2022, 1, 3), 2, 0, 1, 16, 80),
    ]
    assert collect_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/late").read(), "feed_id"
    ) == [(3,)]


def test_late_arriving_match_moves_rivalry_date_earlier(spark, tmp_path, deliver):
    def ingest_matches(*dates):
        rows = [{**COMPLETE_MATCH, "tourney_date": date} for date in dates]
        deliver(
            partial(rivalries.track_rivalries, meetings=3), *rows, schema=MATCHES_SCHEMA
        )
        return collect_sorted_tuples(
            rivalries.get_rivalries_table(spark, str(tmp_path)).read()
        )

    assert ingest_matches(5, 5) == []
    assert ingest_matches(7, 9) == [("A", "B", 4, 4, 7)]
    assert ingest_matches(1) == [("A", "B", 5, 5, 5)]


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    def run_ingestion():
        source_dir = f"{tmp_path}/inbox"
        season_files.ingest_season_files(
            spark, source_dir, str(tmp_path)
        ).awaitTermination()

    write_lines(
        tmp_path / "inbox/matches_2003.csv", [HEADER, make_match_line(), "cut,short"]
    )
    inject_failure_after(monkeypatch, AppendTable, "append")
    with pytest.raises(StreamingQueryException):
        run_ingestion()
    write_lines(tmp_path / "inbox/east/matches_2001.csv", [HEADER, make_match_line()])
    run_ingestion()
    sides_df = season_files.get_player_matches_table(spark, str(tmp_path)).read()
    assert collect_sorted_tuples(
        sides_df.filter("result = 'win'"), "file_name", "annee"
    ) == [
        ("east/matches_2001.csv", 2001),
        ("matches_2003.csv", 2003),
    ]
    assert collect_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/quarantine").read(), "line"
    ) == [("cut,short",)]
