"""Tests for source file ingestion and table storage."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from rallyframe.plans import cleaning
from rallyframe.sources.files import CommitLog
from rallyframe.sources.keyed_table import KeyedTable
from rallyframe.sources.records import parse_records
from rallyframe.sources.season_files import HEADER, MissingSeasonError, audit_files
from rallyframe.sources.season_table import SeasonTable
from rallyframe.sources.tables import collect_bounded, create_small_dataframe
from rallyframe.sources.text_files import read_archive_lines, read_lines, unpack_lines
from rallyframe.sources.workspace import (
    ScratchTableManager,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support import make_match_line, collect_sorted_tuples, write_lines


# The malformed lines are synthetic test data.
@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "in box+1"
    valid_line = make_match_line(
        winner_name='" Ana, ""Ace"" "', draw_size="32.0", minutes="NaN"
    )
    malformed_lines = [
        HEADER,
        make_match_line(minutes="1h35"),
        make_match_line() + ",",
        "2000-1",
    ]
    write_lines(
        input_dir / "north/matches_2000.csv",
        [HEADER, valid_line, "", valid_line, *malformed_lines],
    )
    write_lines(
        input_dir / "matches_2001.csv",
        [HEADER.title(), make_match_line(tourney_date="20001231")],
    )
    write_lines(
        input_dir / "redo/matches_2001.csv",
        [HEADER.replace("_", "-"), HEADER, make_match_line()],
    )
    write_lines(input_dir / "late/matches_2001.csv", ["", HEADER, make_match_line()])
    for ignored_file in (
        "matches_1999.csv",
        "matches_2001.csv.bak",
        "old_matches_2001.csv",
    ):
        write_lines(input_dir / ignored_file, [HEADER, make_match_line()])
    return str(input_dir)


def test_load_casts_valid_lines_and_quarantines_invalid_lines(
    spark, delivery, tmp_path
):
    output_dir = tmp_path / "out"
    for _ in range(2):
        matches_df = cleaning.load_season_files(
            spark, delivery, str(output_dir), [2000, 2001]
        )
    assert collect_sorted_tuples(
        matches_df, "annee", "winner_name", "draw_size", "minutes"
    ) == [
        (2000, ' Ana, "Ace" ', 32, None),
        (2000, ' Ana, "Ace" ', 32, None),
        (2001, "A", 32, 80.0),
    ]
    assert {path.name for path in output_dir.glob("matches/annee=*")} == {
        "annee=2000",
        "annee=2001",
    }
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/quarantine"), "file_name", "reason"
    ) == [
        ("late/matches_2001.csv", "wrong_header"),
        *[("north/matches_2000.csv", "bad_value")] * 2,
        *[("north/matches_2000.csv", "wrong_width")] * 2,
        ("redo/matches_2001.csv", "wrong_header"),
    ]


def test_missing_seasons_are_reported_before_writing_output(spark, delivery, tmp_path):
    with pytest.raises(MissingSeasonError, match="2002, 2003"):
        cleaning.build_features(
            spark, delivery, str(tmp_path / "out"), range(2000, 2004)
        )
    assert not (tmp_path / "out").exists()


def test_headers_are_found_when_files_are_read_in_splits(spark, delivery, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    audit_by_file = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(cleaning.audit_season_files(spark, delivery))
    }
    assert audit_by_file["north/matches_2000.csv"] == (2000, "loaded", 6, 2, 2, 2)
    assert audit_by_file["redo/matches_2001.csv"] == (
        2001,
        "refused",
        2,
        None,
        None,
        None,
    )
    assert audit_by_file["matches_1999.csv"] == (1999, "ignored", 1, None, None, None)
    assert audit_by_file["old_matches_2001.csv"] == (
        None,
        "ignored",
        1,
        None,
        None,
        None,
    )


def test_loader_and_audit_agree_on_carriage_returns_and_byte_order_marks(
    spark, tmp_path
):
    quoted_line = make_match_line(winner_name='"A\rB"')
    files = {
        "quoted/matches_2000.csv": [HEADER, quoted_line],
        "windows/matches_2000.csv": [f"{HEADER}\r", f"{quoted_line}\r"],
        "marked/matches_2000.csv": [f"\ufeff{HEADER}", quoted_line],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "files" / name, lines)
    loaded_df = cleaning.load_season_files(
        spark, f"{tmp_path}/files", f"{tmp_path}/out", [2000]
    )
    assert collect_sorted_tuples(loaded_df, "winner_name") == [("A\rB",)] * 3
    assert (
        collect_sorted_tuples(
            cleaning.audit_season_files(spark, f"{tmp_path}/files"), "accepted"
        )
        == [(1,)] * 3
    )

    # Archived lines already have their terminators stripped, so a remaining CR or BOM is part of the header.
    records = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    archive_df = create_small_dataframe(
        spark, records, "file_name string, line_no bigint, line string"
    )
    unpack_lines(archive_df, f"{tmp_path}/unpacked")
    loaded_df = cleaning.load_season_files(
        spark, f"{tmp_path}/unpacked", f"{tmp_path}/out", [2000]
    )
    assert collect_sorted_tuples(loaded_df, "winner_name") == [("A\rB",)]
    audit_rows = collect_sorted_tuples(
        audit_files(read_archive_lines(archive_df)), "status", "accepted"
    )
    assert audit_rows == [("loaded", 1), ("refused", None), ("refused", None)]


def test_single_row_batch_reads_only_its_keyed_table_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(400).selectExpr("id", "1L AS total"), 0)
    bucket_files = list(tmp_path.glob("snapshot-*/_bucket=*/*.parquet"))
    other_bucket_files = [
        path
        for path in bucket_files
        if 7 not in pq.ParquetFile(path).read()["id"].to_pylist()
    ]
    assert len(other_bucket_files) == len(bucket_files) - 1 >= 7
    # Corrupt the other buckets' files so that reading any of them fails.
    for path in other_bucket_files:
        path.write_bytes(b"not a table")
    batch_df = create_small_dataframe(spark, [(7, 2)], "id bigint, total bigint")
    table.accumulate(batch_df, 1)
    assert collect_sorted_tuples(table.read(keys_of=batch_df)) == [(7, 3)]


def test_single_row_batch_skips_change_files_of_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    df = spark.range(400).selectExpr("id", "1L AS total")
    table.upsert(df, 0)
    target_id, other_id = (
        pq.read_table(next(tmp_path.glob(f"*/_bucket={n}")))["id"][0] for n in (0, 1)
    )
    table.accumulate(df.filter(f"id = {other_id}").coalesce(1), 1)
    (change_file,) = tmp_path.glob("changes-1-*/*.parquet")
    # Corrupt everything between the Parquet magic bytes and the footer so that no row can be read.
    data = change_file.read_bytes()
    footer_size = 8 + pq.read_metadata(change_file).serialized_size
    change_file.write_bytes(
        data[:4] + b"\xff" * (len(data) - 4 - footer_size) + data[-footer_size:]
    )
    change_file.with_name(f".{change_file.name}.crc").unlink()
    batch_df = df.filter(f"id = {target_id}")
    table.accumulate(batch_df, 2)
    assert collect_sorted_tuples(table.read(keys_of=batch_df)) == [
        (target_id.as_py(), 2)
    ]


def test_unpack_preserves_file_names_and_headers_across_parts(spark, tmp_path):
    names = ["../up.csv", "_hidden/.a b+c%20*=é.csv"]
    records = [
        (name, line_no, f"line {line_no}")
        for name in names
        for line_no in range(8, 0, -1)
    ]
    archive_df = create_small_dataframe(
        spark, records, "file_name string, line_no bigint, line string"
    )
    unpack_lines(archive_df, str(tmp_path / "files"), lines_per_part=3)
    lines_df = read_lines(spark, str(tmp_path / "files")).filter("NOT is_header")
    expected = sorted(
        (name, "line 1", line) for name, line_no, line in records if line_no > 1
    )
    assert collect_sorted_tuples(lines_df, "file_name", "header", "line") == expected
    assert [path.name for path in tmp_path.iterdir()] == ["files"]


def test_archived_file_without_header_keeps_all_data_rows(spark, tmp_path):
    record = ("a.csv", 2, "7;2000-1;1.0;2.0;3.0;25.5;180.0;A;Clay;M;True;70.0;B")
    archive_df = create_small_dataframe(
        spark, [record], "file_name string, line_no bigint, line string"
    )
    unpack_lines(archive_df, f"{tmp_path}/files")
    exports_df = cleaning.read_exports(spark, f"{tmp_path}/files", f"{tmp_path}/out")
    assert collect_sorted_tuples(exports_df, "row_id", "nb_set", "classe") == [
        (7, 3, True)
    ]


def test_parse_records_validates_types_and_field_count(spark):
    cases = {
        "3.0;1e-3;TRUE; a ": (None, 3, 0.001, True, " a "),
        '"-7";"NaN";false;"x;""y"""': (None, -7, None, False, 'x;"y"'),
        'NaN;;;""': (None, None, None, None, None),
        ";.5;;#\\N": (None, None, 0.5, None, "#\\N"),
        "3.5;1;True;a": "bad_value",
        "3000000000;1;True;a": "bad_value",
        "3;1d;True;a": "bad_value",
        "3;1;yes;a": "bad_value",
        "3;1;True": "wrong_width",
        "3;1;True;a;": "wrong_width",
        '3;1;"True;a': "wrong_width",
    }
    schema = {"n": "int", "x": "double", "flag": "boolean", "text": "string"}
    parsed_df = parse_records(
        create_small_dataframe(spark, zip(cases), "line string"), schema, ";"
    )
    assert {
        row[0]: row[1] or row[1:] for row in collect_sorted_tuples(parsed_df)
    } == cases


def test_commit_log_returns_latest_record(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() is None
    for number in range(18):
        commit_log.append({"number": number})
        assert commit_log.latest() == {"number": number}


def test_season_table_replaces_partitions_atomically(spark, tmp_path, monkeypatch):
    def make_df(*records):
        return create_small_dataframe(spark, records, "name string, annee int")

    table = SeasonTable(spark, str(tmp_path))
    table.overwrite(make_df(("a", 2000), ("b", 2001), ("c", 2002)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(CommitLog, "append")
        table.replace_seasons(make_df(("x", 2001)), [2001, 2002])
    assert collect_sorted_tuples(table.read(), "name") == [("a",), ("b",), ("c",)]

    table.replace_seasons(make_df(("x", 2001)), [2001, 2002])
    assert collect_sorted_tuples(table.read()) == [("a", 2000), ("x", 2001)]
    assert len(list(tmp_path.glob("*/annee=2000"))) == 1
    with pytest.raises(ValueError, match="annee=2000"):
        table.replace_seasons(make_df(("y", 2000)), [2001])
    table.replace_seasons(make_df(), [2000, 2001])
    assert table.read().isEmpty()


def test_keyed_table_upserts_deletes_compacts_and_skips_replayed_batches(
    spark, tmp_path
):
    def make_df(**totals):
        return create_small_dataframe(
            spark, totals.items(), "name string, total bigint"
        )

    table = KeyedTable(spark, str(tmp_path), ["name"], compact_after=3)
    table.upsert(make_df(a=1, b=2, c=3), 0)
    table.upsert(make_df(a=0, b=5), 1, delete_where="total = 0")
    for _ in range(2):
        table.accumulate(make_df(b=1, d=4), 2)
    assert collect_sorted_tuples(table.read()) == [("b", 6), ("c", 3), ("d", 4)]
    table.accumulate(make_df(a=7), 3)
    assert collect_sorted_tuples(table.read()) == [
        ("a", 7),
        ("b", 6),
        ("c", 3),
        ("d", 4),
    ]
    assert all("snapshot-3" in path for path in table.read().inputFiles())


def test_scratch_tables_are_stored_in_shared_dir_and_cleaned_up(spark):
    with scratch_scope(spark):
        scope_dir = Path(
            urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        ).parents[1]
        assert scope_dir.is_relative_to(urlparse(get_shared_dir(spark)).path)
        scratch_manager = ScratchTableManager(spark)
        retained_df = scratch_manager.store(spark.range(2))
        for _ in range(3):
            scratch_manager.store(spark.range(1))
        assert len(list(scope_dir.rglob("_SUCCESS"))) == 3 and retained_df.count() == 2
    assert not scope_dir.exists()


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 groups"):
        collect_bounded(spark.range(3), 2, "groups")
