"""Tests for CSV round trips, input readers, scratch storage and batch-loaded tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from playtally.session import run_concurrently, create_local_dataframe
from playtally.sources import batch_tables, csv, files, inputs, scratch
from playtally.sources.batch_tables import (
    AppendTable,
    DatePartitionedTable,
    KeyedTable,
    LoadLedger,
)
from tests.support import NAN, add_file, rows, settings

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    'a"b',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "#a",
    "null",
    "🎲",
]


def test_csv_round_trip_preserves_strings_and_microseconds(spark, tmp_path):
    schema = "a string, t timestamp_ntz, x double, b string"
    timestamp = datetime(2025, 3, 9, 2, 0, 0, 7)
    source_df = create_local_dataframe(
        spark, [(text, timestamp, NAN, text) for text in EDGE_CASE_STRINGS], schema
    )
    csv.export_csv(source_df, str(tmp_path / "out"))
    result_df = csv.read_export(spark, str(tmp_path / "out"), schema)
    assert set(rows(result_df)) == {
        (text, timestamp, None, text) for text in EDGE_CASE_STRINGS
    }


def test_export_does_not_overwrite_non_table_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            csv.export_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_incomplete_export_raises(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("a\n1\n")
    with pytest.raises(FileNotFoundError, match="not written completely"):
        csv.read_export(spark, str(tmp_path), "a int")


def test_external_catalog_columns_are_resolved_by_header_name(spark, tmp_path):
    content = b'name,extra,game_id\r\n" A,\nB",x,7.0\r\n"",x,8\r\n'
    (tmp_path / "game_catalog.csv").write_bytes(content)
    result = inputs.scan_with_fallback(spark, str(tmp_path), "game_catalog")
    assert not result.used_fallback
    assert rows(result.rows, "game_id", "name", "slug") == [
        (7, " A,\nB", None),
        (8, None, None),
    ]


# The corrupt file contents are synthetic.
@pytest.mark.parametrize(
    ("file_name", "content"),
    [
        ("unrelated.csv", b"game_id\n1\n"),
        ("game_catalog.csv", b""),
        ("game_catalog.csv", b"game_id,name\n"),
        ("game_catalog.csv", b"<html>\n<body>Please sign in</body>\n"),
        ("game_catalog.csv", b"game_id,name\n1,A\n2,B,surplus\n"),
        ("game_catalog.csv", bytes(range(256))),
        ("game_catalog.parquet", b"not a Parquet file"),
    ],
)
def test_missing_or_invalid_catalog_uses_fallback(
    spark, tmp_path, file_name, content, caplog
):
    add_file(tmp_path, "fallback_catalog", [{"game_id": 900, "name": "Kept by hand"}])
    (tmp_path / file_name).write_bytes(content)
    result = inputs.scan_with_fallback(spark, str(tmp_path), "game_catalog")
    assert result.used_fallback
    assert rows(result.rows, "game_id", "name") == [(900, "Kept by hand")]
    assert "using fallback_catalog" in caplog.text


def test_client_format_log_is_assigned_event_seq_in_file_order(spark, tmp_path):
    lines = [
        "player_id,timestamp,is_churned",
        "b,2025-01-01 10:00:00.5,True",
        "a,2025-01-01,False",
    ]
    (tmp_path / "player_events.csv").write_text("\n".join(lines))
    events_df = inputs.scan_events(spark, str(tmp_path))
    (first_seq,), _ = rows(events_df, "event_seq")
    assert rows(events_df, "event_seq", "player_id", "received_at", "is_churned") == [
        (first_seq, "b", datetime(2025, 1, 1, 10, 0, 0, 500000), True),
        (first_seq + 1, "a", datetime(2025, 1, 1), False),
    ]


def test_event_seq_is_stable_when_log_file_is_split_across_tasks(spark, tmp_path):
    lines = ["player_id,timestamp", *(f"p{n:04},2025-01-01" for n in range(2000))]
    (tmp_path / "player_events.csv").write_text("\r\n".join(lines))
    baseline_rows = rows(
        inputs.scan_events(spark, str(tmp_path)), "event_seq", "player_id"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        split_df = inputs.scan_events(spark, str(tmp_path))
    assert len(split_df.inputFiles()) > 8
    assert rows(split_df, "event_seq", "player_id") == baseline_rows
    assert baseline_rows == [(baseline_rows[0][0] + n, f"p{n:04}") for n in range(2000)]


@pytest.mark.parametrize("record", ['"a\nb",2025-01-01,c', 'c,2025-01-01,"a\nb"'])
def test_multiline_log_record_raises_unless_multiline_is_enabled(
    spark, tmp_path, record
):
    (tmp_path / "player_events.csv").write_text(f"game,timestamp,region\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        inputs.scan_events(spark, str(tmp_path))
    with settings(spark, {inputs.MULTI_LINE_SETTING: True}):
        (values,) = rows(inputs.scan_events(spark, str(tmp_path)), "game", "region")
    assert sorted(values) == ["a\nb", "c"]


def test_unparseable_event_timestamp_raises(spark, tmp_path):
    (tmp_path / "player_events.csv").write_text("player_id,timestamp\na,soon\n")
    with pytest.raises(Exception, match="without a readable time"):
        inputs.scan_events(spark, str(tmp_path)).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_tables_deletes_only_tables_created_in_its_scope(spark):
    def create_scratch_file():
        return scratch.materialize(spark.range(1)).inputFiles()[0]

    existing_path = create_scratch_file()
    with scratch.temporary_tables(spark):
        scoped_paths = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
    assert [files.exists(spark, path) for path in (existing_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_shared_folder(make_stub_session("local[8]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(make_stub_session(master))


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"run_id": ')
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_append_table_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "batch=2").mkdir()
    (tmp_path / "batch=2" / "part-00000.parquet").write_text("cut off")
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.read(before=1)) == [(0,)]
    with pytest.raises(ValueError, match="past batch 0"):
        table.append(0, spark.range(9))


def test_date_partitioned_table_prunes_partitions_when_deduplicating(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "id int, date date", ["id"])
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    batches = [[(1, day1), (2, day2), (2, day2)], [(2, day2), (3, day2)]]
    for batch_id in (0, 1, 1):
        new_df = table.new_rows(
            batch_id, create_local_dataframe(spark, batches[batch_id], table.schema)
        )
        assert not any(str(day1) in path for path in new_df.inputFiles())
        table.append(batch_id, new_df)
    assert rows(table.read()) == [(1, day1), (2, day2), (3, day2)]
    assert rows(table.read(since=day2)) == [(2, day2), (3, day2)]
    with pytest.raises(ValueError, match="past batch 0"):
        table.append(0, new_df)


def test_batch_load_does_not_list_directories_that_grow_with_history(
    spark, tmp_path, monkeypatch
):
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", "id bigint", ["id"])
    partitioned_table = DatePartitionedTable(
        spark, f"{tmp_path}/dated", "id bigint, date date", ["id"]
    )
    ledger = LoadLedger(spark, f"{tmp_path}/loaded")
    batch_df = create_local_dataframe(
        spark, [(1, date(2025, 1, 1))], partitioned_table.schema
    )

    def load_batch(batch_id):
        keyed_table.accumulate(
            batch_id, batch_df.select("id"), lambda df: df.distinct()
        )
        partitioned_table.append(
            batch_id, partitioned_table.new_rows(batch_id, batch_df)
        )

    ledger.load_once(0, lambda: load_batch(0))
    listed_paths = []
    monkeypatch.setattr(
        files, "list_names", lambda _, folder: listed_paths.append(folder) or []
    )
    assert ledger.load_once(1, lambda: load_batch(1))
    assert listed_paths == [f"{keyed_table.path}/batch=1"]


def test_keyed_table_applies_updates_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLD", 2)
    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"])
    snapshots = [
        [(None, 1), ("a", 1), ("b", 1), ("c", 1)],
        [(None, 2), ("a", 1), ("c", 1)],
        [(None, 2), ("a", None), ("c", 1)],
        [("a", None), ("b", 3), ("c", 1)],
        [("b", 4), ("c", 1)],
        [("c", 1)],
    ]
    for batch_id, snapshot in enumerate(snapshots):
        table.replace(
            batch_id,
            table.read(batch_id),
            create_local_dataframe(spark, snapshot, table.schema),
        )
    assert [rows(table.read(before=n + 1)) for n in range(6)] == snapshots
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {"batch=0", "batch=4", "batch=5"}
    assert rows(spark.read.parquet(str(tmp_path / "batch=5"))) == [("b", 4, True)]
    assert rows(
        table.read(3, matching=create_local_dataframe(spark, [(None,)], "k string"))
    ) == [(None, 2)]


def test_ledger_records_only_completed_batches_in_order(spark, tmp_path):
    ledger = LoadLedger(spark, str(tmp_path / "ledger"))
    loaded_batch_ids = []
    with pytest.raises(ZeroDivisionError):
        ledger.load_once(0, lambda: 1 / 0)
    with pytest.raises(ValueError, match="batch 0 must be loaded"):
        ledger.load_once(1, lambda: loaded_batch_ids.append(1))
    assert [
        ledger.load_once(0, lambda: loaded_batch_ids.append(0)) for _ in range(2)
    ] == [True, False]
    assert loaded_batch_ids == [0]
