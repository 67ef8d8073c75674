"""Tests for CSV upload ingestion. The malformed lines are synthetic test data."""

import csv
import re
from datetime import datetime

from playtally.queries import ingest, live
from playtally.sources import event_files
from playtally.streaming.job import stream_upload_folder
from playtally.streaming.loading import EventFileLoader
from tests.support import assert_same_rows, data_dir, rows, run_sql, table

TIME = "2025-03-09 02:30:00"
STRING_COLUMNS = (
    "player_id",
    "event_type",
    "game",
    "platform",
    "region",
    "player_type",
)


def parse(spark, *contents):
    uploads = [
        {"file_name": str(n), "content": content} for n, content in enumerate(contents)
    ]
    return event_files.parse_lines(table(spark, "event_files", uploads))


def read_line_by_line(folder):
    """Parse all uploads with Python's CSV reader and return the valid and invalid rows."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"
    field_rules = {
        "timestamp": ("timestamp", timestamp_pattern, datetime.fromisoformat),
        "duration": ("session_duration_mins", r"([+-]?\d+(\.\d+)?)?", float),
        "amount": ("amount_usd", r"([+-]?\d+(\.\d+)?)?", float),
        "flag": (
            "is_churned",
            r"(?i)(true|false)?",
            lambda text: text.lower() == "true",
        ),
    }

    def parse_fields(header, fields):
        if len(fields) != len(header):
            raise ValueError("field_count")
        record = dict(zip(header, fields))
        yield from (record.get(name) or None for name in STRING_COLUMNS)
        for reason, (name, pattern, convert) in field_rules.items():
            text = record.get(name, "")
            try:
                yield convert(text) if re.fullmatch(pattern, text)[0] else None
            except (TypeError, ValueError):
                raise ValueError(reason) from None

    valid, invalid = [], []
    for name, content in run_sql("SELECT file_name, content FROM event_files", folder)[
        1
    ]:
        header, *lines = re.split("\r?\n", content or "")
        for line_no, line in enumerate(lines, start=2):
            try:
                valid += (
                    [(name, line_no, *parse_fields(*csv.reader([header, line])))]
                    if line
                    else []
                )
            except ValueError as error:
                invalid.append((name, line_no, str(error), line))
    return valid, invalid


def test_generated_uploads_match_reference_parser(spark):
    folder = data_dir("sf0.01")
    valid, invalid = read_line_by_line(folder)
    assert_same_rows(ingest.ingest_event_files(spark, folder).collect(), valid)
    assert_same_rows(ingest.event_file_quarantine(spark, folder).collect(), invalid)

    expected_ledger = []
    for (name,) in run_sql("SELECT file_name FROM event_files", folder)[1]:
        records = [record for record in valid if record[0] == name]
        timestamps = [record[8] for record in records]
        invalid_count = sum(line[0] == name for line in invalid)
        session_count = sum(record[3] == "session_start" for record in records)
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected_ledger.append(
            (name, len(records), invalid_count, session_count, *time_range)
        )
    assert_same_rows(live.stream_event_files(spark, folder).collect(), expected_ledger)


def test_columns_map_to_first_matching_header(spark):
    content = f'extra,"game",timestamp,game,Region\r\n\r\nx," a, ""b"" ",{TIME}.5,second,North\r\n'
    events = event_files.filter_valid_events(
        parse(spark, content, None, "", "timestamp\n")
    )
    assert rows(events, "line_no", "game", "region", "event_ts") == [
        (3, ' a, "b" ', None, datetime(2025, 3, 9, 2, 30, 0, 500000))
    ]


def test_rejection_reason_is_first_failed_check(spark):
    header = "timestamp,session_duration_mins,amount_usd,is_churned,game"
    expected_reasons = {
        f"{TIME},,,,": None,
        f'"{TIME}",+1,-0.50,tRuE,""': None,
        f'{TIME},1,1,false,5" disk': None,
        f'{TIME},1,1,false,"' + 'long, ""text"" ' * 20_000 + '"': None,
        f'{TIME},1,1,false,"open': "field_count",
        f'{TIME},1,1,false,"open""': "field_count",
        f"{TIME},1,1,false": "field_count",
        f"{TIME},1,1,false,a,b": "field_count",
        " ": "field_count",
        header: "timestamp",
        ",1,1,false,a": "timestamp",
        "2025-02-30 00:00:00,x,x,x,a": "timestamp",
        "2025-01-01 24:00:00,1,1,false,a": "timestamp",
        "2025-01-01T00:00:00,1,1,false,a": "timestamp",
        f"{TIME}.1234567,1,1,false,a": "timestamp",
        f"{TIME},1e3,x,x,a": "duration",
        f"{TIME},NaN,1,false,a": "duration",
        f"{TIME},1, 1,x,a": "amount",
        f"{TIME},1,1,yes,a": "flag",
    }
    lines = parse(spark, "\n".join([header, *expected_reasons]))
    assert dict(rows(lines, "raw_line", "reason")) == expected_reasons


def test_upload_folder_is_loaded_exactly_once_across_restarts(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for name, lines in [("a.csv", [TIME, "never"]), ("b.csv", [TIME])]:
        (upload_dir / name).write_text("\n".join(["timestamp", *lines]))
        job = EventFileLoader(spark, str(tmp_path / "tables"))
        ledger = job.catch_up(stream_upload_folder(spark, str(upload_dir)))
    assert rows(ledger, "file_name", "valid_records", "invalid_records") == [
        ("a.csv", 1, 1),
        ("b.csv", 1, 0),
    ]
    assert rows(job.events.read(), "file_name", "line_no") == [
        ("a.csv", 2),
        ("b.csv", 2),
    ]
    assert rows(job.quarantine.read()) == [("a.csv", 3, "timestamp", "never")]
