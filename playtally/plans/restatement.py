"""Restate the published daily report to include late-arriving events."""

from pyspark.sql import DataFrame

from playtally.operators.audit import arrived_on_time, daily_restatements
from playtally.operators.events import sessions
from playtally.sources.batch_tables import KeyedTable, LoadLedger

_REPORT_SCHEMA = """
    date date, first_sessions bigint, first_dau bigint, sessions bigint, dau bigint,
    restated boolean, settled_at timestamp_ntz"""


def restate_daily_report(events: DataFrame, path: str) -> DataFrame:
    """Update the stored daily report from the event log and return it.

    The first run loads each date's metrics as of its midnight cutoff. Every run then upserts only
    the dates whose metrics differ from the stored values.
    """
    spark = events.sparkSession
    sessions_df = sessions(events)
    ledger = LoadLedger(spark, f"{path}/loaded")
    report = KeyedTable(spark, f"{path}/daily_report", _REPORT_SCHEMA, ["date"])
    initial_report = daily_restatements(sessions_df.filter(arrived_on_time()))
    ledger.load_once(0, lambda: report.upsert(0, initial_report))

    batch_id = ledger.next_batch()
    changed_rows = daily_restatements(sessions_df).subtract(
        report.read(before=batch_id)
    )
    ledger.load_once(batch_id, lambda: report.upsert(batch_id, changed_rows))
    return report.read()
