"""Streaming ingestion of uploaded event files and sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from playtally.operators.events import SESSION_START, is_event, sessions
from playtally.operators.facts import lookup_game_key
from playtally.operators.summaries import union_by_name
from playtally.session import cached, run_concurrently
from playtally.sources import event_files
from playtally.sources.batch_tables import AppendTable, DatePartitionedTable
from playtally.streaming.job import StreamJob

_LEDGER_SCHEMA = """
    file_name string, valid_records bigint, invalid_records bigint, sessions bigint,
    first_ts timestamp_ntz, last_ts timestamp_ntz"""

_LIVE_FACT_SCHEMA = """
    event_seq bigint, player_id string, game_key bigint, primary_genre string,
    event_ts timestamp_ntz, date date, hour int, is_weekend boolean, duration_mins double"""


class EventFileLoader(StreamJob):
    """Loads each uploaded file once into ``events`` and ``quarantine``, and keeps an audit ledger."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.events = AppendTable(spark, f"{path}/events", event_files.EVENT_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", event_files.QUARANTINE_SCHEMA
        )
        self._ledger = AppendTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(event_files.parse_lines(batch_df)) as lines_df:
            run_concurrently(
                self.spark,
                partial(
                    self.events.append,
                    batch_id,
                    event_files.filter_valid_events(lines_df),
                ),
                partial(
                    self.quarantine.append, batch_id, event_files.quarantined(lines_df)
                ),
            )
            self._ledger.append(batch_id, _summarize_uploads(batch_df, lines_df))

    def read(self) -> DataFrame:
        return self._ledger.read()


def _summarize_uploads(uploads_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return record counts and the event time range for each file, including empty files."""
    is_valid = expr("line_no IS NOT NULL AND reason IS NULL")
    return (
        union_by_name(lines_df, uploads_df.select("file_name"))
        .groupBy("file_name")
        .agg(
            count_if(is_valid).alias("valid_records"),
            count("reason").alias("invalid_records"),
            count_if(is_valid & is_event(SESSION_START)).alias("sessions"),
            F.min(when(is_valid, col("event_ts"))).alias("first_ts"),
            F.max(when(is_valid, col("event_ts"))).alias("last_ts"),
        )
    )


class LiveSessionFact(StreamJob):
    """Appends deduplicated sessions to the fact table, enriched from a static game dimension."""

    def __init__(self, spark: SparkSession, path: str, games_df: DataFrame) -> None:
        super().__init__(spark, path)
        self._games = games_df
        self._fact = DatePartitionedTable(
            spark, f"{path}/fact_sessions", _LIVE_FACT_SCHEMA, ["event_seq"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        session_columns = [
            name
            for name in self._fact.columns
            if name not in ("game_key", "primary_genre")
        ]
        return sessions(stream_df).select("game", *session_columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = lookup_game_key(batch_df, self._games, "primary_genre")
        self._fact.append(batch_id, self._fact.new_rows(batch_id, enriched_df))

    def read(self) -> DataFrame:
        return self._fact.read()
