"""SCD Type 2 history tables for each player's type and region, and for each app's price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import history
from playtally.operators.events import sessions, filter_signed_in
from playtally.operators.skew import lookup_join
from playtally.operators.summaries import union_by_name
from playtally.sources import replies
from playtally.sources.batch_tables import DatePartitionedTable, KeyedTable, LoadLedger
from playtally.sources.inputs import scan_events
from playtally.sources.scratch import materialize, store_parquet, temporary_tables

_SESSION_SCHEMA = """
    event_seq bigint, player_id string, event_ts timestamp_ntz, date date, player_type string,
    region string"""
_VERSION_SCHEMA = """
    player_id string, version int, player_type string, region string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, sessions bigint"""


class PlayerHistoryLoader:
    """SCD Type 2 player history that matches a full rebuild from all distinct sessions loaded.

    A batch recomputes each of its players from their earliest new session (the cutoff), so late
    data can split, move or remove versions. It reads only the date partitions from the earliest
    cutoff on, and writes only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = LoadLedger(spark, f"{path}/loaded")
        self._sessions = DatePartitionedTable(
            spark, f"{path}/sessions", _SESSION_SCHEMA, ["event_seq"]
        )
        self._versions = KeyedTable(
            spark, f"{path}/versions", _VERSION_SCHEMA, ["player_id", "version"]
        )

    def load(self, batch_id: int, events: DataFrame) -> bool:
        """Load a batch's sessions. Returns False if the batch was already loaded."""
        return self.ledger.load_once(batch_id, lambda: self._merge(batch_id, events))

    def read(self) -> DataFrame:
        """Return the stored player history."""
        return self._versions.read()

    def _merge(self, batch_id: int, events: DataFrame) -> None:
        incoming = materialize(
            self._sessions.new_rows(batch_id, filter_signed_in(sessions(events)))
        )
        self._sessions.append(batch_id, incoming)
        cutoffs = materialize(
            incoming.groupBy("player_id").agg(F.min("event_ts").alias("cut"))
        )
        (start_date,) = cutoffs.agg(F.min("cut").cast("date")).first()
        # Incoming sessions never precede their player's cutoff, so only stored ones need the join.
        recent = self._sessions.read(start_date or date.max, before=batch_id)
        replayed = lookup_join(recent, cutoffs, "player_id", "inner").filter(
            "event_ts >= cut"
        )
        replayed = materialize(replayed.drop("cut"))
        stored_versions = self._versions.read(
            batch_id, matching=cutoffs.select("player_id")
        )
        stale = lookup_join(materialize(stored_versions), cutoffs, "player_id", "inner")
        stale = materialize(stale.filter("valid_to IS NULL OR valid_to >= cut"))

        base_versions = materialize(_get_versions_at_cutoff(stale, replayed))
        to_process = incoming.filter("event_ts IS NOT NULL").unionByName(replayed)
        self._versions.replace(
            batch_id, stale, history.player_versions(to_process, base_versions)
        )


def run_price_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite and return the table of price periods and their engagement metrics."""
    with temporary_tables(spark):
        observations = replies.accepted(replies.STORE.read(spark, input_dir)).filter(
            "states_price"
        )
        periods = materialize(history.build_price_periods(observations))
        enriched = history.add_period_engagement(
            periods, sessions(scan_events(spark, input_dir))
        )
        return store_parquet(enriched, f"{output_dir}/price_history")


def _get_versions_at_cutoff(
    stale_versions: DataFrame, replayed: DataFrame
) -> DataFrame:
    """Return each player's version in effect just before their cutoff.

    Its session count is the total across the player's stale versions minus the replayed sessions.
    """
    deltas = union_by_name(
        stale_versions, replayed.selectExpr("player_id", "-1 AS sessions")
    )
    net_counts = deltas.groupBy("player_id").agg(F.sum("sessions").alias("sessions"))
    return (
        stale_versions.filter("valid_from < cut")
        .drop("sessions")
        .join(net_counts, "player_id")
    )
