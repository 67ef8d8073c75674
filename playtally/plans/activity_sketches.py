"""Persisted daily HyperLogLog sketches for estimating active players over any period."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import sketches
from playtally.operators.events import sessions
from playtally.sources.batch_tables import KeyedTable, LoadLedger


class ActivitySketches:
    """One bounded-size sketch per region and day. Late events merge into their day's sketch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = LoadLedger(spark, f"{path}/loaded")
        self._days = KeyedTable(
            spark,
            f"{path}/daily_sketches",
            sketches.DAILY_SKETCH_SCHEMA,
            ["region", "date"],
        )

    def load(self, batch_id: int, events: DataFrame) -> bool:
        """Load a batch of events. Returns False if the batch was already loaded."""
        daily = sketches.build_daily_player_sketches(sessions(events))
        return self.ledger.load_once(
            batch_id,
            lambda: self._days.accumulate(
                batch_id, daily, sketches.merge_daily_sketches
            ),
        )

    def read(self) -> DataFrame:
        """Roll up sketches into sessions and estimated players by day, week, month and all time."""
        return sketches.estimate_active_players(self._days.read())
