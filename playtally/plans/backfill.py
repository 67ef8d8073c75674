"""A star schema bootstrapped from the event log and loaded incrementally from CSV uploads.

Uploads have no event ids, so identical records cannot be distinguished from redeliveries and are
not deduplicated. Loads are idempotent per file: its name is recorded, and it is never reloaded.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from playtally import schemas
from playtally.functions.numeric import round_half_away, round_half_even
from playtally.operators import facts
from playtally.operators.events import sessions
from playtally.operators.games import dim_games
from playtally.plans.incremental import PlayerDimensionLoader
from playtally.session import run_concurrently
from playtally.sources import event_files
from playtally.sources.batch_tables import (
    AppendTable,
    KeyCounter,
    KeyedTable,
    LoadLedger,
)
from playtally.sources.inputs import read_catalogs, read_input, scan_events
from playtally.sources.scratch import materialize, temporary_tables
from playtally.sources.warehouse import Warehouse


class IncrementalWarehouse:
    """Four tables that match a full rebuild from the log and loaded files, apart from stable keys.

    Batch 0 is the event log. Readers see only batches committed to the ledger. An interrupted
    batch is overwritten by the next one, even if that contains different files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        fact_schema = f"{schemas.WAREHOUSE_SCHEMAS['fact_sessions']}, uploaded boolean"
        self.spark = spark
        self.ledger = LoadLedger(spark, f"{path}/loaded")
        self._fixed = Warehouse(spark, path)
        self._players = PlayerDimensionLoader(spark, f"{path}/players")
        self._fact = AppendTable(spark, f"{path}/fact_sessions", fact_schema)
        self._session_keys = KeyCounter(spark, f"{path}/fact_sessions/_given")
        self._dates = KeyedTable(
            spark, f"{path}/dim_date", schemas.WAREHOUSE_SCHEMAS["dim_date"], ["date"]
        )
        self._files = KeyedTable(
            spark, f"{path}/files", "file_name string", ["file_name"]
        )
        self._quarantine = AppendTable(
            spark, f"{path}/quarantine", event_files.QUARANTINE_SCHEMA
        )

    def start(self, events: DataFrame, games: DataFrame) -> bool:
        """Bootstrap the four tables from the event log. Returns False if already initialized."""

        def bootstrap() -> None:
            self._fixed.write("dim_games", games)
            self._merge(0, events)

        return self.ledger.load_once(0, bootstrap)

    def add(self, uploads: DataFrame) -> bool:
        """Load all new files as one batch. Returns False if there are none."""
        batch_id = self.ledger.next_batch()
        if not batch_id:
            raise ValueError("the warehouse must be started from the event log first")
        with temporary_tables(self.spark):
            pending = materialize(
                uploads.join(self._files.read(batch_id), "file_name", "left_anti")
            )
            load = partial(self._load_files, batch_id, pending)
            return not pending.isEmpty() and self.ledger.load_once(batch_id, load)

    def read_all(self) -> dict[str, DataFrame]:
        """Return the four tables, the loaded ``files`` and the ``quarantine`` of invalid lines."""
        next_batch_id = self.ledger.next_batch()
        return {
            "dim_games": self._fixed.read("dim_games"),
            "dim_players": self._players.read(next_batch_id),
            "fact_sessions": self._fact.read(next_batch_id),
            "dim_date": self._dates.read(next_batch_id),
            "files": self._files.read(next_batch_id),
            "quarantine": self._quarantine.read(next_batch_id),
        }

    def daily_totals(self) -> DataFrame:
        """Return control totals for activity and new players for every date in ``dim_date``."""
        tables = self.read_all()
        player_game_totals = (
            tables["fact_sessions"]
            .groupBy("date", "player_key", "game_key")
            .agg(
                count("*").alias("sessions"),
                count_if("uploaded").alias("uploaded"),
                F.sum("duration_mins").alias("minutes"),
            )
        )
        daily_activity = player_game_totals.groupBy("date").agg(
            F.sum("sessions").alias("sessions"),
            F.sum("uploaded").alias("uploaded_sessions"),
            count_distinct("player_key").alias("dau"),
            count_distinct("game_key").alias("games"),
            round_half_away(F.sum("minutes") / 60, 1).alias("total_hrs"),
        )
        by_first_date = tables["dim_players"].groupBy(expr("date(first_seen) AS date"))
        cohort_totals = by_first_date.agg(
            count("*").alias("new_players"),
            count_if("is_churned").alias("churned_players"),
            round_half_even(F.sum("total_spent_usd"), 2).alias("spent_usd"),
        )
        dates = tables["dim_date"].select("date")
        totals = dates.join(daily_activity, "date", "left").join(
            cohort_totals, "date", "left"
        )
        return totals.fillna(
            0, [name for name in totals.columns if name != "total_hrs"]
        )

    def _load_files(self, batch_id: int, uploads: DataFrame) -> None:
        lines = materialize(event_files.parse_lines(uploads))
        # Used only to break timestamp ties: by file, then by line.
        tiebreaker = shiftright(xxhash64("file_name"), 1) + col("line_no")
        events = event_files.filter_valid_events(lines).withColumn(
            "event_seq", tiebreaker
        )
        run_concurrently(
            self.spark,
            partial(self._merge, batch_id, events),
            partial(self._quarantine.append, batch_id, event_files.quarantined(lines)),
            partial(self._files.upsert, batch_id, uploads),
        )

    def _merge(self, batch_id: int, events: DataFrame) -> None:
        player_keys = self._players.merge(batch_id, events)
        fact = facts.fact_sessions(events, player_keys, self._fixed.read("dim_games"))
        key_offset = self._session_keys.reserve(batch_id, sessions(events).count())
        fact = fact.withColumn("session_key", col("session_key") + key_offset)
        dates = self._dates.read(batch_id)
        calendar = facts.dim_date(
            sessions(events).select("date").union(dates.select("date"))
        )
        run_concurrently(
            self.spark,
            partial(
                self._fact.append,
                batch_id,
                fact.withColumn("uploaded", lit(batch_id > 0)),
            ),
            partial(self._dates.replace, batch_id, dates, calendar),
        )


def run_backfill(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load new uploads into the warehouse, bootstrapping it from the event log on the first run."""
    warehouse = IncrementalWarehouse(spark, output_dir)
    with temporary_tables(spark):
        if not warehouse.ledger.next_batch():
            games = dim_games(*read_catalogs(spark, input_dir))
            warehouse.start(scan_events(spark, input_dir), games)
        warehouse.add(read_input(spark, input_dir, "event_files"))
    return warehouse.daily_totals()
