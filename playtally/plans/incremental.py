"""Incremental batch loads for the session fact table and the player dimension.

Batches are numbered from 0 and loaded in order. Loads are idempotent: reloading a batch is a
no-op, and an interrupted batch can simply be retried.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally import schemas
from playtally.functions.times import timestamp_literal
from playtally.operators import facts, players
from playtally.operators.events import sessions, filter_signed_in
from playtally.operators.games import dim_games
from playtally.operators.ordering import surrogate_keys
from playtally.operators.summaries import union_by_name
from playtally.plans.activity_sketches import ActivitySketches
from playtally.session import run_concurrently
from playtally.sources.batch_tables import (
    DatePartitionedTable,
    KeyCounter,
    KeyedTable,
    LoadLedger,
)
from playtally.sources.inputs import read_catalogs, scan_events
from playtally.sources.scratch import materialize, temporary_tables

_FACT_SCHEMA = """
    event_seq bigint, player_id string, player_key bigint, game_key bigint, event_ts timestamp_ntz,
    date date, platform string, region string, player_type string, duration_mins double"""


class PlayerKeyRegistry:
    """Assigns each player a permanent surrogate key on their first session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, "player_id string, player_key bigint", ["player_id"]
        )
        self._counter = KeyCounter(spark, f"{path}/_given")

    def extend(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Assign the next keys to new players, and return the keys of all the batch's players."""
        existing = self._table.read(
            batch_id, matching=filter_signed_in(events).select("player_id")
        )
        existing = materialize(existing) if batch_id else existing
        active_players = (
            filter_signed_in(sessions(events)).select("player_id").distinct()
        )
        new_players = active_players.join(existing, "player_id", "left_anti")
        new_keys = surrogate_keys(new_players, ["player_id"], "player_key")
        key_offset = self._counter.reserve(batch_id, new_keys.count())
        new_keys = new_keys.withColumn("player_key", col("player_key") + key_offset)
        self._table.upsert(batch_id, new_keys)
        return new_keys.unionByName(existing)


class SessionFactLoader:
    """A session fact table deduplicated on ``event_seq``, with stable player keys."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = LoadLedger(spark, f"{path}/loaded")
        self._keys = PlayerKeyRegistry(spark, f"{path}/player_keys")
        self._fact = DatePartitionedTable(
            spark, f"{path}/fact_sessions", _FACT_SCHEMA, ["event_seq"]
        )

    def load(self, batch_id: int, events: DataFrame, games: DataFrame) -> bool:
        """Merge a batch's sessions into the fact table. Returns False if already loaded."""
        return self.ledger.load_once(
            batch_id, lambda: self._merge(batch_id, events, games)
        )

    def read(self) -> DataFrame:
        """Return the stored fact table."""
        return self._fact.read()

    def _merge(self, batch_id: int, events: DataFrame, games: DataFrame) -> None:
        event_cols = [
            name
            for name in self._fact.columns
            if name not in ("player_key", "game_key")
        ]
        df = facts.lookup_game_key(
            sessions(events).select("game", *event_cols), games
        ).drop("game")
        df = facts.lookup_player_key(df, self._keys.extend(batch_id, events))
        self._fact.append(batch_id, self._fact.new_rows(batch_id, df))


class PlayerDimensionLoader:
    """A player dimension matching a full rebuild from all loaded events, apart from stable keys.

    Persisted aggregates and attribute counts let late events update first values and favorites,
    and retain purchase and quit events that arrive before a player's first session.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = LoadLedger(spark, f"{path}/loaded")
        self._keys = PlayerKeyRegistry(spark, f"{path}/player_keys")
        self._tallies = KeyedTable(
            spark, f"{path}/tallies", players.AGGREGATE_SCHEMA, ["player_id"]
        )
        self._choices = KeyedTable(
            spark,
            f"{path}/choices",
            players.CHOICE_SCHEMA,
            ["player_id", "attribute", "choice"],
        )
        self._players = KeyedTable(
            spark,
            f"{path}/dim_players",
            schemas.WAREHOUSE_SCHEMAS["dim_players"],
            ["player_id"],
        )

    def load(self, batch_id: int, events: DataFrame) -> bool:
        """Load a batch of events. Returns False if the batch was already loaded."""
        return self.ledger.load_once(batch_id, lambda: self.merge(batch_id, events))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current dimension, or its snapshot ``before`` the given batch."""
        return self._players.read(before)

    def merge(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Merge a batch and return its player keys, for callers that manage their own ledger.

        Rewrites the full state of each player in the batch and derives their dimension row from it.
        """
        player_ids = filter_signed_in(events).select("player_id")

        def upsert_state(
            state: KeyedTable, updates: DataFrame, merge_fn: Callable
        ) -> DataFrame:
            state.upsert(
                batch_id,
                merge_fn(
                    union_by_name(state.read(batch_id, matching=player_ids), updates)
                ),
            )
            return state.written_by(batch_id)

        new_choices = players.unpivot_session_choices(
            events, *players.FAVORITE_ATTRIBUTES
        )
        player_keys, aggregates, choices = run_concurrently(
            events.sparkSession,
            lambda: self._keys.extend(batch_id, events),
            lambda: upsert_state(
                self._tallies,
                players.aggregate_player_events(events),
                players.merge_tallies,
            ),
            lambda: upsert_state(self._choices, new_choices, players.merge_choices),
        )
        totals = players.finalize_player_measures(
            players.filter_players_with_sessions(aggregates)
        )
        favorites = players.compute_player_favorites(
            choices, *players.FAVORITE_ATTRIBUTES
        )
        profiles = totals.join(favorites, "player_id", "left").join(
            player_keys, "player_id"
        )
        self._players.upsert(batch_id, profiles)
        return player_keys


def run_batch_load(
    spark: SparkSession, input_dir: str, output_dir: str, batch_id: int
) -> None:
    """Load input events as one batch into the fact table, player dimension and daily sketches."""
    fact_loader = SessionFactLoader(spark, f"{output_dir}/sessions")
    with temporary_tables(spark):
        events = scan_events(spark, input_dir)
        games = dim_games(*read_catalogs(spark, input_dir))
        run_concurrently(
            spark,
            lambda: fact_loader.load(batch_id, events, games),
            lambda: PlayerDimensionLoader(spark, f"{output_dir}/players").load(
                batch_id, events
            ),
            lambda: ActivitySketches(spark, f"{output_dir}/activity").load(
                batch_id, events
            ),
        )


def arrival_cutoffs(events: DataFrame, num_batches: int) -> list[datetime]:
    """Return the end times of ``num_batches`` equal intervals spanning all arrival times."""
    min_ts, max_ts = events.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return []
    return [
        min_ts + (max_ts - min_ts) * (index + 1) / num_batches
        for index in range(num_batches)
    ]


def arrived_by(cutoff: datetime) -> Column:
    """Return a predicate for events received at or before ``cutoff``."""
    return col("received_at") <= timestamp_literal(cutoff)
