"""Streaming jobs for player profiles, churn scores, visits and inactivity alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date

from playtally.functions.times import timestamp_literal
from playtally.models.churn import score_columns
from playtally.models.features import churn_features
from playtally.models.logistic import LogisticModel
from playtally.operators import intervals, players
from playtally.operators.events import sessions
from playtally.session import cached
from playtally.sources.batch_tables import KeyedTable
from playtally.sources.scratch import materialize
from playtally.streaming.job import StreamJob
from playtally.streaming.silences import stream_inactivity_changes

_PROFILE_SCHEMA = """
    player_id string, total_sessions bigint, total_playtime_mins double, first_seen timestamp_ntz,
    last_seen timestamp_ntz, last_game string, total_purchases bigint, total_spent_usd double,
    is_churned boolean, came_back boolean"""

_SCORE_SCHEMA = """
    player_id string, total_sessions bigint, days_active bigint, churn_probability double,
    churn_risk string"""

_VISIT_SCHEMA = "player_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, sessions bigint"
# If a batch covers more days than this, neighbouring days are merged into one range predicate.
_MAX_TIME_RANGES = 32

_ALERT_SCHEMA = """
    player_id string, silent_since timestamp_ntz, alert_at timestamp_ntz,
    returned_at timestamp_ntz, had_quit boolean"""


def _compute_running_totals(stream_df: DataFrame) -> DataFrame:
    """Compute running aggregates for each player. The state is one fixed-size row per player."""
    return players.finalize_player_measures(players.aggregate_player_stream(stream_df))


class LivePlayerProfiles(StreamJob):
    """Maintains totals, latest game and churn status for players with a session, purchase or quit."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._profiles = KeyedTable(
            spark, f"{path}/profiles", _PROFILE_SCHEMA, ["player_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_reactivated = (col("last_seen") > col("last_quit")).eqNullSafe(True)
        profiles_df = _compute_running_totals(stream_df).withColumn(
            "came_back", is_reactivated
        )
        return profiles_df.select(self._profiles.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profiles.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._profiles.read()


class LiveChurnScores(StreamJob):
    """Rescores a player with a pretrained model whenever one of their events arrives."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, model: LogisticModel) -> None:
        super().__init__(spark, path)
        self._model = model
        self._scores = KeyedTable(spark, f"{path}/scores", _SCORE_SCHEMA, ["player_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return churn_features(
            players.filter_players_with_sessions(_compute_running_totals(stream_df))
        ).select(
            "player_id",
            col("total_sessions").cast("long"),
            col("days_active").cast("long"),
            *score_columns(self._model.probability()),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._scores.read()


class LiveVisits(StreamJob):
    """Merges each player's sessions into visits. A late session can merge two existing visits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        key_columns = ["player_id", "visit_start"]
        self._visits = KeyedTable(
            spark, f"{path}/visits", _VISIT_SCHEMA, key_columns, time="visit_start"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return intervals.sessions_to_visits(sessions(stream_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(intervals.merge_visits(batch_df))
        existing_df = self._visits.read(
            batch_id, new_df.select("player_id"), _is_near_new_visits(new_df)
        )
        with cached(existing_df):
            merged_df = intervals.merge_visits(existing_df.unionByName(new_df))
            self._visits.replace(batch_id, existing_df, merged_df)

    def read(self) -> DataFrame:
        return self._visits.read()


def _is_near_new_visits(new_df: DataFrame) -> Column:
    """Build a predicate for visits within ``VISIT_GAP`` of a time range covered by the new visits.

    A late session adds only its own day to the scan, rather than every day since. Visits only
    grow, so whenever a superseded version matches, the version that replaced it matches too.
    """
    daily_df = new_df.groupBy(to_date("visit_start")).agg(
        F.min("visit_start"), F.max("visit_end")
    )
    ranges = sorted((start, end) for _, start, end in daily_df.collect())
    chunk_size = len(ranges) // _MAX_TIME_RANGES + 1
    gap = lit(intervals.VISIT_GAP)
    is_near = lit(False)
    for offset in range(0, len(ranges), chunk_size):
        starts, ends = zip(*ranges[offset : offset + chunk_size])
        is_near |= (col("visit_end") >= timestamp_literal(min(starts)) - gap) & (
            col("visit_start") <= timestamp_literal(max(ends)) + gap
        )
    return is_near


class InactivityAlerts(StreamJob):
    """Produces one alert per inactivity period longer than two weeks, measured in event time.

    The open period after each player's last session is stored immediately, and becomes an alert
    once event time passes its ``alert_at``. A batch therefore updates only the players it has
    events for, and looks them up in the state store rather than in the output table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", _ALERT_SCHEMA, ["player_id", "silent_since"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_inactivity_changes(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.apply(batch_id, batch_df)

    def read(self) -> DataFrame:
        (max_event_ts,) = (
            self._alerts.read(only=isnull("player_id"))
            .agg(F.max("silent_since"))
            .first()
        )
        is_due = col("alert_at") < timestamp_literal(max_event_ts)
        return self._alerts.read(only=isnotnull("player_id") & is_due)
