"""Activity reports over sessions.

The six standard reports accept either the stored fact table or ``events.sessions`` of a raw log;
``player`` is the name of the player ID column. Distinct counts are exact. Spark shuffles by group
and player after map-side partial aggregation, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from playtally.functions.numeric import round_half_away, round_half_even
from playtally.functions.times import date_label, hour_label, peak_hour_flag
from playtally.operators.skew import null_safe_isin, find_hot_keys
from playtally.operators.summaries import percent_of_sum, top_k
from playtally.sources.scratch import materialize

# Target sessions per task when aggregating all reports together; bounds hash table size.
_SESSIONS_PER_TASK = 400_000


def daily_active(sessions: DataFrame, player: str = "player_id") -> DataFrame:
    """Report players, sessions, mean duration and hours for each active date, sorted by date."""
    return _build_daily_report(_aggregate_by_key(sessions, "date", player))


def game_engagement(
    sessions: DataFrame, games: DataFrame, player: str = "player_id", game: str = "game"
) -> DataFrame:
    """Rank catalog games by distinct players. ``games`` must be unique on the ``game`` column.

    Unmatched sessions are dropped. Aggregating before the join avoids skew from popular games.
    """
    return _games(_aggregate_by_key(sessions, game, player), games, game)


def player_type_stats(sessions: DataFrame, player: str = "player_id") -> DataFrame:
    """Rank player types by mean session duration. A player with several types counts in each."""
    return _build_player_type_report(_aggregate_by_key(sessions, "player_type", player))


def hourly_pattern(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by start hour and flag the fixed evening peak hours."""
    return _build_hourly_report(sessions.groupBy("hour").agg(*_session_aggregates()))


def regional_stats(sessions: DataFrame, player: str = "player_id") -> DataFrame:
    """Rank regions by distinct players. A player seen in several regions counts in each."""
    return _build_region_report(_aggregate_by_key(sessions, "region", player))


def weekend_vs_weekday(sessions: DataFrame, player: str = "player_id") -> DataFrame:
    """Compare weekend and weekday activity. A player can be counted in both rows."""
    return _build_weekend_report(_aggregate_by_key(sessions, "is_weekend", player))


def build_activity_reports(
    sessions: DataFrame, games: DataFrame, player: str = "player_id", game: str = "game"
) -> dict[str, DataFrame]:
    """Build all six reports, keyed by result table name, with one shuffle of the sessions."""
    keys = ("date", game, "player_type", "hour", "region", "is_weekend")
    totals = materialize(_aggregate_by_each_key(sessions, keys, player))
    totals_by_key = {
        key: totals.filter(col("report") == i) for i, key in enumerate(keys)
    }
    return {
        "eda_dau": _build_daily_report(totals_by_key["date"]),
        "eda_game_engagement": _games(totals_by_key[game], games, game),
        "eda_player_type_stats": _build_player_type_report(
            totals_by_key["player_type"]
        ),
        "eda_hourly_pattern": _build_hourly_report(totals_by_key["hour"]),
        "eda_regional": _build_region_report(totals_by_key["region"]),
        "eda_weekend_vs_weekday": _build_weekend_report(totals_by_key["is_weekend"]),
    }


def trailing_dau(window_size: int = 7) -> Column:
    """Return the row-based trailing mean of ``dau``. Dates with no sessions are not counted."""
    return avg("dau").over(
        Window.orderBy("date").rowsBetween(1 - window_size, Window.currentRow)
    )


def rolling_dau(daily: DataFrame) -> DataFrame:
    """Return daily active users with their trailing mean over seven reported days."""
    return daily.select(
        "date",
        date_label("date").alias("date_label"),
        "dau",
        round_half_even(trailing_dau(), 1).alias("dau_7d"),
    )


def aggregate_sessions_by_player(sessions: DataFrame, *by: str) -> DataFrame:
    """Pre-aggregate sessions to one row per player and ``by`` group, ahead of a fan-out."""
    return sessions.groupBy(*by, "player_id").agg(
        count("*").alias("sessions"),
        count("duration_mins").alias("timed_sessions"),
        F.sum("duration_mins").alias("minutes"),
    )


def engagement_aggregates() -> list[Column]:
    """Return aggregate expressions for exact distinct players, sessions, mean duration and hours.

    Apply them to the output of ``aggregate_sessions_by_player``.
    """
    return [
        count_distinct("player_id").alias("players"),
        F.sum("sessions").alias("sessions"),
        try_divide(F.sum("minutes"), F.sum("timed_sessions")).alias("avg_session_mins"),
        (F.sum("minutes") / 60).alias("total_hrs"),
    ]


def build_engagement_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate engagement by region, platform and player type, including all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension values. It
    is a bitmask of the rolled-up dimensions: 4 for region, 2 for platform and 1 for player type.
    """
    dimensions = ("region", "platform", "player_type")
    return (
        aggregate_sessions_by_player(sessions, *dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *engagement_aggregates())
        .select(
            "rolled_up",
            *dimensions,
            "players",
            "sessions",
            "avg_session_mins",
            "total_hrs",
        )
    )


def _session_aggregates() -> list[Column]:
    return [
        count("*").alias("sessions"),
        count("duration_mins").alias("timed"),
        F.sum("duration_mins").alias("minutes"),
    ]


def _aggregate_by_key(sessions: DataFrame, key: str, player: str) -> DataFrame:
    """Compute the per-key totals that a report is built from."""
    return sessions.groupBy(key).agg(
        count_distinct(player).alias("players"), *_session_aggregates()
    )


def _aggregate_by_each_key(
    sessions: DataFrame, keys: Sequence[str], player: str
) -> DataFrame:
    """Compute totals for each grouping key separately; ``report`` is the key's index in ``keys``.

    A task holds one hash table entry per player and value of each key. Sessions are therefore
    repartitioned by player first, with the partition count scaled to the row count, so most
    players are counted within one partition. Only hot keys are salted across partitions; they
    retain their player ID until their partial aggregates are merged.
    """
    parallelism = sessions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(sessions.count() // _SESSIONS_PER_TASK + 1, parallelism)
    salt = when(
        null_safe_isin(player, find_hot_keys(sessions, player)), spark_partition_id()
    ).alias("part")
    masked_keys = {
        key: when(col("report") == i, col(key)) for i, key in enumerate(keys)
    }
    sums = [F.sum(name).alias(name) for name in ("sessions", "timed", "minutes")]
    return (
        sessions.select(*keys, player, "duration_mins", salt)
        .repartition(num_partitions, player, "part")
        .withColumn("report", explode(lit(list(range(len(keys))))))
        .withColumns(masked_keys)
        .groupBy(player, "part", "report", *keys)
        .agg(*_session_aggregates())
        .groupBy("report", *keys, when(isnotnull("part"), col(player)).alias("hot"))
        .agg(count(player).alias("players"), *sums)
        .groupBy("report", *keys)
        .agg(expr("sum(IF(hot IS NULL, players, 1)) AS players"), *sums)
    )


def _mean_minutes(name: str) -> Column:
    return round_half_away(try_divide("minutes", "timed"), 1).alias(name)


def _hours(name: str) -> Column:
    return round_half_away(col("minutes") / 60, 1).alias(name)


def _build_daily_report(totals: DataFrame) -> DataFrame:
    duration_columns = _mean_minutes("avg_duration_mins"), _hours("total_hrs")
    return totals.select(
        "date", col("players").alias("dau"), "sessions", *duration_columns
    ).orderBy("date")


def _games(totals: DataFrame, games: DataFrame, game: str) -> DataFrame:
    game_attributes = ("game_name", "primary_genre", "catalog_rating")
    report = (
        games.select(game, *game_attributes)
        .join(totals, game)
        .select(
            *game_attributes,
            col("players").alias("unique_players"),
            col("sessions").alias("total_sessions"),
            _mean_minutes("avg_session_mins"),
            _hours("total_hrs_played"),
        )
    )
    return top_k(report, "unique_players", "game_name")


def _build_player_type_report(totals: DataFrame) -> DataFrame:
    report = totals.select(
        "player_type",
        "players",
        _mean_minutes("avg_session_mins"),
        col("sessions").alias("total_sessions"),
        round_half_away(try_divide("sessions", "players"), 1).alias(
            "sessions_per_player"
        ),
        percent_of_sum("players").alias("share_pct"),
    )
    return top_k(report, "avg_session_mins", "player_type")


def _build_hourly_report(totals: DataFrame) -> DataFrame:
    hour = col("hour")
    return (
        totals.select(hour, "sessions", _mean_minutes("avg_duration_mins"))
        .withColumns({"hour_label": hour_label(hour), "is_peak": peak_hour_flag(hour)})
        .orderBy("hour")
    )


def _build_region_report(totals: DataFrame) -> DataFrame:
    report = totals.select(
        "region", "players", "sessions", _mean_minutes("avg_session_mins")
    )
    return top_k(report, "players", "region")


def _build_weekend_report(totals: DataFrame) -> DataFrame:
    players = col("players").alias("unique_players")
    return totals.select(
        "is_weekend", "sessions", _mean_minutes("avg_duration_mins"), players
    )
