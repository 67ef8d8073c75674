"""The session fact table and the date dimension."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hour,
    lit,
    sequence,
)

from playtally import schemas
from playtally.functions.numeric import round_half_away
from playtally.functions.times import calendar_parts
from playtally.operators.events import LOG_ORDER, sessions
from playtally.operators.games import find_ambiguous_titles, deduplicate_games_by_title
from playtally.operators.ordering import add_time_ordered_keys
from playtally.operators.skew import lookup_join
from playtally.session import estimate_sort_partitions

log = logging.getLogger(__name__)

_SESSION_FACT_COLUMNS = ("platform", "region", "player_type", "duration_mins")


def fact_sessions(events: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Build the fact table with one row per session and surrogate keys 1..N in log order.

    Unmatched players and titles get null foreign keys. ``event_seq`` is appended after the fact
    columns to link each session to its source event.
    """
    report_ambiguous_titles(games)
    df = sessions(events).select(
        *LOG_ORDER, "player_id", "game", *_SESSION_FACT_COLUMNS
    )
    # Replace titles with keys and add calendar columns last to reduce shuffle size.
    df = lookup_game_key(df, games).drop("game")
    df = lookup_player_key(df, players).drop("player_id")
    date = col("event_ts").cast("date")
    return (
        add_time_ordered_keys(
            df,
            sessions(events),
            LOG_ORDER,
            "session_key",
            estimate_sort_partitions(events),
        )
        .withColumns({"date": date, "hour": hour("event_ts"), **calendar_parts(date)})
        .select(
            *schemas.column_names(schemas.WAREHOUSE_SCHEMAS["fact_sessions"]),
            "event_seq"
        )
    )


def lookup_player_key(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player_key`` by joining on ``player_id``."""
    return lookup_join(df, players.select("player_id", "player_key"), "player_id")


def lookup_game_key(df: DataFrame, games: DataFrame, *attributes: str) -> DataFrame:
    """Add ``game_key`` and any requested attributes by joining on the exact title."""
    return lookup_join(
        df, deduplicate_games_by_title(games, "game_key", *attributes), "game"
    )


def report_ambiguous_titles(games: DataFrame) -> None:
    """Log how many titles match several games, since their sessions all go to one of them."""
    ambiguous_count, example = (
        find_ambiguous_titles(games).agg(count("*"), F.min("game_name")).first()
    )
    if ambiguous_count:
        log.warning(
            "%d titles match several games, such as %r", ambiguous_count, example
        )


def dim_date(fact: DataFrame) -> DataFrame:
    """Build the date dimension from the first to the last session, including inactive dates."""
    return (
        fact.agg(sequence(F.min("date"), F.max("date")).alias("span"))
        .select(explode("span").alias("date"))
        .withColumns(calendar_parts("date"))
        .select(schemas.column_names(schemas.WAREHOUSE_SCHEMAS["dim_date"]))
    )


def compute_control_totals(fact: DataFrame) -> DataFrame:
    """Compute a load's control totals: sessions, hours, and distinct players and games."""
    # Two distinct counts expand their input threefold, so pre-aggregate by player and game.
    return (
        fact.groupBy("player_key", "game_key")
        .agg(count("*").alias("sessions"), F.sum("duration_mins").alias("minutes"))
        .agg(
            coalesce(F.sum("sessions"), lit(0)).alias("sessions"),
            round_half_away(F.sum("minutes") / 60, 1).alias("total_hrs"),
            count_distinct("player_key").alias("players"),
            count_distinct("game_key").alias("games"),
        )
    )
