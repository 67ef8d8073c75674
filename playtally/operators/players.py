"""The player dimension, built from partial aggregates that can be merged in any order.

Each aggregate is a sum, minimum or maximum over a player's events, so partial results merge with
the same function. One definition therefore serves full rebuilds, incremental loads, monthly
snapshots and streams. Sessions, purchases and quits are computed in one aggregation rather than
joined, and hot keys are pre-aggregated on the map side like any other key.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, try_divide, when
from pyspark.sql.window import WindowSpec

from playtally import schemas
from playtally.functions.numeric import null_to_zero, round_half_even
from playtally.functions.times import whole_days_between
from playtally.operators.events import (
    LOG_ORDER_KEY_TYPE,
    PURCHASE,
    QUIT_GAME,
    SESSION_START,
    filter_events,
    is_event,
    log_order_key,
    filter_signed_in,
)
from playtally.operators.ordering import surrogate_keys


class AggregateSpec(NamedTuple):
    """An aggregate function, its per-event SQL input expression, and its result type."""

    merge: str
    value: str
    data_type: str


def _ordered_aggregate(merge: str, column: str) -> AggregateSpec:
    """Build a spec for the first (``min``) or last (``max``) non-null value, keyed by log order."""
    value_sql = f"IF({column} IS NOT NULL, struct(place, {column} AS value), NULL)"
    return AggregateSpec(
        merge, value_sql, f"struct<place: {LOG_ORDER_KEY_TYPE}, value: string>"
    )


SESSION_ROLLUP = {
    "total_sessions": AggregateSpec("sum", "1", "bigint"),
    "timed_sessions": AggregateSpec(
        "sum", "int(nanvl(session_duration_mins, NULL) IS NOT NULL)", "bigint"
    ),
    "total_playtime_mins": AggregateSpec(
        "sum", "nanvl(session_duration_mins, NULL)", "double"
    ),
    "first_seen": AggregateSpec("min", "event_ts", "timestamp_ntz"),
    "last_seen": AggregateSpec("max", "event_ts", "timestamp_ntz"),
}
SESSION_ATTRIBUTES = {
    "first_region": _ordered_aggregate("min", "region"),
    "first_type": _ordered_aggregate("min", "player_type"),
}
LATEST_GAME = _ordered_aggregate("max", "game")
PURCHASE_ROLLUP = {
    "total_purchases": AggregateSpec("sum", "1", "bigint"),
    "total_spent_usd": AggregateSpec("sum", "nanvl(amount_usd, NULL)", "double"),
}
# Churn is derived from quit events only; the client's own flag is unreliable.
QUIT_ROLLUP = {
    "first_quit": AggregateSpec("min", "event_ts", "timestamp_ntz"),
    "last_quit": AggregateSpec("max", "event_ts", "timestamp_ntz"),
}
_AGGREGATES_BY_EVENT = {
    SESSION_START: SESSION_ROLLUP | SESSION_ATTRIBUTES,
    PURCHASE: PURCHASE_ROLLUP,
    QUIT_GAME: QUIT_ROLLUP,
}


def _tallies() -> Iterator[tuple[str, str, AggregateSpec]]:
    for event_type, specs in _AGGREGATES_BY_EVENT.items():
        for name, spec in specs.items():
            yield event_type, name, spec


AGGREGATE_SCHEMA = "player_id string, " + ", ".join(
    f"{name} {spec.data_type}" for _, name, spec in _tallies()
)

# Attributes for which the dimension records each player's most frequent value.
FAVORITE_ATTRIBUTES = ("game", "platform")
CHOICE_SCHEMA = f"""
    player_id string, attribute string, choice string, sessions bigint,
    first_session {LOG_ORDER_KEY_TYPE}"""


def aggregate_player_events(events: DataFrame, **by: Column) -> DataFrame:
    """Aggregate session, purchase and quit events per player and ``by``.

    Strings in the aggregation buffer would force a sort-based aggregate over the log. The string
    columns are therefore used as grouping keys of a hash aggregate, and their first values are
    selected from that smaller result.
    """
    numeric_aggs = [
        _aggregate_expr(*entry)
        for entry in _tallies()
        if entry[1] not in SESSION_ATTRIBUTES
    ]
    first_values = {
        name: when(isnotnull("place"), expr(spec.value))
        for name, spec in SESSION_ATTRIBUTES.items()
    }
    partial_aggregates = (
        _prepare_events(events)
        .withColumns(by)
        .groupBy("player_id", *by, "region", "player_type")
        .agg(*numeric_aggs, F.min("place").alias("place"))
    )
    return merge_tallies(partial_aggregates.withColumns(first_values), *by)


def aggregate_player_stream(events: DataFrame) -> DataFrame:
    """Compute player aggregates and ``last_game`` in the single aggregation a stream allows."""
    entries = [*_tallies(), (SESSION_START, "latest_game", LATEST_GAME)]
    totals = (
        _prepare_events(events)
        .groupBy("player_id")
        .agg(*[_aggregate_expr(*entry) for entry in entries])
    )
    return totals.withColumn("last_game", col("latest_game.value"))


def merge_tallies(aggregates: DataFrame, *by: str) -> DataFrame:
    """Merge partial aggregates into one row per player and ``by``."""
    merge_exprs = [
        expr(f"{spec.merge}({name}) AS {name}") for _, name, spec in _tallies()
    ]
    return aggregates.groupBy("player_id", *by).agg(*merge_exprs)


def accumulate_aggregates(aggregates: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each partial aggregate with its merged value over ``window``."""
    return aggregates.withColumns(
        {
            name: expr(f"{spec.merge}({name})").over(window)
            for _, name, spec in _tallies()
        }
    )


def finalize_player_measures(aggregates: DataFrame) -> DataFrame:
    """Finalize the aggregates: fill null totals with zero, round, and add derived columns."""
    minutes = null_to_zero("total_playtime_mins")
    return aggregates.withColumns(
        {
            "total_sessions": null_to_zero("total_sessions"),
            "total_playtime_mins": minutes,
            "avg_session_mins": round_half_even(
                try_divide(minutes, "timed_sessions"), 1
            ),
            "total_playtime_hrs": round_half_even(minutes / 60, 1),
            "days_active": activity_span(col("first_seen"), col("last_seen")),
            "region": col("first_region.value"),
            "player_type": col("first_type.value"),
            "total_purchases": null_to_zero("total_purchases"),
            "total_spent_usd": round_half_even(null_to_zero("total_spent_usd"), 2),
            "is_churned": isnotnull("first_quit"),
        }
    )


def activity_span(first_seen: Column, last_seen: Column) -> Column:
    """Return the number of whole 24-hour periods from the first to the last session, plus one."""
    return whole_days_between(first_seen, last_seen) + 1


def filter_players_with_sessions(aggregates: DataFrame) -> DataFrame:
    """Keep players with at least one session, excluding those with only purchases or quits."""
    return aggregates.filter("total_sessions > 0")


def compute_player_totals(events: DataFrame) -> DataFrame:
    """Compute all measures for players with a session in one shuffle; omit favourites and keys."""
    return finalize_player_measures(
        filter_players_with_sessions(aggregate_player_events(events))
    )


def unpivot_session_choices(events: DataFrame, *attributes: str) -> DataFrame:
    """Unpivot to one row per session and attribute (e.g. ``game``) with a non-null ``choice``."""
    stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
    return (
        filter_signed_in(filter_events(events, SESSION_START))
        .withColumn("first_session", log_order_key())
        .selectExpr(
            "player_id",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, choice)",
            "1L AS sessions",
            "first_session",
        )
        .filter("choice IS NOT NULL")
    )


def merge_choices(choices: DataFrame) -> DataFrame:
    """Aggregate the session count and first session per player, attribute and choice."""
    return choices.groupBy("player_id", "attribute", "choice").agg(
        F.sum("sessions").alias("sessions"),
        F.min("first_session").alias("first_session"),
    )


def compute_player_favorites(merged_choices: DataFrame, *attributes: str) -> DataFrame:
    """Return each player's most frequent choice per attribute, breaking ties by earliest use."""
    sort_key = "struct(-sessions, first_session, choice)"
    favorites = [
        expr(
            f"min(IF(attribute = '{name}', {sort_key}, NULL)).choice AS favorite_{name}"
        )
        for name in attributes
    ]
    return merged_choices.groupBy("player_id").agg(*favorites)


def with_favorites(
    players: DataFrame, events: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``favorite_<attribute>`` columns, null for a player with no value for the attribute."""
    favorites = compute_player_favorites(
        merge_choices(unpivot_session_choices(events, *attributes)), *attributes
    )
    return players.join(favorites, "player_id", "left")


def dim_players(events: DataFrame) -> DataFrame:
    """Build one row per player with a session, with surrogate keys 1..N ordered by player ID."""
    key, *columns = schemas.column_names(schemas.WAREHOUSE_SCHEMAS["dim_players"])
    players = with_favorites(
        compute_player_totals(events), events, *FAVORITE_ATTRIBUTES
    )
    return surrogate_keys(players.select(columns), ["player_id"], key)


def player_keys(events: DataFrame) -> DataFrame:
    """Build only the key mapping of ``dim_players``, for lookups that need no other columns."""
    players = (
        filter_signed_in(filter_events(events, SESSION_START))
        .select("player_id")
        .distinct()
    )
    return surrogate_keys(players, ["player_id"], "player_key")


def _prepare_events(events: DataFrame) -> DataFrame:
    """Select the events to aggregate and add each session's log order key as ``place``."""
    player_events = filter_signed_in(filter_events(events, *_AGGREGATES_BY_EVENT))
    return player_events.withColumn(
        "place", when(is_event(SESSION_START), log_order_key())
    )


def _aggregate_expr(event_type: str, name: str, spec: AggregateSpec) -> Column:
    return expr(
        f"{spec.merge}(IF(event_type = '{event_type}', {spec.value}, NULL)) AS {name}"
    )
