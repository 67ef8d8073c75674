"""Pre-load data quality checks on the event log, and restatements from late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from playtally.functions.numeric import nan_to_null, null_to_zero
from playtally.functions.times import seconds_between
from playtally.operators.asof import with_latest_session
from playtally.operators.events import (
    EVENT_TYPES,
    PURCHASE,
    QUIT_GAME,
    SESSION_END,
    SESSION_START,
    filter_events,
    is_event,
    sessions,
    filter_signed_in,
)
from playtally.operators.skew import lookup_join
from playtally.operators.summaries import combine_columns
from playtally.sources.scratch import materialize


def _row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    is_session = is_event(SESSION_START)
    duration_mins = nan_to_null("session_duration_mins")
    return {
        "null_player": isnull("player_id"),
        "unknown_type": isnull("event_type") | ~is_event(*EVENT_TYPES),
        "missing_duration": is_session & duration_mins.isNull(),
        "nonpositive_duration": is_session & (duration_mins <= 0),
        "missing_amount": is_event(PURCHASE) & nan_to_null("amount_usd").isNull(),
        "late_arrival": expr("received_at > event_ts + INTERVAL 24 HOURS"),
        "clock_ahead": expr("received_at < event_ts"),
    }


def audit_event_log(events: DataFrame) -> DataFrame:
    """Return one row per check with its count of failing rows. A row can fail several checks."""
    checks = _row_checks()
    event_ts = col("event_ts")
    player_stats = materialize(
        events.groupBy("player_id").agg(
            count("*").alias("rows"),
            count_if(is_event(SESSION_START)).alias("sessions"),
            F.max(when(is_event(SESSION_START), event_ts)).alias("last_session"),
            F.min(when(is_event(QUIT_GAME), event_ts)).alias("first_quit"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )
    rows_without_session = expr("IF(player_id IS NOT NULL AND sessions = 0, rows, 0)")
    failure_counts = player_stats.agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in checks],
        null_to_zero(F.sum(rows_without_session)).alias("player_without_session"),
    )
    duplicate_counts = events.selectExpr(
        "count(*) AS total_rows", "count(*) - count(DISTINCT event_seq) AS repeated_row"
    )
    return (
        combine_columns(
            duplicate_counts,
            failure_counts,
            _count_sessions_after_quit(events, player_stats),
        )
        .unpivot("total_rows", None, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def _count_sessions_after_quit(events: DataFrame, player_stats: DataFrame) -> DataFrame:
    quits = player_stats.filter("last_session > first_quit").select(
        "player_id", "first_quit"
    )
    session_starts = filter_signed_in(filter_events(events, SESSION_START)).select(
        "player_id", "event_ts"
    )
    return lookup_join(session_starts, quits, "player_id", "inner").selectExpr(
        "count_if(event_ts > first_quit) AS session_after_quit"
    )


def reconcile_session_ends(events: DataFrame, tolerance_mins: float = 1.0) -> DataFrame:
    """Reconcile declared session durations with the received end events, per platform.

    All playtime metrics use the duration declared at session start. Each distinct end event is
    matched to its player's latest start, so overlapping sessions also show up as mismatches.
    """
    session_ends = filter_signed_in(filter_events(events, SESSION_END))
    session_ends = materialize(
        session_ends.select("event_seq", "player_id", "event_ts", "platform").distinct()
    )
    elapsed_mins = seconds_between(col("session.event_ts"), col("event_ts")) / 60
    excess_mins = col("excess")
    return (
        with_latest_session(session_ends, sessions(events), "duration_mins")
        .withColumn("excess", elapsed_mins - col("session.duration_mins"))
        .groupBy("platform")
        .agg(
            count("*").alias("session_ends"),
            count_if(F.abs(excess_mins) <= tolerance_mins).alias("as_declared"),
            count_if(excess_mins < -tolerance_mins).alias("ended_earlier"),
            count_if(excess_mins > tolerance_mins).alias("ended_later"),
            count_if(excess_mins.isNull()).alias("nothing_declared"),
        )
    )


def arrived_on_time() -> Column:
    """Return whether a session was received by the end of its event date."""
    return col("received_at").cast("date") <= col("date")


def daily_restatements(player_sessions: DataFrame) -> DataFrame:
    """Compare each date's session and player counts as of end of day with the current counts."""
    return (
        # Pre-aggregate by date and player so that the two distinct counts become plain counts.
        player_sessions.groupBy("date", "player_id")
        .agg(
            count_if(arrived_on_time()).alias("on_time"),
            count("*").alias("sessions"),
            F.max("received_at").alias("settled_at"),
        )
        .groupBy("date")
        .agg(
            F.sum("on_time").alias("first_sessions"),
            expr("count(player_id) FILTER (WHERE on_time > 0)").alias("first_dau"),
            F.sum("sessions").alias("sessions"),
            count("player_id").alias("dau"),
            expr("bool_or(on_time < sessions)").alias("restated"),
            F.max("settled_at").alias("settled_at"),
        )
    )
