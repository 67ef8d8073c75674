"""An as-of join from events to their player's latest session.

Events and sessions are unioned and ordered by time per player, and the latest session is
forward-filled, so no event-session pairs are generated. Each player is normally one window
partition. Hot keys are split into time buckets, each seeded with the latest session from the
preceding buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from playtally.functions.times import time_bucket
from playtally.operators.events import LOG_ORDER, filter_signed_in
from playtally.operators.skew import null_safe_isin, find_hot_keys
from playtally.operators.summaries import union_by_name

_HOT_KEY_BUCKET_DURATION = timedelta(minutes=5)


def with_latest_session(
    events: DataFrame, sessions: DataFrame, *fields: str
) -> DataFrame:
    """Add a ``session`` struct for the player's latest session at or before each event.

    The struct holds the session's timestamp, sequence number and ``fields``, and is null if there
    is no match. Timestamp ties resolve to the last session in log order.
    """
    session_starts = filter_signed_in(sessions).select(
        "player_id", "event_ts", struct(*LOG_ORDER, *fields).alias("session")
    )
    is_hot_key = null_safe_isin(
        "player_id", find_hot_keys(union_by_name(events, session_starts), "player_id")
    )
    bucket = when(is_hot_key, time_bucket(col("event_ts"), _HOT_KEY_BUCKET_DURATION))
    probe_events = events.withColumns({"slot": bucket, "asking": lit(True)})
    session_starts = session_starts.withColumn("slot", bucket)

    # Only the last session per timestamp can match; keeping just that one also removes duplicates.
    latest_session = F.max("session").alias("session")
    hot_key_starts = (
        session_starts.filter(is_hot_key)
        .groupBy("player_id", "slot", "event_ts")
        .agg(latest_session)
    )
    prior_buckets_window = (
        Window.partitionBy("player_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_sessions = (
        union_by_name(hot_key_starts, probe_events.filter(is_hot_key))
        .groupBy("player_id", "slot")
        .agg(latest_session, bool_or("asking").alias("needed"))
        .withColumn("session", F.max("session").over(prior_buckets_window))
        .filter("needed")
        .select("player_id", "slot", "session.event_ts", "session")
    )
    # The default frame includes rows with the same timestamp, so a simultaneous session matches.
    asof_window = Window.partitionBy("player_id", "slot").orderBy("event_ts")
    return (
        union_by_name(
            probe_events,
            session_starts.filter(~is_hot_key),
            hot_key_starts,
            carryover_sessions,
        )
        .withColumn("session", F.max("session").over(asof_window))
        .filter("asking")
        .select(*events.columns, "session")
    )
