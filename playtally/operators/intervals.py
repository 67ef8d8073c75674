"""Interval operations on sessions: peak concurrency and merging sessions into visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, max_by

from playtally.functions.times import add_minutes, time_bucket
from playtally.operators.events import filter_signed_in
from playtally.operators.ordering import add_running_total

VISIT_GAP = timedelta(minutes=30)


def peak_concurrency(
    sessions: DataFrame, bucket_width: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each region's daily peak concurrency and the first session start that reaches it.

    Concurrency is the running total of +1 per start and -1 per end. It is computed in parallel
    per region and time bucket; ``bucket_width`` only affects performance.
    """
    # Enforce a minimum of one microsecond so that every session is open at its own start time.
    minutes = greatest(
        "duration_mins", lit(timedelta(microseconds=1) / timedelta(minutes=1))
    )
    endpoints = expr("stack(2, event_ts, true, ends_at, false) AS (instant, opens)")
    endpoint_counts = (
        sessions.filter("duration_mins > 0")
        .withColumn("ends_at", add_minutes(col("event_ts"), minutes))
        .select("region", endpoints)
        .groupBy("region", "instant")
        .agg(expr("count_if(opens) AS starts"), expr("count_if(NOT opens) AS ends"))
    )
    bucket = time_bucket(col("instant"), bucket_width)
    return (
        add_running_total(
            endpoint_counts, expr("starts - ends"), ["instant"], ["region"], bucket
        )
        .filter("starts > 0")
        .groupBy("region", col("instant").cast("date").alias("date"), "running")
        .agg(F.sum("starts").alias("starts"), F.min("instant").alias("first_reached"))
        .groupBy("region", "date")
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.max("running").alias("peak_sessions"),
            max_by("first_reached", "running").alias("peak_at"),
        )
    )


def sessions_to_visits(sessions: DataFrame) -> DataFrame:
    """Convert each signed-in session to a visit, treating a missing or negative duration as 0."""
    minutes = greatest("duration_mins", lit(0.0))
    return filter_signed_in(sessions).select(
        "player_id",
        col("event_ts").alias("visit_start"),
        add_minutes(col("event_ts"), minutes).alias("visit_end"),
        lit(1).cast("long").alias("sessions"),
    )


def merge_visits(visits: DataFrame, max_gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each player's visits that overlap or are at most ``max_gap`` apart.

    The result can be merged again with later arrivals. Visits that start in the same time bucket
    of width ``max_gap`` always merge and are pre-aggregated on the map side, so the window
    processes at most one row per bucket, even for a hot key.
    """
    visit_aggs = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("sessions").alias("sessions"),
    ]
    player_window = Window.partitionBy("player_id").orderBy("visit_start")
    max_prev_end = F.max("visit_end").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        visits.groupBy(
            "player_id", time_bucket(col("visit_start"), max_gap).alias("slot")
        )
        .agg(*visit_aggs)
        .withColumn("opens", col("visit_start") > max_prev_end + lit(max_gap))
        .withColumn("visit", count_if("opens").over(player_window))
        .groupBy("player_id", "visit")
        .agg(*visit_aggs)
        .drop("visit")
    )
