"""Type 2 slowly changing dimensions (SCD2) for player attributes and game prices.

A regular key is processed as one window partition. A hot key is split into time buckets, and each
bucket is seeded with the state carried forward from the preceding buckets.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from playtally.functions.times import seconds_between, time_bucket
from playtally.operators.events import filter_signed_in
from playtally.operators.skew import null_safe_isin, find_hot_keys, lookup_join
from playtally.operators.summaries import union_by_name
from playtally.sources.scratch import materialize

PLAYER_STATE = ("player_type", "region")

_HOT_KEY_BUCKET_WIDTH = timedelta(minutes=5)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def build_scd2_versions(
    df: DataFrame,
    key: str,
    state_cols: Sequence[str],
    aggregate_by_time: Callable[[DataFrame], DataFrame],
    *measures: Column,
    first_number: str = "1",
) -> DataFrame:
    """Build numbered SCD2 versions per key, starting a new one whenever ``state_cols`` change.

    ``df`` should be cheap to rescan. ``aggregate_by_time`` reduces it to one row per key and
    ``time``, where a null value means unchanged. ``first_number`` is a SQL expression over those
    rows that evaluates to 1, except on a key's first row if its versions start at a higher number.

    Each version has its state columns, ``valid_from``, ``valid_to`` (exclusive, null for the
    latest), the ``previous`` version's state as a struct, and ``measures``. Measures aggregate the
    version's rows and must also be able to merge their own partial results, as a sum does.
    """
    hot_keys = find_hot_keys(df, key)
    is_hot = null_safe_isin(key, hot_keys)

    def aggregate_versions(versioned_df: DataFrame, *by: str) -> DataFrame:
        start_aggs = F.min("time").alias("time"), min_by("previous", "time").alias(
            "previous"
        )
        return versioned_df.groupBy(*by, "version", *state_cols).agg(
            *start_aggs, *measures
        )

    def build_versions(updates_df: DataFrame, *by: str) -> DataFrame:
        time_window = Window.partitionBy(*by).orderBy("time")
        previous = col("previous")
        is_new = previous.time.isNull() | (
            struct(*state_cols) != previous.dropFields("time")
        )
        version_number = F.sum(when(is_new, expr(first_number)).otherwise(0))
        running_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled_df = updates_df.withColumns(
            {c: coalesce(c, previous[c]) for c in state_cols}
        )
        versioned_df = filled_df.withColumn(
            "version", version_number.over(running_window)
        )
        return aggregate_versions(versioned_df, *by).withColumn(
            "valid_to", lead("time").over(time_window)
        )

    # Repartition once so that all aggregates and windows over the regular keys share one shuffle.
    regular_df = aggregate_by_time(df.filter(~is_hot).repartition(key))
    history = build_versions(
        regular_df.withColumn(
            "previous", _previous_non_null(["time", *state_cols], key)
        ),
        key,
    )
    if hot_keys:
        hot_df = aggregate_by_time(df.filter(is_hot))
        hot_df = materialize(
            hot_df.withColumn("slot", time_bucket(col("time"), _HOT_KEY_BUCKET_WIDTH))
        )
        bucket_versions = materialize(
            build_versions(
                _with_previous(hot_df, key, ["time", *state_cols]), key, "slot"
            )
        )
        history = history.unionByName(
            aggregate_versions(
                _merge_bucket_versions(bucket_versions, key), key, "valid_to"
            )
        )
    history = history.withColumn("version", col("version").cast("int"))
    return history.withColumnRenamed("time", "valid_from")


def session_instants(sessions: DataFrame) -> DataFrame:
    """Aggregate total ``sessions``, latest type and region, and ``resumes`` per player and time."""
    latest_values = [
        max_by(name, when(isnotnull(name), col("event_seq"))).alias(name)
        for name in PLAYER_STATE
    ]
    totals = F.sum("sessions").alias("sessions"), F.max("resumes").alias("resumes")
    return sessions.groupBy("player_id", "time").agg(*latest_values, *totals)


def player_versions(sessions: DataFrame, open_versions: DataFrame) -> DataFrame:
    """Build SCD2 versions of each player's type and region, with distinct session counts.

    ``open_versions`` has at most one version per player, which began before their ``sessions``.
    Their history resumes from that version's number, state and session count.
    """
    common_cols = ("player_id", *PLAYER_STATE)
    updates_df = filter_signed_in(sessions).selectExpr(
        *common_cols, "event_ts AS time", "event_seq", "1L AS sessions"
    )
    seed_df = open_versions.selectExpr(
        *common_cols,
        "valid_from AS time",
        "0L AS event_seq",
        "sessions",
        "version AS resumes",
    )
    history = build_scd2_versions(
        union_by_name(updates_df, seed_df),
        "player_id",
        PLAYER_STATE,
        session_instants,
        F.sum("sessions").alias("sessions"),
        first_number="coalesce(resumes, 1)",
    )
    return history.withColumn("is_current", isnull("valid_to")).drop("previous")


def build_price_periods(observations: DataFrame) -> DataFrame:
    """Build each app's constant-price periods, using the last response when timestamps tie."""
    prices = observations.selectExpr(
        "app_id", "fetched_at AS time", "response_id", "price_usd", "requested_name"
    )
    title = min_by("title", "time").alias("title")
    periods = build_scd2_versions(
        materialize(prices), "app_id", ["price_usd"], _deduplicate_prices, title
    )
    return periods.selectExpr(
        "app_id",
        "valid_from",
        "valid_to",
        "title",
        "price_usd",
        "previous.price_usd AS previous_price_usd",
    )


def add_period_engagement(periods: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the title's session, player and first-time player counts to each stored price period."""
    game_sessions = sessions.filter("game IS NOT NULL").selectExpr(
        "game AS title", "player_id", "event_ts"
    )
    by_player = filter_signed_in(game_sessions).groupBy("title", "player_id")
    first_sessions = by_player.agg(F.min("event_ts").alias("event_ts"))
    activity = union_by_name(
        game_sessions, materialize(first_sessions).withColumn("debut", lit(True))
    )
    counts = (
        lookup_join(activity, periods, "title", "inner")
        .filter("event_ts >= valid_from AND (valid_to IS NULL OR event_ts < valid_to)")
        .groupBy("app_id", "valid_from")
        .agg(
            count_if(isnull("debut")).alias("sessions"),
            count_distinct("player_id").alias("players"),
            count("debut").alias("new_players"),
        )
    )
    days = (
        seconds_between(col("valid_from"), col("valid_to"))
        / timedelta(1).total_seconds()
    )
    return (
        periods.join(counts, ["app_id", "valid_from"], "left")
        .fillna(0, ["sessions", "players", "new_players"])
        .withColumn("sessions_per_day", col("sessions") / days)
    )


def _deduplicate_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("app_id", "time").agg(
        max_by("price_usd", "response_id").alias("price_usd"),
        max_by("requested_name", "response_id").alias("title"),
    )


def _previous_non_null(columns: Sequence[str], *by: str) -> Column:
    """Return a struct of each column's last non-null value in the group's preceding rows."""
    preceding_window = (
        Window.partitionBy(*by).orderBy("time").rowsBetween(*_PRECEDING_FRAME)
    )
    return struct(
        *[last(name, True).over(preceding_window).alias(name) for name in columns]
    )


def _with_previous(
    bucketed_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` to time-bucketed rows, forward-filling from the key's earlier buckets."""
    preceding_window = (
        Window.partitionBy(key).orderBy("slot").rowsBetween(*_PRECEDING_FRAME)
    )
    latest_values = [
        max_by(c, when(isnotnull(c), col("time"))).alias(c) for c in columns
    ]
    seed_df = (
        bucketed_df.groupBy(key, "slot")
        .agg(*latest_values)
        .select(
            key,
            "slot",
            *[last(c, True).over(preceding_window).alias(c) for c in columns],
        )
    )
    return (
        union_by_name(bucketed_df.withColumn("real", lit(True)), seed_df)
        .withColumn("previous", _previous_non_null(columns, key, "slot"))
        .filter("real")
        .drop("real")
    )


def _merge_bucket_versions(bucket_versions: DataFrame, key: str) -> DataFrame:
    """Convert bucket-local version numbers and end times to those of the key's full history.

    Version 0 in a bucket continues the last version of the preceding buckets.
    """
    bucket_window = Window.partitionBy(key).rowsBetween(*_PRECEDING_FRAME)
    bucket_boundaries = (
        bucket_versions.groupBy(key, "slot")
        .agg(
            expr("max(version) AS opened"),
            expr("min(IF(version > 0, time, NULL)) AS opens"),
        )
        .select(
            key,
            "slot",
            F.sum("opened").over(bucket_window.orderBy("slot")),
            F.min("opens").over(bucket_window.orderBy(desc("slot"))),
        )
        .toDF("_key", "_slot", "opened_before", "opens_after")
    )
    join_condition = [
        col(key).eqNullSafe(col("_key")),
        col("slot").eqNullSafe(col("_slot")),
    ]
    return bucket_versions.join(bucket_boundaries, join_condition).withColumns(
        {
            "version": expr("version + zeroifnull(opened_before)"),
            "valid_to": coalesce("valid_to", "opens_after"),
        }
    )
