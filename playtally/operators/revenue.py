"""Revenue, lifetime value, playtime deciles, conversion and purchase attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    try_divide,
    when,
)

from playtally.functions.numeric import (
    nan_to_null,
    null_to_zero,
    percent,
    round_half_even,
)
from playtally.functions.times import seconds_between, week_start
from playtally.operators.asof import with_latest_session
from playtally.operators.events import (
    ACHIEVEMENT,
    PURCHASE,
    SESSION_START,
    filter_events,
    is_event,
    sessions,
    filter_signed_in,
)
from playtally.operators.ordering import compute_exact_stats, surrogate_keys
from playtally.operators.players import compute_player_totals, aggregate_player_events
from playtally.operators.skew import lookup_join
from playtally.operators.summaries import fill_gaps, combine_columns
from playtally.sources.scratch import materialize


def compute_daily_revenue(events: DataFrame) -> DataFrame:
    """Compute daily net revenue: total, per active player, per paying player and cumulative."""
    player_id = col("player_id")
    is_purchase = is_event(PURCHASE)
    cumulative_revenue = F.sum("revenue_usd").over(Window.orderBy("date"))
    return (
        filter_events(events, SESSION_START, PURCHASE)
        # Pre-aggregate to one row per player and date to avoid two distinct counts.
        .groupBy(col("event_ts").cast("date").alias("date"), "player_id")
        .agg(
            bool_or(~is_purchase).alias("played"),
            count_if(is_purchase).alias("purchases"),
            F.sum(when(is_purchase, nan_to_null("amount_usd"))).alias("spent"),
        )
        .groupBy("date")
        .agg(
            count(when(col("played"), player_id)).alias("dau"),
            count(when(col("purchases") > 0, player_id)).alias("payers"),
            F.sum("purchases").alias("purchases"),
            round_half_even(null_to_zero(F.sum("spent")), 2).alias("revenue_usd"),
        )
        .withColumns(
            {
                "revenue_per_dau": try_divide("revenue_usd", "dau"),
                "revenue_per_payer": try_divide("revenue_usd", "payers"),
                "cumulative_usd": round_half_even(cumulative_revenue, 2),
            }
        )
    )


def compute_cohort_lifetime_value(events: DataFrame) -> DataFrame:
    """Compute each first-week cohort's cumulative spend per player by week, net of refunds.

    Purchases from before a player's first session count in their cohort's first week.
    """
    weekly_totals = aggregate_player_events(
        events, week=week_start(col("event_ts").cast("date"))
    )
    first_week = F.min(expr("IF(total_sessions > 0, week, NULL)"))
    cohort_spend = (
        weekly_totals.withColumn(
            "cohort_week", first_week.over(Window.partitionBy("player_id"))
        )
        .filter("cohort_week IS NOT NULL")
        .groupBy("cohort_week", greatest("week", "cohort_week").alias("spent_in"))
        .agg(
            expr("count_if(week = cohort_week)").alias("joined"),
            round_half_even(null_to_zero(F.sum("total_spent_usd")), 2).alias(
                "revenue_usd"
            ),
        )
    )
    running_window = Window.partitionBy("cohort_week").orderBy("spent_in")
    cohort_players = F.sum("joined").over(running_window)
    return fill_gaps(cohort_spend, "spent_in", 7, by=["cohort_week"]).select(
        "cohort_week",
        (datediff("spent_in", "cohort_week") / 7).cast("int").alias("week_offset"),
        cohort_players.alias("cohort_players"),
        "revenue_usd",
        (F.sum("revenue_usd").over(running_window) / cohort_players).alias(
            "value_per_player"
        ),
    )


def compute_playtime_deciles(players: DataFrame) -> DataFrame:
    """Aggregate playtime and spend by player decile, highest playtime first."""
    ranked_df = surrogate_keys(
        players.select(
            "player_id",
            "player_type",
            "is_churned",
            "total_playtime_mins",
            "total_spent_usd",
        ),
        [desc("total_playtime_mins"), "player_id"],
        "rank",
    )
    total_minutes = F.sum("playtime_mins").over(Window.partitionBy())
    cumulative_minutes = F.sum("playtime_mins").over(Window.orderBy("decile"))
    return (
        ranked_df.withColumn("everyone", ranked_df.agg(count("*")).scalar())
        .groupBy(expr("CAST(10 * (rank - 1) DIV everyone + 1 AS int)").alias("decile"))
        .agg(
            count("*").alias("players"),
            count_if(col("player_type") == "hardcore").alias("hardcore_players"),
            count_if("is_churned").alias("churned_players"),
            F.sum("total_playtime_mins").alias("playtime_mins"),
            round_half_even(F.sum("total_spent_usd"), 2).alias("spent_usd"),
        )
        .withColumn("playtime_pct", percent("playtime_mins", total_minutes))
        .withColumn("cumulative_pct", percent(cumulative_minutes, total_minutes))
    )


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute the session-achievement-purchase funnel and time to purchase per player type."""

    def advance_funnel(players: DataFrame, event_type: str) -> DataFrame:
        step_events = filter_signed_in(filter_events(events, event_type)).select(
            "player_id", "event_ts"
        )
        return (
            lookup_join(step_events, players, "player_id", "inner")
            .filter("event_ts >= reached_at")
            .groupBy("player_id", "player_type", "first_seen")
            .agg(F.min("event_ts").alias("reached_at"))
        )

    started_df = materialize(
        compute_player_totals(events).selectExpr(
            "player_id", "player_type", "first_seen", "first_seen AS reached_at"
        )
    )
    achieved_df = materialize(advance_funnel(started_df, ACHIEVEMENT))
    purchased_df = advance_funnel(achieved_df, PURCHASE).withColumn(
        "hours", seconds_between(col("first_seen"), col("reached_at")) / 3600
    )
    return combine_columns(
        started_df.groupBy("player_type").agg(count("*").alias("started")),
        achieved_df.groupBy("player_type").agg(count("*").alias("achieved")),
        compute_exact_stats(purchased_df, "hours", ["player_type"]).selectExpr(
            "player_type", "count AS purchased", "median AS median_hours_to_purchase"
        ),
        by=["player_type"],
    ).fillna(0, ["achieved", "purchased"])


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Attribute each distinct purchase to its buyer's latest session and flag if it was open."""
    purchases = filter_events(events, PURCHASE).select(
        "event_seq",
        "player_id",
        "event_ts",
        nan_to_null("amount_usd").alias("amount_usd"),
    )
    purchases = materialize(purchases.distinct())
    elapsed_mins = seconds_between(col("session.event_ts"), col("event_ts")) / 60
    return with_latest_session(
        purchases, sessions(events), "game", "duration_mins"
    ).select(
        *purchases.columns,
        col("session.event_seq").alias("session_seq"),
        col("session.game").alias("session_game"),
        elapsed_mins.alias("mins_since_start"),
        (elapsed_mins < col("session.duration_mins"))
        .eqNullSafe(True)
        .alias("in_session"),
    )
