"""Retention metrics: cohorts, rolling active players, lifecycle, streaks and survival.

Sessions are first deduplicated to one row per player and day or week. Per-player windows are then
bounded by the number of periods, even for a hot key that accounts for a third of the log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from playtally.functions.numeric import null_to_zero
from playtally.functions.times import week_start, whole_days_between
from playtally.operators.events import filter_signed_in
from playtally.operators.summaries import fill_gaps

# Trailing window lengths for active player counts, in days.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def _get_active_periods(sessions: DataFrame, period: Column | str) -> DataFrame:
    return filter_signed_in(sessions).select("player_id", period).distinct()


def compute_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention for each first-week cohort, including weeks with no activity."""
    weekly_counts = (
        _get_active_periods(sessions, week_start("date").alias("week"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("player_id")))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_players"))
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_players = F.max("active_players").over(Window.partitionBy("cohort_week"))
    return fill_gaps(weekly_counts, "week", 7, by=["cohort_week"]).select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        cohort_players.alias("cohort_players"),
        "active_players",
        (col("active_players") / cohort_players).alias("retention"),
    )


def count_rolling_active_players(sessions: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active players and stickiness per calendar day.

    Each active day is carried forward until the player's next one. A player then counts once per
    date, so sums replace distinct counts and the log is never exploded 30-fold.
    """
    next_date = lead("date").over(Window.partitionBy("player_id").orderBy("date"))
    days_covered = least(datediff(next_date, "date"), lit(max(ACTIVE_WINDOWS.values())))
    count_aggs = [
        null_to_zero(F.sum(when(col("age") < days, col("count")))).alias(name)
        for name, days in ACTIVE_WINDOWS.items()
    ]
    daily_counts = (
        _get_active_periods(sessions, "date")
        .withColumn("reach", days_covered)
        .groupBy("date", "reach")
        .count()
        .withColumn("age", explode(expr("sequence(0, reach - 1)")))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*count_aggs)
    )
    return (
        fill_gaps(daily_counts, "date")
        .withColumn("last_active", expr("max(IF(dau > 0, date, NULL)) OVER ()"))
        .filter("date <= last_active")
        .select(*daily_counts.columns, try_divide("dau", "mau").alias("stickiness"))
    )


def compute_weekly_lifecycle(sessions: DataFrame) -> DataFrame:
    """Count active (new, retained or returned) and lapsed players per week."""
    previous_week = lag("week_start").over(
        Window.partitionBy("player_id").orderBy("week_start")
    )
    weekly_counts = (
        _get_active_periods(sessions, week_start("date").alias("week_start"))
        .withColumn("days_away", datediff("week_start", previous_week))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_players"),
            expr("count_if(days_away IS NULL)").alias("new_players"),
            expr("count_if(days_away = 7)").alias("retained_players"),
            expr("count_if(days_away > 7)").alias("returned_players"),
        )
    )
    previous_active = lag("active_players", default=0).over(
        Window.orderBy("week_start")
    )
    return fill_gaps(weekly_counts, "week_start", 7).withColumn(
        "lapsed_players", previous_active - col("retained_players")
    )


def compute_play_streaks(sessions: DataFrame) -> DataFrame:
    """Compute each player's active days and their longest and current daily streaks."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    streak_id = date_sub(
        "date", row_number().over(Window.partitionBy("player_id").orderBy("date"))
    )
    latest_date = filter_signed_in(sessions).agg(F.max("date")).scalar()
    return (
        _get_active_periods(sessions, "date")
        .withColumn("run", streak_id)
        .groupBy("player_id", "run")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
        )
        .withColumn("running_days", when(col("end") == latest_date, col("days")))
        .groupBy("player_id")
        .agg(
            F.sum("days").alias("active_dates"),
            count("*").alias("streaks"),
            F.max("days").alias("longest_streak"),
            min_by("start", struct(-col("days"), "start")).alias("longest_start"),
            null_to_zero(F.max("running_days")).alias("current_streak"),
        )
    )


def compute_survival_curve(players: DataFrame, observed_until: Column) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per player type, by whole days of tenure.

    ``players`` is the output of ``players.compute_player_totals``. Players who haven't quit are
    right-censored at ``observed_until``.
    """
    tenure = whole_days_between(
        col("first_seen"), coalesce("first_quit", observed_until)
    )
    type_window = Window.partitionBy("player_type")
    at_risk = F.sum(expr("quits + censored")).over(
        type_window.orderBy(desc("tenure_days"))
    )
    survival = product(expr("1 - quits / at_risk")).over(
        type_window.orderBy("tenure_days")
    )
    return (
        players.withColumn("tenure_days", greatest(tenure, lit(0)))
        .groupBy("player_type", "tenure_days")
        .agg(
            count_if("is_churned").alias("quits"),
            count_if(~col("is_churned")).alias("censored"),
        )
        .select(
            "player_type", "tenure_days", at_risk.alias("at_risk"), "quits", "censored"
        )
        .withColumn("survival", survival)
    )
