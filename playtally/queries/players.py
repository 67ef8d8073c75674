"""Player retention and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import retention, revenue
from playtally.operators.events import max_event_time, sessions
from playtally.operators.players import compute_player_totals
from playtally.sources.inputs import scan_events


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of a player's first session."""
    return retention.compute_retention_cohorts(sessions(scan_events(spark, data_dir)))


def active_player_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active player counts for every calendar day."""
    return retention.count_rolling_active_players(
        sessions(scan_events(spark, data_dir))
    )


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed players per week."""
    return retention.compute_weekly_lifecycle(sessions(scan_events(spark, data_dir)))


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's days played, longest daily streak and current streak."""
    return retention.compute_play_streaks(sessions(scan_events(spark, data_dir)))


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily survival curve for each player type."""
    events = scan_events(spark, data_dir)
    return retention.compute_survival_curve(
        compute_player_totals(events), max_event_time(events)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from first session to achievement to purchase, by player type."""
    return revenue.compute_conversion_funnel(scan_events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, payer counts, and revenue per active and per paying player."""
    return revenue.compute_daily_revenue(scan_events(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net spend per player by week for each first-week cohort."""
    return revenue.compute_cohort_lifetime_value(scan_events(spark, data_dir))


def playtime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playtime and spend by player decile, highest playtime first."""
    return revenue.compute_playtime_deciles(
        compute_player_totals(scan_events(spark, data_dir))
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's latest session and flag in-session purchases."""
    return revenue.purchase_attribution(scan_events(spark, data_dir))
