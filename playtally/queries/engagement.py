"""Engagement metrics by time, game, region and player type."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import engagement, intervals, sketches
from playtally.operators.events import sessions
from playtally.operators.games import (
    build_unkeyed_game_dimension,
    deduplicate_games_by_title,
)
from playtally.plans.activity_sketches import ActivitySketches
from playtally.sources.inputs import read_catalogs, scan_events
from playtally.sources.scratch import scratch_path


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active players, sessions, mean duration and hours for each date with activity."""
    return engagement.daily_active(sessions(scan_events(spark, data_dir)))


def rolling_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active players with a rolling average over the last seven reported days."""
    return engagement.rolling_dau(daily_active_players(spark, data_dir))


def game_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank catalog games by distinct players, with session counts and hours played."""
    games = build_unkeyed_game_dimension(*read_catalogs(spark, data_dir))
    titles = deduplicate_games_by_title(
        games, "game_name", "primary_genre", "catalog_rating"
    )
    return engagement.game_engagement(sessions(scan_events(spark, data_dir)), titles)


def player_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player count, session duration and sessions per player by player type."""
    return engagement.player_type_stats(sessions(scan_events(spark, data_dir)))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count and duration by hour of day."""
    return engagement.hourly_pattern(sessions(scan_events(spark, data_dir)))


def regional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player count, session count and session duration by region."""
    return engagement.regional_stats(sessions(scan_events(spark, data_dir)))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday engagement."""
    return engagement.weekend_vs_weekday(sessions(scan_events(spark, data_dir)))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by region, platform and player type, with all subtotals."""
    return engagement.build_engagement_cube(sessions(scan_events(spark, data_dir)))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent sessions per region and day."""
    return intervals.peak_concurrency(sessions(scan_events(spark, data_dir)))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per region and period from stored daily sketches."""
    activity_sketches = ActivitySketches(spark, scratch_path(spark, "sketches"))
    activity_sketches.load(0, scan_events(spark, data_dir))
    return activity_sketches.read()


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration per title."""
    return sketches.estimate_session_quantiles(sessions(scan_events(spark, data_dir)))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly heavy hitters (shared or automated accounts) by their share of events."""
    return sketches.find_heavy_hitters(scan_events(spark, data_dir))
