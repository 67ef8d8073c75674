"""Dashboard and summary report metrics, computed directly from the raw inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import figures
from playtally.operators.engagement import build_activity_reports
from playtally.operators.events import sessions
from playtally.operators.games import (
    build_unkeyed_game_dimension,
    deduplicate_games_by_title,
)
from playtally.queries import engagement
from playtally.queries.churn import churn_feature_importance
from playtally.queries.segments import segment_profiles
from playtally.session import run_concurrently
from playtally.sources.inputs import read_catalogs, scan_events
from playtally.sources.results import Figures
from playtally.sources.scratch import scratch_path

_CHARTED_REPORTS = (
    "eda_dau",
    "eda_game_engagement",
    "eda_player_type_stats",
    "eda_hourly_pattern",
)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs: events, players, sessions, churn and hardcore player activity."""
    return figures.compute_overview_kpis(scan_events(spark, data_dir))


def story_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for the summary report."""
    reports, profiles = run_concurrently(
        spark,
        partial(_build_reports, spark, data_dir),
        partial(segment_profiles, spark, data_dir),
    )
    return figures.story_kpis(
        *map(reports.get, _CHARTED_REPORTS), reports["eda_regional"], profiles
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label and value arrays of the six chart series to JSON and read them back."""
    reports = _build_reports(spark, data_dir)
    output = Figures(spark, scratch_path(spark, "figures"))
    output.write(
        "chart_series", figures.chart_series(*map(reports.get, _CHARTED_REPORTS))
    )
    return output.read("chart_series")


def region_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player count, session duration and relative size for each region."""
    return figures.region_board(engagement.regional_stats(spark, data_dir))


def segment_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's name, typical sessions, churn and relative activity."""
    return figures.segment_board(segment_profiles(spark, data_dir))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six churn predictors with display names and effect direction."""
    return figures.churn_drivers(churn_feature_importance(spark, data_dir))


def _build_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    games = build_unkeyed_game_dimension(*read_catalogs(spark, data_dir))
    titles = deduplicate_games_by_title(
        games, "game_name", "primary_genre", "catalog_rating"
    )
    return build_activity_reports(sessions(scan_events(spark, data_dir)), titles)
