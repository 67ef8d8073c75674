"""Stage four: build the dashboard and summary figures from the result tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.operators import figures
from playtally.sources.results import Figures, Results, row_counts, write_all


def run_figures(spark: SparkSession, results_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the six figure tables and return row counts. Fails if a result table is missing."""
    results = Results(spark, results_dir)
    output = Figures(spark, output_dir)
    daily = results.read("eda_dau")
    games = results.read("eda_game_engagement")
    player_types = results.read("eda_player_type_stats")
    hourly = results.read("eda_hourly_pattern")
    regional = results.read("eda_regional")
    profiles = results.read("segmentation_profiles")
    tables = {
        "story_kpis": figures.story_kpis(
            daily, games, player_types, hourly, regional, profiles
        ),
        "chart_series": figures.chart_series(daily, games, player_types, hourly),
        "region_board": figures.region_board(regional),
        "segment_board": figures.segment_board(profiles),
        "churn_drivers": figures.churn_drivers(
            results.read("churn_feature_importance")
        ),
        "ab_test_card": results.read("ab_test_results"),
    }
    write_all(output, tables)
    return row_counts(output, schemas.FIGURE_SCHEMAS)


def run_headlines(spark: SparkSession, results_dir: str, output_dir: str) -> DataFrame:
    """Overwrite and return the table of formatted headline metrics."""
    results = Results(spark, results_dir)
    output = Figures(spark, output_dir)
    headlines = figures.headline_figures(
        results.read("eda_dau"),
        results.read("eda_player_type_stats"),
        results.read("eda_hourly_pattern"),
        results.read("ab_test_results"),
        results.read("churn_metrics"),
        results.read("churn_feature_importance"),
    )
    output.write("headline_figures", headlines)
    return output.read("headline_figures")
