"""Queries that run the analysis and figure jobs along with their upstream stages."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.summaries import union_by_name
from playtally.plans import analysis
from playtally.plans.figures import run_figures, run_headlines
from playtally.plans.refresh import run_refresh
from playtally.plans.warehouse import build_warehouse
from playtally.queries.warehouse import dim_players
from playtally.sources.results import Results
from playtally.sources.scratch import scratch_path
from playtally.sources.warehouse import Warehouse

# Maps each report to its table and its group key, sessions, players and mean duration columns.
_REPORT_DIGEST = {
    "daily_active_players": ("eda_dau", "date", "sessions", "dau", "avg_duration_mins"),
    "game_engagement": (
        "eda_game_engagement",
        "game_name",
        "total_sessions",
        "unique_players",
        "avg_session_mins",
    ),
    "player_type_stats": (
        "eda_player_type_stats",
        "player_type",
        "total_sessions",
        "players",
        "avg_session_mins",
    ),
    "hourly_pattern": (
        "eda_hourly_pattern",
        "hour",
        "sessions",
        "NULL",
        "avg_duration_mins",
    ),
    "regional_stats": (
        "eda_regional",
        "region",
        "sessions",
        "players",
        "avg_session_mins",
    ),
    "weekend_vs_weekday": (
        "eda_weekend_vs_weekday",
        "is_weekend",
        "sessions",
        "unique_players",
        "avg_duration_mins",
    ),
}


def engagement_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six activity reports and return their union in a common schema."""
    results = _create_scratch_results(spark)
    analysis.run_reports(_build_scratch_warehouse(spark, data_dir), results)
    report_dfs = [
        results.read(table)
        .selectExpr(f"'{report}'", f"string({group_col})", *measures)
        .toDF("report", "item", "sessions", "players", "avg_mins")
        for report, (table, group_col, *measures) in _REPORT_DIGEST.items()
    ]
    return union_by_name(*report_dfs)


def ab_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the simulated A/B test on the stored sessions and return a single result row."""
    results = _create_scratch_results(spark)
    analysis.run_ab_test(_build_scratch_warehouse(spark, data_dir), results)
    return results.read("ab_test_results")


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the churn model, and return each player's probability and risk band."""
    results = _create_scratch_results(spark)
    analysis.run_churn_model(_build_players_only_warehouse(spark, data_dir), results)
    return results.read("churn_scores")


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into named segments and return each player's segment."""
    results = _create_scratch_results(spark)
    analysis.run_segmentation(_build_players_only_warehouse(spark, data_dir), results)
    return results.read("segmentation_players")


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 14 result tables and return the size of each."""
    return analysis.run_analysis(
        spark,
        _build_scratch_warehouse(spark, data_dir).path,
        _create_scratch_results(spark).path,
    )


def report_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six figure tables from the stored results and return the size of each."""
    results = _create_scratch_results(spark)
    analysis.run_analysis(
        spark, _build_scratch_warehouse(spark, data_dir).path, results.path
    )
    return run_figures(spark, results.path, scratch_path(spark, "figures"))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's counts, peak hour, ROC AUC and four churn predictors in display format."""
    results = _create_scratch_results(spark)
    required_steps = ("reports", "ab-test", "churn")
    analysis.run_analysis(
        spark,
        _build_scratch_warehouse(spark, data_dir).path,
        results.path,
        only=required_steps,
    )
    return run_headlines(spark, results.path, scratch_path(spark, "figures"))


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh in two calls, with the second resuming after the warehouse stage."""
    output_dir = scratch_path(spark, "refresh")
    run_refresh(spark, data_dir, output_dir, run_id="refresh", until="warehouse")
    return run_refresh(spark, data_dir, output_dir, run_id="refresh")


def _build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return build_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))


def _build_players_only_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse containing only ``dim_players``, the table the models read."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.write("dim_players", dim_players(spark, data_dir))
    return warehouse


def _create_scratch_results(spark: SparkSession) -> Results:
    return Results(spark, scratch_path(spark, "analysis"))
