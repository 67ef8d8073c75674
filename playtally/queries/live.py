"""Streaming queries. Each job runs until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import churn
from playtally.models.features import build_modelling_table
from playtally.queries.warehouse import dim_games
from playtally.sources.inputs import read_input, scan_events
from playtally.sources.scratch import scratch_path
from playtally.streaming import loading, players, reports
from playtally.streaming.job import StreamJob, stream_input


def stream_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each uploaded CSV file exactly once and return one ledger row per file."""
    job = loading.EventFileLoader(spark, scratch_path(spark, "stream"))
    return job.catch_up(stream_input(spark, data_dir, "event_files"))


def stream_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table incrementally, deduplicating redelivered events."""
    return _run_stream_job(
        spark, data_dir, loading.LiveSessionFact, dim_games(spark, data_dir)
    )


def stream_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily activity report, including late-arriving events."""
    return _run_stream_job(spark, data_dir, reports.LiveDailyActivity)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and refunds by hour and platform."""
    return _run_stream_job(spark, data_dir, reports.LiveHourlyRevenue)


def stream_trending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten games by session starts in 24-hour windows that slide every six hours."""
    return _run_stream_job(spark, data_dir, reports.TrendingGames)


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running sample size, mean and dispersion of each experiment arm."""
    assignments = read_input(spark, data_dir, "experiment_assignments")
    return _run_stream_job(spark, data_dir, reports.ExperimentMonitor, assignments)


def stream_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an up-to-date profile for each player."""
    return _run_stream_job(spark, data_dir, players.LivePlayerProfiles)


def stream_play_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent sessions into visits."""
    return _run_stream_job(spark, data_dir, players.LiveVisits)


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players who were inactive for two weeks, and when they returned."""
    return _run_stream_job(spark, data_dir, players.InactivityAlerts)


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, then use it to rescore players as their events arrive."""
    model_path = scratch_path(spark, "churn-model")
    churn.save_model(
        spark,
        churn.fit_final_model(build_modelling_table(scan_events(spark, data_dir))),
        model_path,
    )
    return _run_stream_job(
        spark, data_dir, players.LiveChurnScores, churn.load_model(spark, model_path)
    )


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    *static_inputs: object
) -> DataFrame:
    job = job_class(spark, scratch_path(spark, "stream"), *static_inputs)
    return job.catch_up(stream_input(spark, data_dir, "player_events"))
