"""Queries that build the warehouse star schema and run SQL against it."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import facts, games, players
from playtally.operators.events import sessions
from playtally.plans.warehouse import build_warehouse, run_warehouse
from playtally.session import run_concurrently
from playtally.sources.inputs import read_catalogs, scan_events
from playtally.sources.scratch import scratch_path

MONTHLY_PLAY_BY_GENRE = """
    WITH play AS (
        SELECT year, month, month_name, player_key, game_key,
               count(*) AS sessions, sum(duration_mins) AS minutes
        FROM fact_sessions JOIN dim_date USING (date, month)
        GROUP BY ALL
    )
    SELECT year, month, month_name, primary_genre, is_churned,
           sum(sessions) AS sessions,
           count(DISTINCT player_key) AS players,
           count(DISTINCT game_key) AS games,
           sum(minutes) / 60 AS total_hrs
    FROM play JOIN dim_players USING (player_key) JOIN dim_games USING (game_key)
    GROUP BY ALL
"""


def dim_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game dimension: the catalog with store stats, defaults and review sentiment."""
    return games.dim_games(*read_catalogs(spark, data_dir))


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension: totals, favourites, first-seen attributes, spend and churn."""
    return players.dim_players(scan_events(spark, data_dir))


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table with dense surrogate keys and calendar attributes."""
    events = scan_events(spark, data_dir)
    dimensions = run_concurrently(
        spark, lambda: players.player_keys(events), lambda: dim_games(spark, data_dir)
    )
    return facts.fact_sessions(events, *dimensions).drop("event_seq")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the first session to the last."""
    return facts.dim_date(sessions(scan_events(spark, data_dir)))


def warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write, validate and export the warehouse, and return one row of control totals."""
    return run_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and query it for monthly play activity by genre and churn status."""
    warehouse = build_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))
    return warehouse.query(MONTHLY_PLAY_BY_GENRE)
