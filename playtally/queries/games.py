"""Game, genre and title matching queries."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audience, portfolio, titles
from playtally.operators.events import sessions
from playtally.operators.games import build_unkeyed_game_dimension, dim_games
from playtally.operators.players import compute_player_totals, with_favorites
from playtally.plans.history import run_price_history
from playtally.sources.inputs import read_catalogs, read_input, scan_events
from playtally.sources.scratch import scratch_path


def genre_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players, sessions and hours by genre, counting each game under all its genres."""
    catalog = read_input(spark, data_dir, "game_catalog")
    return portfolio.compute_genre_engagement(
        sessions(scan_events(spark, data_dir)), catalog
    )


def game_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's reviews and price, with metrics for players whose favorite game it is."""
    events = scan_events(spark, data_dir)
    players = with_favorites(compute_player_totals(events), events, "game")
    return portfolio.build_game_scorecard(
        players, build_unkeyed_game_dimension(*read_catalogs(spark, data_dir))
    )


def top_games_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games per region and week, with the previous week's rank."""
    return portfolio.rank_top_games_weekly(sessions(scan_events(spark, data_dir)))


def game_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by audience overlap for each catalog game."""
    catalog = read_input(spark, data_dir, "game_catalog")
    return audience.audience_overlap(sessions(scan_events(spark, data_dir)), catalog)


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each app's price history, with session, player and new player counts per period."""
    return run_price_history(spark, data_dir, scratch_path(spark, "prices"))


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched titles dropped from the game report, with their volume and likely cause."""
    sessions_df = sessions(scan_events(spark, data_dir))
    return titles.find_unmatched_titles(sessions_df, *read_catalogs(spark, data_dir))


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles shared by multiple games, with the resolved game key and session count."""
    games = dim_games(*read_catalogs(spark, data_dir))
    return titles.summarize_ambiguous_titles(
        sessions(scan_events(spark, data_dir)), games
    )


def title_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalog match for each misspelt or abbreviated title."""
    catalog = read_input(spark, data_dir, "game_catalog")
    return titles.suggest_matches(scan_events(spark, data_dir), catalog)
