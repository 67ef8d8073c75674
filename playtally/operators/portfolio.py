"""Comparative metrics and rankings for games and genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lag,
    when,
)

from playtally.functions.times import week_start
from playtally.operators.engagement import (
    aggregate_sessions_by_player,
    engagement_aggregates,
)
from playtally.operators.games import deduplicate_games_by_title, get_genres_by_title
from playtally.operators.skew import lookup_join
from playtally.operators.summaries import place


def compute_genre_engagement(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute engagement per genre. A session counts in full toward each of its game's genres."""
    return (
        lookup_join(
            aggregate_sessions_by_player(sessions, "game"),
            get_genres_by_title(catalog),
            "game",
            "inner",
        )
        .groupBy("genre")
        .agg(count_distinct("game").alias("games"), *engagement_aggregates())
        .select(
            "genre", "games", "players", "sessions", "total_hrs", "avg_session_mins"
        )
    )


def build_game_scorecard(players: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate playtime, spend and churn by favourite game, and join its reviews and price."""
    player_metrics = (
        players.filter("favorite_game IS NOT NULL")
        .groupBy(col("favorite_game").alias("game"))
        .agg(
            count("*").alias("players"),
            count_if(col("total_purchases") > 0).alias("payers"),
            avg(col("is_churned").cast("int")).alias("churn_rate"),
            (avg("total_playtime_mins") / 60).alias("hours_per_player"),
            avg("total_spent_usd").alias("spend_per_player"),
        )
    )
    game_attributes = deduplicate_games_by_title(
        games, "primary_genre", "review_sentiment", "price_usd"
    )
    return player_metrics.join(game_attributes, "game", "left")


def rank_top_games_weekly(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Return each region's weekly top ``k`` titles by distinct players, with the prior week's rank.

    The windows process one row per title, region and week, regardless of session volume.
    """
    game_window = Window.partitionBy("region", "game").orderBy("week_start")
    played_last_week = lag("week_start").over(game_window) == date_sub("week_start", 7)
    return (
        sessions.filter("game IS NOT NULL")
        .groupBy("region", week_start("date").alias("week_start"), "game")
        .agg(count_distinct("player_id").alias("players"), count("*").alias("sessions"))
        .withColumn(
            "game_rank", place("players", "game", within=["region", "week_start"])
        )
        .withColumn(
            "previous_rank", when(played_last_week, lag("game_rank").over(game_window))
        )
        .filter(col("game_rank") <= k)
        .select(
            "region",
            "week_start",
            "game_rank",
            "game",
            "players",
            "sessions",
            "previous_rank",
        )
    )
