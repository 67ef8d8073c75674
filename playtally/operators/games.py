"""The game dimension: the catalog enriched with store statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    min_by,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from playtally.functions.numeric import (
    nan_to_null,
    null_to_zero,
    percent,
    round_half_even,
)
from playtally.functions.text import empty_to_null, normalize_name, strip
from playtally.functions.times import parse_date
from playtally.operators.ordering import surrogate_keys

# Defaults for a missing genre or platform list, and for a missing age rating.
UNKNOWN = "Unknown"
NOT_RATED = "Not Rated"


def dim_games(catalog: DataFrame, store_stats: DataFrame) -> DataFrame:
    """Return one row per catalog game and matching store app, keyed 1..N by game ID, then app ID."""
    games = build_unkeyed_game_dimension(catalog, store_stats).withColumnRenamed(
        "game_key", "ids"
    )
    return surrogate_keys(games, ["ids"], "game_key").drop("ids")


def build_unkeyed_game_dimension(
    catalog: DataFrame, store_stats: DataFrame
) -> DataFrame:
    """Build the game dimension without surrogate keys.

    ``game_key`` is a struct of game ID and app ID, which sorts the same way as the surrogate key.
    """
    return conform_games(join_catalogs(catalog, store_stats))


def join_catalogs(catalog: DataFrame, store_stats: DataFrame) -> DataFrame:
    """Left-join store statistics on normalized name, keeping the catalog's spelling."""
    apps = store_stats.withColumn("_name", normalize_name("name")).drop("name")
    games = catalog.withColumn("_name", normalize_name("name"))
    return games.join(apps, "_name", "left").drop("_name")


def conform_games(joined: DataFrame) -> DataFrame:
    """Map joined catalog rows to the dimension schema, with defaults and derived attributes."""

    def text_or_default(name: str, default: str) -> Column:
        return coalesce(empty_to_null(name), lit(default))

    def round_or_zero(name: str) -> Column:
        return round_half_even(null_to_zero(nan_to_null(name)), 2)

    def to_long_or_zero(name: str) -> Column:
        return null_to_zero(col(name).try_cast("long"))

    genre = text_or_default("genres", UNKNOWN)
    positive = to_long_or_zero("positive_reviews")
    negative = to_long_or_zero("negative_reviews")
    return joined.select(
        struct("game_id", "app_id").alias("game_key"),
        col("name").alias("game_name"),
        genre.alias("genre"),
        text_or_default("platforms", UNKNOWN).alias("platform_tags"),
        text_or_default("esrb_rating", NOT_RATED).alias("esrb_rating"),
        round_or_zero("rating").alias("catalog_rating"),
        to_long_or_zero("metacritic").alias("metacritic_score"),
        to_long_or_zero("playtime_avg_hrs").alias("avg_playtime_hrs"),
        round_or_zero("price_usd").alias("price_usd"),
        positive.alias("positive_reviews"),
        negative.alias("negative_reviews"),
        to_long_or_zero("players_2weeks").alias("players_2weeks"),
        parse_date(col("released")).alias("released"),
        review_sentiment(positive, negative).alias("review_sentiment"),
        primary_genre(genre).alias("primary_genre"),
    )


def review_sentiment(positive: Column, negative: Column) -> Column:
    """Return the percentage of positive reviews to one decimal, or 0 if there are no reviews."""
    total = positive.cast("double") + negative
    return when(total > 0, round_half_even(percent(positive, total), 1)).otherwise(0.0)


def primary_genre(genres: Column) -> Column:
    """Return the first genre in a comma-separated list."""
    return strip(substring_index(genres, ",", 1))


def deduplicate_games_by_title(games: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per exact title, aliased as ``game``, to prevent fan-out in lookup joins.

    Remakes can share a title; the row with the lowest ``game_key`` is kept.
    """
    return (
        games.filter("game_name IS NOT NULL")
        .groupBy(col("game_name").alias("game"))
        .agg(*[min_by(name, "game_key").alias(name) for name in attributes])
    )


def find_ambiguous_titles(games: DataFrame) -> DataFrame:
    """Find titles shared by multiple dimension rows, with the key their sessions resolve to."""
    return (
        games.filter("game_name IS NOT NULL")
        .groupBy("game_name")
        .agg(count("*").alias("matching_rows"), F.min("game_key").alias("game_key"))
        .filter("matching_rows > 1")
    )


def get_genres_by_title(catalog: DataFrame) -> DataFrame:
    """Return one row per exact title and genre, using the lowest game ID for duplicate titles."""
    tokens = transform(split(coalesce("genres", lit("")), ","), strip)
    genres = array_remove(array_distinct(tokens), "")
    return (
        catalog.filter("name IS NOT NULL")
        .groupBy(col("name").alias("game"))
        .agg(min_by("genres", "game_id").alias("genres"))
        .select("game", explode_outer(genres).alias("genre"))
        .fillna({"genre": UNKNOWN})
    )
