"""Detect unmatched and ambiguous game titles, and suggest corrections by fuzzy matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
    substring_index,
)

from playtally.functions.numeric import percent
from playtally.functions.text import normalize_name
from playtally.operators.games import find_ambiguous_titles
from playtally.sources.scratch import materialize


def find_unmatched_titles(
    sessions: DataFrame, catalog: DataFrame, store: DataFrame
) -> DataFrame:
    """Return unmatched titles, which the game report drops, with their volume and likely cause."""

    def build_title_lookup(df: DataFrame, flag_col: str) -> DataFrame:
        names = df.select(normalize_name("name").alias("title"))
        return names.distinct().withColumn(flag_col, lit(True))

    reason = expr("""
        CASE WHEN game IS NULL THEN 'no_title'
             WHEN in_catalog THEN 'spelling'
             WHEN in_store THEN 'store_only'
             ELSE 'unknown'
        END""")
    pct = percent("sessions", sessions.agg(count("*")).scalar())
    return (
        _filter_not_in_catalog(_aggregate_by_title(sessions), catalog)
        .join(build_title_lookup(catalog, "in_catalog"), "title", "left")
        .join(build_title_lookup(store, "in_store"), "title", "left")
        .select(
            "game",
            reason.alias("reason"),
            "sessions",
            "players",
            pct.alias("sessions_pct"),
        )
    )


def summarize_ambiguous_titles(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Summarize activity for titles shared by several games, all of it attributed to one game."""
    title_stats = _aggregate_by_title(sessions).withColumnRenamed("game", "game_name")
    return find_ambiguous_titles(games).join(title_stats, "game_name", "left").fillna(0)


def suggest_matches(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match unknown titles to catalog names, with or without subtitle, within ``max_edits`` edits.

    Picks the smallest edit distance, then the lowest id. Titles without a match are also returned.
    """
    counts = (
        events.filter("game IS NOT NULL")
        .groupBy("game")
        .agg(count("*").alias("event_rows"))
    )
    unmatched = materialize(_filter_not_in_catalog(counts, catalog))
    name = normalize_name("name")
    spellings = (
        catalog.filter("name IS NOT NULL")
        .withColumn("spelling", explode(array(name, substring_index(name, ":", 1))))
        .groupBy("spelling")
        .agg(F.min("game_id").alias("game_id"), min_by("name", "game_id").alias("name"))
    )
    best_matches = (
        edit_distance_join(unmatched.select("title").distinct(), spellings, max_edits)
        .groupBy("title")
        .agg(F.min(struct("distance", "game_id", "name")).alias("best"))
    )
    return unmatched.join(best_matches, "title", "left").selectExpr(
        "game",
        "event_rows",
        "best.game_id AS suggested_game_id",
        "best.name AS suggested_name",
        "best.distance AS distance",
    )


def edit_distance_join(
    titles: DataFrame, spellings: DataFrame, max_edits: int
) -> DataFrame:
    """Join each ``title`` to every ``spelling`` within ``max_edits``. Pairs may be duplicated.

    Each spelling is split into ``max_edits + 1`` segments. At least one must remain unedited, near
    its original offset, so an equi-join on segments finds every match (Li, Deng, Wang and Feng,
    Pass-Join, 2011). The number of probes per title is bounded regardless of its length.
    """
    num_segments = max_edits + 1
    segment_numbers = explode(sequence(lit(0), lit(max_edits)))
    start = expr(f"size * piece_no DIV {num_segments}")
    length = expr(f"size * (piece_no + 1) DIV {num_segments}") - start

    def extract_segment(column: str, offset: Column) -> Column:
        return col(column).substr((offset + 1).cast("int"), length.cast("int"))

    segment_index = (
        spellings.withColumn("size", F.length("spelling"))
        .withColumn("piece_no", segment_numbers)
        .withColumn("piece", extract_segment("spelling", start))
    )
    # Some unedited segment has at most one edit per segment before it and one per segment after it.
    shifts = explode(sequence(-col("piece_no"), "piece_no"))
    suffix_length_ok = expr(
        f"abs(length(title) - size - shift) <= {max_edits} - piece_no"
    )
    sizes = explode(
        sequence(F.length("title") - max_edits, F.length("title") + max_edits)
    )
    probes = (
        titles.withColumn("size", sizes)
        .withColumn("piece_no", segment_numbers)
        .withColumn("shift", shifts)
        .filter(suffix_length_ok & (col("size") >= 0) & (start + col("shift") >= 0))
        .withColumn("piece", extract_segment("title", start + col("shift")))
    )
    return (
        probes.join(segment_index, ["size", "piece_no", "piece"])
        .withColumn("distance", levenshtein("title", "spelling", max_edits))
        .filter("distance >= 0")
        .select(*titles.columns, *spellings.columns, "distance")
    )


def _aggregate_by_title(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("game").agg(
        count("*").alias("sessions"), count_distinct("player_id").alias("players")
    )


def _filter_not_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose ``game`` has no exact catalog match; add its normalized form as ``title``."""
    names = catalog.select(col("name").alias("game"))
    return df.join(names, "game", "left_anti").withColumn(
        "title", normalize_name("game")
    )
