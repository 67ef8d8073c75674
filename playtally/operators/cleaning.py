"""Event log cleaning: deduplication and value normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    min_by,
    struct,
    when,
)

from playtally.functions.numeric import replace_nans_with_null
from playtally.functions.text import empty_to_null, normalize_name
from playtally.operators.events import EVENT_TYPES, is_event
from playtally.operators.skew import lookup_join
from playtally.operators.titles import suggest_matches
from playtally.sources.scratch import materialize

CLEANED_COLUMNS = ("event_type", "game", "platform", "player_type", "region")


def clean_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate events, normalize spellings, and add ``repaired`` and ``quarantined``.

    Event and player types are lowercased and trimmed. Platforms and regions are mapped to their
    most frequent spelling. Titles are mapped to the catalog title if they differ only in case,
    surrounding whitespace or a missing subtitle. Blank strings and NaN become null. ``repaired``
    lists the changed columns, and ``quarantined`` flags unknown event types. Running this on an
    already clean log makes no further repairs.
    """
    deduplicated = materialize(replace_nans_with_null(events).distinct())
    title_matches = suggest_matches(deduplicated, catalog, max_edits=0).filter(
        "distance = 0"
    )
    corrections = {
        "game": title_matches.selectExpr("game", "suggested_name"),
        "platform": _build_spelling_map(deduplicated, "platform"),
        "region": _build_spelling_map(deduplicated, "region"),
    }
    df = deduplicated.withColumn("raw", struct(*CLEANED_COLUMNS))
    for name, lookup in corrections.items():
        df = lookup_join(df, materialize(lookup.toDF(name, f"right_{name}")), name)
    df = df.withColumns(
        {
            name: (
                when(
                    _normalize_spelling(name).isNotNull(),
                    coalesce(f"right_{name}", name),
                )
                if name in corrections
                else _normalize_spelling(name)
            )
            for name in CLEANED_COLUMNS
        }
    )
    changed_columns = [
        when(~col(name).eqNullSafe(col("raw")[name]), name) for name in CLEANED_COLUMNS
    ]
    return df.select(
        *events.columns,
        array_compact(array(*changed_columns)).alias("repaired"),
        (~is_event(*EVENT_TYPES).eqNullSafe(True)).alias("quarantined"),
    )


def cleaning_report(events: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return one row counting dropped duplicates, quarantined events and repairs per column."""
    counts = cleaned.agg(
        count("*").alias("events"),
        count_if("quarantined").alias("quarantined"),
        *[
            count_if(array_contains("repaired", c)).alias(f"repaired_{c}")
            for c in CLEANED_COLUMNS
        ],
    )
    return counts.withColumn(
        "redeliveries", events.agg(count("*")).scalar() - col("events")
    )


def _normalize_spelling(column: str) -> Column:
    return empty_to_null(normalize_name(column))


def _build_spelling_map(events: DataFrame, column: str) -> DataFrame:
    """Map each variant spelling to the most frequent one with the same normalized form."""
    spelling_counts = materialize(
        events.groupBy(column).count().withColumn("folded", _normalize_spelling(column))
    )
    canonical = spelling_counts.groupBy("folded").agg(
        min_by(column, struct(-col("count"), column)).alias("usual")
    )
    variants = spelling_counts.join(canonical, "folded").filter(
        col(column) != col("usual")
    )
    return variants.select(column, "usual")
