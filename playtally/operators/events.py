"""Event types, log ordering, and the base event log views used by most operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour

from playtally.functions.numeric import nan_to_null
from playtally.functions.times import is_weekend
from playtally.operators.ordering import sort_with_balanced_partitions
from playtally.session import estimate_sort_partitions

SESSION_START = "session_start"
SESSION_END = "session_end"
PURCHASE = "purchase"
ACHIEVEMENT = "achievement"
QUIT_GAME = "quit_game"
EVENT_TYPES = (SESSION_START, SESSION_END, PURCHASE, ACHIEVEMENT, QUIT_GAME)

# Sort order that defines "first" and "latest" everywhere: client timestamp, then arrival order.
LOG_ORDER = ("event_ts", "event_seq")
LOG_ORDER_KEY_TYPE = "decimal(38, 0)"

# Spark pads part file numbers to five digits; beyond that, file names no longer sort correctly.
_MAX_ORDERED_FILES = 100_000


def is_event(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches any of the given types."""
    return col("event_type").isin(*event_types)


def log_order_key() -> Column:
    """Return a numeric sort key that increases in log order.

    Unlike a struct of timestamp and ``event_seq``, it is fixed-width, so taking its minimum does
    not require a sort-based aggregation.
    """
    microseconds = (
        "(event_ts - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )
    return expr(f"({microseconds}) * {2**64}BD + event_seq").cast(LOG_ORDER_KEY_TYPE)


def filter_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to events of the given types. Matching is exact."""
    return events.filter(is_event(*event_types))


def filter_signed_in(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``player_id``."""
    return df.filter("player_id IS NOT NULL")


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per session start event, attributing the whole session to its start date."""
    date = col("event_ts").cast("date")
    return filter_events(events, SESSION_START).withColumns(
        {
            "date": date,
            "hour": hour("event_ts"),
            "is_weekend": is_weekend(date),
            "duration_mins": nan_to_null("session_duration_mins"),
        }
    )


def order_events(events: DataFrame) -> DataFrame:
    """Sort events in log order for export, both within and across partitions."""
    return sort_with_balanced_partitions(
        events, LOG_ORDER, min(estimate_sort_partitions(events), _MAX_ORDERED_FILES)
    )


def max_event_time(events: DataFrame) -> Column:
    """Return the latest event timestamp as a scalar subquery."""
    return events.agg(F.max("event_ts")).scalar()
