"""Approximate metrics from bounded-size sketches. Only sketches are shuffled, never raw events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from playtally.functions.times import week_start
from playtally.operators.events import filter_signed_in

DAILY_SKETCH_SCHEMA = "region string, date date, sessions bigint, players binary"
QUANTILES = {"p50_mins": 0.5, "p90_mins": 0.9, "p99_mins": 0.99}


def build_daily_player_sketches(
    sessions: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build a player HyperLogLog per region and date. 14 bits give about 1% error in 16 KB."""
    # The sketch ignores nulls, but xxhash64 maps a null id to a non-null hash.
    player_hash = when(isnotnull("player_id"), xxhash64("player_id"))
    return sessions.groupBy("region", "date").agg(
        count("*").alias("sessions"),
        hll_sketch_agg(player_hash, precision_bits).alias("players"),
    )


def merge_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches and sum session counts per region and date."""
    return daily_sketches.groupBy("region", "date").agg(
        F.sum("sessions").alias("sessions"), hll_union_agg("players").alias("players")
    )


def estimate_active_players(daily_sketches: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct players per region by day, week, month and all time."""
    period_starts = {
        "day": col("date"),
        "week": week_start("date"),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("region", "grain", "period_start")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
        )
    )


def estimate_session_quantiles(
    sessions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate session duration ``QUANTILES`` per title, within a relative ``rank_error``."""
    estimates = percentile_approx(
        "duration_mins", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        sessions.filter("duration_mins IS NOT NULL")
        .groupBy("game")
        .agg(
            count("*").alias("sessions"),
            F.min("duration_mins").alias("min_mins"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("duration_mins").alias("max_mins"),
        )
    )


def find_heavy_hitters(events: DataFrame, support: float = 0.002) -> DataFrame:
    """Find all accounts with at least ``support`` of a week's rows, and none below half of that.

    A frequent-items sketch that tracks m accounts miscounts by at most 3.5 / m of the rows. It is
    sized for an error below ``support / 4``, and the count threshold is set at ``0.75 * support``.
    """
    top_accounts = expr(
        f"approx_top_k(player_id, {int(2 / support)}, {int(16 / support)})"
    )
    min_count = 0.75 * support * col("total_rows")
    heavy_hitters = array_sort(
        F.filter("heaviest", lambda entry: entry["count"] >= min_count)
    )
    return (
        filter_signed_in(events)
        .groupBy(week_start(col("event_ts").cast("date")).alias("week_start"))
        .agg(count("*").alias("total_rows"), top_accounts.alias("heaviest"))
        .select(
            "week_start",
            "total_rows",
            heavy_hitters["item"].alias("player_ids"),
            heavy_hitters["count"].alias("approx_rows"),
        )
    )
