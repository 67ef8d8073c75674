"""Streaming reports on activity, revenue, trending games and experiments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, window

from playtally.functions.numeric import (
    nan_to_null,
    null_to_zero,
    round_half_away,
    round_half_even,
)
from playtally.functions.times import hour_start
from playtally.operators import experiments, moments
from playtally.operators.events import (
    PURCHASE,
    filter_events,
    sessions,
    filter_signed_in,
)
from playtally.operators.summaries import place, union_by_name
from playtally.session import cached
from playtally.sources.batch_tables import DatePartitionedTable, KeyedTable
from playtally.sources.scratch import materialize
from playtally.streaming.job import StreamJob

_DAILY_TOTALS_SCHEMA = (
    "date date, dau bigint, sessions bigint, timed_sessions bigint, minutes double"
)

_PURCHASE_SCHEMA = """
    event_seq bigint, date date, hour_start timestamp_ntz, platform string, amount_usd double"""
_HOURLY_REVENUE_SCHEMA = """
    hour_start timestamp_ntz, platform string, purchases bigint, refunds bigint, gross_usd double,
    net_usd double"""

_TRENDING_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, game_rank int, game string,
    sessions bigint"""

_DAILY_MOMENTS_SCHEMA = (
    "experiment string, arm string, date date, n bigint, mean double, squares double"
)


class LiveDailyActivity(StreamJob):
    """Maintains the daily activity report, incrementing ``dau`` once per player and date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._seen = DatePartitionedTable(
            spark,
            f"{path}/daily_players",
            "date date, player_id string",
            ["date", "player_id"],
        )
        self._totals = KeyedTable(
            spark, f"{path}/daily_totals", _DAILY_TOTALS_SCHEMA, ["date"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sessions(stream_df).select("date", "player_id", "duration_mins")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = batch_df.selectExpr(
            "date",
            "1 AS sessions",
            "int(duration_mins IS NOT NULL) AS timed_sessions",
            "duration_mins AS minutes",
        )
        with cached(
            self._seen.new_rows(batch_id, filter_signed_in(batch_df))
        ) as new_dau_df:
            _increment_totals(
                self._totals,
                batch_id,
                union_by_name(sessions_df, new_dau_df.selectExpr("date", "1 AS dau")),
            )
            self._seen.append(batch_id, new_dau_df)

    def read(self) -> DataFrame:
        minutes = col("minutes")
        return self._totals.read().select(
            "date",
            null_to_zero("dau").alias("dau"),
            "sessions",
            round_half_away(try_divide(minutes, "timed_sessions"), 1).alias(
                "avg_duration_mins"
            ),
            round_half_away(minutes / 60, 1).alias("total_hrs"),
        )


class LiveHourlyRevenue(StreamJob):
    """Aggregates revenue and refunds per hour and platform from deduplicated purchases."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._purchases = DatePartitionedTable(
            spark, f"{path}/purchases", _PURCHASE_SCHEMA, ["event_seq"]
        )
        self._hours = KeyedTable(
            spark,
            f"{path}/hourly_revenue",
            _HOURLY_REVENUE_SCHEMA,
            ["hour_start", "platform"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_events(stream_df, PURCHASE).select(
            "event_seq",
            col("event_ts").cast("date").alias("date"),
            hour_start(col("event_ts")).alias("hour_start"),
            "platform",
            null_to_zero(nan_to_null("amount_usd")).alias("amount_usd"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._purchases.new_rows(batch_id, batch_df)) as new_purchases_df:
            increments_df = new_purchases_df.selectExpr(
                "hour_start",
                "platform",
                "1 AS purchases",
                "int(amount_usd < 0) AS refunds",
                "greatest(amount_usd, 0) AS gross_usd",
                "amount_usd AS net_usd",
            )
            _increment_totals(self._hours, batch_id, increments_df)
            self._purchases.append(batch_id, new_purchases_df)

    def read(self) -> DataFrame:
        rounded_amounts = {
            name: round_half_even(col(name), 2) for name in ("gross_usd", "net_usd")
        }
        return self._hours.read().withColumns(rounded_amounts)


class TrendingGames(StreamJob):
    """Ranks the top ``k`` games by session count in 24-hour windows that slide every six hours."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = 10) -> None:
        super().__init__(spark, path)
        self._k = k
        self._top = KeyedTable(
            spark, f"{path}/trending", _TRENDING_SCHEMA, ["window_start", "game_rank"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            sessions(stream_df)
            .filter("game IS NOT NULL")
            .groupBy(window("event_ts", "24 hours", "6 hours"), "game")
            .agg(count("*").alias("sessions"))
            .select("window.*", "game", "sessions")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the new top k depends only on the previous top k and the updates.
        with cached(batch_df) as updates_df:
            previous_top_k_df = self._top.read(
                batch_id, matching=updates_df.select("window_start")
            )
            top_k_df = (
                updates_df.unionByName(previous_top_k_df.drop("game_rank"))
                .groupBy("window_start", "window_end", "game")
                .agg(F.max("sessions").alias("sessions"))
                .withColumn(
                    "game_rank", place("sessions", "game", within=["window_start"])
                )
                .filter(col("game_rank") <= self._k)
            )
            self._top.upsert(batch_id, top_k_df)

    def read(self) -> DataFrame:
        return self._top.read()


class ExperimentMonitor(StreamJob):
    """Tracks each arm's cumulative sample size, mean and standard deviation by day.

    Assignments are static. Only per-day moments are stored, so a late session updates a single row.
    """

    def __init__(
        self, spark: SparkSession, path: str, assignments_df: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self._enrolled = materialize(experiments.get_first_assignments(assignments_df))
        self._days = KeyedTable(
            spark,
            f"{path}/daily_moments",
            _DAILY_MOMENTS_SCHEMA,
            ["experiment", "arm", "date"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sessions(stream_df).select("player_id", "event_ts", "duration_mins")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        observations_df = experiments.observations(batch_df, self._enrolled)
        dated_df = observations_df.withColumn("date", col("event_ts").cast("date"))
        with cached(
            moments.compute_moments(dated_df, "duration_mins", self._days.key)
        ) as moments_df:
            self._days.accumulate(
                batch_id, moments_df, partial(moments.merge_pairs, by=self._days.key)
            )

    def read(self) -> DataFrame:
        cumulative_window = Window.partitionBy("experiment", "arm").orderBy("date")
        return moments.pooled(self._days.read(), cumulative_window).selectExpr(
            *self._days.key,
            "n AS day_observations",
            "pooled_n AS observations",
            "pooled_mean AS mean_mins",
            "pooled_std AS std_mins",
        )


def _increment_totals(
    table: KeyedTable, batch_id: int, increments_df: DataFrame
) -> None:
    """Add increments to the table's running totals, by key."""
    sum_exprs = [
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    ]
    table.accumulate(
        batch_id, increments_df, lambda df: df.groupBy(*table.key).agg(*sum_exprs)
    )
