"""Feature engineering for the models, and deterministic stratified splits."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    least,
    lit,
    nullif,
    when,
)

from playtally.functions.draws import DEFAULT_SEED
from playtally.functions.numeric import nan_to_null, null_to_zero, round_half_even
from playtally.operators.events import (
    PURCHASE,
    SESSION_START,
    max_event_time,
    filter_events,
    is_event,
    filter_signed_in,
)
from playtally.operators.ordering import add_random_rank
from playtally.operators.players import compute_player_totals
from playtally.operators.skew import lookup_join
from playtally.sources.scratch import materialize

# Player metrics used for segmentation; the churn model also uses the player type.
BEHAVIOUR_FEATURES = (
    "total_sessions",
    "avg_session_mins",
    "total_playtime_hrs",
    "total_purchases",
    "total_spent_usd",
    "days_active",
)
CHURN_FEATURES = (*BEHAVIOUR_FEATURES, "player_type_enc")
EARLY_FEATURES = (
    "early_sessions",
    "early_mins",
    "early_days",
    "early_purchases",
    "early_spent_usd",
)

# Player types in order of engagement; each type is encoded as its index.
PLAYER_TYPES = ("casual", "regular", "hardcore")


def build_modelling_table(events: DataFrame) -> DataFrame:
    """Materialize the ``dim_players`` columns that the models need, without using a warehouse."""
    columns = (
        "player_id",
        "player_type",
        "is_churned",
        "total_playtime_mins",
        *BEHAVIOUR_FEATURES,
    )
    return materialize(compute_player_totals(events).select(*columns))


def encode_player_type(player_type: Column) -> Column:
    """Return the ordinal encoding of a player type, or null if the type is unknown."""
    return nullif(array_position(lit(list(PLAYER_TYPES)), player_type), lit(0)) - 1


def behaviour_features(players: DataFrame) -> DataFrame:
    """Cast the behavioural features to double and fill nulls with 0. Other columns are unchanged."""
    return players.withColumns(
        {name: null_to_zero(name).cast("double") for name in BEHAVIOUR_FEATURES}
    )


def churn_features(players: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each player's seven features and binary ``label``. Unknown types default to casual.

    The features include activity after a quit, so they describe churn more than they predict it.
    ``early_features`` avoids this target leakage.
    """
    return behaviour_features(players).select(
        "player_id",
        *extra_cols,
        *BEHAVIOUR_FEATURES,
        null_to_zero(encode_player_type(col("player_type")))
        .cast("double")
        .alias("player_type_enc"),
        col("is_churned").cast("int").alias("label"),
    )


def early_features(
    events: DataFrame, period: timedelta = timedelta(days=14)
) -> DataFrame:
    """Aggregate each player's activity in their first ``period``, labelled by subsequent churn.

    Players whose period is incomplete, or who quit before it ended, are excluded because they have
    no later outcome to predict.
    """
    eligible_players = materialize(
        compute_player_totals(events)
        .withColumn("period_end", col("first_seen") + lit(period))
        .filter(col("period_end") <= least("first_quit", max_event_time(events)))
        .select(
            "player_id",
            "first_seen",
            "period_end",
            expr("int(is_churned)").alias("label"),
        )
    )
    is_session = is_event(SESSION_START)
    is_purchase = is_event(PURCHASE)
    activity = filter_signed_in(filter_events(events, SESSION_START, PURCHASE)).select(
        "player_id",
        "event_ts",
        when(is_session, col("event_ts").cast("date")).alias("played_on"),
        when(is_session, nan_to_null("session_duration_mins")).alias("minutes"),
        when(is_purchase, nan_to_null("amount_usd")).alias("spent"),
    )
    return (
        lookup_join(activity, eligible_players, "player_id", "inner")
        .filter("event_ts >= first_seen AND event_ts < period_end")
        .groupBy("player_id", "label")
        .agg(
            count("played_on").alias("early_sessions"),
            null_to_zero(F.sum("minutes")).alias("early_mins"),
            count_distinct("played_on").alias("early_days"),
            count_if(isnull("played_on")).alias("early_purchases"),
            round_half_even(null_to_zero(F.sum("spent")), 2).alias("early_spent_usd"),
        )
        .select("player_id", *EARLY_FEATURES, "label")
    )


def stratified_split(
    df: DataFrame, test_fraction: Fraction = Fraction(1, 5), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, assigning exactly ``test_fraction`` of the players (rounded up) to ``test``.

    The test set's churn rate is as close to the overall rate as integer counts allow. ``df`` is
    read more than once, so it should be materialized.
    """
    num_players, num_churned = df.selectExpr("count(*)", "count_if(label = 1)").first()
    test_size = math.ceil(num_players * test_fraction)
    churned_quota = math.floor(
        Fraction(test_size * num_churned, num_players or 1) + Fraction(1, 2)
    )
    quota = when(col("label") == 1, churned_quota).otherwise(test_size - churned_quota)
    split = when(col("rank") <= quota, "test").otherwise("train")
    ranked = add_random_rank(df, "player_id", seed, "split", by=["label"])
    return ranked.select(*df.columns, split.alias("split"))


def stratified_folds(
    df: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``fold`` round-robin within each label, so per-label sizes differ by at most one."""
    ranked = add_random_rank(df, "player_id", seed, "folds", by=["label"])
    return ranked.select(
        *df.columns, ((col("rank") - 1) % num_folds).cast("int").alias("fold")
    )
