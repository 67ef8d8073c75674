"""Behavioural segmentation: clustering, segment labelling and migration between segments."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    trunc,
    when,
)

from playtally import schemas
from playtally.functions.draws import DEFAULT_SEED
from playtally.functions.numeric import round_half_even
from playtally.models import kmeans
from playtally.models.blocks import packed
from playtally.models.features import BEHAVIOUR_FEATURES, behaviour_features
from playtally.models.scaling import Scaling, fit_scaling, standardize
from playtally.operators.events import sessions
from playtally.operators.ordering import surrogate_keys
from playtally.operators.players import (
    accumulate_aggregates,
    filter_players_with_sessions,
    finalize_player_measures,
    aggregate_player_events,
)
from playtally.operators.summaries import place, union_by_name
from playtally.session import create_local_dataframe
from playtally.sources import files

NUM_SEGMENTS = 4
ELBOW_KS = range(2, 9)

# Labels for the top-ranked cluster on each metric, in priority order, and a default for the rest.
AT_RISK = "At-risk players"
SEGMENT_NAMES = {
    "is_churned": AT_RISK,
    "total_sessions": "Power players",
    "total_spent_usd": "High spenders",
}
DEFAULT_SEGMENT = "Casual browsers"


@dataclass(frozen=True)
class SegmentModel:
    """Assigns players to the nearest centre in the standardized feature space."""

    scaling: Scaling
    centres: list[list[float]]

    def assign(self, players: DataFrame) -> DataFrame:
        """Add each player's ``cluster``, leaving the input columns unscaled."""
        cluster = kmeans.nearest_centre(self.scaling.z_scores(), self.centres)
        return players.withColumn("cluster", cluster)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling and centres as one JSON file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        document = files.read_json(spark, path)
        if document is None:
            raise FileNotFoundError(f"no segment model at {path}")
        return cls(Scaling(**document["scaling"]), document["centres"])


@dataclass(frozen=True)
class Segmentation:
    """The best clustering found for each number of segments."""

    scaling: Scaling
    fits: dict[int, kmeans.Clustering]

    def cluster_players(self, players: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
        """Add the ``cluster`` that each player was assigned during fitting."""
        return SegmentModel(self.scaling, self.fits[k].centres.tolist()).assign(players)

    def model(self, k: int = NUM_SEGMENTS) -> SegmentModel:
        """Build a model from the cluster means, for assigning new players or other snapshots."""
        return SegmentModel(self.scaling, self.fits[k].means.tolist())

    def elbow_curve(self, spark: SparkSession) -> DataFrame:
        """Return the within-cluster sum of squares of the best clustering for each k."""
        rows = [
            (k, round(f.inertia, 2), int(f.sizes.sum()))
            for k, f in sorted(self.fits.items())
        ]
        return create_local_dataframe(
            spark, rows, schemas.RESULT_SCHEMAS["segmentation_elbow"]
        ).coalesce(1)


def standardized_features(players: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the six behavioural features of the materialized ``players`` as z-scores."""
    features = behaviour_features(players).select(
        "player_id", *extra_cols, *BEHAVIOUR_FEATURES
    )
    return standardize(features, features, BEHAVIOUR_FEATURES)


def fit_segments(
    players: DataFrame,
    k_values: Sequence[int] = (NUM_SEGMENTS,),
    starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> Segmentation:
    """Cluster the materialized ``players`` for each k, numbering clusters by ascending sessions."""
    features = behaviour_features(players)
    scaling = fit_scaling(features, BEHAVIOUR_FEATURES)
    points = scaling.apply(features)
    fits = kmeans.fit_best_clusterings(
        points, "player_id", BEHAVIOUR_FEATURES, k_values, starts, seed
    )
    return Segmentation(scaling, fits)


def segment_profiles(clustered_players: DataFrame) -> DataFrame:
    """Return each cluster's size, unscaled feature means, churn rate and label."""
    means = [
        round_half_even(avg(col(name).cast("double")), 2).alias(name)
        for name in (*BEHAVIOUR_FEATURES, "is_churned")
    ]
    return label_segments(
        clustered_players.groupBy("cluster").agg(count("*").alias("players"), *means)
    )


def label_segments(profiles: DataFrame) -> DataFrame:
    """Label the clusters. If several labels match one, the first applies and the rest go unused."""
    label_rules = [
        when(place(metric, "cluster") == 1, label)
        for metric, label in SEGMENT_NAMES.items()
    ]
    return profiles.withColumn(
        "segment_label", coalesce(*label_rules, lit(DEFAULT_SEGMENT))
    )


def player_segments(clustered_players: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each player's cluster, segment label and key metrics."""
    # There is one label per cluster, so the broadcast has at most k rows.
    labels = broadcast(profiles.select("cluster", "segment_label"))
    return clustered_players.join(labels, "cluster").select(
        "player_id",
        "player_type",
        "cluster",
        "segment_label",
        "total_sessions",
        "total_spent_usd",
        "is_churned",
    )


def repeatable_segments(players: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Run deterministic k-means to convergence, initialized from playtime quantile buckets."""
    ranked = surrogate_keys(
        players.select("player_id", "total_playtime_mins", *BEHAVIOUR_FEATURES),
        ["total_playtime_mins", "player_id"],
        "rank",
    )
    points = standardized_features(ranked, "rank")
    bucket_means = (
        points.withColumn("everyone", ranked.agg(count("*")).scalar())
        .groupBy(expr(f"{k} * (rank - 1) DIV everyone"))
        .avg(*BEHAVIOUR_FEATURES)
    )
    # With fewer than k players some buckets are empty; the others keep their IDs.
    initial_clusters = np.array(
        sorted(bucket_means.collect()) or np.zeros((1, len(bucket_means.columns)))
    )
    with packed(points.select(*BEHAVIOUR_FEATURES)) as blocks:
        (fit,) = kmeans.run_lloyd(blocks, [initial_clusters[:, 1:]])
    nearest = kmeans.nearest_centre(BEHAVIOUR_FEATURES, fit.centres)
    return points.select(
        "player_id",
        lit(initial_clusters[:, 0].astype(int).tolist())[nearest].alias("cluster"),
        sqrt(kmeans.squared_distances(BEHAVIOUR_FEATURES, fit.means)[nearest]).alias(
            "distance"
        ),
    )


def segment_migration(
    events: DataFrame, model: SegmentModel, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Count player transitions for each pair of segments between month-end snapshots.

    ``from_cluster`` is null for a player's first month. Snapshots are accumulated from each
    player's monthly aggregates, which avoids rescanning the event log for each month.
    """
    date_range = sessions(events).agg(F.min("date"), F.max("date")).first()
    first_month, last_month = (
        trunc(lit(date).cast("date"), "month") for date in date_range
    )
    month = greatest(trunc(col("event_ts").cast("date"), "month"), first_month)
    one_month = expr("INTERVAL 1 MONTH")

    player_window = Window.partitionBy("player_id").orderBy("month")
    monthly = aggregate_player_events(events, month=month)
    cumulative = accumulate_aggregates(
        monthly.filter(col("month") <= last_month), player_window
    )
    # A snapshot is valid until the player's next month with events.
    valid_until = coalesce(
        add_months(lead("month").over(player_window), -1), last_month
    )
    transitions = (
        model.assign(finalize_player_measures(filter_players_with_sessions(cumulative)))
        .withColumns(
            {"before": lag("cluster").over(player_window), "until": valid_until}
        )
        .withColumn("month_start", explode(sequence("month", "until", one_month)))
        .selectExpr(
            "month_start",
            "IF(month_start = month, before, cluster) AS from_cluster",
            "cluster AS to_cluster",
            "player_id",
        )
    )
    transition_grid = (
        events.sparkSession.range(1, numPartitions=1)
        .select(
            explode(sequence(first_month, last_month, one_month)).alias("month_start")
        )
        .withColumn("from_cluster", explode(lit([None, *range(k)])))
        .withColumn("to_cluster", explode(lit([*range(k)])))
    )
    return (
        union_by_name(transitions, transition_grid)
        .groupBy(transition_grid.columns)
        .agg(count("player_id").alias("players"))
    )
