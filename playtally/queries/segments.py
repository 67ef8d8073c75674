"""Behavioural player segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import segments
from playtally.models.features import build_modelling_table
from playtally.operators.players import compute_player_totals
from playtally.sources.inputs import scan_events
from playtally.sources.scratch import scratch_path


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's six behavioural features as z-scores."""
    return segments.standardized_features(
        build_modelling_table(scan_events(spark, data_dir))
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost for each k from 2 to 8."""
    players = build_modelling_table(scan_events(spark, data_dir))
    return segments.fit_segments(players, segments.ELBOW_KS).elbow_curve(spark)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature means, churn rate and label for each of the four segments."""
    players = build_modelling_table(scan_events(spark, data_dir))
    return segments.segment_profiles(
        segments.fit_segments(players).cluster_players(players)
    )


def repeatable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deterministically and return each player's segment and distance to its centroid."""
    return segments.repeatable_segments(
        compute_player_totals(scan_events(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player segment transitions between consecutive month ends using a saved model."""
    events = scan_events(spark, data_dir)
    model_path = scratch_path(spark, "segment-model")
    segments.fit_segments(build_modelling_table(events)).model().save(spark, model_path)
    return segments.segment_migration(
        events, segments.SegmentModel.load(spark, model_path)
    )
