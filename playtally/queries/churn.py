"""Churn prediction and model evaluation queries."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import churn, evaluation, features
from playtally.operators.players import compute_player_totals
from playtally.plans.incremental import arrival_cutoffs, arrived_by
from playtally.plans.model_refresh import ChurnModelRegistry
from playtally.sources.inputs import scan_events
from playtally.sources.scratch import scratch_path


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn model input: seven numeric features and a label per player."""
    return features.churn_features(compute_player_totals(scan_events(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of players to the holdout set, stratified by churn label."""
    labelled = features.churn_features(_players(spark, data_dir), "is_churned")
    return features.stratified_split(labelled).select(
        "player_id", "is_churned", "split"
    )


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the magnitude of their standardized coefficients."""
    return churn.feature_importance(
        spark, churn.fit_churn_model(_players(spark, data_dir)).model
    )


def churn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ROC AUC and the training and holdout set sizes."""
    return churn.churn_metrics(churn.fit_churn_model(_players(spark, data_dir)))


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout precision, recall and F1, per class and overall."""
    return churn.holdout_report(churn.fit_churn_model(_players(spark, data_dir)))


def churn_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates per risk band on the holdout set."""
    return churn.risk_calibration(churn.fit_churn_model(_players(spark, data_dir)))


def churn_final_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all players, save it, and return the terms of the reloaded model."""
    path = scratch_path(spark, "churn-model")
    churn.save_model(spark, churn.fit_final_model(_players(spark, data_dir)), path)
    return churn.model_terms(spark, churn.load_model(spark, path))


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC against the churn label."""
    labelled = features.churn_features(_players(spark, data_dir))
    return evaluation.feature_auc(labelled, features.CHURN_FEATURES)


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold churn probability for each player."""
    return churn.cross_validate(_players(spark, data_dir))


def early_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of later churn using only each player's first 14 days."""
    return churn.early_churn_scores(scan_events(spark, data_dir))


def churn_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the model after each third of the events arrives; return one row per refresh."""
    events = scan_events(spark, data_dir)
    registry = ChurnModelRegistry(spark, scratch_path(spark, "model-registry"))
    for cutoff in arrival_cutoffs(events, 3):
        registry.refresh(
            compute_player_totals(events.filter(arrived_by(cutoff))), cutoff
        )
    return registry.history()


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_modelling_table(scan_events(spark, data_dir))
