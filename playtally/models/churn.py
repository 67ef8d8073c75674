"""Training, scoring and reporting for the churn classifier."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, when

from playtally import schemas
from playtally.functions.draws import DEFAULT_SEED
from playtally.functions.numeric import round_half_even
from playtally.models import evaluation
from playtally.models.features import (
    CHURN_FEATURES,
    EARLY_FEATURES,
    churn_features,
    early_features,
    stratified_folds,
    stratified_split,
)
from playtally.models.logistic import LogisticModel, fit_logistic
from playtally.operators.summaries import combine_columns
from playtally.session import create_local_dataframe
from playtally.sources import files
from playtally.sources.scratch import materialize

log = logging.getLogger(__name__)

# Exclusive lower probability bound of each risk band.
RISK_BANDS = {"low": 0.0, "medium": 0.33, "high": 0.66}


@dataclass(frozen=True)
class HoldoutFit:
    """A model fitted on the train split, and all rows with their ``split`` and probability."""

    model: LogisticModel
    scored: DataFrame

    @property
    def test_rows(self) -> DataFrame:
        """The scored rows in the held-out test split."""
        return self.scored.filter("split = 'test'")


def fit_with_holdout(
    labelled_df: DataFrame, features: Sequence[str], seed: int = DEFAULT_SEED
) -> HoldoutFit:
    """Fit a model using a stratified 80/20 train/test split of a materialized feature table."""
    split_df = materialize(stratified_split(labelled_df, seed=seed))
    (model,) = fit_logistic(split_df, features, ["split = 'train'"])
    return HoldoutFit(
        model, split_df.withColumn("churn_probability", model.probability())
    )


def fit_churn_model(players: DataFrame, seed: int = DEFAULT_SEED) -> HoldoutFit:
    """Train the churn model on materialized players. Fails if the train split has only one class."""
    labelled_df = churn_features(players, "player_type", "is_churned")
    return fit_with_holdout(labelled_df, CHURN_FEATURES, seed)


def fit_final_model(players: DataFrame) -> LogisticModel:
    """Fit on all players, for scoring in production."""
    (model,) = fit_logistic(churn_features(players), CHURN_FEATURES, ["true"])
    log.info("churn model: converged=%s after %d passes", model.converged, model.passes)
    return model


def risk_band(probability: Column) -> Column:
    """Bucket a probability as ``low``, ``medium`` or ``high``.

    Upper bounds are inclusive. A probability of zero maps to null.
    """
    return coalesce(
        *[
            when(probability > lower_bound, band)
            for band, lower_bound in reversed(RISK_BANDS.items())
        ]
    )


def score_columns(probability: Column) -> list[Column]:
    """Return the probability rounded to four decimals and the risk band of the rounded value."""
    rounded = round_half_even(probability, 4)
    return [rounded.alias("churn_probability"), risk_band(rounded).alias("churn_risk")]


def churn_scores(fit: HoldoutFit) -> DataFrame:
    """Return the churn probability and risk band for every player, including the train split."""
    score_cols = score_columns(col("churn_probability"))
    return fit.scored.select(
        "player_id", "player_type", "is_churned", "split", *score_cols
    )


def churn_metrics(fit: HoldoutFit) -> DataFrame:
    """Return the holdout ROC AUC and the train and test row counts."""
    auc_df = evaluation.roc_auc(fit.test_rows, "churn_probability")
    return combine_columns(
        auc_df.select(round_half_even(col("roc_auc"), 4).alias("roc_auc")),
        fit.scored.selectExpr(
            "count_if(split = 'train') AS n_train", "count_if(split = 'test') AS n_test"
        ),
    )


def holdout_report(fit: HoldoutFit) -> DataFrame:
    """Compute precision, recall and F1 on the test split."""
    return evaluation.classification_report(fit.test_rows, "churn_probability")


def risk_calibration(fit: HoldoutFit) -> DataFrame:
    """Compare predicted and observed churn rates per risk band on the test split."""
    return (
        fit.test_rows.select("label", *score_columns(col("churn_probability")))
        .groupBy("churn_risk")
        .agg(
            count("*").alias("players"),
            avg("churn_probability").alias("predicted_rate"),
            avg("label").alias("observed_rate"),
        )
    )


def feature_importance(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Rank standardized coefficients by descending magnitude. Positive means higher churn risk."""
    terms = zip(
        model.scaling.features, (round(value, 4) + 0.0 for value in model.coefficients)
    )
    ranked = sorted(terms, key=lambda term: (-abs(term[1]), term[0]))
    rows = [
        (name, value, abs(value), rank)
        for rank, (name, value) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark, rows, schemas.RESULT_SCHEMAS["churn_feature_importance"]
    ).coalesce(1)


def model_terms(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return the coefficients, scaling parameters and intercept needed to reproduce scores."""
    scaling = model.scaling
    rows = zip(scaling.features, model.coefficients, scaling.means, scaling.deviations)
    return create_local_dataframe(
        spark,
        [*rows, ("intercept", model.intercept, None, None)],
        "term string, coefficient double, feature_mean double, feature_std double",
    )


def cross_validate(
    players: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an out-of-fold prediction for each player and log each fold's ROC AUC."""
    folds_df = materialize(stratified_folds(churn_features(players), num_folds, seed))
    models = fit_logistic(
        folds_df, CHURN_FEATURES, [f"fold != {fold}" for fold in range(num_folds)]
    )
    out_of_fold = coalesce(
        *[
            when(col("fold") == fold, model.probability())
            for fold, model in enumerate(models)
        ]
    )
    scored = folds_df.select(
        "player_id", "label", "fold", out_of_fold.alias("churn_probability")
    )
    for fold_metrics in sorted(
        evaluation.roc_auc(scored, "churn_probability", ["fold"]).collect()
    ):
        log.info(
            "churn model: fold %d has ROC area %s",
            fold_metrics["fold"],
            fold_metrics["roc_auc"],
        )
    return scored


def early_churn_scores(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predict later churn from only the first two weeks of activity and log the holdout ROC AUC."""
    fit = fit_with_holdout(materialize(early_features(events)), EARLY_FEATURES, seed)
    auc = evaluation.roc_auc(fit.test_rows, "churn_probability").first()["roc_auc"]
    log.info("early churn model: held-out ROC area %s", auc)
    return fit.scored


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Save a model and its scaling parameters as a single JSON file."""
    files.write_json(spark, path, model.to_document())


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    """Load a model saved by ``save_model``."""
    document = files.read_json(spark, path)
    if document is None:
        raise FileNotFoundError(f"no churn model at {path}")
    return LogisticModel.from_document(document)
