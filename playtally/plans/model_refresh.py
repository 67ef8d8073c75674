"""Retrain the churn model as events arrive, and promote it only if it performs better.

Each refresh trains a challenger and compares it with the serving champion on the same holdout
set. The holdout is assigned by hashing the player ID, so it is stable across refreshes and no
champion is evaluated on players it was trained on.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, ln, when

from playtally.functions.draws import DEFAULT_SEED, uniform
from playtally.models import churn
from playtally.models.drift import DRIFT_THRESHOLD, FeatureBaseline
from playtally.models.features import CHURN_FEATURES, churn_features
from playtally.models.logistic import LogisticModel, SingleClassError, fit_logistic
from playtally.session import run_concurrently, create_local_dataframe
from playtally.sources import files
from playtally.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_SHARE = 0.2
# Minimum relative reduction in holdout log loss, so that noise does not trigger a promotion.
MIN_IMPROVEMENT = 0.005

_HISTORY_SCHEMA = """
    version int, as_of string, players bigint, holdout_players bigint, decision string,
    serving_version int, champion_log_loss double, challenger_log_loss double,
    most_drifted_feature string, stability_index double, drift_detected boolean"""


@dataclass(frozen=True)
class RefreshResult:
    """Result of a model refresh. ``decision`` is ``promoted``, ``kept`` or ``untrainable``."""

    version: int
    as_of: str
    players: int
    holdout_players: int
    decision: str
    serving_version: int | None
    champion_log_loss: float | None = None
    challenger_log_loss: float | None = None
    most_drifted_feature: str | None = None
    stability_index: float | None = None
    drift_detected: bool | None = None


class ChurnModelRegistry:
    """File-based registry of promoted models and refresh history.

    A refresh is committed by writing its record, which is its last step.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def refreshes(self) -> list[RefreshResult]:
        """Return all completed refreshes, oldest first."""
        refresh_dir = f"{self._path}/refreshes"
        file_names = files.list_names(self._spark, refresh_dir)
        records = [
            files.read_json(self._spark, f"{refresh_dir}/{name}") for name in file_names
        ]
        return [RefreshResult(**record) for record in records if record is not None]

    def history(self) -> DataFrame:
        """Return the refresh history, one row per refresh."""
        rows = [asdict(refresh).values() for refresh in self.refreshes()]
        history_df = create_local_dataframe(self._spark, rows, _HISTORY_SCHEMA)
        return history_df.withColumn("as_of", col("as_of").cast("timestamp_ntz"))

    def model_path(self, version: int) -> str:
        """Return the path of a promoted model version."""
        return f"{self._path}/models/{version}/model.json"

    def serving_model(self) -> LogisticModel | None:
        """Load the current champion, or return None if no model has been promoted."""
        version = _serving_version(self.refreshes())
        return (
            None
            if version is None
            else churn.load_model(self._spark, self.model_path(version))
        )

    def refresh(self, players: DataFrame, as_of: datetime) -> RefreshResult:
        """Train and evaluate a challenger on a player snapshot, at most once per ``as_of``."""
        history = self.refreshes()
        if history and as_of <= datetime.fromisoformat(history[-1].as_of):
            return history[-1]
        is_holdout = uniform(DEFAULT_SEED, "holdout", "player_id") < HOLDOUT_SHARE
        features = materialize(
            churn_features(players).withColumn("held_out", is_holdout)
        )
        version = len(history) + 1
        serving_version = _serving_version(history)

        challenger, drift, counts = run_concurrently(
            self._spark,
            lambda: _train(features),
            lambda: self._drift(features, serving_version),
            features.selectExpr("count(*)", "count_if(held_out)").first,
        )
        result = RefreshResult(
            version, as_of.isoformat(), *counts, "untrainable", serving_version, **drift
        )
        if challenger is not None:
            result = self._contest(result, challenger, features)
        files.write_json(
            self._spark, f"{self._path}/refreshes/{version:06}.json", asdict(result)
        )
        log.log(
            logging.WARNING if result.drift_detected else logging.INFO, "%s", result
        )
        return result

    def _contest(
        self, result: RefreshResult, challenger: LogisticModel, features: DataFrame
    ) -> RefreshResult:
        """Compare holdout log loss and promote the challenger if it is better and has converged."""
        champion = self.serving_model()
        champion_loss, challenger_loss = (
            features.filter("held_out")
            .agg(_log_loss(champion), _log_loss(challenger))
            .first()
        )
        result = replace(
            result, champion_log_loss=champion_loss, challenger_log_loss=challenger_loss
        )
        is_better = champion is None or (
            challenger_loss is not None
            and challenger_loss < champion_loss * (1 - MIN_IMPROVEMENT)
        )
        if not (is_better and challenger.converged):
            return replace(result, decision="kept")
        self._save(
            result.version, challenger, FeatureBaseline.of(features, CHURN_FEATURES)
        )
        return replace(result, decision="promoted", serving_version=result.version)

    def _baseline_path(self, version: int) -> str:
        return f"{self._path}/models/{version}/baseline.json"

    def _save(
        self, version: int, model: LogisticModel, baseline: FeatureBaseline
    ) -> None:
        churn.save_model(self._spark, model, self.model_path(version))
        files.write_json(self._spark, self._baseline_path(version), asdict(baseline))

    def _drift(self, features: DataFrame, serving_version: int | None) -> dict:
        """Return metrics for the feature that has drifted most since the champion was trained."""
        if serving_version is None or features.isEmpty():
            return {}
        baseline = FeatureBaseline(
            **files.read_json(self._spark, self._baseline_path(serving_version))
        )
        feature, psi = max(
            baseline.stability_index(features).items(), key=lambda item: item[1]
        )
        return {
            "most_drifted_feature": feature,
            "stability_index": psi,
            "drift_detected": psi > DRIFT_THRESHOLD,
        }


def _serving_version(refreshes: list[RefreshResult]) -> int | None:
    return refreshes[-1].serving_version if refreshes else None


def _train(features: DataFrame) -> LogisticModel | None:
    try:
        return fit_logistic(features, CHURN_FEATURES, ["NOT held_out"])[0]
    except SingleClassError:
        return None


def _log_loss(model: LogisticModel | None) -> Column:
    """Return an aggregate expression for mean log loss, which reflects ranking and calibration."""
    p = lit(None).cast("double") if model is None else model.probability()
    return avg(-ln(when(col("label") == 1, p).otherwise(1 - p) + 1e-15))
