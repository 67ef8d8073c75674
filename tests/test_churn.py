"""Test the churn model against an independent solver, and its metrics against brute force."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr

from playtally.models import churn, evaluation, features
from playtally.models.features import CHURN_FEATURES, EARLY_FEATURES
from playtally.models.logistic import SingleClassError, fit_logistic
from playtally.models.scaling import standardize
from playtally.operators import figures
from playtally.plans.model_refresh import ChurnModelRegistry
from playtally.queries import churn as queries
from playtally.queries.sql import load_sql
from playtally.session import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_after_start,
    data_dir,
    rows,
)


def fit_reference_model(train, feature_names):
    """Fit L2 logistic regression using a fixed Hessian bound; return weights and a scorer."""
    values = train[list(feature_names)].to_numpy(float)
    mean = values.mean(axis=0)
    std = values.std(axis=0)

    def build_design_matrix(pdf):
        z = (pdf[list(feature_names)].to_numpy(float) - mean) / np.where(std, std, 1)
        return np.column_stack([z, np.ones(len(z))])

    x = build_design_matrix(train)
    y = train["label"].to_numpy()
    penalty, weights = np.diag([1.0] * len(feature_names) + [0.0]), np.zeros(
        len(feature_names) + 1
    )
    inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + penalty)
    gradient = np.inf
    while np.max(np.abs(gradient)) > 1e-8:
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + penalty @ weights
        weights -= inv_hessian_bound @ gradient
    return weights, lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


def compute_pairwise_auc(scores, labels):
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return np.mean(np.sign(score_diffs) + 1) / 2


@pytest.fixture(scope="module")
def fit(players):
    return churn.fit_churn_model(players)


def test_saved_final_model_matches_reference_solver(spark, players):
    pdf = features.churn_features(players).toPandas()
    terms = queries.churn_final_fit(spark, data_dir("sf0.01")).toPandas()
    assert terms["term"].tolist() == [*CHURN_FEATURES, "intercept"]
    weights = fit_reference_model(pdf, CHURN_FEATURES)[0]
    stds = pdf[list(CHURN_FEATURES)].std(ddof=0)
    assert terms["coefficient"].tolist() == pytest.approx(weights, abs=1e-7)
    assert terms["feature_std"][:-1].tolist() == pytest.approx(stds)


def test_coefficients_match_mllib(fit):
    train = fit.model.scaling.apply(fit.scored.where("split = 'train'"))
    vectors = VectorAssembler(
        inputCols=list(CHURN_FEATURES), outputCol="features"
    ).transform(train)
    solver = LogisticRegression(
        regParam=1 / train.count(), standardization=False, tol=1e-10
    )
    assert list(solver.fit(vectors).coefficients) == pytest.approx(
        fit.model.coefficients, abs=1e-3
    )


def test_scores_and_metrics_use_model_fitted_on_train_split_only(fit):
    pdf = fit.scored.toPandas()
    train, test = (pdf[pdf["split"] == name] for name in ("train", "test"))
    _, score = fit_reference_model(train, CHURN_FEATURES)
    actual_scores = dict(
        rows(churn.churn_scores(fit), "player_id", "churn_probability")
    )
    assert pdf["player_id"].map(actual_scores).tolist() == pytest.approx(
        score(pdf), abs=6e-5
    )

    auc = compute_pairwise_auc(score(test), test["label"].to_numpy())
    assert rows(churn.churn_metrics(fit)) == [(round(auc, 4), len(train), len(test))]
    num_churned = test["label"].sum()
    null_std_error = np.sqrt(
        (len(test) + 1) / (12 * num_churned * (len(test) - num_churned))
    )
    assert auc > 0.5 + 4 * null_std_error


def test_risk_calibration_uses_test_split(fit):
    scores = churn.churn_scores(fit).where("split = 'test'").toPandas()
    bands = scores.groupby(scores["churn_risk"].fillna("none"))
    expected = bands.agg(
        {"player_id": "size", "churn_probability": "mean", "is_churned": "mean"}
    )
    assert_same_rows(
        churn.risk_calibration(fit).fillna("none").collect(), expected.itertuples()
    )


def test_features_are_ranked_by_absolute_coefficient(spark, fit):
    terms = zip(CHURN_FEATURES, np.round(fit.model.coefficients, 4))
    ranked = sorted(terms, key=lambda term: -abs(term[1]))
    expected = [
        (
            rank,
            name,
            name.replace("_", " ").title(),
            value,
            "reduces" if value < 0 else "increases",
            round(abs(value / ranked[0][1]) * 100),
        )
        for rank, (name, value) in enumerate(ranked[:6], start=1)
    ]
    drivers_df = figures.churn_drivers(churn.feature_importance(spark, fit.model))
    assert_same_rows(drivers_df.drop("coefficient_text").collect(), expected)


def test_cross_validation_returns_out_of_fold_predictions(players, caplog):
    with caplog.at_level("INFO", "playtally"):
        scored = churn.cross_validate(players)
    pdf = scored.join(
        features.churn_features(players).drop("label"), "player_id"
    ).toPandas()
    fold_sizes = pdf.groupby(["label", "fold"]).size().unstack()
    assert (
        fold_sizes.shape == (2, 5) and np.ptp(fold_sizes.to_numpy(), axis=1).max() <= 1
    )
    for fold, held_out in pdf.groupby("fold"):
        _, score = fit_reference_model(pdf[pdf["fold"] != fold], CHURN_FEATURES)
        assert held_out["churn_probability"].tolist() == pytest.approx(
            score(held_out), abs=1e-6
        )
    assert caplog.text.count("has ROC area") == 5


def test_early_features_use_only_first_two_weeks(spark, awkward_dir, as_if_large):
    scored = queries.early_churn_model(spark, awkward_dir)
    early_features = scored.drop("split", "churn_probability")
    assert_matches_sql(early_features, load_sql("early_features"), awkward_dir)
    pdf = scored.toPandas()
    _, score = fit_reference_model(pdf[pdf["split"] == "train"], EARLY_FEATURES)
    assert pdf["churn_probability"].tolist() == pytest.approx(score(pdf), abs=1e-6)
    assert (pdf["split"] == "test").sum() == -(-len(pdf) // 5)


def test_fit_converges_with_constant_feature_and_separable_classes(spark):
    df = spark.range(40).selectExpr(
        "double(id) AS x", "0.1D AS flat", "int(id >= 37) AS label"
    )
    (model,) = fit_logistic(df, ["x", "flat"], ["true"])
    weights, _ = fit_reference_model(df.toPandas(), ["x"])
    assert model.converged
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [weights[0], 0, weights[1]]
    )
    assert not fit_logistic(df, ["x"], ["true"], max_passes=1)[0].converged


@pytest.mark.parametrize("subset", ["id > 0", "false"])
def test_fit_requires_both_classes(spark, subset):
    df = spark.range(5).selectExpr("id", "double(id) AS x", "int(id = 0) AS label")
    with pytest.raises(SingleClassError):
        fit_logistic(df, ["x"], [subset])


def test_scaling_uses_population_std_of_training_rows(spark):
    df = create_local_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1), (9.0, 0.1)], "x double, flat double"
    )
    scaled = standardize(df.where("x < 5"), df, ["x", "flat"])
    assert_same_rows(scaled.collect(), [(-1, 0), (1, 0), (7, 0)])


def test_risk_band_upper_bounds_are_inclusive(spark):
    df = create_local_dataframe(
        spark, zip([0.00004, 0.33004, 0.3301, 0.66, 1.0]), "p double"
    )
    bands = [band for _, band in rows(df.select(churn.score_columns(col("p"))))]
    assert bands == [None, "low", "medium", "medium", "high"]


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    records = [("both", 0, 0.1), ("both", 0, 0.5), ("both", 1, 0.5), ("one", 1, 0.9)]
    scored = create_local_dataframe(spark, records, "g string, label int, score double")
    auc_df = evaluation.roc_auc(scored, "score", ["g"])
    assert rows(auc_df, "g", "roc_auc") == [("both", 0.75), ("one", None)]


def test_classification_report_returns_zero_for_unpredicted_class(spark):
    scored = create_local_dataframe(
        spark, [(0, 0.1), (0, 0.2), (0, 0.3), (1, 0.5)], "label int, p double"
    )
    assert_same_rows(
        evaluation.classification_report(scored, "p").collect(),
        [
            ("retained", 0.75, 1, 6 / 7, 3),
            ("churned", 0, 0, 0, 1),
            ("accuracy", 0.75, 0.75, 0.75, 4),
            ("macro avg", 0.375, 0.5, 3 / 7, 4),
            ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
        ],
    )


def test_registry_promotes_only_better_models(spark, players, tmp_path):
    drifted_df = players.withColumns(
        {
            "is_churned": ~col("is_churned"),
            "avg_session_mins": expr("avg_session_mins * 3"),
        }
    )
    snapshots = [players.where("is_churned"), players, players, drifted_df]
    for day, snapshot in enumerate(snapshots):
        ChurnModelRegistry(spark, str(tmp_path)).refresh(
            snapshot, time_after_start(day)
        )
    registry = ChurnModelRegistry(spark, str(tmp_path))
    assert registry.refresh(players, time_after_start(3)).version == 4
    assert rows(
        registry.history(), "version", "decision", "serving_version", "drift_detected"
    ) == [
        (1, "untrainable", None, None),
        (2, "promoted", 2, None),
        (3, "kept", 2, False),
        (4, "promoted", 4, True),
    ]
    assert registry.refreshes()[-1].most_drifted_feature == "avg_session_mins"
    assert registry.serving_model() == churn.load_model(spark, registry.model_path(4))
