"""Schema and cross-query consistency tests for queries that depend on fitted models."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from playtally import queries, schemas
from playtally.operators import figures
from playtally.session import create_local_dataframe
from tests.support import data_dir, rows

TABLE_SIZES_SCHEMA = "table_name string, row_count bigint"
EXPECTED_SCHEMAS = {
    "full_refresh_job": f"stage string, {TABLE_SIZES_SCHEMA}",
    "report_figures_job": TABLE_SIZES_SCHEMA,
    "analysis_job": TABLE_SIZES_SCHEMA,
    "headline_figures": schemas.HEADLINE_SCHEMAS["headline_figures"],
    "churn_model_job": schemas.RESULT_SCHEMAS["churn_scores"],
    "churn_metrics": schemas.RESULT_SCHEMAS["churn_metrics"],
    "churn_feature_importance": schemas.RESULT_SCHEMAS["churn_feature_importance"],
    "churn_drivers": schemas.FIGURE_SCHEMAS["churn_drivers"],
    "segmentation_job": schemas.RESULT_SCHEMAS["segmentation_players"],
    "elbow_curve": schemas.RESULT_SCHEMAS["segmentation_elbow"],
    "segment_profiles": schemas.RESULT_SCHEMAS["segmentation_profiles"],
    "segment_board": schemas.FIGURE_SCHEMAS["segment_board"],
    "repeatable_segments": "player_id string, cluster int, distance double",
    "story_kpis": schemas.FIGURE_SCHEMAS["story_kpis"],
    "daily_active_players": schemas.RESULT_SCHEMAS["eda_dau"],
    "stream_daily_active": schemas.RESULT_SCHEMAS["eda_dau"],
    "dim_players": schemas.WAREHOUSE_SCHEMAS["dim_players"],
    "churn_classification_report": """
        report_row string, precision double, recall double, f1 double, support bigint""",
    "churn_risk_calibration": """
        churn_risk string, players bigint, predicted_rate double, observed_rate double""",
    "churn_cross_validation": "player_id string, label int, fold int, churn_probability double",
    "stream_churn_scoring": """
        player_id string, total_sessions bigint, days_active bigint, churn_probability double,
        churn_risk string""",
    "churn_model_refresh": """
        version int, as_of timestamp_ntz, players bigint, holdout_players bigint, decision string,
        serving_version int, champion_log_loss double, challenger_log_loss double,
        most_drifted_feature string, stability_index double, drift_detected boolean""",
}


@pytest.fixture(scope="module")
def running(spark):
    """Submit all queries concurrently, since each spends most of its time idle on small tables."""

    def run_query(name):
        df = queries.discover_queries()[name](spark, data_dir("sf0.001"))
        return df.schema, df.toPandas()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running):
    """Return a function that fetches a query's pandas result, optionally indexed by key."""

    def get_result(name, key=None):
        pdf = running[name].result()[1]
        return (
            pdf.set_index(key, verify_integrity=True).sort_index()
            if key
            else pdf.squeeze()
        )

    return get_result


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_rows_with_expected_schema(running, name):
    schema, pdf = running[name].result()
    assert (
        schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[name]).simpleString()
    )
    assert len(pdf) > 0


def test_stage_row_counts_match_full_refresh(result):
    counts = result("full_refresh_job", "table_name")["row_count"]
    stages = {
        "analysis_job": schemas.RESULT_SCHEMAS,
        "report_figures_job": schemas.FIGURE_SCHEMAS,
    }
    for name, tables in stages.items():
        assert dict(result(name, "table_name")["row_count"]) == dict(
            counts[list(tables)]
        )
    assert counts["churn_scores"] == len(result("dim_players", "player_id"))
    assert (
        counts["fact_sessions"]
        == result("daily_active_players", "date")["sessions"].sum()
    )


def test_evaluation_metrics_match_holdout_scores(result):
    scores = result("churn_model_job", "player_id")
    metrics = result("churn_metrics")
    assert scores["is_churned"].equals(result("dim_players", "player_id")["is_churned"])
    test = scores[scores["split"] == "test"]
    score = test["churn_probability"]
    churned = test["is_churned"]
    auc = (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    assert metrics.tolist() == pytest.approx(
        [auc, len(scores) - len(test), len(test)], abs=0.01
    )
    accuracy = result("churn_classification_report", "report_row").loc["accuracy"]
    assert accuracy.tolist() == pytest.approx(
        [((score > 0.5) == churned).mean()] * 3 + [len(test)]
    )
    calibration = result("churn_risk_calibration", "churn_risk")
    for risk_band, rate in churned.groupby(test["churn_risk"]).mean().items():
        assert calibration.loc[risk_band, "observed_rate"] == pytest.approx(rate)


@pytest.mark.parametrize("name", ["churn_cross_validation", "stream_churn_scoring"])
def test_all_players_are_scored_and_churned_players_score_higher(result, name):
    score = result(name, "player_id")["churn_probability"]
    churned = result("dim_players", "player_id")["is_churned"]
    assert score.index.equals(churned.index) and score.between(0, 1).all()
    assert score[churned].mean() > score[~churned].mean()


def test_serving_model_is_latest_promoted_version(result):
    history = result("churn_model_refresh", "version")
    assert history["players"].is_monotonic_increasing
    assert history["players"].iloc[-1] == len(result("dim_players", "player_id"))
    assert (
        history["serving_version"].iloc[-1]
        == history.query("decision == 'promoted'").index[-1]
    )


def test_player_segments_match_cluster_profiles(result):
    players = result("segmentation_job", "player_id")
    profiles = result("segment_profiles", "cluster")
    assert players["segment_label"].equals(
        players["cluster"].map(profiles["segment_label"])
    )
    sessions = players.groupby("cluster")["total_sessions"]
    assert sessions.size().tolist() == profiles["players"].tolist()
    assert sessions.mean().round(2).tolist() == profiles["total_sessions"].tolist()
    assert result("segment_board", "cluster")["segment_label"].equals(
        profiles["segment_label"]
    )


def test_elbow_inertia_decreases_and_is_no_worse_than_deterministic_init(result):
    inertia = result("elbow_curve", "k")["inertia"]
    assert list(inertia.index) == list(range(2, 9)) and inertia.is_monotonic_decreasing
    assert (
        inertia[4]
        <= (result("repeatable_segments", "player_id")["distance"] ** 2).sum() + 0.01
    )


def test_streaming_dau_matches_batch(result):
    assert result("stream_daily_active", "date").equals(
        result("daily_active_players", "date")
    )


def test_headline_figures_match_source_queries(result):
    headlines = result("headline_figures", "figure")["value"]
    kpis = result("story_kpis")
    importance = result("churn_feature_importance", "importance_rank")["coefficient"]
    assert importance.abs().is_monotonic_decreasing
    assert result("churn_drivers", "importance_rank")["coefficient"].equals(
        importance.iloc[:6]
    )
    assert headlines.filter(like="predictor").tolist() == importance.tolist()[:4]
    assert all(
        headlines[name] == kpis[name]
        for name in ("n_players", "n_sessions", "peak_hour")
    )
    assert (
        headlines["roc_auc"] == result("churn_metrics")["roc_auc"]
        and len(headlines) == 10
    )


@pytest.mark.parametrize(("hour", "label"), [(0, "0AM"), (12, "12AM"), (18, "6PM")])
def test_headline_figures_use_expected_display_formats(spark, hour, label):
    weights = [
        ("days_active", -2.45),
        ("a", 2.0),
        ("b_c", 0.1236),
        ("d", -0.1),
        ("e", 0.01),
    ]
    importance = [
        (name, weight, abs(weight), n) for n, (name, weight) in enumerate(weights, 1)
    ]
    headlines_df = figures.headline_figures(
        create_local_dataframe(spark, [(1_234_000,), (567,)], "sessions long"),
        create_local_dataframe(spark, [(999,)], "players long"),
        create_local_dataframe(spark, [(hour, 5), (23, 5)], "hour int, sessions long"),
        create_local_dataframe(
            spark, [(12_345, None)], "control_n long, treatment_n long"
        ),
        create_local_dataframe(spark, [(0.91,)], "roc_auc double"),
        create_local_dataframe(
            spark, importance, schemas.RESULT_SCHEMAS["churn_feature_importance"]
        ),
    )
    assert rows(headlines_df) == [
        ("control_n", 12_345, "12,345"),
        ("n_players", 999, "999"),
        ("n_sessions", 1_234_567, "1,234,567"),
        ("peak_hour", hour, label),
        ("predictor_1", -2.45, "Days Active (reduces churn, coef: -2.45)"),
        ("predictor_2", 2, "A (increases churn, coef: 2.0)"),
        ("predictor_3", 0.1236, "B C (increases churn, coef: 0.124)"),
        ("predictor_4", -0.1, "D (reduces churn, coef: -0.1)"),
        ("roc_auc", 0.91, "0.910"),
        ("treatment_n", None, None),
    ]
