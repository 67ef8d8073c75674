"""Stage three: build the fourteen result tables from the warehouse."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally import schemas
from playtally.functions.draws import DEFAULT_SEED
from playtally.models import churn, segments
from playtally.operators import engagement, experiments
from playtally.operators.events import sessions
from playtally.operators.skew import lookup_join
from playtally.session import run_concurrently
from playtally.sources.csv import export_csv, read_export
from playtally.sources.inputs import read_input, scan_events
from playtally.sources.results import Results, row_counts, write_all
from playtally.sources.scratch import materialize, temporary_tables
from playtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each analysis to the name prefix of its result tables.
ANALYSES = {
    "reports": "eda_",
    "ab-test": "ab_test_",
    "churn": "churn_",
    "segments": "segmentation_",
}


def run_analysis(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    inject_effect: bool = True,
    seed: int = DEFAULT_SEED,
    only: Collection[str] = tuple(ANALYSES),
) -> DataFrame:
    """Run the selected independent analyses concurrently, and return their output row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = Results(spark, output_dir)
    steps = {
        "reports": partial(run_reports, warehouse, results),
        "ab-test": partial(run_ab_test, warehouse, results, inject_effect, seed),
        "churn": partial(run_churn_model, warehouse, results, seed),
        "segments": partial(run_segmentation, warehouse, results, seed),
    }
    with temporary_tables(spark):
        run_concurrently(spark, *[step for name, step in steps.items() if name in only])
    prefixes = tuple(ANALYSES[name] for name in only)
    return row_counts(
        results, [name for name in schemas.RESULT_SCHEMAS if name.startswith(prefixes)]
    )


def run_reports(warehouse: Warehouse, results: Results) -> None:
    """Write the six standard activity reports."""
    fact = warehouse.read("fact_sessions")
    games = warehouse.read("dim_games")
    write_all(
        results,
        engagement.build_activity_reports(fact, games, "player_key", "game_key"),
    )


def run_ab_test(
    warehouse: Warehouse,
    results: Results,
    inject_effect: bool = True,
    seed: int = DEFAULT_SEED,
) -> None:
    """Split all players into two arms, compare session durations, and write both result tables.

    With ``inject_effect``, treatment sessions get a known lift, which the test should detect.
    Without it this is an A/A test, in which any significant result is a false positive.
    """
    players = warehouse.read("dim_players").select("player_key", "player_id")
    assignments = materialize(experiments.assign_arms(players, seed))
    fact = warehouse.read("fact_sessions", with_event_seq=True)
    durations = fact.select("player_key", "event_seq", "duration_mins")
    observations = lookup_join(durations, assignments, "player_key", "inner")
    if inject_effect:
        observations = experiments.inject_effect(observations, seed=seed)
    observations = materialize(observations.select("arm", "duration_mins"))
    stats = experiments.ab_test(observations).select(
        lit(experiments.METRIC).alias("metric"), "*"
    )
    groups = experiments.summarize_arms(observations).withColumnRenamed("arm", "group")
    write_all(results, {"ab_test_results": stats, "ab_test_groups": groups})


def run_experiment_readout(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run the A/B test on each experiment's recorded assignments, and export the results as CSV."""
    assignments = read_input(spark, input_dir, "experiment_assignments")
    enrollments = experiments.get_first_assignments(assignments)
    observations = experiments.observations(
        sessions(scan_events(spark, input_dir)), enrollments
    )
    padded = experiments.pad_missing_experiments(observations, assignments)
    readout = experiments.ab_test(padded, ["experiment"])
    path = f"{output_dir}/readout"
    export_csv(readout, path)
    return read_export(spark, path, readout.schema.toDDL())


def run_churn_model(
    warehouse: Warehouse, results: Results, seed: int = DEFAULT_SEED
) -> None:
    """Train the churn model, log its holdout metrics, and write scores, importance and metrics."""
    fit = churn.fit_churn_model(warehouse.read("dim_players"), seed)

    def log_holdout_metrics() -> None:
        for row in sorted(churn.holdout_report(fit).collect()):
            log.info(
                "churn model, %s: precision %.3f, recall %.3f, F1 %.3f, support %d",
                *row,
            )

    importance = churn.feature_importance(warehouse.spark, fit.model)
    run_concurrently(
        warehouse.spark,
        log_holdout_metrics,
        lambda: results.write("churn_scores", churn.churn_scores(fit)),
        lambda: results.write("churn_feature_importance", importance),
        lambda: results.write("churn_metrics", churn.churn_metrics(fit)),
    )


def run_segmentation(
    warehouse: Warehouse, results: Results, seed: int = DEFAULT_SEED
) -> None:
    """Cluster the players, and write the elbow curve, the profiles and each player's segment."""
    players = warehouse.read("dim_players")
    segmentation = segments.fit_segments(players, segments.ELBOW_KS, seed=seed)
    clustered = segmentation.cluster_players(players)
    results.write(
        "segmentation_profiles", segments.segment_profiles(clustered).orderBy("cluster")
    )
    profiles = results.read("segmentation_profiles")
    tables = {
        "segmentation_elbow": segmentation.elbow_curve(warehouse.spark),
        "segmentation_players": segments.player_segments(clustered, profiles),
    }
    write_all(results, tables)
