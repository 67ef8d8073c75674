"""A/B test queries: a simulated test on all players, and readouts of recorded experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playtally.operators import bootstrap, experiments
from playtally.operators.events import sessions, filter_signed_in
from playtally.operators.players import compute_player_totals
from playtally.operators.skew import lookup_join
from playtally.operators.summaries import union_by_name
from playtally.plans.analysis import run_experiment_readout
from playtally.sources.inputs import read_input, scan_events
from playtally.sources.scratch import materialize, scratch_path


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign all active players to equal-sized treatment and control arms."""
    sessions_df = filter_signed_in(sessions(scan_events(spark, data_dir)))
    players = materialize(
        sessions_df.groupBy("player_id").agg(count("*").alias("sessions"))
    )
    return experiments.assign_arms(players).select("player_id", "arm", "sessions")


def inject_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join signed-in sessions to their arm and apply a known random lift to the treatment arm."""
    arms = materialize(assign_arms(spark, data_dir).select("player_id", "arm"))
    sessions_df = filter_signed_in(sessions(scan_events(spark, data_dir))).select(
        "event_seq", "player_id", "duration_mins"
    )
    simulated = experiments.inject_effect(
        lookup_join(sessions_df, arms, "player_id", "inner")
    )
    return simulated.select(
        "event_seq", "player_id", "arm", "original_mins", "duration_mins"
    )


def trial_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, count and exact median of session duration per simulated arm."""
    return experiments.summarize_arms(inject_effect(spark, data_dir))


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, count and exact median of session duration per recorded arm."""
    enrolled = experiments.get_first_assignments(_read_assignments(spark, data_dir))
    observations = experiments.observations(
        sessions(scan_events(spark, data_dir)), enrolled
    )
    all_arms = enrolled.select("experiment", "arm")
    return experiments.summarize_arms(
        union_by_name(observations, all_arms), ["experiment"]
    ).toDF("experiment", "arm", "mean_mins", "std_mins", "observations", "median_mins")


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session duration t-test and effect size for each recorded experiment."""
    return run_experiment_readout(spark, data_dir, scratch_path(spark, "experiments"))


def experiment_player_level_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the t-test on per-player means, so highly active accounts don't inflate significance."""
    return experiments.run_player_level_test(_compute_player_means(spark, data_dir))


def experiment_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the player-level test, adjusting for pre-enrolment behaviour to reduce variance."""
    assignments = _read_assignments(spark, data_dir)
    sessions_df = sessions(scan_events(spark, data_dir))
    means = experiments.adjusted_player_means(
        sessions_df, experiments.get_first_assignments(assignments)
    )
    return experiments.run_player_level_test(
        experiments.pad_missing_experiments(means, assignments)
    )


def experiment_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each experiment's relative lift."""
    return bootstrap.lift_interval(_compute_player_means(spark, data_dir))


def experiment_lift_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's lift and effect size by player type."""
    events = scan_events(spark, data_dir)
    enrolled = experiments.get_first_assignments(_read_assignments(spark, data_dir))
    return experiments.compute_lift_by_type(
        sessions(events), enrolled, compute_player_totals(events)
    )


def experiment_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and players assigned to multiple arms."""
    return experiments.check_arm_balance(
        experiments.get_first_assignments(_read_assignments(spark, data_dir))
    )


def _read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "experiment_assignments")


def _compute_player_means(spark: SparkSession, data_dir: str) -> DataFrame:
    assignments = _read_assignments(spark, data_dir)
    enrolled = experiments.get_first_assignments(assignments)
    observations = experiments.observations(
        sessions(scan_events(spark, data_dir)), enrolled
    )
    return experiments.pad_missing_experiments(
        experiments.player_means(observations), assignments
    )
