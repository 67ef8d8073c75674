"""A/B tests of session duration, on recorded experiments or a simulated split of all players.

Observations are rows with an ``arm`` and a ``duration_mins``. All test statistics derive from
counts, means and variances, which Spark aggregates map-side, so a large arm does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    regr_slope,
    struct,
    try_divide,
    when,
)

from playtally.functions import student
from playtally.functions.draws import DEFAULT_SEED, standard_normal
from playtally.functions.numeric import percent, round_half_even, sample_variance
from playtally.operators.events import filter_signed_in
from playtally.operators.ordering import compute_exact_stats, add_random_rank
from playtally.operators.skew import lookup_join
from playtally.operators.summaries import union_by_name
from playtally.sources.scratch import materialize

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)
METRIC = "session_duration_mins"

# Absolute Cohen's d thresholds for medium and large effects.
MEDIUM_EFFECT = 0.3
LARGE_EFFECT = 0.5
# Chi-square critical value (df = 1, alpha = 0.05) for the sample ratio mismatch (SRM) check.
SRM_CHI2_THRESHOLD = 3.841459


def assign_arms(players: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``arm``, assigning a seeded random half of the players (rounded down) to treatment."""
    arm = when(expr("2 * rank <= total"), TREATMENT).otherwise(CONTROL)
    ranked = add_random_rank(players, "player_id", seed, "arms")
    return ranked.select(*players.columns, arm.alias("arm"))


def inject_effect(
    sessions: DataFrame,
    mean: float = 0.12,
    stddev: float = 0.04,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply a normally distributed lift to treatment durations, keeping ``original_mins``.

    The effect is synthetic and shows whether a real one of this size would be detected. Random
    draws are keyed on ``event_seq``, so only duplicates of an event share a draw.
    """
    minutes = col("duration_mins")
    lift = mean + stddev * standard_normal(seed, "effect", "event_seq")
    treated_minutes = when(
        col("arm") == TREATMENT, round_half_even(minutes * (1 + lift), 1)
    )
    return sessions.withColumns(
        {"original_mins": minutes, "duration_mins": treated_minutes.otherwise(minutes)}
    )


def get_first_assignments(assignments: DataFrame) -> DataFrame:
    """Return each player's first assignment per experiment; ``crossed`` flags multiple arms."""
    return (
        assignments.groupBy("experiment", "player_id")
        .agg(
            F.min(struct("assigned_at", "assignment_id", "arm")).alias("first"),
            (F.min("arm") != F.max("arm")).alias("crossed"),
        )
        .select("experiment", "player_id", "first.arm", "first.assigned_at", "crossed")
    )


def observations(sessions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return post-enrolment sessions with a duration, one row per session and experiment."""
    return _join_enrolments(sessions, enrolments).filter("event_ts >= assigned_at")


def player_means(observations_df: DataFrame) -> DataFrame:
    """Average durations per player and experiment, as the player is the unit of randomization."""
    return observations_df.groupBy("experiment", "arm", "player_id").agg(
        avg("duration_mins").alias("duration_mins")
    )


def adjusted_player_means(sessions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Compute CUPED-adjusted ``player_means``, using the pre-enrolment mean as the covariate.

    Variation between players far exceeds treatment effects, so this narrows confidence intervals
    without biasing the difference (Deng, Xu, Kohavi and Walker, 2013). Players with no
    pre-enrolment sessions are left unadjusted.
    """
    means = materialize(
        _join_enrolments(sessions, enrolments.filter(col("arm").isin(*ARMS)))
        .groupBy("experiment", "arm", "player_id")
        .agg(
            expr("avg(duration_mins) FILTER (WHERE event_ts < assigned_at) AS before"),
            expr("avg(duration_mins) FILTER (WHERE event_ts >= assigned_at) AS after"),
        )
        .filter("after IS NOT NULL")
    )
    cuped_params = means.groupBy("experiment").agg(
        regr_slope("after", "before").alias("slope"), avg("before").alias("usual")
    )
    adjusted_mean = "after - zeroifnull(slope * (before - usual)) AS duration_mins"
    return lookup_join(means, cuped_params, "experiment").selectExpr(
        "experiment", "arm", "player_id", adjusted_mean
    )


def pad_missing_experiments(
    observations_df: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Append a null observation per experiment so that those without data are still reported."""
    return union_by_name(observations_df, assignments.select("experiment").distinct())


def summarize_arms(observations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``mean``, sample ``std``, ``count`` and exact ``median`` of durations per arm."""
    return compute_exact_stats(observations_df, "duration_mins", [*by, "arm"])


def compute_arm_moments(
    observations_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean and sample variance of control and treatment, one row per group."""
    aggregates = []
    for arm in ARMS:
        arm_duration = when(col("arm") == arm, col("duration_mins"))
        aggregates += [
            count(arm_duration).alias(f"{arm}_n"),
            avg(arm_duration).alias(f"{arm}_mean"),
            sample_variance(arm_duration).alias(f"{arm}_var"),
        ]
    moments = observations_df.groupBy(*by).agg(*aggregates)
    return moments.withColumn("difference", expr("treatment_mean - control_mean"))


def add_t_test(moments: DataFrame) -> DataFrame:
    """Add a two-sided, pooled-variance Student's t-test. Results are null where undefined."""
    pooled_var = "try_divide((control_n - 1) * control_var + (treatment_n - 1) * treatment_var, df)"
    std_error = (
        f"sqrt({pooled_var} * (try_divide(1, control_n) + try_divide(1, treatment_n)))"
    )
    return (
        moments.withColumn("df", expr("control_n + treatment_n - 2"))
        .withColumn("standard_error", expr(f"nullif({std_error}, 0)"))
        .withColumn("t_statistic", expr("difference / standard_error"))
        .withColumn("p_value", student.two_sided_p_value(col("t_statistic"), col("df")))
    )


def add_effect_size(moments: DataFrame) -> DataFrame:
    """Add the lift over control, and Cohen's d using the unweighted mean of both variances."""
    cohens_d = expr("try_divide(difference, sqrt((control_var + treatment_var) / 2))")
    label = (
        when(F.abs(cohens_d) >= LARGE_EFFECT, "large")
        .when(F.abs(cohens_d) >= MEDIUM_EFFECT, "medium")
        .when(cohens_d.isNotNull(), "small")
    )
    lift = percent("difference", "control_mean")
    return moments.withColumns(
        {"lift_pct": lift, "cohens_d": cohens_d, "effect_size_label": label}
    )


def ab_test(
    observations_df: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Return rounded A/B test results per group: means, lift, significance and effect size."""

    def round_column(name: str, digits: int) -> Column:
        return round_half_even(col(name), digits).alias(name)

    return add_effect_size(add_t_test(compute_arm_moments(observations_df, by))).select(
        *by,
        round_column("control_mean", 2),
        round_column("treatment_mean", 2),
        round_column("lift_pct", 2),
        "control_n",
        "treatment_n",
        round_column("t_statistic", 4),
        round_column("p_value", 6),
        (col("p_value") < alpha).alias("statistically_significant"),
        round_column("cohens_d", 4),
        "effect_size_label",
    )


def run_player_level_test(means: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Run a t-test per experiment on ``player_means``, with a CI for the difference in means."""
    margin = student.critical_value(confidence, col("df")) * col("standard_error")
    return add_t_test(compute_arm_moments(means, ["experiment"])).select(
        "experiment",
        col("control_n").alias("control_players"),
        col("treatment_n").alias("treatment_players"),
        "control_mean",
        "treatment_mean",
        col("difference").alias("diff_mins"),
        "t_statistic",
        round_half_even(col("p_value"), 6).alias("p_value"),
        (col("difference") - margin).alias("ci_low"),
        (col("difference") + margin).alias("ci_high"),
    )


def compute_lift_by_type(
    sessions: DataFrame, enrolments: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute each experiment's unrounded lift and effect size by first known player type."""
    enrolments_with_type = enrolments.filter(col("arm").isin(*ARMS)).join(
        players.select("player_id", "player_type"), "player_id"
    )
    by = ["experiment", "player_type"]
    return add_effect_size(
        compute_arm_moments(
            observations(sessions, materialize(enrolments_with_type)), by
        )
    ).select(
        *by,
        "control_n",
        "treatment_n",
        "control_mean",
        "treatment_mean",
        "lift_pct",
        "cohens_d",
    )


def check_arm_balance(enrolments: DataFrame) -> DataFrame:
    """Check each experiment for sample ratio mismatch and count players in multiple arms."""
    control = col("control_players")
    treatment = col("treatment_players")
    chi_square = try_divide((control - treatment) ** 2, control + treatment)
    arm = col("arm")
    return (
        enrolments.groupBy("experiment")
        .agg(
            *[count_if(arm == name).alias(f"{name}_players") for name in ARMS],
            count_if(~arm.isin(*ARMS)).alias("other_players"),
            count_if("crossed").alias("crossed_players"),
        )
        .withColumns(
            {"chi_square": chi_square, "is_unbalanced": chi_square > SRM_CHI2_THRESHOLD}
        )
    )


def _join_enrolments(sessions: DataFrame, enrolments: DataFrame) -> DataFrame:
    valid_sessions = filter_signed_in(sessions).filter("duration_mins IS NOT NULL")
    durations = valid_sessions.select("player_id", "event_ts", "duration_mins")
    return lookup_join(durations, enrolments, "player_id", "inner")
