"""Tests comparing experiment statistics with reference computations on all observations."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from playtally.operators import bootstrap, experiments
from playtally.queries import experiments as queries
from playtally.queries.jobs import ab_test_job
from playtally.queries.sql import load_sql
from playtally.session import create_local_dataframe
from tests.support import assert_same_rows, data_dir, rows, run_sql


def get_experiment_samples(sql, folder):
    """Return the non-null control and treatment values for each experiment."""
    samples = defaultdict(lambda: defaultdict(list))
    for experiment, arm, value in run_sql(sql, folder)[1]:
        samples[experiment][arm] += [] if value is None else [value]
    return {
        name: (np.array(a["control"]), np.array(a["treatment"]))
        for name, a in samples.items()
    }


def p_value(t, df):
    """Compute the two-sided p-value by numerically integrating Student's t density."""
    step = abs(t) / 200_000
    x = (np.arange(200_000) + 0.5) * step
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(
        df * math.pi
    )
    return 1 - 2 * scale * step * np.sum((1 + x * x / df) ** (-(df + 1) / 2))


def standard_error(a, b):
    pooled_variance = (a.var() * len(a) + b.var() * len(b)) / (len(a) + len(b) - 2)
    return math.sqrt(pooled_variance * (1 / len(a) + 1 / len(b)))


def readout(a, b):
    means = [values.mean().round(2) if len(values) else None for values in (a, b)]
    if min(len(a), len(b)) == 0:
        return (*means, None, len(a), len(b), *[None] * 5)
    difference = b.mean() - a.mean()
    t = difference / standard_error(a, b)
    p = p_value(t, len(a) + len(b) - 2)
    d = difference / math.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 2)
    effect_size = ["small", "medium", "large"][
        np.searchsorted([0.3, 0.5], abs(d), side="right")
    ]
    lift = (difference / a.mean() * 100).round(2)
    return (
        *means,
        lift,
        len(a),
        len(b),
        t.round(4),
        p.round(6),
        p < 0.05,
        d.round(4),
        effect_size,
    )


@pytest.fixture(params=["generated", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def test_experiment_readout_matches_reference(spark, folder):
    observed = get_experiment_samples(load_sql("observed_durations"), folder)
    expected = [(name, *readout(*arms)) for name, arms in observed.items()]
    assert_same_rows(queries.experiment_readout(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    ("query", "values"),
    [
        (queries.experiment_player_level_test, load_sql("player_means")),
        (queries.experiment_adjusted_test, load_sql("adjusted_player_means")),
    ],
    ids=["plain", "adjusted"],
)
def test_player_level_t_test_and_confidence_interval(spark, folder, query, values):
    actual = {row[0]: row[1:] for row in rows(query(spark, folder))}
    expected = get_experiment_samples(values, folder)
    assert actual.keys() == expected.keys()
    for name, (a, b) in expected.items():
        *_, difference, t, p, ci_low, ci_high = actual[name]
        assert actual[name][:2] == (len(a), len(b))
        if min(len(a), len(b)) < 2:
            assert (t, p, ci_low, ci_high) == (None,) * 4
            continue
        df = len(a) + len(b) - 2
        std_error = standard_error(a, b)
        assert actual[name][2:5] == pytest.approx(
            (a.mean(), b.mean(), b.mean() - a.mean())
        )
        assert (t, p) == pytest.approx(
            (difference / std_error, p_value(t, df)), abs=1e-6
        )
        assert (ci_low + ci_high) / 2 == pytest.approx(difference)
        assert p_value((ci_high - difference) / std_error, df) == pytest.approx(0.05)


def test_degenerate_arms_return_null_statistics(spark):
    arms = {
        "flat": ([0.1] * 30, [0.7] * 30),
        "single": ([1.0], [2.0, 4.0]),
        "zero": ([0.0], [1.0]),
    }
    records = [
        (name, arm, value)
        for name, samples in arms.items()
        for arm, values in zip(experiments.ARMS, samples)
        for value in values
    ]
    observed = create_local_dataframe(
        spark, records, "experiment string, arm string, duration_mins double"
    )
    assert rows(experiments.ab_test(observed.repartition(7), ["experiment"])) == [
        ("flat", 0.1, 0.7, 600.0, 30, 30, *[None] * 5),
        ("single", 1.0, 3.0, 200.0, 1, 2, *[None] * 5),
        ("zero", 0.0, 1.0, None, 1, 1, *[None] * 5),
    ]


def test_arm_assignment_is_balanced_and_deterministic_per_seed(spark):
    players = spark.range(1001).selectExpr("string(id) AS player_id")

    def get_treatment_group(players_df, seed):
        return set(
            rows(experiments.assign_arms(players_df, seed).where("arm = 'treatment'"))
        )

    treatment = get_treatment_group(players, 42)
    assert len(treatment) == 500
    assert (
        get_treatment_group(players.orderBy(desc("player_id")).repartition(3), 42)
        == treatment
    )
    assert 210 < len(get_treatment_group(players, 43) & treatment) < 290


def test_ab_test_job_uses_sessions_with_injected_effect(spark, awkward_dir):
    injected = (
        queries.inject_effect(spark, awkward_dir)
        .dropna(subset="duration_mins")
        .toPandas()
    )
    durations = injected.set_index("arm")["duration_mins"]
    arms = [durations[arm].to_numpy() for arm in experiments.ARMS]
    expected = [("session_duration_mins", *readout(*arms))]
    assert_same_rows(ab_test_job(spark, awkward_dir).collect(), expected)
    summaries = [
        (arm, values.mean(), values.std(ddof=1), len(values), np.median(values))
        for arm, values in zip(experiments.ARMS, arms)
    ]
    assert_same_rows(queries.trial_arm_summary(spark, awkward_dir).collect(), summaries)


def test_injected_effect_has_expected_distribution_and_leaves_control_unchanged(spark):
    folder = data_dir("sf0.01")
    injected = queries.inject_effect(spark, folder).cache()
    session_counts = injected.groupBy("player_id", "arm").count()
    assert rows(session_counts) == rows(queries.assign_arms(spark, folder))
    untreated = injected.where("arm = 'control' OR original_mins IS NULL")
    assert untreated.where("NOT duration_mins <=> original_mins").isEmpty()
    treated = injected.where("arm = 'treatment' AND original_mins >= 30")
    lifts = np.array(treated.selectExpr("duration_mins / original_mins - 1").collect())
    assert (lifts.mean(), lifts.std()) == pytest.approx((0.12, 0.04), abs=0.002)
    assert np.mean(abs(lifts - 0.12) < 0.04) == pytest.approx(0.683, abs=0.02)


def test_sessions_differing_only_in_event_seq_get_independent_lifts(spark):
    columns = "id DIV 2 AS event_seq", "'treatment' AS arm", "1e8 AS duration_mins"
    injected = experiments.inject_effect(spark.range(4000).selectExpr(*columns))
    lifts = np.array(rows(injected, "event_seq", "duration_mins"))[:, 1] / 1e8 - 1
    assert (lifts[::2] == lifts[1::2]).all() and len(set(lifts)) == 2000
    assert abs(np.corrcoef(lifts[:-2:2], lifts[2::2])[0, 1]) < 0.07


def test_bootstrap_interval_matches_classical_resampling(spark, folder):
    actual = {
        row[0]: row[1:]
        for row in rows(queries.experiment_bootstrap_interval(spark, folder))
    }
    expected = get_experiment_samples(load_sql("player_means"), folder)
    rng = np.random.default_rng(0)
    assert actual.keys() == expected.keys()
    for name, (a, b) in expected.items():
        lift = (b.mean() / a.mean() - 1) * 100 if len(a) and len(b) else None
        assert actual[name][:3] == pytest.approx((len(a), len(b), lift))
        if min(len(a), len(b)) < bootstrap.MIN_PLAYERS:
            assert actual[name][3:] == (None, None)
            continue
        control, treatment = (
            rng.choice(v, (10_000, len(v))).mean(axis=1) for v in (a, b)
        )
        ci_low, ci_high = np.percentile((treatment / control - 1) * 100, [2.5, 97.5])
        assert actual[name][3:] == pytest.approx(
            (ci_low, ci_high), abs=0.08 * (ci_high - ci_low)
        )


def test_bootstrap_interval_is_independent_of_partitioning(spark):
    means = spark.range(300).selectExpr(
        "'x' AS experiment",
        "IF(id % 2 = 0, 'control', 'treatment') AS arm",
        "string(id) AS player_id",
        "double(id % 17 + 1) AS duration_mins",
    )
    baseline, partitioned = (
        bootstrap.lift_interval(means.repartition(n)).collect() for n in (1, 5)
    )
    assert_same_rows(baseline, partitioned)
