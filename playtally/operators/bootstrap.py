"""Bootstrap confidence intervals for experiment lift, computed in a single pass over the players.

In the Poisson bootstrap, each player gets an independent Poisson(1) weight in each resample
(Chamandy et al., Estimating Uncertainty for Massive Data Streams, 2012). Each partition can
therefore be processed independently and emits only two partial sums per arm and resample.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    min_by,
    percentile,
    when,
)

from playtally.functions.draws import DEFAULT_SEED, random_bits
from playtally.operators.experiments import ARMS

# Minimum players per arm. Below this, the bootstrap interval is too unreliable to report.
MIN_PLAYERS = 20

_RESAMPLE_SUMS_SCHEMA = (
    "experiment string, arm string, resample long, players double, minutes double"
)
_PLAYERS_PER_BATCH = 64

# The Poisson(1) CDF, scaled to the uint32 range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]) * 2**32
).astype(np.uint32)


def lift_interval(
    player_means: DataFrame, resamples: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each experiment's lift and 95% percentile CI from ``experiments.player_means``."""
    # Resample 0 is the original sample, where every player has weight 1.
    partial_sums = player_means.select(
        "experiment",
        coalesce("arm", lit("")).alias("arm"),
        "duration_mins",
        random_bits(seed, "bootstrap", "experiment", "player_id").alias("bits"),
    ).mapInPandas(
        partial(_compute_resample_sums, resamples=resamples), _RESAMPLE_SUMS_SCHEMA
    )
    arm_aggregates = [
        F.sum(when(col("arm") == arm, col(name)).otherwise(0)).alias(f"{arm}_{name}")
        for arm in ARMS
        for name in ("players", "minutes")
    ]
    lift = expr("""
        (try_divide(try_divide(treatment_minutes, treatment_players),
                    try_divide(control_minutes, control_players)) - 1) * 100""")
    ci_bounds = percentile(when(col("resample") > 0, lift), [0.025, 0.975])
    has_min_players = least("control_players", "treatment_players") >= MIN_PLAYERS
    return (
        partial_sums.groupBy("experiment", "resample")
        .agg(*arm_aggregates)
        .groupBy("experiment")
        .agg(
            min_by("control_players", "resample").cast("long").alias("control_players"),
            min_by("treatment_players", "resample")
            .cast("long")
            .alias("treatment_players"),
            min_by(lift, "resample").alias("lift_pct"),
            ci_bounds.alias("bounds"),
        )
        .withColumn("ci_low", when(has_min_players, col("bounds")[0]))
        .withColumn("ci_high", when(has_min_players, col("bounds")[1]))
        .drop("bounds")
    )


def _compute_resample_sums(
    pdfs: Iterable[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    sums = defaultdict(lambda: np.zeros((2, resamples + 1)))
    for pdf in pdfs:
        for group_key, players in pdf.groupby(["experiment", "arm"]):
            player_seeds = players["bits"].to_numpy()
            minutes = players["duration_mins"].to_numpy()
            for start in range(0, len(players), _PLAYERS_PER_BATCH):
                batch = slice(start, start + _PLAYERS_PER_BATCH)
                weights = _poisson_weights(player_seeds[batch], resamples)
                sums[group_key] += weights.sum(axis=0), np.einsum(
                    "p,pr->r", minutes[batch], weights
                )
    for (experiment, arm), (players, minutes) in sums.items():
        totals = {
            "resample": np.arange(resamples + 1),
            "players": players,
            "minutes": minutes,
        }
        yield pd.DataFrame({"experiment": experiment, "arm": arm, **totals})


def _poisson_weights(player_seeds: np.ndarray, resamples: int) -> np.ndarray:
    """Generate a Poisson(1) weight per player and resample from each player's seed."""
    # SplitMix64 with its published constants, seeded per player.
    counter = np.arange(resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = player_seeds.astype(np.uint64)[:, None] + counter
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    draws = (state >> np.uint64(32)).astype(np.uint32)
    weights = np.zeros(draws.shape, np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS:
        weights += draws >= threshold
    weights[:, 0] = 1
    return weights
