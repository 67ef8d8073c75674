"""Euclidean k-means that updates multiple runs in each pass over the data.

An elbow curve needs seventy fits. MLlib would run them sequentially, each with its own
initialization and passes, and it does not accept initial centres. Here all runs share each pass,
both for initialization and for Lloyd's algorithm. Every pass scans all points and returns only
centres and sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, array_position, expr, shiftrightunsigned

from playtally.functions.draws import DEFAULT_SEED, random_bits
from playtally.models.blocks import MatrixBlocks, packed

MAX_ITERATIONS = 300

# Candidates sampled for each new centre; the one that reduces the cost most is selected.
_NUM_CANDIDATES = 3
# The multipliers of the SplitMix64 generator.
_SPLITMIX64_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Means are rounded so that summation order across tasks cannot break a tie between centres.
_CENTRE_DECIMALS = 12
# Both are relative to the squared norms: the gap between two distances that may be rounding error,
# and the cost below which subtracting those norms loses precision to cancellation.
_TIE_TOLERANCE = 1e-12
_LOW_COST_THRESHOLD = 1e-4


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the ``centres`` used to assign points, and the clusters' statistics."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    def renumbered(self) -> "Clustering":
        """Drop empty clusters and sort the rest by their means for deterministic numbering."""
        order = [
            index for index in np.lexsort(self.means.T[::-1]) if self.sizes[index] > 0
        ]
        return Clustering(
            self.centres[order], self.means[order], self.sizes[order], self.inertia
        )


def squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array of squared distances to each centre; ``features`` are SQL expressions."""
    distance_exprs = [
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(features, centre)
        )
        for centre in np.asarray(centres).tolist()
    ]
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    distances = squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def fit_best_clusterings(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k_values: Sequence[int],
    starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Return the best of ``starts`` runs for each k, fitted on all the standardized ``points``.

    The result for each k is independent of the other ``k_values`` and of the partitioning, and its
    inertia is no higher than that for k - 1. Fewer than k distinct points give fewer clusters.
    """
    point_hash = shiftrightunsigned(random_bits(seed, "k-means", key), 11).alias(
        "ticket"
    )
    with packed(points.select(*features, point_hash)) as blocks:
        seeds = _seed_centres(blocks, max(k_values), starts)
        if not len(seeds[0]):
            return {
                k: Clustering(seeds[0], seeds[0], np.empty(0), 0.0) for k in k_values
            }
        k_range = range(1, max(k_values) + 1)
        fits = run_lloyd(blocks, [centres[:k] for k in k_range for centres in seeds])
        best: dict[int, Clustering] = {}
        for k in k_range:
            fits_for_k = fits[(k - 1) * starts : k * starts]
            best[k] = min(
                fits_for_k, key=lambda fit: _round_cost(fit.inertia)
            ).renumbered()
            if k > 1 and (
                len(best[k].centres) < k or best[k].inertia > best[k - 1].inertia
            ):
                best[k] = _extend_clustering(blocks, best[k - 1])
        return {k: best[k] for k in k_values}


def run_lloyd(
    blocks: MatrixBlocks,
    starts: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres, to convergence or ``max_iterations``.

    An empty cluster keeps its centre. Columns beyond the centres' dimensions are ignored.
    """
    fits: dict[int, Clustering] = {}
    active = {
        index: start.round(_CENTRE_DECIMALS) for index, start in enumerate(starts)
    }
    for _ in range(max_iterations):
        if not active:
            break
        sums = blocks.total(
            partial(_compute_assignment_sums, trials=list(active.values()))
        )
        end_offsets = np.cumsum(
            [1 + len(centres) + centres.size for centres in active.values()]
        )
        for (index, centres), run_sums in zip(
            active.items(), np.split(sums, end_offsets)
        ):
            fits[index] = _build_clustering(
                centres, run_sums[0], run_sums[1:].reshape(-1, len(centres))
            )
        active = {
            i: fits[i].means
            for i in active
            if not np.array_equal(fits[i].means, active[i])
        }
    return [fits[index] for index in range(len(starts))]


def _build_clustering(
    centres: np.ndarray, cost: float, totals: np.ndarray
) -> Clustering:
    sizes = totals[0]
    means = np.divide(
        totals[1:].T, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    means = means.round(_CENTRE_DECIMALS)
    # The cost was measured around the centres; this exact correction gives it around the means.
    inertia = cost - sizes @ ((means - centres) ** 2).sum(axis=1)
    return Clustering(centres, means, sizes, max(float(inertia), 0.0))


def _extend_clustering(blocks: MatrixBlocks, fit: Clustering) -> Clustering:
    """Warm-start from an existing clustering plus one new centre, which cannot increase the cost."""
    if fit.inertia < 1e-9:
        return fit
    return run_lloyd(blocks, _add_centres(blocks, [fit.means]))[0].renumbered()


def _seed_centres(blocks: MatrixBlocks, k: int, starts: int) -> list[np.ndarray]:
    """Initialize each run with greedy k-means++. Its first j centres seed the j-cluster fit."""
    seeds = [np.empty((0, blocks.width - 1))] * starts
    for _ in range(k):
        seeds = _add_centres(blocks, seeds)
    return seeds


def _add_centres(blocks: MatrixBlocks, seeds: list[np.ndarray]) -> list[np.ndarray]:
    """Add one centre to each run, unless every point already coincides with a centre."""
    samples = blocks.total(
        partial(_sample_candidates, seeds=seeds),
        partial(_merge_candidates, width=blocks.width),
    )
    trials_by_run = [
        [
            np.vstack([centres, row[1:]]) if np.isfinite(row[0]) else centres
            for row in candidates
        ]
        for centres, candidates in zip(
            seeds, samples.reshape(len(seeds), _NUM_CANDIDATES, -1)
        )
    ]
    if not len(seeds[0]):
        return [trials[0] for trials in trials_by_run]
    costs = blocks.total(
        partial(
            _compute_costs,
            trials=[trial for trials in trials_by_run for trial in trials],
        )
    )
    best_indices = np.reshape(
        [_round_cost(cost) for cost in costs], (len(seeds), -1)
    ).argmin(axis=1)
    return [trials[index] for trials, index in zip(trials_by_run, best_indices)]


def _sample_candidates(block: np.ndarray, seeds: list[np.ndarray]) -> np.ndarray:
    """Sample one point per run and candidate, returning its sampling key and coordinates.

    Each point's key is exponentially distributed, with its squared distance to the nearest centre
    as the rate, so taking the smallest key samples in proportion to that squared distance.
    """
    samples = np.full((len(seeds), _NUM_CANDIDATES, len(block)), np.inf)
    for run, centres in enumerate(seeds):
        rates = (
            _distances(block, centres).min(axis=0)
            if len(centres)
            else np.ones(block.shape[1])
        )
        points = block[:, rates > 0]
        rates = rates[rates > 0]
        for candidate in range(_NUM_CANDIDATES if len(rates) else 0):
            draw_id = (run << 32) + len(centres) * _NUM_CANDIDATES + candidate
            sampling_keys = -np.log(_hash_to_uniform(points[-1], draw_id)) / rates
            samples[run, candidate] = (
                sampling_keys.min(),
                *points[:-1, sampling_keys.argmin()],
            )
    return samples.ravel()


def _merge_candidates(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    a, b = a.reshape(-1, width), b.reshape(-1, width)
    return np.where(a[:, :1] <= b[:, :1], a, b).ravel()


def _hash_to_uniform(point_hashes: np.ndarray, draw_id: int) -> np.ndarray:
    """Map each point hash and ``draw_id`` to a deterministic uniform value strictly in (0, 1)."""
    bits = point_hashes.astype(np.uint64) + np.uint64(
        (draw_id + 1) * _SPLITMIX64_CONSTANTS[0] % 2**64
    )
    bits = (bits ^ bits >> 30) * np.uint64(_SPLITMIX64_CONSTANTS[1])
    bits = (bits ^ bits >> 27) * np.uint64(_SPLITMIX64_CONSTANTS[2])
    return (((bits ^ bits >> 31) >> 12) + 0.5) / 2.0**52


def _compute_costs(block: np.ndarray, trials: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [_distances(block, centres).min(axis=0).sum() for centres in trials]
    )


def _compute_assignment_sums(block: np.ndarray, trials: list[np.ndarray]) -> np.ndarray:
    """Compute the total cost, cluster sizes and per-cluster coordinate sums for each trial.

    A squared distance is |x|^2 + |c|^2 - 2 c.x, so one matrix product ranks the centres and another
    sums their assigned points. Where rounding error could matter, distances are computed directly.
    """
    points = block[: trials[0].shape[1]]
    augmented = np.vstack([np.ones(points.shape[1]), points])
    point_sq_norms = np.einsum("ij,ij->j", points, points)
    scale = point_sq_norms.sum()
    tolerances = _TIE_TOLERANCE * point_sq_norms
    sums = []
    for centres in trials:
        centre_sq_norms = np.einsum("ij,ij->i", centres, centres)
        scores = np.column_stack([centre_sq_norms, -2 * centres]) @ augmented
        thresholds = scores.min(axis=0)
        cost = scale + thresholds.sum()
        if cost < _LOW_COST_THRESHOLD * scale:
            cost = _distances(points, centres).min(axis=0).sum()
        thresholds += tolerances
        thresholds += _TIE_TOLERANCE * centre_sq_norms.max()
        assignments = np.less_equal(scores, thresholds, out=scores)
        totals = augmented @ assignments.T
        if totals[0].sum() != len(point_sq_norms):
            near_ties = np.flatnonzero(assignments.sum(axis=0) != 1)
            assignments[:, near_ties] = 0
            assignments[
                _distances(points[:, near_ties], centres).argmin(axis=0), near_ties
            ] = 1
            totals = augmented @ assignments.T
        sums += [[cost], totals.ravel()]
    return np.concatenate(sums)


def _distances(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    diffs = (block[: len(centre)] - centre[:, None] for centre in centres)
    return np.stack([np.einsum("ij,ij->j", diff, diff) for diff in diffs])


def _round_cost(cost: float) -> float:
    """Round off the least significant digits, which depend on summation order across tasks."""
    return float(f"{cost:.9e}")
