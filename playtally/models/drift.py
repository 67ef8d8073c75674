"""Feature drift detection against a model's training data.

Drift is measured by the population stability index (PSI) over the training data's deciles. By
convention, a PSI below 0.1 is stable and a PSI above 0.2 indicates significant drift.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

DRIFT_THRESHOLD = 0.2

# Lower bound on bin proportions, to avoid log(0) for empty bins.
_MIN_BIN_PROPORTION = 1e-4


@dataclass(frozen=True)
class FeatureBaseline:
    """Upper bin edges and the proportion of players in each bin, per feature."""

    edges: dict[str, list[float]]
    shares: dict[str, list[float]]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "FeatureBaseline":
        """Build a baseline from the deciles of a feature table."""
        deciles = df.approxQuantile(
            list(features), [i / 10 for i in range(1, 10)], 0.001
        )
        edges = {name: sorted(set(values)) for name, values in zip(features, deciles)}
        return cls(edges, _compute_bin_proportions(df, edges))

    def stability_index(self, df: DataFrame) -> dict[str, float]:
        """Compute the PSI of each feature in ``df`` relative to this baseline."""
        psi = {}
        for name, proportions in _compute_bin_proportions(df, self.edges).items():
            actual, expected = np.maximum(
                [proportions, self.shares[name]], _MIN_BIN_PROPORTION
            )
            psi[name] = float((actual - expected) @ np.log(actual / expected))
        return psi


def _compute_bin_proportions(
    df: DataFrame, edges: dict[str, list[float]]
) -> dict[str, list[float]]:
    cumulative_exprs = [
        f"array({', '.join(f'avg(int({name} <= {edge!r}D))' for edge in bounds)})"
        for name, bounds in edges.items()
    ]
    cumulative = df.selectExpr(*cumulative_exprs).first()
    return {
        name: np.diff([0, *proportions, 1]).tolist()
        for name, proportions in zip(edges, cumulative)
    }
