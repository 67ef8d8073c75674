"""Feature standardization using the mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation, and fits one row subset per pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @property
    def divisors(self) -> list[float]:
        """The standard deviations, with 1 substituted for constant features."""
        return [stddev or 1.0 for stddev in self.deviations]

    def z_scores(self) -> list[str]:
        """Return SQL expressions for the standardized features. Nulls become 0 before scaling."""
        terms = zip(self.features, self.means, self.divisors)
        return [
            f"((coalesce({x}, 0) - {mean!r}D) / {divisor!r}D)"
            for x, mean, divisor in terms
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores."""
        return df.withColumns(dict(zip(self.features, map(expr, self.z_scores()))))


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit a scaling on all rows."""
    return fit_scalings(df, features, ["true"])[0]


def fit_scalings(
    df: DataFrame, features: Sequence[str], subsets: Sequence[str]
) -> list[Scaling]:
    """Fit one scaling per row subset, each given as a SQL predicate, in a single pass.

    Rows are aggregated by subset membership, which gives k groups for k folds.
    """
    moments_sql = ", ".join(
        f"array(avg({x}), var_pop({x}), min({x}), max({x}))" for x in features
    )
    groups = sorted(
        df.groupBy(expr(f"array({', '.join(subsets)})").alias("member_of"))
        .agg(count("*").alias("size"), expr(f"array({moments_sql})").alias("moments"))
        .collect()
    )
    return [
        _pool_moments(
            features, [group for group in groups if group["member_of"][index]]
        )
        for index in range(len(subsets))
    ]


def standardize(
    reference: DataFrame, target: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Standardize the features of ``target`` using a scaling fitted on ``reference``."""
    return fit_scaling(reference, features).apply(target)


def _pool_moments(features: Sequence[str], groups: list[Row]) -> Scaling:
    if not groups:
        return Scaling(list(features), [0.0] * len(features), [0.0] * len(features))
    moments = np.array([group["moments"] for group in groups], dtype=float)
    if not np.isfinite(moments).all():
        raise ValueError(f"the features {', '.join(features)} must be finite numbers")
    means, variances, minima, maxima = np.moveaxis(moments, 2, 0)
    sizes = [group["size"] for group in groups]
    mean = np.average(means, axis=0, weights=sizes)
    stddev = np.sqrt(np.average(variances + (means - mean) ** 2, axis=0, weights=sizes))
    # Rounding error could give a constant feature a tiny standard deviation and unstable z-scores.
    is_constant = minima.min(axis=0) == maxima.max(axis=0)
    mean[is_constant], stddev[is_constant] = minima[0, is_constant], 0.0
    return Scaling(list(features), mean.tolist(), stddev.tolist())
