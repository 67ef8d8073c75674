"""Student's t distribution, which Spark SQL lacks. It is evaluated once per test result.

With t = sqrt(df) * tan(a), the density of the angle a is proportional to cos(a)^(df - 1). That is
smooth on a finite interval, so Gauss-Legendre quadrature is accurate for any degrees of freedom.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, when

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def two_sided_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value for statistic ``t`` with ``df`` degrees of freedom."""
    return _apply_vectorized(
        lambda t, df: 1 - _central_probability(np.arctan(abs(t) / np.sqrt(df)), df),
        t,
        df,
    )


def critical_value(confidence: float, df: Column) -> Column:
    """Return the two-sided critical value t such that P(-t <= T <= t) equals ``confidence``."""
    return _apply_vectorized(_central_quantile, lit(confidence), df)


def _apply_vectorized(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray], value: Column, df: Column
) -> Column:
    @pandas_udf("double")
    def student_t_udf(values: pd.Series, degrees_of_freedom: pd.Series) -> pd.Series:
        return pd.Series(func(values.to_numpy(), degrees_of_freedom.to_numpy()))

    return student_t_udf(value.cast("double"), when(df >= 1, df).cast("double"))


def _central_probability(angle: np.ndarray, df: np.ndarray) -> np.ndarray:
    def integrate(upper: np.ndarray) -> np.ndarray:
        tangents = np.tan(np.outer(upper, (_NODES + 1) / 2))
        return upper * (
            np.exp((1 - df[:, None]) / 2 * np.log1p(tangents**2)) @ _WEIGHTS
        )

    # Beyond this angle the density is negligible at double precision.
    max_angle = np.minimum(np.pi / 2, 10 / np.sqrt(df))
    return np.minimum(
        integrate(np.minimum(angle, max_angle)) / integrate(max_angle), 1.0
    )


def _central_quantile(probability: np.ndarray, df: np.ndarray) -> np.ndarray:
    low = np.zeros_like(df)
    high = np.full_like(df, np.pi / 2)
    for _ in range(80):
        mid = (low + high) / 2
        below_target = _central_probability(mid, df) < probability
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    return np.sqrt(df) * np.tan(high)
