"""Deterministic pseudo-random numbers derived from a seed and the row's content.

``rand(seed)`` depends on how rows are partitioned, so a retried task or a resized cluster would
change the result. Each ``purpose`` selects an independent random stream.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    cos,
    lit,
    ln,
    md5,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

DEFAULT_SEED = 42


def random_bits(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudo-random bits for each distinct combination of ``key_cols``."""
    return xxhash64(lit(f"{seed}:{purpose}"), *key_cols)


def uniform(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        shiftrightunsigned(random_bits(seed, purpose, *key_cols), 12) + 0.5
    ) / 2.0**52


def standard_normal(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * ln(uniform(seed, f"{purpose}:radius", *key_cols)))
    return radius * cos(math.tau * uniform(seed, f"{purpose}:angle", *key_cols))


def random_sort_key(seed: int, purpose: str, key: Column | str) -> Column:
    """Return a pseudo-random hex sort key. Uses MD5 so any SQL engine can reproduce the order."""
    return md5(concat(lit(f"{seed}:{purpose}:"), key))
