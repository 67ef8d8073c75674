"""Skew-resistant joins for data dominated by a few hot keys, such as a shared guest account."""

import math
from collections import defaultdict
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from playtally.session import estimated_bytes, shuffle_partitions

# Lower bound on the partition count used to compute the hot-key threshold.
_MIN_SHARES = 100
# Salts are hash-partitioned, so balancing tasks takes several per partition's worth of rows.
_SALTS_PER_SHARE = 16


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, float]:
    """Map each hot key, including null, to its skew ratio: row count / average partition size.

    A key is hot if its ratio exceeds 1, so fewer keys are collected than there are partitions.
    Counts are pre-aggregated map-side. The result affects only work distribution, never output.
    """
    num_partitions = max(shuffle_partitions(df.sparkSession), _MIN_SHARES)
    counts = df.groupBy(col(key).alias("key")).count()
    skew_ratio = try_divide(
        col("count") * num_partitions, counts.agg(F.sum("count")).scalar()
    )
    return dict(
        counts.select("key", skew_ratio.alias("held")).filter("held > 1").collect()
    )


def null_safe_isin(key: str, values: Collection) -> Column:
    """Test whether ``key`` is in ``values``, which may include null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return when(isnull(key), None in values).otherwise(col(key).isin(non_null_values))


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join a large, possibly skewed table to a lookup with few rows per key.

    A lookup within the session's broadcast threshold needs no shuffle. Otherwise, each hot key is
    salted in proportion to its row count, and only those keys' lookup rows are replicated.
    """
    if _within_broadcast_limit(lookup):
        return df.join(lookup, key, how)
    num_salts = _salt_count(key, find_hot_keys(df, key))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        df.withColumn(
            "_salt", when(num_salts > 1, pmod(_row_hash(df), num_salts)).otherwise(0)
        )
        .join(lookup.withColumn("_salt", all_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def _salt_count(key: str, hot_keys: dict[Any, float]) -> Column:
    """Return each row's salt count, rounded up to a power of two to limit set lookups."""
    keys_by_salt_count = defaultdict(list)
    for value, skew_ratio in hot_keys.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(_SALTS_PER_SHARE * skew_ratio))
        ].append(value)
    num_salts = lit(1)
    for salt_count, values in keys_by_salt_count.items():
        num_salts = when(null_safe_isin(key, values), salt_count).otherwise(num_salts)
    return num_salts


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. The partition id spreads duplicates."""
    hashable = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(spark_partition_id(), *hashable)


def _within_broadcast_limit(df: DataFrame) -> bool:
    """Check the estimated size against the auto-broadcast threshold, as Spark's planner does."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
