"""Mergeable summary statistics: ``n``, ``mean`` and ``squares`` (sum of squared deviations).

These summaries can be merged without the precision loss of raw sums of squares (Chan,
Golub and LeVeque, Updating Formulae and a Pairwise Algorithm for Computing Sample Variances, 1979).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)
from pyspark.sql.window import WindowSpec


def compute_moments(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean and sum of squared deviations of ``value_col`` per group."""
    return df.groupBy(*by).agg(
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        (var_pop(value_col) * count(value_col)).alias("squares"),
    )


def merge_pairs(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge at most two summaries per group, such as a stored summary and an update."""
    between_ss_sql = "pow(max(mean) - min(mean), 2) * min(n) * max(n) / sum(n)"
    return summaries.groupBy(*by).agg(
        expr("sum(n) AS n"),
        expr("sum(n * mean) / sum(n) AS mean"),
        expr(f"sum(squares) + {between_ss_sql} AS squares"),
    )


def pooled(summaries: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``pooled_n``, ``pooled_mean`` and the sample ``pooled_std`` of each row's window."""
    base_mean = first("mean").over(window)
    n = F.sum("n").over(window)
    offset_sum = F.sum(expr("n * _offset")).over(window)
    sum_squares = (
        F.sum(expr("squares + n * _offset * _offset")).over(window)
        - offset_sum * offset_sum / n
    )
    std = sqrt(try_divide(greatest(sum_squares, lit(0.0)), n - 1))
    return (
        summaries.withColumn("_offset", col("mean") - base_mean)
        .withColumns(
            {
                "pooled_n": n,
                "pooled_mean": base_mean + offset_sum / n,
                "pooled_std": std,
            }
        )
        .drop("_offset")
    )
