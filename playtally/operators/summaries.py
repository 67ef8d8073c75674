"""Helpers for small summary tables, whose size is bounded by a date range or a few categories."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    desc_nulls_last,
    expr,
    first,
    lead,
    posexplode,
    row_number,
    sequence,
    when,
)

from playtally.functions.numeric import rounded_percent


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_columns(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of DataFrames with at most one row per group each. Null keys match."""
    unioned = union_by_name(*dfs)
    names = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *[first(name, ignorenulls=True).alias(name) for name in names]
    )


def percent_of_max(column: str) -> Column:
    """Return each value as a whole-number percentage of the column's maximum."""
    return rounded_percent(column, F.max(column).over(Window.partitionBy()))


def percent_of_sum(column: str) -> Column:
    """Return each value as a whole-number percentage of the column's sum."""
    return rounded_percent(column, F.sum(column).over(Window.partitionBy()))


def ranking_order(column: str, tiebreaker: str) -> list[Column]:
    """Return the ranking sort order: ``column`` descending, then ``tiebreaker``, nulls last."""
    return [desc_nulls_last(column), asc_nulls_last(tiebreaker)]


def place(column: str, tiebreaker: str, within: Sequence[str] = ()) -> Column:
    """Return each row's 1-based position in ranking order, partitioned by ``within``."""
    return row_number().over(
        Window.partitionBy(*within).orderBy(ranking_order(column, tiebreaker))
    )


def top_k(
    df: DataFrame, column: str, tiebreaker: str, k: int | None = None
) -> DataFrame:
    """Sort by ``column`` descending, and keep the first ``k`` rows if given."""
    ranked = df.orderBy(ranking_order(column, tiebreaker))
    return ranked if k is None else ranked.limit(k)


def arg_max(df: DataFrame, column: str, tiebreaker: str) -> DataFrame:
    """Return the row with the largest non-null ``column``, or an empty DataFrame if none exists."""
    return top_k(df.filter(col(column).isNotNull()), column, tiebreaker, 1)


def fill_gaps(
    counts: DataFrame,
    date_col: str,
    step_days: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Zero-fill missing dates from each group's first date through the table's last date."""
    next_date = lead(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    end = coalesce(
        date_sub(next_date, step_days), F.max(date_col).over(Window.partitionBy())
    )
    dates = sequence(date_col, "_until", expr(f"INTERVAL {step_days} DAYS"))
    zero_filled_cols = {
        name: when(col("_step") == 0, col(name)).otherwise(0)
        for name in counts.columns
        if name not in (date_col, *by)
    }
    return (
        counts.withColumn("_until", end)
        .select("*", posexplode(dates).alias("_step", "_date"))
        .withColumns({**zero_filled_cols, date_col: col("_date")})
        .select(counts.columns)
    )
