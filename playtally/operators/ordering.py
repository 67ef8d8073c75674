"""Row numbers, running totals and medians of tables too large to sort in one task.

A window over a whole table, or over one very large group, runs in a single task. These operators
instead split the sort order into contiguous ranges, process the ranges in parallel, and add an
offset from the preceding ranges.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from playtally.functions.draws import random_sort_key
from playtally.functions.times import time_bucket
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

_BUCKETS_PER_TASK = 8
_ROWS_PER_TASK = 500_000
# The low 33 bits of ``monotonically_increasing_id`` are the 0-based row index within a partition.
_IDS_PER_PARTITION = 2**33


def sort_with_balanced_partitions(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Sort globally; adaptive execution picks the partition count unless ``tasks`` is given.

    The range key includes the source partition ID, so a skewed sort key can span partitions.
    """
    range_args = (
        [*order_by, "_origin"] if tasks is None else [tasks, *order_by, "_origin"]
    )
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*range_args)
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def surrogate_keys(
    df: DataFrame, order_by: Sequence[Column | str], key: str, tasks: int | None = None
) -> DataFrame:
    """Prepend a surrogate key column ``key`` that numbers the rows 1..N, sorted by ``order_by``.

    Spark samples its range boundaries, so the sorted rows are materialized before being counted.
    The result reads from that copy and is cheap to reuse.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        sort_with_balanced_partitions(df, order_by, tasks).withColumns(position_cols)
    )
    # Collect one row per shuffle partition. Positions are consecutive within each partition.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_key = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_key - first_position
        next_key += row_count
    key_expr = expr(f"_position + {_bigint_array_sql(offsets)}[_slice]")
    return sorted_df.select(key_expr.alias(key), *df.columns)


def add_time_ordered_keys(
    df: DataFrame,
    timestamps_df: DataFrame,
    order_by: Sequence[str],
    key: str,
    tasks: int,
) -> DataFrame:
    """Add surrogate keys for a timestamp-first sort order, without sampling or materializing.

    ``timestamps_df`` has the same timestamps as ``df`` but is cheaper to scan. Its per-minute row
    counts determine each task's time range and first key up front. If a minute would overload its
    task, as with a burst of duplicates, this falls back to ``surrogate_keys``, which can split it.
    The task count is raised above ``tasks`` if each would otherwise sort over half a million rows.
    """
    minute = time_bucket(col(order_by[0]), timedelta(minutes=1))
    ranges = sorted(
        timestamps_df.groupBy(minute.alias("minute"))
        .count()
        .selectExpr("*", "sum(count) OVER (ORDER BY minute) - count AS before")
        .selectExpr("*", "sum(count) OVER () AS total")
        .withColumn("tasks", expr(f"greatest({tasks}, total DIV {_ROWS_PER_TASK} + 1)"))
        .withColumn("task", expr("before * tasks DIV total"))
        .groupBy("task")
        .agg(F.min("minute"), F.min("before"), F.sum("count"))
        .collect()
    )
    _, start_minutes, offsets, row_counts = zip(*ranges or [(0, 0, 0, 0)])
    tasks = max(tasks, sum(row_counts) // _ROWS_PER_TASK + 1)
    if max(row_counts) > 2 * sum(row_counts) / tasks:
        return surrogate_keys(df, order_by, key, tasks)
    # Assign each row to a task by binary search over the tasks' start minutes.
    assigned_df = df.withColumns({"_minute": minute, "_task": lit(0)})
    bounds = _bigint_array_sql(start_minutes[1:])
    for step in reversed([2**bit for bit in range(len(start_minutes).bit_length())]):
        increment_sql = f"IF(_minute >= get({bounds}, _task + {step - 1}), {step}, 0)"
        assigned_df = assigned_df.withColumn("_task", expr(f"_task + {increment_sql}"))
    # Avoid a window: it would sort by task first, defeating Spark's sort prefix comparison,
    # and would then buffer all of the task's rows.
    sorted_df = assigned_df.repartitionById(
        len(start_minutes), "_task"
    ).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    key_expr = (expr(f"{_bigint_array_sql(offsets)}[_task]") + local_row_number).alias(
        key
    )
    return sorted_df.select(key_expr, *df.columns)


def add_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``amount``, and the group's ``total``.

    ``bucket_expr`` must be non-decreasing along ``order_by`` and split every group into small
    buckets. If omitted, ``df`` is first sorted into balanced partitions and materialized.
    """
    if bucket_expr is None:
        sorted_df = sort_with_balanced_partitions(df, [*by, *order_by])
        bucketed_df = materialize(sorted_df.withColumn("_slice", spark_partition_id()))
    else:
        bucketed_df = df.withColumn("_slice", bucket_expr)
    bucketed_df = bucketed_df.withColumn("_amount", amount)

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "_slice")
        .agg(F.sum("_amount").alias("_subtotal"))
        .select(
            *by,
            "_slice",
            lit(True).alias("_opening"),
            F.sum("_subtotal").over(preceding_window).alias("_amount"),
            F.sum("_subtotal").over(group_window).alias("_total"),
        )
    )
    # Each bucket starts with one extra row that holds the sum of all preceding buckets.
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn("running", F.sum("_amount").over(running_window))
        .withColumn("total", first("_total").over(running_window))
        .filter(col("_opening").isNull())
        .select(*df.columns, "running", "total")
    )


def add_random_rank(
    df: DataFrame, key: str, seed: int, salt: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, a reproducible random ordering 1..``total`` of each group's distinct keys."""
    hashed_df = df.withColumn("_ticket", random_sort_key(seed, salt, key))
    # The random sort keys are uniform, so their first three hex digits give 4,096 balanced buckets.
    ranked_df = add_running_total(
        hashed_df, lit(1), ["_ticket", key], by, substring("_ticket", 1, 3)
    )
    return ranked_df.withColumnRenamed("running", "rank").drop("_ticket")


def compute_exact_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``mean``, sample ``std``, ``count`` and ``median``, ignoring nulls.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This instead
    scans ``df`` once to build a histogram, which stays distributed.
    """
    x, n = col(value_col), col("n")
    histogram = df.groupBy(struct(*by).alias("group"), value_col).agg(
        count(value_col).alias("n")
    )
    # Sum squared deviations from the mean of each small hash bucket, then pool the buckets.
    bucket = pmod(
        F.hash(x), lit(_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession))
    )
    bucket_stats = (
        add_running_total(histogram, n, [value_col], ["group"])
        .withColumn("piece", bucket)
        .withColumn("centre", _weighted_mean(x, "group", "piece"))
        .groupBy("group", "piece", "centre")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * (x - col("centre")) ** 2).alias("squares"),
            F.min(when(expr("2 * running >= total"), x)).alias("lower_middle"),
            F.min(when(expr("2 * running > total"), x)).alias("upper_middle"),
        )
    )
    sum_squares = expr("sum(squares + n * pow(centre - mean, 2))")
    return (
        bucket_stats.withColumn("mean", _weighted_mean(col("centre"), "group"))
        .groupBy("group", "mean")
        .agg(
            sqrt(try_divide(sum_squares, F.sum(n) - 1)).alias("std"),
            F.sum(n).alias("count"),
            expr("(min(lower_middle) + min(upper_middle)) / 2").alias("median"),
        )
        .select("group.*", "mean", "std", "count", "median")
    )


def _bigint_array_sql(values: Sequence[int]) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)"


def _weighted_mean(value: Column, *within: str) -> Column:
    group_window = Window.partitionBy(*within)
    return try_divide(
        F.sum(col("n") * value).over(group_window), F.sum("n").over(group_window)
    )
