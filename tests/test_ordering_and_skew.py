"""Tests for operators that keep large or skewed tables evenly partitioned."""

import random
import statistics
from datetime import datetime
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    input_file_name,
    spark_partition_id,
)

from playtally.operators import ordering, skew, summaries
from playtally.operators.asof import with_latest_session
from playtally.operators.events import log_order_key
from playtally.session import create_local_dataframe
from tests.support import assert_same_rows, rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_largest_partition_share(df, partition_col):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_dense_and_ordered_for_any_partitioning(spark, partitions):
    values = random.Random(1).sample(range(10_000), 500)
    df = create_local_dataframe(
        spark, [(value,) for value in values], "x int"
    ).repartition(partitions)
    keyed_df = ordering.surrogate_keys(df, [desc("x")], "key")
    assert rows(keyed_df) == list(enumerate(sorted(values, reverse=True), start=1))


def test_surrogate_keys_handle_empty_input(spark):
    assert rows(ordering.surrogate_keys(spark.range(0), ["id"], "key")) == []


def test_surrogate_keys_spread_skewed_values_across_tasks(spark):
    df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 7, id) AS x"
    )
    keyed_df = ordering.surrogate_keys(df, ["x"], "key")
    assert [key for (key,) in rows(keyed_df, "key")] == list(range(1, 32_001))
    assert (
        get_largest_partition_share(
            keyed_df.withColumn("file", input_file_name()), "file"
        )
        < 0.25
    )


@pytest.mark.parametrize(("size", "flood"), [(0, 0), (32_000, 0), (32_000, 16_000)])
def test_time_ordered_keys_are_dense_and_materialize_only_when_skewed(
    spark, size, flood
):
    df = spark.range(0, size, numPartitions=32).selectExpr(
        f"greatest(id, {flood}) AS n"
    )
    df = df.selectExpr(
        "TIMESTAMP_NTZ '1970-01-02' - n DIV 3 * INTERVAL 25 SECONDS AS t", "n"
    )
    keyed_df = ordering.add_time_ordered_keys(df, df, ["t", "n"], "key", tasks=7)
    assert rows(keyed_df) == [(key, *row) for key, row in enumerate(rows(df), start=1)]
    assert bool(keyed_df.inputFiles()) == bool(flood)
    task_id = input_file_name() if flood else spark_partition_id()
    assert (
        not size
        or get_largest_partition_share(keyed_df.withColumn("task", task_id), "task")
        < 0.25
    )


def test_time_ordered_keys_scale_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_ROWS_PER_TASK", 100, raising=False)
    df = spark.range(1000).selectExpr(
        "TIMESTAMP_NTZ '1970-01-02' + id * INTERVAL 1 MINUTE AS t"
    )
    keyed_df = ordering.add_time_ordered_keys(df, df, ["t"], "key", tasks=2)
    assert rows(keyed_df) == [(key, *row) for key, row in enumerate(rows(df), start=1)]
    assert (
        get_largest_partition_share(
            keyed_df.withColumn("task", spark_partition_id()), "task"
        )
        <= 0.1
    )


@pytest.mark.parametrize("given_slices", [False, True])
def test_running_totals_span_buckets_and_reset_per_group(spark, given_slices):
    amounts = {
        group: [random.Random(n).randint(-5, 9) for n in range(60)]
        for group in ("a", None)
    }
    records = [
        (group, *entry)
        for group, values in amounts.items()
        for entry in enumerate(values)
    ]
    df = create_local_dataframe(spark, records, "g string, x int, amount int")
    bucket_expr = expr("x DIV 7") if given_slices else None
    totals_df = ordering.add_running_total(df, col("amount"), ["x"], ["g"], bucket_expr)
    expected = [
        (group, x, values[x], running_total, sum(values))
        for group, values in amounts.items()
        for x, running_total in enumerate(accumulate(values))
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_exact_stats_for_even_odd_constant_and_empty_groups(spark):
    rng = random.Random(3)
    groups = {
        "even": [float(rng.randint(0, 40)) for _ in range(200)],
        "odd": [rng.random() for _ in range(101)],
        "far from zero": [1e9 + rng.randint(0, 3) for _ in range(50)],
        None: [0.1] * 7,
    }
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_local_dataframe(
        spark, [*records, ("one", 5.0), ("none", None)], "g string, x double"
    )
    expected = [
        (group, statistics.mean(v), statistics.stdev(v), len(v), statistics.median(v))
        for group, v in groups.items()
    ]
    expected += [("one", 5.0, None, 1, 5.0), ("none", None, None, 0, None)]
    assert_same_rows(ordering.compute_exact_stats(df, "x", ["g"]).collect(), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_spreads_hot_and_null_keys_and_matches_plain_join(spark, how):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 1000) END AS k"
    )
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr("id", key_expr)
    lookup_df = spark.range(900).selectExpr(
        "IF(id < 2, 'hot', string(id)) AS k", "id AS value"
    )
    joined_df = skew.lookup_join(skewed_df, lookup_df, "k", how)
    assert skew.find_hot_keys(skewed_df, "k") == pytest.approx(
        {"hot": 100 / 3, None: 100 / 3}
    )
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "k", how))
    assert get_largest_partition_share(joined_df, spark_partition_id()) < 0.2


def test_empty_input_has_no_hot_keys(spark):
    assert skew.find_hot_keys(spark.range(0), "id") == {}


def test_all_keys_exceeding_average_partition_size_are_hot(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 4 = 0, id + 1000, id DIV 4 % 150) AS k"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 400}):
        assert sorted(skew.find_hot_keys(skewed_df, "k")) == list(range(150))


def test_asof_join_is_correct_and_balanced_with_over_100_hot_keys(spark):
    events_df = spark.range(72_000).selectExpr(
        "id AS event_seq",
        "string(id % 120) AS player_id",
        "TIMESTAMP_NTZ '2025-01-01' + id DIV 120 * INTERVAL 2 MINUTES AS event_ts",
        "id DIV 120 % 3 AS steps_since_start",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 150}):
        joined_df = with_latest_session(
            events_df, events_df.filter("steps_since_start = 0")
        )
        all_match = expr(
            "bool_and(session.event_seq <=> event_seq - 120 * steps_since_start)"
        )
        partitions = (
            joined_df.groupBy(spark_partition_id()).agg(count("*"), all_match).collect()
        )
    assert all(
        size < 1.5 * 72_000 / 150 and is_correct for _, size, is_correct in partitions
    )


def test_asof_join_matches_known_players_despite_null_key_skew(spark):
    events_df = spark.range(3000).selectExpr(
        "id AS event_seq",
        "IF(id < 1000, string(id), NULL) AS player_id",
        "TIMESTAMP_NTZ '2025-01-01' AS event_ts",
    )
    actual = rows(
        with_latest_session(events_df, events_df), "event_seq", "session.event_seq"
    )
    assert actual == [(n, n if n < 1000 else None) for n in range(3000)]


def test_log_order_key_sorts_by_timestamp_then_sequence_over_full_range(spark):
    epoch = datetime(1970, 1, 1)
    timestamps = [datetime.min, epoch - datetime.resolution, epoch, datetime.max]
    sorted_rows = list(product(timestamps, [-(2**63), 0, 2**63 - 1]))
    events_df = create_local_dataframe(
        spark, sorted_rows, "event_ts timestamp_ntz, event_seq bigint"
    )
    sort_keys = [key for (key,) in events_df.select(log_order_key()).collect()]
    assert sort_keys == sorted(set(sort_keys))


def test_arg_max_ignores_nulls_and_breaks_ties_by_name(spark):
    df = create_local_dataframe(
        spark, [("a", None), (None, 5), ("c", 5), ("b", 5)], "name string, n int"
    )
    assert rows(summaries.arg_max(df, "n", "name")) == [("b", 5)]
    assert rows(summaries.arg_max(df.filter("n IS NULL"), "n", "name")) == []
