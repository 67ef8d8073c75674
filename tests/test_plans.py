"""Tests for physical plan properties that determine how operators scale to a large event log."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from playtally import queries
from playtally.operators import engagement
from playtally.operators.events import sessions
from playtally.sources.scratch import materialize
from tests.support import data_dir, get_physical_plan, recorded_plans, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_query_plan(spark, name):
    return get_physical_plan(
        queries.discover_queries()[name](spark, data_dir("sf0.001"))
    )


def collect_query_plans(spark, name):
    """Return the physical plans for a query's intermediate writes and final result."""
    with recorded_plans(spark) as plans:
        materialize(queries.discover_queries()[name](spark, data_dir("sf0.001")))
    return [plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan]


def count_event_log_scans(plans):
    return sum(len(re.findall(r"Location: .*player_events", plan)) for plan in plans)


def shuffles_events_to_single_partition(plans):
    return any(
        re.search("player_id|event_ts", plan)
        for plan in plans
        if "SinglePartition" in plan
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("rolling_dau", {"player_id", "event_type", "event_ts"}),
        ("hourly_pattern", {"event_type", "event_ts", "session_duration_mins"}),
        (
            "regional_stats",
            {"player_id", "event_type", "region", "session_duration_mins"},
        ),
    ],
)
def test_reports_use_predicate_pushdown_and_column_pruning(spark, name, columns):
    plan = get_query_plan(spark, name)
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,session_start\)", plan)
    assert (
        set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))
        == columns
    )


@pytest.mark.parametrize(("name", "scans"), [("churn_features", 1), ("dim_players", 2)])
def test_event_log_is_hash_aggregated_before_sort_or_shuffle(spark, name, scans):
    (plan,) = [
        plan
        for plan in collect_query_plans(spark, name)
        if count_event_log_scans([plan])
    ]
    plan_tree = plan.split("== Initial Plan ==")[1].split("\n\n")[0]
    nodes = re.findall(r"HashAggregate|Sort|Exchange|Scan", plan_tree)
    scan_parents = [parent for parent, node in zip(nodes, nodes[1:]) if node == "Scan"]
    assert scan_parents == ["HashAggregate"] * scans


@pytest.mark.parametrize(("name", "scans"), [("chart_series", 1), ("story_kpis", 2)])
def test_figures_share_event_log_scans(spark, name, scans):
    assert count_event_log_scans(collect_query_plans(spark, name)) == scans


@pytest.mark.parametrize("name", ["approx_heavy_accounts", "approx_session_quantiles"])
def test_approximate_queries_use_one_scan_and_one_shuffle(spark, name):
    plan = get_query_plan(spark, name)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name", ["dim_players", "fact_sessions", "purchase_attribution", "peak_concurrency"]
)
def test_large_queries_avoid_single_partition_shuffles(spark, name):
    assert not shuffles_events_to_single_partition(collect_query_plans(spark, name))


def test_fact_sessions_shuffles_once_per_lookup_and_once_for_surrogate_keys(spark):
    plan = get_query_plan(spark, "fact_sessions")
    assert (
        len(re.findall(r"\) Exchange\nInput .*event_seq", plan)) == 3
        and count_event_log_scans([plan]) == 1
    )


def test_fact_sessions_assigns_keys_by_timestamp_sort_without_window(spark):
    plan = get_query_plan(spark, "fact_sessions")
    assert re.search(r"\) Sort\nInput .*\nArguments: \[event_ts#\d+ ASC", plan)
    assert not re.search(r"^\(\d+\) Window", plan, re.MULTILINE)


@pytest.mark.parametrize("size", [5_000, 10_000])
def test_activity_reports_scale_partitions_with_session_count(spark, monkeypatch, size):
    monkeypatch.setattr(engagement, "_SESSIONS_PER_TASK", 500, raising=False)
    events_df = spark.range(0, size, numPartitions=3).selectExpr(
        "CASE id % 5 WHEN 0 THEN 'guest' WHEN 1 THEN NULL ELSE string(id % 701) END AS player_id",
        "'session_start' AS event_type",
        "TIMESTAMP_NTZ '2025-01-06' + id * INTERVAL 3 MINUTES AS event_ts",
        "double(nullif(id % 7, 0)) AS session_duration_mins",
        *[
            f"string(nullif(id % 3, 0)) AS {name}"
            for name in ("game", "region", "player_type")
        ],
    )
    sessions_df = sessions(events_df)
    games_df = spark.sql(
        "SELECT '1' game, 'One' game_name, 'Action' primary_genre, 4D catalog_rating"
    )
    with recorded_plans(spark) as plans:
        reports = engagement.build_activity_reports(sessions_df, games_df)
    (plan,) = [plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan]
    partition_counts = set(
        re.findall(r"hashpartitioning\(.*player_id.*, (\d+)\)", plan)
    )
    assert partition_counts == {
        str(max(size // 500 + 1, spark.sparkContext.defaultParallelism))
    }
    assert rows(reports["eda_dau"]) == rows(engagement.daily_active(sessions_df))
    assert rows(reports["eda_regional"]) == rows(engagement.regional_stats(sessions_df))


def test_single_partition_check_detects_materialized_global_row_number(
    spark, monkeypatch
):
    def add_naive_keys(df, order, key):
        return materialize(
            df.select(row_number().over(Window.orderBy(order)).alias(key), "*")
        )

    monkeypatch.setattr("playtally.operators.players.surrogate_keys", add_naive_keys)
    assert shuffles_events_to_single_partition(
        collect_query_plans(spark, "dim_players")
    )


def test_each_response_is_parsed_once(spark):
    plan = get_query_plan(spark, "polling_health")
    assert plan.count("from_json(") == 2
    other_json_calls = re.findall(
        r"(ELSE )?static_invoke\(JsonExpressionUtils\.(\w+)", plan
    )
    assert other_json_calls == [("ELSE ", "jsonObjectKeys")] * 2
