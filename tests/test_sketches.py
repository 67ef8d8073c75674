"""Tests that sketch estimates match exact results within their documented error bounds."""

import math

import pytest

from playtally.operators import sketches
from playtally.plans.activity_sketches import ActivitySketches
from playtally.queries import engagement
from playtally.queries.sql import load_sql
from tests.support import (
    time_after_start,
    data_dir,
    build_event_log,
    rows,
    run_sql,
    session,
)


@pytest.fixture(params=["generated", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def test_player_estimates_are_within_tolerance_and_session_counts_exact(spark, folder):
    exact = {
        row[:3]: row[3:] for row in run_sql(load_sql("exact_active_players"), folder)[1]
    }
    estimates = {
        row[:3]: row[3:]
        for row in rows(engagement.approx_active_players(spark, folder))
    }
    assert estimates.keys() == exact.keys()
    for period, (sessions, players) in exact.items():
        assert estimates[period] == (
            sessions,
            pytest.approx(players, rel=0.03, abs=min(players, 1)),
        )


def test_late_events_merge_into_daily_sketch(spark, tmp_path):
    store = ActivitySketches(spark, str(tmp_path))
    batches = [["a", "b", None], ["b", "c"]]
    for batch_id in (0, 1, 1):
        store.load(
            batch_id,
            build_event_log(
                spark, *[session(p, time_after_start()) for p in batches[batch_id]]
            ),
        )
    assert rows(store.read(), "sessions", "approx_players") == [(5, 3)] * 4


def test_quantiles_are_observed_durations_within_rank_error(spark, folder):
    durations = dict(run_sql(load_sql("sorted_durations"), folder)[1])
    estimates = engagement.approx_session_quantiles(spark, folder).collect()
    assert {row.game for row in estimates} == durations.keys()
    for row in estimates:
        values = durations[row.game]
        assert (row.sessions, row.min_mins, row.max_mins) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, q in sketches.QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * len(values)), 1)
            assert (
                row[name] in values[min_rank - 1 : math.ceil((q + 0.005) * len(values))]
            )


@pytest.mark.parametrize("partitions", [1, 9])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    total = 300_000
    player_id_expr = """
        CASE WHEN id % 500 = 0 THEN 'just heavy' WHEN id % 1000 = 1 AND id > 1 THEN 'just light'
             WHEN id % 3 = 0 THEN 'guest' ELSE string(id) END AS player_id"""
    events_df = spark.range(0, total, numPartitions=partitions).selectExpr(
        player_id_expr, "TIMESTAMP_NTZ '2025-01-12 23:59:59' AS event_ts"
    )
    exact = dict(events_df.groupBy("player_id").count().filter("count > 1").collect())
    (week,) = sketches.find_heavy_hitters(events_df).collect()
    assert week[:3] == (time_after_start().date(), total, ["guest", "just heavy"])
    assert week.approx_rows == pytest.approx(
        [*map(exact.get, week.player_ids)], abs=total / 1000
    )


def test_all_accounts_are_heavy_hitters_in_low_volume_week(spark, awkward_dir):
    heavy_hitters_df = engagement.approx_heavy_accounts(spark, awkward_dir)
    assert (
        rows(heavy_hitters_df)
        == run_sql(load_sql("weekly_account_rows"), awkward_dir)[1]
    )
