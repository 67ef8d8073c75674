"""Tests that streaming results match batch results across micro-batch boundaries, restarts and crashes."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from playtally.models import churn
from playtally.models.features import build_modelling_table
from playtally.queries.churn import churn_features
from playtally.queries.sql import load_sql
from playtally.queries.warehouse import dim_games
from playtally.sources.batch_tables import KeyedTable
from playtally.sources.inputs import read_input, scan_events
from playtally.streaming import loading, players, reports, silences
from playtally.streaming.job import stream_input, stream_upload_folder
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    time_after_start,
    event,
    rows,
    session,
)

JOBS = {
    "daily_active_players": reports.LiveDailyActivity,
    "stream_hourly_revenue": reports.LiveHourlyRevenue,
    "stream_trending_games": reports.TrendingGames,
    "stream_player_state": players.LivePlayerProfiles,
    "stream_play_visits": players.LiveVisits,
    "stream_inactivity_alerts": players.InactivityAlerts,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an event file and starts a new job instance to process pending input."""

    def run(job_cls, events, *static_inputs):
        add_file(tmp_path, "player_events", events)
        job = job_cls(spark, str(tmp_path / "tables"), *static_inputs)
        return job.catch_up(
            stream_input(spark, str(tmp_path), "player_events", files_per_batch=1)
        )

    return run


@pytest.fixture
def survive_a_crash(deliver):
    """Stream the edge-case events, crashing the second batch between write and commit to force a replay."""

    def run(job_cls, *static_inputs):
        class CrashingJob(job_cls):
            def write_batch(self, batch_df, batch_id):
                super().write_batch(batch_df, batch_id)
                raise RuntimeError("power cut")

        first_batch, second_batch, third_batch = awkward.build_arrival_batches()
        deliver(job_cls, first_batch, *static_inputs)
        with pytest.raises(StreamingQueryException, match="power cut"):
            deliver(CrashingJob, second_batch, *static_inputs)
        return deliver(job_cls, third_batch, *static_inputs)

    return run


@pytest.mark.parametrize("name", JOBS)
def test_event_only_jobs_match_sql_after_crash(survive_a_crash, awkward_dir, name):
    assert_matches_sql(survive_a_crash(JOBS[name]), load_sql(name), awkward_dir)


def test_experiment_monitor_matches_sql_after_crash(
    spark, survive_a_crash, awkward_dir, as_if_large
):
    assignments_df = read_input(spark, awkward_dir, "experiment_assignments")
    result_df = survive_a_crash(reports.ExperimentMonitor, assignments_df)
    assert_matches_sql(result_df, load_sql("stream_experiment_monitor"), awkward_dir)


def test_churn_scores_match_batch_scores_after_crash(
    spark, survive_a_crash, awkward_dir
):
    model = churn.fit_final_model(
        build_modelling_table(scan_events(spark, awkward_dir))
    )
    expected_df = churn_features(spark, awkward_dir).select(
        "player_id",
        "total_sessions",
        "days_active",
        *churn.score_columns(model.probability()),
    )
    assert_same_rows(
        survive_a_crash(players.LiveChurnScores, model).collect(), expected_df.collect()
    )


def test_late_session_merges_two_visits(deliver):
    initial_df = deliver(
        players.LiveVisits,
        [session("p", time_after_start(minutes=start)) for start in (0, 80)],
    )
    assert initial_df.count() == 2
    merged_df = deliver(
        players.LiveVisits, [session("p", time_after_start(minutes=40))]
    )
    assert rows(merged_df) == [
        ("p", time_after_start(), time_after_start(minutes=90), 3)
    ]


def test_alert_is_triggered_by_event_time_then_updated_and_retracted(deliver):
    def ingest_and_get_alerts(*events):
        return rows(deliver(players.InactivityAlerts, events))

    past_threshold = time_after_start(14) + timedelta(microseconds=1)
    assert (
        ingest_and_get_alerts(
            session("p", time_after_start()), event(None, None, time_after_start(14))
        )
        == []
    )
    assert ingest_and_get_alerts(event(None, None, past_threshold)) == [
        ("p", time_after_start(), time_after_start(14), None, False)
    ]
    new_events = session("p", time_after_start(20)), event(
        "quit_game", "p", time_after_start(14)
    )
    assert ingest_and_get_alerts(*new_events) == [
        ("p", time_after_start(), time_after_start(14), time_after_start(20), True)
    ]
    assert ingest_and_get_alerts(session("p", time_after_start(10))) == []


def test_alert_batch_writes_only_changes_without_scanning_stored_tables(
    spark, deliver, tmp_path, monkeypatch
):
    history = [
        session(f"p{n}", time_after_start(day)) for n in range(50) for day in (0, 40)
    ]
    deliver(players.InactivityAlerts, history)
    with monkeypatch.context() as patch:
        patch.setattr(players.InactivityAlerts, "read", lambda job: None)
        patch.setattr(KeyedTable, "_scan", None)
        deliver(
            players.InactivityAlerts, [session("p1", time_after_start(20))] * 25_000
        )
    written_df = spark.read.parquet(str(tmp_path / "tables/alerts/batch=1"))
    expected = [
        (player_id, time_after_start(day), time_after_start(day + 20), False)
        for player_id in (None, "p1")
        for day in (0, 20)
    ]
    assert (
        rows(written_df, "player_id", "silent_since", "returned_at", "deleted")
        == expected
    )


def test_players_in_same_state_shard_have_independent_alerts(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(silences, "SHARDS", 2, raising=False)
    history = [
        session(f"p{n}", time_after_start(n + day))
        for n in range(30)
        for day in (0, 20)
    ]
    deliver(
        players.InactivityAlerts,
        [*history, event("quit_game", "new", time_after_start())],
    )
    late_events = [
        session("p1", time_after_start(11)),
        event("quit_game", "p2", time_after_start(30)),
        session("new", time_after_start(5)),
    ]
    alerts_df = deliver(
        players.InactivityAlerts,
        [*late_events, event(None, None, time_after_start(100))],
    )
    expected = [
        (f"p{n}", time_after_start(n), time_after_start(n + 20), False)
        for n in range(30)
        if n != 1
    ]
    expected += [(f"p{n}", time_after_start(n + 20), None, n == 2) for n in range(30)]
    assert_same_rows(
        alerts_df.drop("alert_at").collect(),
        [*expected, ("new", time_after_start(5), None, True)],
    )
    assert (
        spark.read.format("statestore")
        .load(str(tmp_path / "tables/checkpoint"))
        .count()
        == 2
    )


def backdate(path, days=30):
    os.utime(path, (time.time() - timedelta(days).total_seconds(),) * 2)


def test_log_file_with_old_mtime_is_processed(spark, deliver, tmp_path):
    deliver(reports.LiveDailyActivity, [session("a", time_after_start())])
    add_file(tmp_path, "player_events", [session("b", time_after_start())])
    backdate(tmp_path / "player_events.parquet/0001.parquet")
    assert rows(deliver(reports.LiveDailyActivity, []), "dau") == [(2,)]


def test_upload_with_old_mtime_is_processed(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    job = loading.EventFileLoader(spark, str(tmp_path / "tables"))
    for days in (0, 30):
        upload_path = tmp_path / f"uploads/{days}.csv"
        upload_path.write_text("player_id,timestamp\np,2025-01-01 10:00:00\n")
        backdate(upload_path, days)
        ledger_df = job.catch_up(stream_upload_folder(spark, str(upload_path.parent)))
    assert rows(ledger_df, "file_name", "valid_records") == [
        ("0.csv", 1),
        ("30.csv", 1),
    ]


def test_running_job_picks_up_new_files(spark, tmp_path):
    batches = [session("a", time_after_start())], [
        session("a", time_after_start()),
        session("b", time_after_start()),
    ]
    job = reports.LiveDailyActivity(spark, str(tmp_path / "tables"))
    add_file(tmp_path, "player_events", batches[0])
    query = job.start(
        stream_input(spark, str(tmp_path), "player_events"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert rows(job.read(), "dau", "sessions") == [(1, 1)]
        add_file(tmp_path, "player_events", batches[1])
        query.processAllAvailable()
        assert rows(job.read(), "dau", "sessions") == [(2, 3)]
    finally:
        query.stop()
