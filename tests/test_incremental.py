"""Tests that incremental loads match a full rebuild, including after replays and crashes."""

import pytest

from playtally.plans.incremental import (
    PlayerDimensionLoader,
    SessionFactLoader,
    arrival_cutoffs,
    arrived_by,
)
from playtally.plans.ingest import run_ingest
from playtally.plans.restatement import restate_daily_report
from playtally.queries.sql import load_sql
from playtally.queries.warehouse import dim_games
from playtally.sources import batch_tables, files
from playtally.sources.inputs import scan_events
from tests import awkward
from tests.support import (
    assert_matches_sql,
    time_after_start,
    make_failing_ledger_writer,
    build_event_log,
    rows,
    session,
)


@pytest.fixture
def load_all(spark, monkeypatch):
    """Load the edge-case log in three batches; crash and retry the second, and replay the first."""
    monkeypatch.setattr(batch_tables, "FOLD", 2)

    def load_batches(loader, *static_inputs):
        batches, key_pairs = [
            build_event_log(spark, *batch) for batch in awkward.build_arrival_batches()
        ], set()
        for batch_id, batch in enumerate(batches):
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                    patch.setattr(
                        files,
                        "write_json",
                        make_failing_ledger_writer(files.write_json),
                    )
                    loader.load(batch_id, batch, *static_inputs)
            assert loader.load(batch_id, batch, *static_inputs)
            key_pairs |= set(rows(loader.read(), "player_id", "player_key"))
        assert not loader.load(0, batches[0], *static_inputs)

        player_ids, player_keys = zip(*key_pairs)
        assert len(key_pairs) == len(set(player_ids)) == len(set(player_keys))
        assert all((player_id is None) == (key is None) for player_id, key in key_pairs)
        return loader.read().drop("player_key")

    return load_batches


def test_player_dimension_matches_full_rebuild(spark, awkward_dir, tmp_path, load_all):
    actual = load_all(PlayerDimensionLoader(spark, str(tmp_path)))
    assert_matches_sql(actual, load_sql("player_profiles"), awkward_dir)


def test_logs_without_ids_load_all_sessions_idempotently(spark, awkward_dir, tmp_path):
    loader = SessionFactLoader(spark, str(tmp_path / "fact"))
    games = dim_games(spark, awkward_dir)
    for batch_id, hour in enumerate([10, 11, 10]):
        landing_dir = tmp_path / f"landing{batch_id}"
        raw_dir = str(tmp_path / f"raw{batch_id}")
        landing_dir.mkdir()
        lines = [
            "player_id,event_type,timestamp",
            *[f"p,session_start,2025-01-01 {hour}:00"] * 5,
        ]
        (landing_dir / "player_events.csv").write_text("\n".join(lines))
        run_ingest(spark, str(landing_dir), raw_dir, refresh_catalogs=False)
        loader.load(batch_id, scan_events(spark, raw_dir), games)
    assert loader.read().count() == 10


def test_last_arrival_cutoff_includes_all_events(spark, awkward_dir):
    events = scan_events(spark, awkward_dir)
    counts = [
        events.filter(arrived_by(cutoff)).count()
        for cutoff in arrival_cutoffs(events, 3)
    ]
    assert 0 < counts[0] < counts[1] < counts[2] == events.count()
    assert arrival_cutoffs(events.limit(0), 3) == []


def test_restatement_rewrites_only_changed_dates(spark, tmp_path):
    initial = [
        session("a", time_after_start(0)),
        session("a", time_after_start(1)),
        session("b", time_after_start(1), received_at=time_after_start(2)),
    ]
    restate_daily_report(build_event_log(spark, *initial), str(tmp_path))
    late_event = session("c", time_after_start(5), received_at=time_after_start(9))
    report = restate_daily_report(
        build_event_log(spark, *initial, late_event), str(tmp_path)
    )
    assert rows(report) == [
        (time_after_start(0).date(), 1, 1, 1, 1, False, time_after_start(0)),
        (time_after_start(1).date(), 1, 1, 2, 2, True, time_after_start(2)),
        (time_after_start(5).date(), 0, 0, 1, 1, True, time_after_start(9)),
    ]
    revisions = spark.read.parquet(str(tmp_path / "daily_report")).filter("batch > 0")
    assert rows(revisions, "batch", "date") == [
        (1, time_after_start(1).date()),
        (2, time_after_start(5).date()),
    ]
