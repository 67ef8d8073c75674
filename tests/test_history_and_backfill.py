"""Tests for player history, backfill and log cleaning, covering late data, replays and crashes."""

import re

import pytest

from playtally import cli
from playtally.operators import facts, players
from playtally.operators.cleaning import clean_events
from playtally.plans.backfill import IncrementalWarehouse
from playtally.plans.history import PlayerHistoryLoader
from playtally.queries.sql import load_sql
from playtally.queries.warehouse import dim_games
from playtally.sources import files
from playtally.sources.inputs import read_input, scan_events
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    time_after_start,
    event,
    make_failing_ledger_writer,
    build_event_log,
    purchase,
    recorded_plans,
    rows,
    session,
    table,
)

HEADER = "player_id,event_type,game,timestamp,session_duration_mins,amount_usd\n"


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that fails a load after it writes its data but before the ledger commit."""

    def run(load, *args):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                files, "write_json", make_failing_ledger_writer(files.write_json)
            )
            load(*args)

    return run


def test_incremental_history_matches_full_rebuild(spark, awkward_dir, tmp_path, crash):
    loader = PlayerHistoryLoader(spark, str(tmp_path))
    first, second, third = (
        build_event_log(spark, *batch) for batch in awkward.build_arrival_batches()
    )
    loader.load(0, first)
    crash(loader.load, 1, second)
    assert [
        loader.load(*batch) for batch in [(1, second), (2, third), (1, second)]
    ] == [1, 1, 0]
    assert_matches_sql(loader.read(), load_sql("player_versions"), awkward_dir)


def test_late_sessions_split_move_and_remove_versions(spark, tmp_path):
    loader = PlayerHistoryLoader(spark, str(tmp_path))
    initial = [
        ("split", 0, "A"),
        ("split", 1, None),
        ("split", 4, "A"),
        ("move", 0, "A"),
    ]
    initial += [("move", 4, "B"), ("remove", 0, "A"), ("remove", 4, "B")]
    late = [("split", 2, "B"), ("move", 2, "B"), ("remove", 4, "A")]
    for batch_id, batch in enumerate([initial, late]):
        events = [
            session(player, time_after_start(day), region=region)
            for player, day, region in batch
        ]
        loader.load(batch_id, build_event_log(spark, *events))
    assert rows(loader.read().drop("player_type")) == [
        ("move", 1, "A", time_after_start(0), time_after_start(2), False, 1),
        ("move", 2, "B", time_after_start(2), None, True, 2),
        ("remove", 1, "A", time_after_start(0), None, True, 3),
        ("split", 1, "A", time_after_start(0), time_after_start(2), False, 2),
        ("split", 2, "B", time_after_start(2), time_after_start(4), False, 1),
        ("split", 3, "A", time_after_start(4), None, True, 1),
    ]


def test_versions_continue_across_batches_for_skewed_and_unskewed_players(
    spark, tmp_path
):
    regions = ["A", None, "A", "B", "B", None, "A"]
    events = [
        session("guest", time_after_start(minutes=2 * n), region=regions[n % 7])
        for n in range(200)
    ]
    events += [
        session(
            f"p{n}",
            time_after_start(minutes=step // 2 * 100),
            region=regions[(n + step) % 7],
        )
        for n in range(200)
        for step in range(7)
    ]
    add_file(tmp_path, "player_events", events)
    initial = [
        row
        for row in events
        if row["event_ts"] < time_after_start(minutes=250) or row["event_seq"] % 2
    ]
    loader = PlayerHistoryLoader(spark, str(tmp_path / "history"))
    loader.load(0, build_event_log(spark, *initial))
    loader.load(1, build_event_log(spark, *events))
    assert_matches_sql(loader.read(), load_sql("player_versions"), tmp_path)


def test_versioning_unskewed_players_uses_one_shuffle(spark, tmp_path, as_if_large):
    events = build_event_log(
        spark,
        *[
            session(f"p{n}", time_after_start(day))
            for n in range(200)
            for day in (0, 1)
        ],
    )
    with recorded_plans(spark) as plans:
        PlayerHistoryLoader(spark, str(tmp_path)).load(0, events)
    shuffles = re.findall(r"\) Exchange\nInput (.*\btime#.*)", "\n".join(plans))
    assert len(set(shuffles)) == 1


def test_backfill_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, tmp_path, crash
):
    def build_uploads(*names):
        contents = {
            "early": "b,session_start,,2025-01-04 00:00:00,30,\n" * 2
            + "b,purchase,,soon,,1\n",
            "late": "a,session_start,,2025-01-07 00:00:00,,\nb,quit_game,,2025-01-09 00:00:00,,",
        }
        records = [
            {"file_name": name, "content": HEADER + contents[name]} for name in names
        ]
        return table(spark, "event_files", records)

    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    games = dim_games(spark, awkward_dir)
    title = rows(games.dropna(subset="game_name"), "game_name")[0][0]
    initial = [
        session("b", time_after_start(), 90, game=title),
        purchase("a", time_after_start(), 2.5),
    ]
    warehouse.start(build_event_log(spark, *initial), games)
    crash(warehouse.add, build_uploads("early", "late"))
    assert warehouse.read_all()["fact_sessions"].count() == 1
    assert warehouse.add(build_uploads("early")) and warehouse.add(
        build_uploads("early", "late")
    )
    assert not warehouse.add(build_uploads("late"))

    assert rows(warehouse.daily_totals()) == [
        (time_after_start(-2).date(), 2, 2, 1, 0, 1.0, 1, 1, 0.0),
        (time_after_start(-1).date(), 0, 0, 0, 0, None, 0, 0, 0.0),
        (time_after_start(0).date(), 1, 0, 1, 1, 1.5, 0, 0, 0.0),
        (time_after_start(1).date(), 1, 1, 1, 0, None, 1, 0, 2.5),
    ]
    tables = warehouse.read_all()
    keys = rows(tables["fact_sessions"], "session_key", "player_key")
    assert keys == [(1, 1), (2, 1), (3, 1), (4, 2)]
    assert rows(tables["quarantine"], "file_name", "line_no") == [("early", 4)]
    uploaded = [session("b", time_after_start(-2), 30)] * 2
    uploaded += [
        session("a", time_after_start(1), None),
        event("quit_game", "b", time_after_start(3)),
    ]
    rebuilt = players.dim_players(build_event_log(spark, *initial, *uploaded))
    assert rows(tables["dim_players"].drop("player_key")) == rows(
        rebuilt.drop("player_key")
    )
    assert rows(tables["dim_date"]) == rows(facts.dim_date(tables["fact_sessions"]))


def test_cleaned_log_is_valid_input_and_cleaning_is_idempotent(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    clean_dir = str(tmp_path / "clean")
    events = [session("p", time_after_start(), game=" ELM\xa0", platform="pc")] * 3
    events += [event(" Purchase", "p", time_after_start(), platform="PC", region=" ")]
    events += [event("ping", "p", time_after_start(), platform="PC")]
    add_file(raw_dir, "player_events", events)
    add_file(raw_dir, "game_catalog", [{"game_id": 1, "name": "Elm: Part Two"}])
    cli.main(["clean", str(raw_dir), clean_dir])

    cleaned = scan_events(spark, clean_dir)
    assert rows(cleaned, "event_type", "game", "platform", "region") == [
        ("purchase", None, "PC", None),
        ("session_start", "Elm: Part Two", "PC", None),
    ]
    assert rows(
        spark.read.parquet(f"{clean_dir}/quarantined_events"), "event_type"
    ) == [("ping",)]
    assert rows(spark.read.parquet(f"{clean_dir}/cleaning_report")) == [
        (3, 1, 1, 1, 1, 0, 1, 2)
    ]
    recleaned = clean_events(cleaned, read_input(spark, str(raw_dir), "game_catalog"))
    assert rows(recleaned, "repaired") == [([],), ([],)]
    with pytest.raises(ValueError, match="replace the raw one"):
        cli.main(["clean", clean_dir, f"{clean_dir}/"])
