"""Tests for the four CLI pipeline stages, the restartable refresh and warehouse SQL queries."""

import csv
import json

import numpy as np
import pandas as pd
import pytest

from playtally import cli, schemas
from playtally.plans import analysis, figures, refresh
from playtally.plans.warehouse import (
    WarehouseValidationError,
    build_warehouse,
    run_warehouse,
    validate_warehouse,
)
from playtally.queries.sql import load_sql
from playtally.sources.inputs import scan_events
from playtally.sources.results import Figures, Results
from playtally.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    time_after_start,
    recorded_plans,
    rows,
    session,
)


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory):
    """Return the output directory of a refresh that was resumed after its second stage failed."""
    output_dir = tmp_path_factory.mktemp("refreshed")
    command = ["refresh", awkward_dir, str(output_dir), "--run-id", "first"]

    def make_failing_stage(name):
        return refresh.STAGES[name]._replace(run=lambda *_: 1 / 0)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(refresh.STAGES, "analysis", make_failing_stage("analysis"))
        cli.main(command)
    assert not (output_dir / "figures").exists()
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(refresh.STAGES, "warehouse", make_failing_stage("warehouse"))
        cli.main(command)
    return output_dir


@pytest.fixture(scope="module")
def warehouse(spark, refreshed):
    return Warehouse(spark, str(refreshed / "warehouse"))


@pytest.fixture(scope="module")
def results(spark, refreshed):
    return Results(spark, str(refreshed / "analysis"))


def read_records_in_file_order(folder):
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            yield from csv.DictReader(csv_file)


def test_new_run_id_restarts_and_discards_incomplete_run(spark, tmp_path, monkeypatch):
    started = []
    for name, stage in refresh.STAGES.items():
        stub_stage = stage._replace(run=lambda *_, name=name: started.append(name))
        monkeypatch.setitem(refresh.STAGES, name, stub_stage)
    monkeypatch.setattr(refresh, "row_counts", lambda *_: spark.range(1))
    for run_id, last_stage in [("a", "analysis"), ("b", "warehouse"), ("a", "figures")]:
        refresh.run_refresh(spark, "unused", str(tmp_path), run_id, last_stage)
    assert started == [
        "warehouse",
        "analysis",
        "warehouse",
        "warehouse",
        "analysis",
        "figures",
    ]


def test_report_files_preserve_sort_order(refreshed):
    def read_column(table, name):
        return [
            record[name]
            for record in read_records_in_file_order(refreshed / "analysis" / table)
        ]

    assert read_column("eda_dau", "date") == sorted(read_column("eda_dau", "date"))
    player_counts = list(map(int, read_column("eda_game_engagement", "unique_players")))
    assert player_counts == sorted(player_counts, reverse=True)


def test_story_kpis_match_reports(spark, refreshed, results):
    daily, games, player_types, hourly, regional, profiles = (
        results.read(name).toPandas()
        for name in (*list(schemas.RESULT_SCHEMAS)[:5], "segmentation_profiles")
    )

    def get_top_row(report, metric, tiebreaker):
        return report.sort_values([metric, tiebreaker], ascending=[False, True]).iloc[0]

    top_game = get_top_row(games, "unique_players", "game_name")
    expected = (
        player_types["players"].sum(),
        player_types.set_index("player_type")["share_pct"]["hardcore"],
        daily["sessions"].sum(),
        daily["dau"].max(),
        np.mean(
            [
                daily.sort_values("date")["dau"][: n + 1][-7:].mean()
                for n in range(len(daily))
            ]
        ),
        daily["avg_duration_mins"].mean(),
        get_top_row(hourly, "sessions", "hour")["hour"],
        *top_game[["game_name", "unique_players", "avg_session_mins"]],
        *get_top_row(regional, "avg_session_mins", "region")[
            ["region", "avg_session_mins"]
        ],
        profiles["is_churned"].mean() * 100,
        profiles.set_index("segment_label")["days_active"]["At-risk players"],
    )
    story_kpis = Figures(spark, str(refreshed / "figures")).read("story_kpis")
    assert_same_rows(story_kpis.collect(), [expected])


def test_no_trial_effect_flag_preserves_original_durations(
    spark, awkward_dir, warehouse, tmp_path
):
    cli.main(
        [
            "analysis",
            warehouse.path,
            str(tmp_path),
            "--no-trial-effect",
            "--only",
            "ab-test",
        ]
    )
    assert {table.name for table in tmp_path.iterdir()} == {
        "ab_test_results",
        "ab_test_groups",
    }
    groups = Results(spark, str(tmp_path)).read("ab_test_groups")
    assert_matches_sql(groups, load_sql("untreated_arm_summary"), awkward_dir)


def test_warehouse_query_preserves_sort_order(warehouse):
    sql = """
        WITH busy AS (SELECT * FROM dim_players WHERE player_id != '{braces}') -- a comment
        SELECT player_key FROM busy ORDER BY player_key DESC;"""
    keys = [key for (key,) in warehouse.query(sql).collect()]
    assert keys == list(range(warehouse.read("dim_players").count(), 0, -1))


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE dim_games",
        "INSERT INTO dim_date SELECT * FROM dim_date",
        "WITH d AS (SELECT * FROM dim_date) INSERT INTO dim_date SELECT * FROM d",
        "INSERT OVERWRITE DIRECTORY '{path}/dim_date' USING parquet SELECT 1 AS a",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{path}/dim_date' USING parquet (SELECT 1",
        "SELECT 1; DELETE FROM dim_date",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_warehouse_query_rejects_non_select_statements(warehouse, statement):
    files_before = warehouse.read("dim_date").inputFiles()
    with pytest.raises(ValueError, match="read-only"):
        warehouse.query(statement.format(path=warehouse.path))
    assert warehouse.read("dim_date").inputFiles() == files_before


def test_validation_detects_missing_sessions(spark, awkward_dir, warehouse):
    events = scan_events(spark, awkward_dir)
    with pytest.raises(WarehouseValidationError):
        validate_warehouse(warehouse.read_all(), events.union(events))


def test_stages_fail_on_missing_input(spark, tmp_path):
    for stage in (run_warehouse, analysis.run_analysis, figures.run_figures):
        with pytest.raises(FileNotFoundError):
            stage(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rebuild_with_fallback_catalogs_overwrites_existing_data(spark, tmp_path):
    for day in (0, 1):
        folder = tmp_path / f"day{day}"
        add_file(
            folder, "player_events", [session("p", time_after_start(day), game="Elm")]
        )
        add_file(folder, "game_catalog", [])
        for name in ("fallback_catalog", "fallback_store_stats"):
            add_file(folder, name, awkward.tables()[name])
        rebuilt = build_warehouse(spark, str(folder), str(tmp_path / "warehouse"))
    assert rows(rebuilt.read("fact_sessions"), "date", "game_key") == [
        (time_after_start(1).date(), 1)
    ]


def test_ingest_feeds_warehouse_and_can_skip_catalog_refresh(
    spark, awkward_dir, tmp_path
):
    raw_dir = tmp_path / "raw"
    cli.main(["ingest", awkward_dir, str(raw_dir)])
    files_before = {
        name: set((raw_dir / name).iterdir())
        for name in ("game_catalog", "player_events")
    }
    cli.main(["ingest", awkward_dir, str(raw_dir), "--keep-catalogs"])
    assert set((raw_dir / "game_catalog").iterdir()) == files_before["game_catalog"]
    assert set((raw_dir / "player_events").iterdir()) != files_before["player_events"]

    timestamps = [
        record["event_ts"]
        for record in read_records_in_file_order(raw_dir / "player_events")
    ]
    assert pd.Series(timestamps).is_monotonic_increasing
    reasons = {
        r["skip_reason"]
        for r in read_records_in_file_order(raw_dir / "skipped/store_responses")
    }
    assert reasons == {"http_404", "no_response", "malformed_body", "bad_price"}

    with recorded_plans(spark) as plans:
        totals = run_warehouse(spark, str(raw_dir), str(tmp_path / "warehouse")).first()
    assert (
        sum(
            f"{raw_dir}/player_events]" in plan and "Scan csv" in plan for plan in plans
        )
        == 1
    )
    event_types = [event["event_type"] for event in awkward.tables()["player_events"]]
    assert totals.sessions == event_types.count("session_start")


def test_named_query_result_can_be_saved(spark, awkward_dir, tmp_path, capsys):
    cli.main(["query", "hourly_pattern", awkward_dir, "--save", str(tmp_path)])
    saved = spark.read.parquet(str(tmp_path / "hourly_pattern"))
    assert_matches_sql(saved, load_sql("hourly_pattern"), awkward_dir)
    assert "hour_label" in capsys.readouterr().out
