"""Business rule tests for dimensions, the fact table and reports, using hand-checkable inputs."""

from datetime import date

from playtally.operators import engagement, facts, games, players
from playtally.operators.events import sessions
from tests.support import (
    NAN,
    time_after_start,
    event,
    build_event_log,
    purchase,
    rows,
    session,
    table,
)


def test_days_active_counts_elapsed_24_hour_periods(spark):
    events_df = build_event_log(
        spark,
        *[session("overnight", time_after_start(hours=hour)) for hour in (23, 25)],
        *[session("whole day", time_after_start(hours=hour)) for hour in (1, 25)],
    )
    assert rows(
        players.compute_player_totals(events_df), "player_id", "days_active"
    ) == [
        ("overnight", 1),
        ("whole day", 2),
    ]


def test_favourites_and_first_values_use_log_order_and_ignore_nulls(spark):
    game_regions = [(None, None)] * 3 + [("b", "X"), ("a", "W"), ("a", "W"), ("b", "W")]
    events_df = build_event_log(
        spark,
        *[session("p", time_after_start(), game=g, region=r) for g, r in game_regions],
    )
    columns = ("favorite_game", "favorite_platform", "region", "player_type")
    assert rows(players.dim_players(events_df), *columns) == [("b", None, "X", None)]


def test_dim_players_requires_session_and_derives_churn_from_quit_events(spark):
    events_df = build_event_log(
        spark,
        purchase("buyer", time_after_start()),
        event("quit_game", "buyer", time_after_start()),
        session("flagged", time_after_start(), NAN, is_churned=True, amount_usd=5.0),
        session("gone", time_after_start(1), 15.0),
        event("quit_game", "gone", time_after_start()),
        *[
            purchase("gone", time_after_start(), amount)
            for amount in (3.0, -1.0, NAN, None)
        ],
    )
    columns = (
        "player_key",
        "player_id",
        "total_playtime_mins",
        "avg_session_mins",
        "is_churned",
    )
    assert rows(
        players.dim_players(events_df), *columns, "total_purchases", "total_spent_usd"
    ) == [
        (1, "flagged", 0.0, None, False, 0, 0.0),
        (2, "gone", 15.0, 15.0, True, 4, 2.0),
    ]


def test_dimension_rounds_half_even_and_reports_round_half_up(spark):
    events_df = build_event_log(spark, session("p", time_after_start(), 15.0))
    assert rows(players.compute_player_totals(events_df), "total_playtime_hrs") == [
        (0.2,)
    ]
    assert rows(engagement.daily_active(sessions(events_df)), "total_hrs") == [(0.3,)]


def test_title_join_is_exact_and_logs_duplicates_without_fan_out(spark, caplog):
    catalog_df = table(
        spark, "game_catalog", [{"game_id": n, "name": "Ash"} for n in (9, 3)]
    )
    dim_games_df = games.dim_games(catalog_df, table(spark, "store_stats", []))
    events_df = build_event_log(
        spark,
        session(None, time_after_start(1), game="ash"),
        session("p", time_after_start(), game="Ash"),
    )
    fact_df = facts.fact_sessions(
        events_df, players.player_keys(events_df), dim_games_df
    )
    assert rows(fact_df, "session_key", "player_key", "game_key") == [
        (1, 1, 1),
        (2, None, None),
    ]
    assert "1 titles match several games" in caplog.text


def test_dim_date_has_no_gaps_and_rolling_mean_uses_row_based_window(spark):
    events_df = build_event_log(
        spark,
        session("a", time_after_start()),
        *[session(player, time_after_start(19)) for player in "ab"],
    )
    sessions_df = sessions(events_df)
    assert facts.dim_date(sessions_df).count() == 20
    assert rows(engagement.rolling_dau(engagement.daily_active(sessions_df))) == [
        (date(2025, 1, 6), "Jan 06", 1, 1.0),
        (date(2025, 1, 25), "Jan 25", 2, 1.5),
    ]
