"""Small synthetic input tables with many edge cases.

They cover ties, duplicates, nulls, NaN, empty strings, fractional values, late and early arrivals,
a hot key, a month of inactivity, and timestamps around a DST transition.
"""

import json
import random
from datetime import datetime, timedelta
from functools import cache

from tests.support import NAN

TITLES = [
    "Ash",
    "ash",
    " Ash\t",
    "Bog: Deep",
    'Cog, the "Big"',
    "Dün\n🎲",
    "Elm",
    "Fen",
    "",
    None,
]


@cache
def tables() -> dict[str, list[dict]]:
    """Return the records of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "player_events": _generate_events(rng),
        "experiment_assignments": _generate_assignments(rng),
        "game_catalog": _build_catalog(),
        "store_stats": _store(),
        "fallback_catalog": [{"game_id": 900, "name": "Elm"}],
        "fallback_store_stats": [{"app_id": 900, "name": "Elm"}],
        "catalog_responses": _generate_catalog_responses(rng),
        "store_responses": _generate_store_responses(rng),
    }


def build_arrival_batches() -> list[list[dict]]:
    """Split events into three batches by arrival time, delaying every sixth to the last batch."""
    events = sorted(tables()["player_events"], key=lambda event: event["received_at"])
    delayed = events[::6]
    on_time = [event for i, event in enumerate(events) if i % 6]
    return [on_time[:280], on_time[280:580], on_time[580:] + delayed]


def _random_timestamp(rng: random.Random) -> datetime:
    start_date = rng.choice([datetime(2024, 12, 23), datetime(2025, 3, 2)])
    return start_date + timedelta(
        days=rng.choice([0, 1, 2, 6, 7, 7, 7, 8, 14, 21]),
        minutes=rng.choice([0, 30, 90, 120, 150, 180, 360, 1410, 1439]),
        microseconds=rng.choice([0, 0, 0, 1]),
    )


def _random_player_id(rng: random.Random) -> str | None:
    return rng.choice(
        ["guest"] * 20 + [None, None, "", "Ω"] + [f"p{n}" for n in range(36)]
    )


def _generate_events(rng: random.Random) -> list[dict]:
    event_types = ["session_start"] * 14 + ["purchase"] * 4 + ["achievement"] * 2
    event_types += ["quit_game", "session_end", "Purchase", None]
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 24, 25, 24 * 30, -2)]
    durations = [30, 30, 60, 15, 0.25, 2000, 0, -1, NAN, None]
    events = []
    for i in range(700):
        event_ts = _random_timestamp(rng)
        events.append(
            {
                "event_seq": (i * 7919) % 1009 - 300,
                "player_id": _random_player_id(rng) if i % 25 else f"once{i}",
                "event_type": rng.choice(event_types),
                "game": rng.choice(TITLES + [f"Indie {i % 9}"]),
                "platform": rng.choice(["Desk", "desk", "Pad", None]),
                "region": rng.choice(["North", "North", "Île", "", None]),
                "player_type": rng.choice(
                    ["casual", "regular", "hardcore", "Hardcore", None]
                ),
                "event_ts": event_ts,
                "session_duration_mins": rng.choice(durations),
                "amount_usd": rng.choice([2.49, 10, 0, -2.49, NAN, None]),
                "is_churned": rng.choice([True, False, None]),
                "received_at": event_ts + rng.choice(delays),
            }
        )
    return events + rng.sample(events, 60) + events[5:6] * 40


def _generate_assignments(rng: random.Random) -> list[dict]:
    assignments = [
        {
            "assignment_id": assignment_id,
            "experiment": rng.choice(["lobby", "bonus"]),
            "player_id": _random_player_id(rng) or "absent",
            "arm": rng.choice(
                ["control", "treatment", "control", "treatment", "holdout"]
            ),
            "assigned_at": _random_timestamp(rng),
        }
        for assignment_id in range(120)
    ]
    single_arm = {"experiment": "pilot", "player_id": "p1", "arm": "treatment"}
    without_events = {"experiment": "ghost", "player_id": "absent", "arm": "holdout"}
    for assignment_id, extra in enumerate([single_arm, without_events], start=500):
        assignments.append(
            {
                **extra,
                "assignment_id": assignment_id,
                "assigned_at": datetime(2024, 1, 1),
            }
        )
    return assignments + assignments[:10]


def _build_catalog() -> list[dict]:
    columns = (
        "game_id",
        "name",
        "released",
        "rating",
        "metacritic",
        "genres",
        "esrb_rating",
    )
    games = [
        (9, "Ash", "2020-02-29", 4.125, 97.9, " Puzzle ,Party,Puzzle", "Teen"),
        (3, "Ash", "2021-02-29", NAN, NAN, "Racing,,racing", ""),
        (4, "Bog: Deep", "TBA", None, None, ",Racing", None),
        (5, 'Cog, the "Big"', "2020-1-1", 2.675, -1.5, "", "Teen"),
        (6, "Dün\n🎲", "", 0.0, 0.0, None, "Teen"),
        (7, "ELM", None, 1.0, 1.0, " , ", "Teen"),
        (8, None, None, 1.0, 1.0, "Party", "Teen"),
        *[(20 + n, f"Indie {n}", None, 3.0, 50.0, "Party", "Teen") for n in range(9)],
    ]
    return [dict(zip(columns, game)) for game in games]


def _store() -> list[dict]:
    columns = ("app_id", "name", "positive_reviews", "negative_reviews", "price_usd")
    apps = [
        (2, "\u00a0ASH\n", 1, 2, 9.995),
        (1, "ash", 0, 0, NAN),
        (3, "DÜN\n🎲", None, 4, None),
        (4, "fen ", 5, 0, 1.0),
        (5, None, 1, 1, 1.0),
    ]
    return [dict(zip(columns, app)) for app in apps]


def _build_response(rng: random.Random, index: int, body: dict) -> dict:
    payload = json.dumps(
        {key: value for key, value in body.items() if rng.random() < 0.8}
    )
    return {
        "response_id": (index * 37) % 101,
        "fetched_at": datetime(2025, 3, 9, rng.randrange(4)),
        "http_status": rng.choice([200] * 6 + [404, None]),
        "body": rng.choice([payload] * 8 + [payload[:-1], "[]", "null", "", None]),
    }


def _generate_catalog_responses(rng: random.Random) -> list[dict]:
    responses = []
    for i in range(80):
        game_id = rng.randrange(1, 8)
        body = {
            "id": game_id,
            "name": rng.choice(TITLES),
            "rating": rng.choice([i / 4, 3, None]),
            "genres": rng.choice(
                [[], [{"name": "A"}, {"name": ""}], [{"id": 1}], None]
            ),
            "platforms": [{"platform": {"name": "Desk"}}],
            "esrb_rating": rng.choice([{"name": "Teen"}, {}, None]),
        }
        responses.append({**_build_response(rng, i, body), "slug": f"game-{game_id}"})
    return responses


def _generate_store_responses(rng: random.Random) -> list[dict]:
    responses = []
    for i in range(80):
        body = {
            "name": rng.choice(TITLES),
            "owners": rng.choice(["1 .. 2", None]),
            "positive": rng.choice([i, None, "many"]),
            "price": rng.choice([2999, "689", 0, 12.5, None, "free"]),
        }
        request_fields = {"app_id": rng.randrange(3, 9), "requested_name": "Asked"}
        responses.append({**_build_response(rng, i, body), **request_fields})
    return responses
