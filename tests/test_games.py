"""Tests comparing title suggestions and audience overlap with brute-force results."""

import random

import pyarrow as pa
import pytest

from playtally.operators import audience, titles
from playtally.operators.events import sessions
from playtally.queries.games import title_match_suggestions
from playtally.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    time_after_start,
    data_dir,
    build_event_log,
    rows,
    run_sql,
    session,
    settings,
    table,
)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        diagonal, costs[0] = costs[0], i
        for j, y in enumerate(b, start=1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (x != y)
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    left, right = (
        {"".join(rng.choices("aé🎲", k=rng.randrange(10))) for _ in range(150)}
        for _ in range(2)
    )
    actual = titles.edit_distance_join(
        create_local_dataframe(spark, zip(left), "title string"),
        create_local_dataframe(spark, zip(right), "spelling string"),
        max_edits,
    )
    all_pairs = {(a, b, edit_distance(a, b)) for a in left for b in right}
    assert set(rows(actual)) == {pair for pair in all_pairs if pair[2] <= max_edits}


def test_suggestions_for_generated_titles_match_brute_force(spark):
    folder = data_dir("sf0.001")
    catalog = run_sql(
        "SELECT game_id, name FROM game_catalog WHERE name IS NOT NULL", folder
    )[1]
    event_counts = run_sql(
        "SELECT game, count(*) FROM player_events GROUP BY game", folder
    )[1]
    known_titles = {None, *(name for _, name in catalog)}
    spellings = [
        (spelling, set(spelling), game_id, name)
        for game_id, name in catalog
        for spelling in {name.lower().strip(), name.lower().strip().split(":")[0]}
    ]
    expected = []
    for game, count in [row for row in event_counts if row[0] not in known_titles]:
        title = game.lower().strip()
        title_chars = set(title)
        # Prune candidates: two edits change the length by at most 2 and add at most 2 characters.
        candidates = [
            (edit_distance(title, spelling), game_id, name)
            for spelling, spelling_chars, game_id, name in spellings
            if abs(len(spelling) - len(title)) <= 2
            and len(title_chars - spelling_chars) <= 2
        ]
        distance, *best_match = min(candidates, default=(3,))
        expected.append(
            (game, count, *((*best_match, distance) if distance <= 2 else [None] * 3))
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(title_match_suggestions(spark, folder).collect(), expected)


def test_suggestions_rank_by_edit_distance_then_game_id(spark):
    names = {5: "Bog: Deep", 4: "bogs", 7: "BOG", 1: None}
    catalog = table(
        spark, "game_catalog", [{"game_id": n, "name": v} for n, v in names.items()]
    )
    raw_titles = [" bog\n", "BOG", "x" * 5000, None]
    events = build_event_log(
        spark, *[session("p", time_after_start(), game=game) for game in raw_titles]
    )
    assert rows(titles.suggest_matches(events, catalog)) == [
        (" bog\n", 1, 5, "Bog: Deep", 0),
        ("x" * 5000, 1, None, None, None),
    ]


def test_audience_overlap_is_exact_across_small_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(audience, "_BYTES_PER_STEP", 200)
    rng = random.Random(5)
    names = [f"{letter} game" for letter in "abcdefghijklmnÖ🎲Z"]
    libraries = {f"p{n}": rng.sample(names, rng.randint(1, 4)) for n in range(150)}
    libraries |= {"guest": names, "loner": ["solo"]}
    events = [
        session(p, time_after_start(), game=game)
        for p, library in libraries.items()
        for game in library
    ]
    catalog = table(
        spark, "game_catalog", [{"name": name} for name in [*names, "solo"] * 2]
    )

    audiences = {
        name: {p for p, library in libraries.items() if name in library}
        for name in names
    }
    expected = []
    for name, players in audiences.items():
        scored = [
            (
                o,
                len(players & audiences[o]),
                len(players & audiences[o]) / len(players | audiences[o]),
            )
            for o in names
        ]
        ranked = sorted(
            (row for row in scored if row[0] != name), key=lambda row: (-row[2], row[0])
        )
        expected += [
            (name, rank, *row) for rank, row in enumerate(ranked[:10], start=1)
        ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = audience.audience_overlap(
            sessions(build_event_log(spark, *events, *events[:9])), catalog
        )
        assert_same_rows(actual.collect(), expected)


def test_count_cooccurrences_emits_one_row_per_block_for_large_libraries():
    library = [{"game_no": game_no, "audience": 300} for game_no in range(200)]
    batch = pa.record_batch({"library": [library] * 300})
    counts = pa.Table.from_batches(
        audience._count_cooccurrences([batch], width=8)
    ).to_pydict()
    assert counts["block"] == list(range(25))
    assert counts["shared"] == [[300] * 200 * 8] * 25
