"""Audience overlap between games.

The game co-occurrence matrix is the product of the player-by-game matrix's transpose with the
matrix. A self-join on player would emit every pair of a player's games, and a shared account plays
nearly the whole catalog. The product is therefore built from "stripes" (Lin and Dyer,
Data-Intensive Text Processing with MapReduce, section 3.2). Each task pre-aggregates its player
libraries, however large, into one stripe per block of games: their co-occurrence counts with every
other game that the task has seen. This keeps popular games and players with large libraries from
skewing the number of shuffled rows.

One task per block then sums its rows of the matrix and keeps each game's most similar games. No
accounts are excluded, and memory use is linear in the size of the catalog.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size, struct

from playtally.operators.events import filter_signed_in
from playtally.operators.ordering import surrogate_keys
from playtally.operators.skew import lookup_join
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

# ``shared`` is a row-major count matrix: a row per game in ``partners``, a column per block game.
_STRIPES_SCHEMA = (
    "block long, partners array<long>, audiences array<long>, shared array<int>"
)
_OVERLAPS_SCHEMA = (
    "game_no long, overlap_rank int, other_no long, shared_players long, jaccard double"
)

_MAX_GAMES_PER_BLOCK = 8
# Bytes of library data that a task buffers before aggregating them into one set of stripes.
_BYTES_PER_STEP = 16 << 20


def audience_overlap(sessions: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return each catalog game's top ``k`` games by exact Jaccard similarity of their players."""
    titles = catalog.select(col("name").alias("game")).distinct()
    plays = filter_signed_in(sessions).select("player_id", "game")
    player_games = materialize(lookup_join(plays, titles, "game", "inner").distinct())
    # Surrogate keys are assigned in name order, so comparing keys breaks ties by name.
    games = surrogate_keys(
        player_games.groupBy("game").agg(count("*").alias("audience")),
        ["game"],
        "game_no",
    )
    # A library contains each catalog game at most once, however many sessions the account has.
    libraries = (
        lookup_join(player_games, games, "game", "inner")
        .groupBy("player_id")
        .agg(collect_list(struct("game_no", "audience")).alias("library"))
        .select("library")
    )
    num_games = games.count()
    width = min(
        num_games // shuffle_partitions(sessions.sparkSession) + 1, _MAX_GAMES_PER_BLOCK
    )
    overlaps = (
        libraries.filter(size("library") > 1)
        .mapInArrow(partial(_count_cooccurrences, width=width), _STRIPES_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_select_top_k_similar, width=width, last_game=num_games, k=k),
            _OVERLAPS_SCHEMA,
        )
    )
    return (
        overlaps.join(games.select("game_no", "game"), "game_no")
        .join(games.selectExpr("game_no AS other_no", "game AS other_game"), "other_no")
        .select("game", "overlap_rank", "other_game", "shared_players", "jaccard")
    )


def _count_cooccurrences(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch["library"])
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_STEP:
            yield from _build_stripes(pa.concat_arrays(buffer), width)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _build_stripes(pa.concat_arrays(buffer), width)


def _build_stripes(libraries: pa.ListArray, width: int) -> Iterator[pa.RecordBatch]:
    """Count game co-occurrences in ``libraries`` and yield one stripe per block of games."""
    entries = libraries.flatten()
    game_ids, first_indices, game_indices = np.unique(
        entries.field("game_no").to_numpy(), return_index=True, return_inverse=True
    )
    audience_sizes = entries.field("audience").to_numpy()[first_indices]
    encoded_libraries = pa.ListArray.from_arrays(libraries.offsets, game_indices)
    library_indices = libraries.value_parent_indices().to_numpy()[
        np.argsort(game_indices)
    ]
    libraries_by_game = np.split(library_indices, np.cumsum(np.bincount(game_indices)))

    for block, games in groupby(
        zip(game_ids, libraries_by_game), key=lambda game: game[0] // width
    ):
        cooccurrences = {
            game_id
            % width: np.unique(
                encoded_libraries.take(indices).flatten().to_numpy(), return_counts=True
            )
            for game_id, indices in games
        }
        neighbours = np.unique(
            np.concatenate(
                [game_neighbours for game_neighbours, _ in cooccurrences.values()]
            )
        )
        shared_counts = np.zeros((len(neighbours), width), np.int32)
        for column, (game_neighbours, counts) in cooccurrences.items():
            shared_counts[np.searchsorted(neighbours, game_neighbours), column] = counts
        stripe = (
            block,
            game_ids[neighbours],
            audience_sizes[neighbours],
            shared_counts.ravel(),
        )
        yield _to_batch([stripe], ["block", "partners", "audiences", "shared"])


def _select_top_k_similar(
    batches: Iterable[pa.RecordBatch], width: int, last_game: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Sum each block's stripes and keep each game's top ``k``. Input must be sorted by block."""
    slices = (
        (block, batch.filter(pc.equal(batch["block"], block)))
        for batch in batches
        for block in batch["block"].unique().to_pylist()
    )
    audience_sizes = np.zeros(last_game + 1, np.int64)
    for block, block_slices in groupby(slices, itemgetter(0)):
        cooccurrences = np.zeros((last_game + 1, width), np.int64)
        for _, stripes in block_slices:
            neighbours, neighbour_sizes, counts = (
                c.flatten().to_numpy() for c in stripes.columns[1:]
            )
            np.add.at(
                cooccurrences, neighbours, counts.reshape(-1, width).astype(np.int64)
            )
            audience_sizes[neighbours] = neighbour_sizes

        overlaps = []
        for game_id, counts in enumerate(cooccurrences.T, start=block * width):
            other_ids = np.setdiff1d(
                np.flatnonzero(counts), [game_id], assume_unique=True
            )
            if len(other_ids):
                jaccard = counts[other_ids] / (
                    audience_sizes[game_id]
                    + audience_sizes[other_ids]
                    - counts[other_ids]
                )
                for rank, index in enumerate(
                    np.argsort(-jaccard, kind="stable")[:k], start=1
                ):
                    other_id = other_ids[index]
                    overlaps.append(
                        (
                            game_id,
                            np.int32(rank),
                            other_id,
                            counts[other_id],
                            jaccard[index],
                        )
                    )
        yield _to_batch(
            overlaps,
            ["game_no", "overlap_rank", "other_no", "shared_players", "jaccard"],
        )


def _to_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)
