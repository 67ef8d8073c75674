"""Track player inactivity periods in a stream, using Spark's state store.

The state for a player is their first quit time and their activity intervals, which are split at
each inactivity period. Its size is bounded by the time range covered. Each group passed to Python
costs Spark milliseconds, so players are hashed into shards that are updated as a unit, and a batch
touches only the shards of its players. Tasks pre-aggregate events before the shuffle, so even a
hot key such as a shared account shuffles few rows.
"""

from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playtally.functions.times import time_bucket
from playtally.operators.events import QUIT_GAME, SESSION_START, is_event

INACTIVITY_THRESHOLD = timedelta(days=14)
# Number of state shards. Existing checkpoints depend on this value.
SHARDS = 8192

# Timestamps are passed to Python as epoch microseconds to avoid time zone conversion.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_TICK = "INTERVAL '0.000001' SECOND"
_INACTIVITY_THRESHOLD_MICROS = INACTIVITY_THRESHOLD // timedelta(microseconds=1)
_MAX_TIMESTAMP = 2**63 - 1

_EVENT_BOUNDS_SCHEMA = "player_id string, quits boolean, time_min long, time_max long"
_STATE_SCHEMA = """
    players array<string>, quit_at array<long>, owners array<long>, firsts array<long>,
    lasts array<long>"""
_CHANGE_SCHEMA = (
    "player_id string, since long, until long, had_quit boolean, deleted boolean"
)


class _ActivityIntervals(NamedTuple):
    """Activity intervals as parallel arrays. ``owners`` indexes into the shard's player list."""

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def stream_inactivity_changes(events: DataFrame) -> DataFrame:
    """Return the inactivity periods each micro-batch inserts, updates or retracts (``deleted``).

    An inactivity period is a gap longer than ``INACTIVITY_THRESHOLD`` between a player's sessions,
    or the open-ended gap after their last session. A null ``player_id`` represents all events in
    the log, so its last period starts at the maximum event time.
    """
    bucketed_events = events.select(
        when(is_event(SESSION_START, QUIT_GAME), col("player_id")).alias("player_id"),
        is_event(QUIT_GAME).alias("quits"),
        time_bucket(col("event_ts"), INACTIVITY_THRESHOLD).alias("slot"),
        expr(f"(event_ts - {_EPOCH}) DIV {_TICK} AS time"),
    )
    return (
        bucketed_events.mapInArrow(_aggregate_event_bounds, _EVENT_BOUNDS_SCHEMA)
        .withColumn("shard", pmod(xxhash64("player_id"), lit(SHARDS)))
        .groupBy("shard")
        .applyInPandasWithState(
            _update_shard_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("silent_since", expr(f"{_EPOCH} + {_TICK} * since"))
        .withColumn("alert_at", col("silent_since") + lit(INACTIVITY_THRESHOLD))
        .withColumn(
            "returned_at", expr(f"{_EPOCH} + {_TICK} * nullif(until, {_MAX_TIMESTAMP})")
        )
        .drop("since", "until")
    )


def _aggregate_event_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield min and max event times per player and bucket. No inactivity gap fits in a bucket."""
    for batch in batches:
        events = pa.table(batch)
        global_events = {
            "player_id": pa.nulls(len(events), events["player_id"].type),
            "quits": pa.repeat(False, len(events)),
            "slot": events["slot"],
            "time": events["time"],
        }
        for table in (
            events.filter(events["player_id"].is_valid()),
            pa.table(global_events),
        ):
            grouped = table.group_by(["player_id", "quits", "slot"], use_threads=False)
            bounds = grouped.aggregate([("time", "min"), ("time", "max")])
            yield from bounds.drop_columns("slot").to_batches()


def _update_shard_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new event bounds into a shard's state and yield the inactivity periods that changed."""
    players, *state_arrays = state.getOption or [[]] * 5
    quit_at, *intervals = (np.array(values, dtype=np.int64) for values in state_arrays)
    intervals, index_by_player = _ActivityIntervals(*intervals), {
        player: idx for idx, player in enumerate(players)
    }
    old_gaps = _find_inactivity_gaps(intervals, quit_at)
    for bounds in batches:
        player_ids = bounds["player_id"].to_numpy(object, na_value=None)
        indices = np.array(
            [
                index_by_player.setdefault(player, len(index_by_player))
                for player in player_ids
            ],
            dtype=np.int64,
        )
        is_quit, starts, ends = (
            bounds[column].to_numpy() for column in ("quits", "time_min", "time_max")
        )
        quit_at = np.append(
            quit_at, np.full(len(index_by_player) - len(quit_at), _MAX_TIMESTAMP)
        )
        np.minimum.at(quit_at, indices[is_quit], starts[is_quit])
        intervals = _merge_intervals(
            intervals,
            _ActivityIntervals(indices[~is_quit], starts[~is_quit], ends[~is_quit]),
        )
    players = list(index_by_player)
    state.update((players, *(values.tolist() for values in (quit_at, *intervals))))
    new_gaps = _find_inactivity_gaps(intervals, quit_at)
    changes = [
        (players[player_idx], since, *gap, (player_idx, since) not in new_gaps)
        for (player_idx, since), gap in (old_gaps | new_gaps).items()
        if old_gaps.get((player_idx, since)) != new_gaps.get((player_idx, since))
    ]
    if changes:
        yield pd.DataFrame(
            changes, columns=["player_id", "since", "until", "had_quit", "deleted"]
        )


def _merge_intervals(
    existing: _ActivityIntervals, new: _ActivityIntervals
) -> _ActivityIntervals:
    """Sort each player's intervals and merge those at most ``INACTIVITY_THRESHOLD`` apart."""
    player_indices, all_starts, all_ends = map(np.concatenate, zip(existing, new))
    by_start = np.lexsort((all_starts, player_indices))
    player_indices, starts, ends = (
        player_indices[by_start],
        all_starts[by_start],
        all_ends[np.lexsort((all_ends, player_indices))],
    )
    within_threshold = starts[1:] - ends[:-1] <= _INACTIVITY_THRESHOLD_MICROS
    merge_idx = np.flatnonzero(
        within_threshold & (player_indices[1:] == player_indices[:-1])
    )
    return _ActivityIntervals(
        np.delete(player_indices, merge_idx),
        np.delete(starts, merge_idx + 1),
        np.delete(ends, merge_idx),
    )


def _find_inactivity_gaps(
    intervals: _ActivityIntervals, quit_at: np.ndarray
) -> dict[tuple[int, int], tuple[int, bool]]:
    """Map (player index, gap start) to (gap end, whether the player had quit by the alert time)."""
    player_indices, starts, ends = intervals
    next_starts = np.full(len(player_indices), _MAX_TIMESTAMP)
    next_starts[:-1] = np.where(
        player_indices[1:] == player_indices[:-1], starts[1:], _MAX_TIMESTAMP
    )
    had_quit = quit_at[player_indices] <= ends + _INACTIVITY_THRESHOLD_MICROS
    return dict(
        zip(
            zip(player_indices.tolist(), ends.tolist()),
            zip(next_starts.tolist(), had_quit.tolist()),
        )
    )
