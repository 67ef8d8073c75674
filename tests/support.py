"""Helpers for building small synthetic tables and comparing query results."""

import itertools
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.queries.sql import with_dependencies

NAN = float("nan")
# A Monday.
START = datetime(2025, 1, 6)

# Make Spark plan queries on small tables as it would on large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_event_numbers = itertools.count(1)


def data_dir(scale: str) -> str:
    """Return the directory of generated input tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def time_after_start(days: float = 0, hours: float = 0, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, hours=hours, minutes=minutes)


def event(
    event_type: str | None, player: str | None, time: datetime, **fields: Any
) -> dict:
    """Build an event record with the next sequence number and no ingestion delay."""
    return {
        "event_seq": next(_event_numbers),
        "player_id": player,
        "event_type": event_type,
        "event_ts": time,
        "received_at": time,
        **fields,
    }


def session(
    player: str | None, time: datetime, minutes: float | None = 10, **fields: Any
) -> dict:
    """Build a session start event."""
    return event("session_start", player, time, session_duration_mins=minutes, **fields)


def purchase(
    player: str | None, time: datetime, amount: float | None = 1.0, **fields: Any
) -> dict:
    """Build a purchase event."""
    return event("purchase", player, time, amount_usd=amount, **fields)


def build_arrow_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing fields with null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.INPUT_SCHEMAS[name]))
    return pa.Table.from_pylist(list(records), schema)


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the named input schema."""
    return spark.createDataFrame(
        build_arrow_table(name, records), schemas.INPUT_SCHEMAS[name]
    )


def build_event_log(spark: SparkSession, *events: Mapping[str, Any]) -> DataFrame:
    """Build a ``player_events`` DataFrame from the given events."""
    return table(spark, "player_events", events)


def add_file(input_dir: Path, name: str, records: Iterable[Mapping[str, Any]]) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target = table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(build_arrow_table(name, records), temp_path)
    temp_path.rename(target)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def run_sql(sql: str, input_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``input_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        result = connection.sql(with_dependencies(sql))
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_sql(sql, input_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = _sort_rows(map(tuple, actual)), _sort_rows(map(tuple, expected))
    diffs = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not diffs
    ), f"{len(diffs)} rows differ; the first is {diffs[0][0]}, not {diffs[0][1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that, on exit, holds the physical plan of each write or collect in the block.

    Jobs are tagged with a unique description to exclude those from other threads.
    """
    job_description, plans = uuid.uuid4().hex, []
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription(job_description)
    start_ms = spark._jvm.System.currentTimeMillis()
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (run := executions.next()).submissionTime() > start_ms - 5000
    ):
        if run.description() == job_description:
            plans.append(run.physicalPlanDescription())
    assert plans, "nothing was run"


def make_failing_ledger_writer(write_json: Callable) -> Callable:
    """Wrap ``write_json`` so a load writes all its tables but fails to write its ledger entry."""
    return lambda spark, path, text: (
        1 / 0 if "/loaded/" in path else write_json(spark, path, text)
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if isinstance(value, (tuple, list)):
            return (True, [sort_key(item) for item in value])
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(tuples, key=sort_key)


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
