"""Stage 2: build the star schema from the raw datasets."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import facts
from playtally.operators.events import sessions
from playtally.operators.games import dim_games
from playtally.operators.players import dim_players
from playtally.operators.summaries import combine_columns
from playtally.session import run_concurrently, create_local_dataframe
from playtally.sources.csv import export_csv
from playtally.sources.inputs import scan_events, scan_with_fallback
from playtally.sources.scratch import temporary_tables
from playtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DIMENSIONS = ("dim_games", "dim_players", "dim_date")


class WarehouseValidationError(RuntimeError):
    """Raised when the warehouse control totals do not reconcile."""


def run_warehouse(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild and validate the warehouse, export it to ``csv``, and return its control totals."""
    with temporary_tables(spark):
        events = scan_events(spark, input_dir)
        tables = _store_tables(events, input_dir, output_dir).read_all()
        totals = validate_warehouse(tables, events)
    export_tasks = [
        partial(export_csv, tables[name], f"{output_dir}/csv/{name}") for name in tables
    ]
    run_concurrently(spark, *export_tasks)
    return totals


def build_warehouse(spark: SparkSession, input_dir: str, output_dir: str) -> Warehouse:
    """Overwrite the four tables. The event log is required; invalid catalogs use their fallback."""
    with temporary_tables(spark):
        return _store_tables(scan_events(spark, input_dir), input_dir, output_dir)


def validate_warehouse(tables: Mapping[str, DataFrame], events: DataFrame) -> DataFrame:
    """Return the control totals, raising if the session or player counts do not reconcile."""
    spark = events.sparkSession
    totals_df = combine_columns(
        facts.compute_control_totals(tables["fact_sessions"]),
        *[tables[name].selectExpr(f"count(*) AS {name}_rows") for name in _DIMENSIONS],
    )
    totals, expected_sessions = run_concurrently(
        spark, totals_df.first, sessions(events).count
    )
    if (
        totals["sessions"] != expected_sessions
        or totals["players"] != totals["dim_players_rows"]
    ):
        raise WarehouseValidationError(
            f"the log has {expected_sessions} sessions, but stored are {totals}"
        )
    log.info("warehouse validated: %s", totals.asDict())
    return create_local_dataframe(spark, [totals], totals_df.schema.toDDL())


def _store_tables(events: DataFrame, input_dir: str, output_dir: str) -> Warehouse:
    spark = events.sparkSession
    warehouse = Warehouse(spark, output_dir)

    def write_dim_games() -> None:
        catalog = scan_with_fallback(spark, input_dir, "game_catalog")
        store_stats = scan_with_fallback(spark, input_dir, "store_stats")
        warehouse.write("dim_games", dim_games(catalog.rows, store_stats.rows))

    run_concurrently(
        spark,
        write_dim_games,
        lambda: warehouse.write("dim_players", dim_players(events)),
    )
    fact_df = facts.fact_sessions(
        events, warehouse.read("dim_players"), warehouse.read("dim_games")
    )
    run_concurrently(
        spark,
        partial(warehouse.write, "fact_sessions", fact_df),
        partial(warehouse.write, "dim_date", facts.dim_date(sessions(events))),
    )
    return warehouse
