"""Stage 1: ingest API responses, uploaded files and the event log into the raw datasets."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playtally import schemas
from playtally.functions.text import empty_to_null
from playtally.operators.events import order_events
from playtally.operators.summaries import union_by_name
from playtally.session import cached, run_concurrently
from playtally.sources import csv, event_files, files, replies
from playtally.sources.inputs import read_input, scan_events
from playtally.sources.scratch import materialize, store_parquet, temporary_tables

log = logging.getLogger(__name__)

DATASETS = ("game_catalog", "store_stats", "player_events")


class LoadedUploads(NamedTuple):
    """Valid events and quarantined lines. Every non-empty uploaded line is in one of the two."""

    events: DataFrame
    quarantine: DataFrame


def run_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, refresh_catalogs: bool = True
) -> DataFrame:
    """Overwrite the warehouse's three CSV inputs and return their stored row and column counts.

    If ``refresh_catalogs`` is false, only the event log is overwritten.
    """
    services = replies.SERVICES if refresh_catalogs else ()
    with temporary_tables(spark):
        run_concurrently(
            spark,
            partial(
                export_event_log,
                scan_events(spark, input_dir),
                f"{output_dir}/player_events",
            ),
            *[
                partial(export_catalog, spark, service, input_dir, output_dir)
                for service in services
            ],
        )

    def get_dataset_counts(name: str) -> DataFrame:
        stored = csv.read_export(
            spark, f"{output_dir}/{name}", schemas.INPUT_SCHEMAS[name]
        )
        return stored.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            lit(len(stored.columns)).alias("column_count"),
        )

    existing_datasets = [
        name for name in DATASETS if files.exists(spark, f"{output_dir}/{name}")
    ]
    return union_by_name(*map(get_dataset_counts, existing_datasets))


def export_catalog(
    spark: SparkSession, service: replies.Service, input_dir: str, output_dir: str
) -> None:
    """Export the latest valid response for each title, ignoring any newer invalid responses."""
    latest = replies.latest(
        _load_valid_responses(spark, service, input_dir, output_dir), "requested"
    )
    csv.export_csv(latest.select(service.columns), f"{output_dir}/{service.catalog}")


def export_polls(
    spark: SparkSession, service: replies.Service, input_dir: str, output_dir: str
) -> DataFrame:
    """Export all valid responses to ``polls`` as the catalog history, and return them."""
    valid_responses = _load_valid_responses(spark, service, input_dir, output_dir)
    polls = valid_responses.select("response_id", *service.columns)
    csv.export_csv(polls, f"{output_dir}/polls/{service.catalog}")
    return polls


def export_event_log(events: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the event log as CSV, time-sorted when read in file name order.

    Empty strings are written as null, since few CSV readers can distinguish the two.
    """
    string_cols = {
        name: empty_to_null(name) for name, dtype in events.dtypes if dtype == "string"
    }
    csv.export_csv(order_events(events.withColumns(string_cols)), path)


def read_event_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported event log, adding each record's position across files as ``log_position``."""
    events = csv.read_export(spark, path, schemas.INPUT_SCHEMAS["player_events"])
    return csv.materialize_with_position(events, "log_position")


def load_event_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> LoadedUploads:
    """Parse all uploaded files and overwrite the typed event table and the quarantine table."""
    with cached(
        event_files.parse_lines(read_input(spark, input_dir, "event_files"))
    ) as lines:
        tables = run_concurrently(
            spark,
            partial(
                store_parquet,
                event_files.filter_valid_events(lines),
                f"{output_dir}/events",
            ),
            partial(
                store_parquet,
                event_files.quarantined(lines),
                f"{output_dir}/quarantine",
            ),
        )
    return LoadedUploads(*tables)


def _load_valid_responses(
    spark: SparkSession, service: replies.Service, input_dir: str, output_dir: str
) -> DataFrame:
    """Return the valid responses. Export the rest to ``skipped`` and log their counts by reason."""
    responses = materialize(service.read(spark, input_dir))
    skipped = replies.get_skipped_responses(responses)
    csv.export_csv(skipped, f"{output_dir}/skipped/{service.replies}")
    if skip_counts := dict(sorted(skipped.groupBy("skip_reason").count().collect())):
        log.warning("%s: skipped %s", service.replies, skip_counts)
    return replies.accepted(responses)
