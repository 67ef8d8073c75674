"""Clean the raw event log for loading into the warehouse."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.cleaning import clean_events, cleaning_report
from playtally.operators.summaries import union_by_name
from playtally.session import run_concurrently
from playtally.sources import files
from playtally.sources.inputs import read_input, scan_events
from playtally.sources.scratch import store_parquet, temporary_tables

log = logging.getLogger(__name__)


def run_cleaning(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the clean log, quarantine and report, and return the clean and quarantined rows."""
    if files.qualify_path(spark, input_dir) == files.qualify_path(spark, output_dir):
        raise ValueError(
            "the clean log would replace the raw one; choose another output folder"
        )
    outputs = {
        "NOT quarantined": "player_events.parquet",
        "quarantined": "quarantined_events",
    }
    with temporary_tables(spark):
        events = scan_events(spark, input_dir)
        cleaned = clean_events(events, read_input(spark, input_dir, "game_catalog"))
        writes = [
            partial(store_parquet, cleaned.filter(condition), f"{output_dir}/{name}")
            for condition, name in outputs.items()
        ]
        stored = union_by_name(*run_concurrently(spark, *writes))
        report = store_parquet(
            cleaning_report(events, stored), f"{output_dir}/cleaning_report"
        )
    log.info("event log cleaned: %s", report.first().asDict())
    return stored
