"""Ingestion and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.operators.audit import audit_event_log, reconcile_session_ends
from playtally.operators.summaries import union_by_name
from playtally.plans import ingest
from playtally.plans.catalog_updates import run_catalog_update
from playtally.plans.cleaning import run_cleaning
from playtally.plans.restatement import restate_daily_report
from playtally.sources import replies
from playtally.sources.inputs import scan_events
from playtally.sources.scratch import scratch_path


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both catalogs and the event log as CSV, and return their row and column counts."""
    return ingest.run_ingest(spark, data_dir, scratch_path(spark, "raw"))


def ingest_game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened catalog row per valid metadata service response."""
    return ingest.export_polls(
        spark, replies.METADATA, data_dir, scratch_path(spark, "raw")
    )


def ingest_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened statistics row per valid store service response."""
    return ingest.export_polls(
        spark, replies.STORE, data_dir, scratch_path(spark, "raw")
    )


def polling_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response count, title count and latest timestamp per service and outcome."""
    outcomes = [
        replies.count_response_outcomes(service.read(spark, data_dir)).select(
            lit(service.catalog).alias("service"), "*"
        )
        for service in replies.SERVICES
    ]
    return union_by_name(*outcomes)


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from all uploaded CSV files, with their source file and line."""
    return ingest.load_event_files(
        spark, data_dir, scratch_path(spark, "uploads")
    ).events


def event_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines from uploaded CSV files, each with its rejection reason."""
    return ingest.load_event_files(
        spark, data_dir, scratch_path(spark, "uploads")
    ).quarantine


def export_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log as time-sorted CSV and read it back with each record's position."""
    path = scratch_path(spark, "export")
    ingest.export_event_log(scan_events(spark, data_dir), path)
    return ingest.read_event_export(spark, path)


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, late and inconsistent rows in the event log."""
    return audit_event_log(scan_events(spark, data_dir))


def clean_event_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated log with normalized spellings; return each event with its fixes."""
    return run_cleaning(spark, data_dir, scratch_path(spark, "clean"))


def session_end_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile session end times with reported durations, per platform."""
    return reconcile_session_ends(scan_events(spark, data_dir))


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity as first published and as restated for late-arriving events."""
    return restate_daily_report(
        scan_events(spark, data_dir), scratch_path(spark, "restatement")
    )


def game_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game catalog after upserting the latest valid response for each game."""
    return run_catalog_update(
        spark, replies.METADATA, data_dir, scratch_path(spark, "catalogs")
    )


def store_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store statistics after upserting the latest valid response for each app."""
    return run_catalog_update(
        spark, replies.STORE, data_dir, scratch_path(spark, "catalogs")
    )
