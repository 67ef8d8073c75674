"""Readers for the raw input tables in a folder.

A table is either a file or folder named ``<name>.parquet`` or ``<name>.csv`` from any producer, or
the CSV dataset ``<name>`` written by the ingest job.

Event logs from other producers must have one record per line so that files are splittable. If
their quoted fields contain line breaks, set ``spark.playtally.csv.multiLine`` to true.
"""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, raise_error, xxhash64

from playtally import schemas
from playtally.sources import csv, files
from playtally.sources.scratch import materialize

log = logging.getLogger(__name__)

MULTI_LINE_SETTING = "spark.playtally.csv.multiLine"
FALLBACKS = {"game_catalog": "fallback_catalog", "store_stats": "fallback_store_stats"}

# Substrings of Spark error messages that indicate a corrupt file rather than a cluster failure.
_CORRUPT_FILE_ERRORS = ("FAILED_READ_FILE", "MALFORMED_RECORD", "TextParsingException")


class UnreadableInputError(ValueError):
    """Raised when an input exists but does not contain the expected table."""


class CatalogReadResult(NamedTuple):
    """A catalog's rows, and whether they came from its manually maintained fallback."""

    rows: DataFrame
    used_fallback: bool


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise if the table is missing."""
    path = f"{folder}/{name}"
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(f"{path}.parquet")
    if files.exists(spark, f"{path}.csv"):
        multi_line_enabled = (
            spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
        )
        return _read_csv(
            spark,
            f"{path}.csv",
            name,
            multi_line=multi_line_enabled or name != "player_events",
        )
    files.require_complete(spark, path)
    return _read_csv(spark, path, name, multi_line=True)


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event log. A CSV log is materialized eagerly, so later actions do not reparse it."""
    return read_input(spark, folder, "player_events")


def read_catalogs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the game catalog and the store statistics, without any fallback."""
    return read_input(spark, folder, "game_catalog"), read_input(
        spark, folder, "store_stats"
    )


def scan_with_fallback(
    spark: SparkSession, folder: str, name: str, fallback_folder: str | None = None
) -> CatalogReadResult:
    """Read a catalog, or its manually maintained fallback if it is missing, unreadable or empty.

    The fallback is read from ``folder`` unless ``fallback_folder`` is given. Only problems with the
    file trigger it. Cluster failures are re-raised to avoid building the warehouse from stale data.
    """
    try:
        catalog_df = read_input(spark, folder, name)
        # Hash every column to force a full scan, so corruption surfaces now rather than in a later job.
        if catalog_df.agg(F.max(xxhash64(*catalog_df.columns))).first()[0] is not None:
            log.info("%s: read from %s", name, folder)
            return CatalogReadResult(catalog_df, used_fallback=False)
        fallback_reason = "empty"
    except FileNotFoundError:
        fallback_reason = "missing"
    except (UnreadableInputError, AnalysisException):
        fallback_reason = "unreadable"
    except (Py4JJavaError, PySparkException) as error:
        if not any(marker in str(error) for marker in _CORRUPT_FILE_ERRORS):
            raise
        fallback_reason = "unreadable"
    log.warning(
        "%s is %s in %s: using %s", name, fallback_reason, folder, FALLBACKS[name]
    )
    fallback_df = read_input(spark, fallback_folder or folder, FALLBACKS[name])
    return CatalogReadResult(fallback_df, used_fallback=True)


def _read_csv(spark: SparkSession, path: str, name: str, multi_line: bool) -> DataFrame:
    raw_df = csv.read_text_columns(spark, path, multi_line)
    schema = schemas.INPUT_SCHEMAS[name]
    if not set(raw_df.columns) & set(schemas.column_names(schema)):
        raise UnreadableInputError(
            f"{path} has no header that names a column of {name}"
        )
    return (
        _parse_event_log(raw_df)
        if name == "player_events"
        else csv.cast_to_schema(raw_df, schema)
    )


def _parse_event_log(raw_df: DataFrame) -> DataFrame:
    """Cast a CSV event log to its schema and materialize it. Every event needs a valid timestamp.

    Also accepts the client format, which names its time column ``timestamp`` and has no event ids.
    """
    if "event_ts" not in raw_df.columns:
        raw_df = raw_df.withColumnRenamed("timestamp", "event_ts")
    event_ts = coalesce(
        "event_ts", raise_error("the event log has a row without a readable time")
    )
    events_df = csv.cast_to_schema(
        raw_df, schemas.INPUT_SCHEMAS["player_events"]
    ).withColumns(
        {"event_ts": event_ts, "received_at": coalesce("received_at", event_ts)}
    )
    return (
        materialize(events_df)
        if "event_seq" in raw_df.columns
        else _with_generated_ids(events_df)
    )


def _with_generated_ids(events_df: DataFrame) -> DataFrame:
    """Assign ``event_seq`` ids in file order, offset by a 62-bit hash of the whole log.

    The ids are deterministic, so a redelivered log can be deduplicated. For two different logs of
    a billion events each, the probability of overlapping ids is about one in two billion.
    """
    indexed_df = csv.materialize_with_position(events_df, "place")
    (digest,) = indexed_df.agg(bit_xor(xxhash64(*indexed_df.columns))).first()
    return indexed_df.withColumn(
        "event_seq", col("place") + (digest or 0) % 2**62
    ).drop("place")
