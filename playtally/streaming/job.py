"""Shared streaming sources and the base class that starts, stops and resumes streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally import schemas
from playtally.sources.scratch import temporary_tables

# Cap the micro-batch size so that retries stay cheap when processing a large backlog.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 << 30)}
# By default Spark skips new files over a week older than the latest, which would drop backfills.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "3650000d"}


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of Parquet files, with its declared schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    # A glob pattern lets the path match either a single file or a folder.
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[name]).options(
        **rate_limit, **_NO_FILE_AGE_LIMIT
    )
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of CSV uploads as one ``(file_name, content)`` row per file."""
    reader = spark.readStream.options(**DEFAULT_BATCH_LIMIT, **_NO_FILE_AGE_LIMIT)
    uploads_df = reader.text(folder, wholetext=True)
    return uploads_df.selectExpr("_metadata.file_name AS file_name", "value AS content")


class StreamJob(ABC):
    """Base class for jobs that update the tables under ``path`` from a stream.

    Spark's checkpoint records the input of each micro-batch, and batch writes are idempotent.
    Together these give exactly-once processing across restarts and failures.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval ``every``. If unset, process the backlog and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.write_batch(batch_df, batch_id)
