"""Plain Parquet tables loaded in numbered, idempotent batches.

A batch reads only what earlier batches wrote and overwrites only its own ``batch=<n>`` partitions.
It can therefore be retried after a failure at any point, even if it writes to several tables.
Partition paths are derived from the batch ID, which avoids directory listings. Each table must have
a single writer, which must write every batch, including empty ones.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_date

from playtally.schemas import column_names
from playtally.session import create_local_dataframe
from playtally.sources import files
from playtally.sources.scratch import temporary_tables

# Number of keyed table batches compacted into one. Existing tables depend on this value.
FOLD = 16


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def _partition_values(self, partition_col: str) -> list[str]:
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return [value for prefix, _, value in name_parts if prefix == partition_col]

    def _newest(self, before: int | None) -> int:
        """Return the ID of the latest batch to read, or -1 if there is none."""
        if before is None:
            return max(map(int, self._partition_values("batch")), default=-1)
        return before - 1

    def _is_complete(self, batch_id: int) -> bool:
        return files.is_complete(self.spark, f"{self.path}/batch={batch_id}")

    def _refuse_stale(self, batch_id: int, marker_prefix: str) -> None:
        """Reject rewrites of all but the latest batch, detected by ``<marker_prefix><n>`` paths."""
        restarted = batch_id == 0 and self._newest(None) > 0
        if restarted or files.exists(
            self.spark, f"{self.path}/{marker_prefix}{batch_id + 1}"
        ):
            raise ValueError(
                f"{self.path} is past batch {batch_id}; was its checkpoint lost?"
            )

    def _store(self, batch_id: int, df: DataFrame) -> None:
        self._refuse_stale(batch_id, "batch=")
        batch_path = f"{self.path}/batch={batch_id}"
        files.create_overwrite_writer(df, batch_path).parquet(batch_path)

    def _scan(
        self, partition_col: str, values: Iterable, extra_schema: str = "batch bigint"
    ) -> DataFrame:
        schema = f"{self.schema}, {extra_schema}"
        paths = [f"{self.path}/{partition_col}={value}" for value in values]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows."""
        self._store(batch_id, df.select(self.columns))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` the given batch."""
        completed_batch_ids = filter(self._is_complete, range(self._newest(before) + 1))
        return self._scan("batch", completed_batch_ids).select(self.columns)


@dataclass(frozen=True)
class DatePartitionedTable(_BatchTable):
    """A table deduplicated by ``key`` and partitioned by ``date``. Duplicates must share a date.

    Each row is checked against its own date partition only, so redeliveries are detected however
    late they arrive, at a cost that does not grow with the table's history.
    """

    key: Sequence[str]

    def new_rows(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Return the distinct rows whose key was not written by an earlier batch."""
        df = df.select(self.columns)
        distinct_dates = df.select("date").distinct().selectExpr("string(date)")
        date_rows = distinct_dates.collect() if batch_id else []
        existing_dates = [
            day
            for (day,) in date_rows
            if files.exists(self.spark, f"{self.path}/date={day}")
        ]
        existing_rows = self._scan("date", sorted(existing_dates)).filter(
            col("batch") < batch_id
        )
        return df.distinct().join(existing_rows, list(self.key), "left_anti")

    def append(self, batch_id: int, new_rows: DataFrame) -> None:
        """Write a batch's ``new_rows``, rebalanced by date to avoid small files."""
        self._refuse_stale(batch_id, "_begun/")
        files.write_json(
            self.spark, f"{self.path}/_begun/{batch_id}", {"batch": batch_id}
        )
        (
            new_rows.withColumn("batch", lit(batch_id))
            .hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "batch")
            .parquet(self.path)
        )

    def read(self, since: date | None = None, before: int | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``date >= since`` and ``batch < before``."""
        dates = [
            day
            for day in self._partition_values("date")
            if not since or day >= str(since)
        ]
        df = self._scan("date", dates)
        if before is not None:
            df = df.filter(col("batch") < before)
        return df.select(self.columns)


@dataclass(frozen=True)
class KeyedTable(_BatchTable):
    """A merge-on-read table of the latest row per ``key``. Batches write only changed rows.

    Every 16th batch also compacts the previous 15, every 256th the previous 255, and so on. Readers
    therefore merge few partitions, and regular full-table rewrites are not needed.
    If a ``time`` column is set, files are clustered by date so filters on it can skip most files.
    """

    key: Sequence[str]
    time: str | None = None

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        only: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` the given batch.

        ``matching`` holds a subset of the key columns and filters the result by semi join. ``only``
        is a predicate pushed down to the scan, so it applies before the latest version is chosen.
        """
        batch_ids = self._live_batches(before)
        history = self._history(batch_ids)
        if only is not None:
            history = history.filter(only)
        if matching is not None and batch_ids:
            lookup_keys = matching.distinct().toDF(
                *[f"_{name}" for name in matching.columns]
            )
            join_conditions = [
                col(name).eqNullSafe(col(f"_{name}")) for name in matching.columns
            ]
            history = history.join(lookup_keys, join_conditions, "left_semi")
        snapshot = self._latest(history) if len(batch_ids) > 1 else history
        return snapshot.filter("NOT deleted").select(self.columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the non-deleted rows in a batch's partition, including any compacted into it."""
        return self._history([batch_id]).filter("NOT deleted").select(self.columns)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or update rows. Keys must be unique within ``df``."""
        self.apply(batch_id, df.withColumn("deleted", lit(False)))

    def accumulate(
        self, batch_id: int, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge rows into existing rows by key. ``merge`` must return one row per key."""
        existing_rows = self.read(batch_id, matching=df.select(*self.key))
        self.upsert(batch_id, merge(existing_rows.unionByName(df)))

    def replace(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace ``old_rows`` with ``new_rows``, writing only the differences."""

        def to_keyed_structs(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                struct(*self.key).alias("key"), struct(*self.columns).alias(alias)
            )

        joined = to_keyed_structs(old_rows, "old").join(
            to_keyed_structs(new_rows, "new"), "key", "full"
        )
        changes = joined.filter("NOT old <=> new").withColumn(
            "row", coalesce("new", "old")
        )
        self.apply(batch_id, changes.selectExpr("row.*", "new IS NULL AS deleted"))

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Write upserts and tombstones (rows flagged ``deleted``). Keys must be unique."""
        changes = changes.select(*self.columns, "deleted")
        if _first_compacted_batch(batch_id) < batch_id:
            batches_to_compact = [
                n
                for n in self._live_batches(batch_id)
                if n >= _first_compacted_batch(batch_id)
            ]
            current_changes = changes.withColumn("batch", lit(batch_id))
            changes = self._latest(
                self._history(batches_to_compact).unionByName(current_changes)
            )
        if self.time:
            rebalanced = changes.withColumn("_date", to_date(self.time)).hint(
                "rebalance", "_date"
            )
            changes = rebalanced.drop("_date").sortWithinPartitions(self.time)
        self._store(batch_id, changes)

    def _history(self, batch_ids: list[int]) -> DataFrame:
        return self._scan("batch", batch_ids, "deleted boolean, batch bigint")

    def _latest(self, history: DataFrame) -> DataFrame:
        latest = max_by(struct(*self.columns, "deleted"), "batch")
        return history.groupBy(*self.key).agg(latest.alias("latest")).select("latest.*")

    def _live_batches(self, before: int | None) -> list[int]:
        batch_ids, batch_id = [], self._newest(before)
        while batch_id >= 0:
            if self._is_complete(batch_id):
                batch_ids.append(batch_id)
                batch_id = _first_compacted_batch(batch_id)
            batch_id -= 1
        return batch_ids


def _first_compacted_batch(batch_id: int) -> int:
    """Return the earliest batch whose changes are included in the given keyed table batch."""
    span = 1
    while batch_id and batch_id % (span * FOLD) == 0:
        span *= FOLD
    return batch_id - span + 1


@dataclass(frozen=True)
class LoadLedger:
    """A commit log of fully loaded batches. Batch IDs start at 0."""

    spark: SparkSession
    path: str

    def next_batch(self) -> int:
        """Return the ID of the next batch to load."""
        return len(files.list_names(self.spark, self.path))

    def load_once(self, batch_id: int, load_fn: Callable[[], None]) -> bool:
        """Load and commit a batch. Skip it and return False if it is already committed."""
        if files.exists(self.spark, f"{self.path}/{batch_id}.json"):
            return False
        if batch_id and not files.exists(
            self.spark, f"{self.path}/{batch_id - 1}.json"
        ):
            raise ValueError(
                f"batch {self.next_batch()} must be loaded before batch {batch_id}"
            )
        with temporary_tables(self.spark):
            load_fn()
        files.write_json(
            self.spark, f"{self.path}/{batch_id}.json", {"batch": batch_id}
        )
        return True


@dataclass(frozen=True)
class KeyCounter:
    """Allocates sequential surrogate keys from 1 across batches without scanning earlier rows."""

    spark: SparkSession
    path: str

    def reserve(self, batch_id: int, num_keys: int) -> int:
        """Reserve ``num_keys`` keys and return the total reserved by earlier batches."""
        offset = (
            files.read_json(self.spark, f"{self.path}/{batch_id - 1}.json")
            if batch_id
            else 0
        )
        if offset is None:
            raise FileNotFoundError(
                f"{self.path} has no count for batch {batch_id - 1}"
            )
        files.write_json(self.spark, f"{self.path}/{batch_id}.json", offset + num_keys)
        return offset
