"""Exact deduplication using Grace hash partitioning.

Records are hash-partitioned into spill files in the shared directory, with one file per bucket and
enough buckets to be half full on average. A bucket that fits the memory budget is loaded into an
open-addressing hash table. Oversized buckets are recursively repartitioned with a new hash until
they fit. Hashes only select buckets and slots; equality is checked on the full content.

Before each shuffle, every task uses the same kind of hash table to combine its local duplicates
into one representative (the leader). This limits skew: even a text that makes up a third of the
corpus is sent to its bucket only once per task.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from playtally.llm.corpus import select_rows_by_key, row_key, to_utf8_bytes
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize_result, scratch_path

BUCKET_BYTES = 64 << 20

# Upper bound on per-record overhead in memory and in the spill file, excluding content.
_RECORD_BYTES = 160
# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][\t-\r ]*| [\t-\r ]+"
_GROUPS_SCHEMA = "leader long, keep_id long, group_size long, kept boolean"


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group texts that are identical after collapsing ASCII whitespace runs to a single space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's minimum id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``row_key``. Exactly one
    row per group is kept, even among fully identical rows, which all count towards the group size.
    Null text is treated as empty, and null ids sort last. A single text larger than
    ``bucket_bytes`` gets its own bucket.
    """
    spark = docs.sparkSession
    content = to_utf8_bytes(regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "))
    records = docs.select(row_key("text"), content.alias("content")).select(
        struct("row_key", sha2("content", 256).alias("text_sha256")).alias("origin"),
        col("row_key.doc_id").cast("long").alias("doc_id"),
        lit(1).cast("long").alias("copies"),
        "content",
    )
    # Sizing the input costs a scan, but too few buckets would shuffle and spill every text twice.
    row_count, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    required_buckets = _estimate_bucket_count(
        row_count, (text_bytes or 0) + row_count * _RECORD_BYTES, bucket_bytes
    )
    buckets = max(required_buckets, shuffle_partitions(spark))
    results = materialize_result(
        spark, lambda: _deduplicate(records, buckets, bucket_bytes, 0)
    )
    return results.select(
        "origin.row_key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "origin.text_sha256",
        "origin.row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    kept = find_exact_duplicates(docs, bucket_bytes).filter("kept")
    return select_rows_by_key(docs, row_key("text"), kept.withColumn("copies", lit(1)))


def find_first_occurrences(
    hashes: np.ndarray, contents: pa.Array, order: np.ndarray
) -> np.ndarray:
    """Return, for each record, the index of the first record in ``order`` with the same content.

    Uses vectorised linear probing of an open-addressing hash table. Duplicates follow the same
    probe sequence: the first claims an empty slot, and the rest stop there once their content
    compares equal.
    """
    slot_mask = (1 << (2 * len(order)).bit_length()) - 1
    slots = np.full(slot_mask + 1, -1)
    first_indices = np.empty(len(order), np.int64)
    pending, probes = order, hashes[order] & slot_mask
    while len(pending):
        is_empty = slots[probes] < 0
        claimed_slots, first_probes = np.unique(probes[is_empty], return_index=True)
        slots[claimed_slots] = pending[is_empty][first_probes]
        stored = slots[probes]
        resolved = stored == pending
        same_hash = ~resolved & (hashes[stored] == hashes[pending])
        resolved[same_hash] = pc.equal(
            contents.take(stored[same_hash]), contents.take(pending[same_hash])
        )
        first_indices[pending[resolved]] = stored[resolved]
        pending = pending[~resolved]
        probes = (probes[~resolved] + 1) & slot_mask
    return first_indices


def _deduplicate(
    records: DataFrame, buckets: int, bucket_bytes: int, level: int
) -> DataFrame:
    """Return each record's ``origin``, its group's ``keep_id`` and ``group_size``, and ``kept``."""
    spilled = _spill(records, buckets, bucket_bytes, level)
    leaders = spilled.filter("number = leader")
    oversized_buckets = _find_oversized_buckets(leaders, bucket_bytes)
    is_oversized = col("bucket").isin([*oversized_buckets])
    groups = (
        leaders.filter(~is_oversized)
        .select("bucket", "hash", "number", "doc_id", "copies", "content")
        .mapInArrow(_deduplicate_spill_files, _GROUPS_SCHEMA)
    )
    if oversized_buckets:
        overflow = leaders.filter(is_oversized).withColumn("origin", col("number"))
        required_buckets = _estimate_bucket_count(
            overflow.count(), sum(oversized_buckets.values()), bucket_bytes
        )
        overflow_groups = _deduplicate(
            overflow.select(records.columns), required_buckets, bucket_bytes, level + 1
        )
        groups = groups.unionByName(
            overflow_groups.withColumnRenamed("origin", "leader")
        )
    return (
        spilled.select("origin", "number", "leader")
        .join(groups, "leader")
        .selectExpr(
            "origin", "keep_id", "group_size", "kept AND number = leader AS kept"
        )
    )


def _estimate_bucket_count(records: int, size: int, bucket_bytes: int) -> int:
    """Return the bucket count for ``size`` bytes at a 50% load factor, capped at ``records``."""
    return min(2 * size // bucket_bytes + 1, records)


def _spill(
    records: DataFrame, buckets: int, bucket_bytes: int, level: int
) -> DataFrame:
    """Combine duplicates within each partition and write one spill file per bucket.

    A task writes multiple files if needed, so the shuffle never exceeds the session's shuffle
    partition count.
    """
    spark = records.sparkSession
    num_tasks = min(buckets, shuffle_partitions(spark))
    files_per_task = math.ceil(buckets / num_tasks)
    # Sorting groups duplicates together and keeps ids and leaders deterministic on task retries.
    numbered = (
        records.withColumn("hash", _content_hash(level))
        .sortWithinPartitions("hash", asc_nulls_last("doc_id"), "origin")
        .withColumn("number", monotonically_increasing_id())
        .withColumn("leader", col("number"))
    )
    partition_key = expr("IF(number = leader, hash, number)")
    partitioned = (
        numbered.mapInArrow(_deduplicate_partition, numbered.schema)
        .repartition(num_tasks, partition_key)
        .withColumn("file", pmod(partition_key, files_per_task))
        .withColumn("bucket", col("file") * num_tasks + spark_partition_id())
        .withColumn("bytes", octet_length("content") + _RECORD_BYTES)
        .sortWithinPartitions("file", expr("number != leader"), "hash")
    )
    # If a bucket fits the budget, its leaders are all in the first row group, which no scan splits.
    write_options = {
        "compression": "zstd",
        "maxRecordsPerFile": 0,
        "parquet.block.size": 4 * bucket_bytes,
        "parquet.block.row.count.limit": 2**31 - 1,
    }
    path = scratch_path(spark, "spill")
    partitioned.write.options(**write_options).partitionBy("file").parquet(path)
    return spark.read.schema(partitioned.schema).parquet(path)


def _content_hash(level: int) -> Column:
    return xxhash64(lit(level), "content")


def _find_oversized_buckets(leaders: DataFrame, bucket_bytes: int) -> dict[int, int]:
    """Return the byte size of each bucket too large for one task; at most one entry per file."""
    fits_expr = f"count(*) = 1 OR sum(bytes) <= {bucket_bytes}"
    sizes = leaders.groupBy("bucket").agg(F.sum("bytes"), expr(fits_expr).alias("fits"))
    return dict(sizes.filter("NOT fits").drop("fits").collect())


def _group_duplicates(records: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each record, the index of its group's leader and the group's total copy count."""
    id_order = pc.sort_indices(
        records, [("doc_id", "ascending"), ("number", "ascending")]
    )
    hashes = records["hash"].to_numpy()
    leader_indices = find_first_occurrences(
        hashes, records["content"], id_order.to_numpy().astype(np.int64)
    )
    copies = np.zeros(len(records), np.int64)
    np.add.at(copies, leader_indices, records["copies"].to_numpy())
    return leader_indices, copies[leader_indices]


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each record its partition-local leader and clear the content of non-leaders.

    Input is sorted by hash, so only leaders with a batch's last hash can have further duplicates
    and need to be carried over to the next batch.
    """
    carryover: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        leader_indices, copies = _group_duplicates(batch)
        is_leader = leader_indices == np.arange(len(batch))
        hashes = batch["hash"].to_numpy()
        updated_columns = {
            "leader": batch["number"].take(leader_indices),
            "copies": pa.array(copies),
            "content": pc.if_else(is_leader, batch["content"], b""),
        }
        columns = [
            updated_columns.get(name, batch[name]) for name in batch.schema.names
        ]
        combined = pa.record_batch(columns, batch.schema)
        is_carryover = is_leader & (hashes == hashes[-1])
        carryover = [combined.filter(is_carryover)]
        yield combined.filter(~is_carryover)
    yield from carryover


def _deduplicate_spill_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve duplicate groups one spill file at a time."""
    parts = (
        (bucket, batch.filter(pc.equal(batch["bucket"], bucket)))
        for batch in batches
        for bucket in batch["bucket"].unique().to_pylist()
    )
    for _, bucket_parts in groupby(parts, itemgetter(0)):
        yield _deduplicate_bucket(pa.concat_batches([part for _, part in bucket_parts]))
        pa.default_memory_pool().release_unused()


def _deduplicate_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
    leader_indices, copies = _group_duplicates(bucket)
    groups = {
        "leader": bucket["number"],
        "keep_id": bucket["doc_id"].take(leader_indices),
        "group_size": copies,
        "kept": leader_indices == np.arange(len(bucket)),
    }
    return pa.record_batch(groups)
