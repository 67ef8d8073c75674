"""Write web pages to WARC archives and recover valid records from possibly corrupt archives.

Tasks stream files one record at a time, and large files are split across tasks. I/O goes through
Arrow file systems, so archives can be stored on a shared disk, HDFS, S3, GCS or Azure.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lead,
    octet_length,
    regexp_extract,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.corpus import to_utf8_bytes
from playtally.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
    sha1_digest,
)
from playtally.operators.skew import lookup_join
from playtally.sources import files
from playtally.sources.scratch import (
    materialize,
    materialize_result,
    store_parquet,
    temporary_tables,
)

# Pages have no capture timestamp, so records use this date unless the caller provides one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Crawlers rotate files at about 1 GB, so a typical archive is not split.
SPLIT_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_ROW_SCHEMA = """file string, start long, stop long, damage string,
    fields map<string, string>, http_head binary, payload binary"""
_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in range(0x21)}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one record per row, each as a gzip member, to a new directory and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes a response record and the others become revisit records. Null HTML produces an empty
    payload, and null IDs sort lowest. Duplicate rows produce duplicate records. A null URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. The manifest
    (``file``, ``records``, ``bytes``) is saved in ``output_dir`` as ``_manifest``.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"will not mix new archives with what is in {output_dir}")
    output_dir = files.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
            records = (
                _format_page_record(row, date) for row in chain([first_row], rows)
            )
            yield pa.RecordBatch.from_pylist(
                [_write_file(output_dir, filename, records)]
            )

    with temporary_tables(spark):
        manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
        return store_parquet(manifest, f"{output_dir}/_manifest")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, recovering all valid records.

    Each row covers the byte range [``start``, ``stop``) of a ``file``. A valid record has its WARC
    ``fields`` keyed by lowercase name, ``http_head`` and ``payload``. A corrupt range has only
    ``damage``, the first validation error. Empty files and directories produce no rows.

    Files of at least twice ``split_bytes`` are split across tasks. This requires an extra pass over
    the file and produces exactly the same rows as a sequential read.
    """
    schema = StructType.fromDDL(_ARCHIVE_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                for rows in _read_split(**split):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.load(path).selectExpr("path AS file", "length")
    is_large = col("length") >= 2 * split_bytes
    splits = archives.where(~is_large).selectExpr(
        "file", "0L AS start", "length AS stop"
    )
    large_archives = archives.where(is_large).withColumn(
        "parts", expr(f"length DIV {split_bytes}")
    )
    if num_tasks := large_archives.agg(F.sum("parts")).first()[0]:
        planned_splits = materialize_result(
            spark, lambda: _plan_splits(large_archives, split_bytes, num_tasks)
        )
        splits = splits.unionByName(planned_splits.repartition(num_tasks))
    return splits.mapInArrow(read_partition, schema)


def recover_archives(
    spark: SparkSession, path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the valid records at ``path`` and a log of corrupt ranges to Parquet; return both."""
    with temporary_tables(spark):
        archive_rows = materialize(read_archives(spark, path))
        records = archive_rows.where("damage IS NULL").drop("damage")
        corrupt_ranges = archive_rows.where("damage IS NOT NULL").select(
            "file", "start", "stop", "damage"
        )
        return store_parquet(records, f"{output_dir}/records"), store_parquet(
            corrupt_ranges, f"{output_dir}/gaps"
        )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID written by ``write_archives``, or null for other IDs."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?[0-9]+):", 1).try_cast("long")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for revisits, the ``original`` page.

    Rows are grouped by hash rather than by payload, and the lookup table holds only duplicated
    hashes. SHA-256 is used because SHA-1 is vulnerable to collision attacks.
    """
    payloads = pages.select(
        struct("page_id", "url").alias("page"), to_utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("content", sha2("payload", 256))
    originals = (
        payloads.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return lookup_join(payloads, materialize(originals), "content").selectExpr(
        "page",
        "payload",
        "IF(page.page_id <=> original.page_id, NULL, original) AS original",
    )


def _format_page_record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    digest = sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(row["page"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(row["page"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _format_record_id(page: dict, digest: str) -> str:
    return f"<urn:x-page:{'' if page['page_id'] is None else page['page_id']}:{digest}>"


def _format_target_uri(page: dict) -> str:
    return (page["url"] or "about:blank").translate(_ESCAPED_CONTROLS)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_file(output_dir: str, filename: str, records: Iterable[bytes]) -> dict:
    """Write to a hidden temp file and rename, so failed or retried tasks leave one complete file."""
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.partial"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        for record in records:
            out.write(zlib.compress(record, level=4, wbits=31))
            record_count += 1
        size = out.tell()
    fs.move(temp_path, f"{path}/{filename}")
    return {"file": f"{output_dir}/{filename}", "records": record_count, "bytes": size}


def _plan_splits(archives: DataFrame, split_bytes: int, num_tasks: int) -> DataFrame:
    """Split each ``file`` at record boundaries that a sequential read would find.

    Each of a file's ``parts`` is scanned independently. The first record found in a split may be
    nested in an earlier record, for example when a crawler has fetched a WARC file. Such splits are
    rescanned from the end of the enclosing record until each is consistent with those before it.
    """

    @arrow_udf("entry long, reach long")
    def find_bounds_udf(file: pa.Array, start: pa.Array, stop: pa.Array) -> pa.Array:
        bounds = map(
            _find_record_bounds, file.to_pylist(), start.to_pylist(), stop.to_pylist()
        )
        return pa.array(bounds, pa.struct({"entry": pa.int64(), "reach": pa.int64()}))

    def scan_splits(splits: DataFrame, num_partitions: int) -> DataFrame:
        scan_cols = {
            "began": col("due"),
            "found": find_bounds_udf("file", "due", "end"),
        }
        return splits.repartition(num_partitions).withColumns(scan_cols)

    initial_splits = archives.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    ).selectExpr(
        "file",
        "length",
        "part",
        f"part * {split_bytes} AS due",
        f"IF(part = parts - 1, length, (part + 1) * {split_bytes}) AS end",
    )
    file_window = Window.partitionBy("file").orderBy("part")
    previous_end = F.max("found.reach").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_start = greatest(col("part") * split_bytes, previous_end)
    is_consistent = expr("due BETWEEN began AND coalesce(found.entry, due)")
    splits = materialize(
        scan_splits(initial_splits, num_tasks).withColumn("due", expected_start)
    )
    while num_inconsistent := splits.where(~is_consistent).count():
        updated_splits = splits.where(is_consistent).unionByName(
            scan_splits(splits.where(~is_consistent), num_inconsistent)
        )
        splits = materialize(updated_splits.withColumn("due", expected_start))
    return (
        splits.withColumn("start", expr("IF(part = 0, 0, found.entry)"))
        .where("start IS NOT NULL")
        .select(
            "file",
            "start",
            coalesce(lead("start").over(file_window), "length").alias("stop"),
        )
    )


def _find_record_bounds(
    file: str, start: int, stop: int
) -> tuple[int | None, int | None]:
    """Return the first start offset and last end offset of the records that begin in a split."""
    first_start = last_stop = None
    with _open_archive(file) as stream:
        for item in recover_records(stream, start, stop):
            if isinstance(item, Record):
                first_start, last_stop = (
                    item.start if first_start is None else first_start
                ), item.stop
    return first_start, last_stop


def _open_archive(file: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(file)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _read_split(file: str, start: int, stop: int) -> Iterator[list[dict]]:
    """Yield a split's records and corrupt ranges as rows, in batches of a few megabytes."""
    rows, buffered_bytes = [], 0
    with _open_archive(file) as stream:
        for item in recover_records(stream, start, stop):
            if isinstance(item, CorruptRange):
                rows.append({"file": file, "damage": item.reason, **item._asdict()})
            else:
                rows.append({"file": file, **item._asdict()})
                buffered_bytes += len(item.payload) + item.stop - item.start
            if buffered_bytes > _BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    yield rows
