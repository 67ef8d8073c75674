"""Hadoop FileSystem helpers for table directories and small JSON documents."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes that Spark writes in a table directory: data files, partitions, markers, checksums.
_TABLE_ENTRY_PATTERN = r"part-|\w+=|[_.]"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def require_complete(spark: SparkSession, table_path: str) -> None:
    """Raise ``FileNotFoundError`` if the table is missing or partially written."""
    if not is_complete(spark, table_path):
        raise FileNotFoundError(
            f"table is missing or was not written completely: {table_path}"
        )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` contains anything but table files."""
    for name in list_names(df.sparkSession, path):
        if not re.match(_TABLE_ENTRY_PATTERN, name):
            raise FileExistsError(
                f"will not replace {path}: {name} is not part of a table"
            )
    return df.write.mode("overwrite")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, creating parent directories if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document. Return None if it is missing or malformed (e.g. partially written)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def create_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a unique subdirectory that is deleted when Spark exits. ``parent_dir`` is kept."""
    temp_dir = f"{parent_dir}/playtally-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
