"""Intermediate tables written to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playtally.sources import files

# Maps each shared folder used so far to this process's scratch folder under it.
_scratch_folders: dict[str, str] = {}
# Paths allocated inside the innermost ``temporary_tables`` block.
_temporary_paths: ContextVar[list[str]] = ContextVar("short_lived")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``temporary_tables`` block ends, or else the application.
    """
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        _scratch_folders[shared_folder] = files.create_temporary_folder(
            spark, shared_folder
        )
    path = f"{_scratch_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex[:12]}"
    _temporary_paths.get([]).append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. They must not be read afterwards."""
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike a cached DataFrame, the stored copy survives executor loss, gives the planner accurate
    size statistics, and allows column pruning on each later scan.
    """
    return store_parquet(table, scratch_path(table.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with temporary_tables(spark):
        return store_parquet(build(), path)


def store_parquet(table: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    files.create_overwrite_writer(table, path).options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
