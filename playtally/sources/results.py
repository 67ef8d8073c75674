"""Readers and writers for the output tables of the analysis and figure stages."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playtally import schemas
from playtally.operators.summaries import union_by_name
from playtally.session import run_concurrently
from playtally.sources import csv, files


class TableFolder(Protocol):
    """A folder of tables that are overwritten in full and read by name."""

    spark: SparkSession
    path: str

    def write(self, name: str, df: DataFrame) -> None: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Results:
    """The fourteen result tables, stored as CSV with a header row."""

    spark: SparkSession
    path: str

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, preserving row order."""
        csv.export_csv(df, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise if it is missing or partially written."""
        return csv.read_export(
            self.spark, f"{self.path}/{name}", schemas.RESULT_SCHEMAS[name]
        )


@dataclass(frozen=True)
class Figures:
    """The figure tables, stored as JSON Lines for a web page to load, preserving arrays and nulls."""

    spark: SparkSession
    path: str

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table."""
        path = f"{self.path}/{name}"
        files.create_overwrite_writer(df, path).json(path, ignoreNullFields=False)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise if it is missing or partially written."""
        files.require_complete(self.spark, f"{self.path}/{name}")
        schema = (schemas.FIGURE_SCHEMAS | schemas.HEADLINE_SCHEMAS)[name]
        return self.spark.read.json(f"{self.path}/{name}", schema, mode="FAILFAST")


def write_all(folder: TableFolder, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite several tables concurrently."""
    run_concurrently(
        folder.spark, *[partial(folder.write, *item) for item in tables.items()]
    )


def row_counts(folder: TableFolder, names: Iterable[str]) -> DataFrame:
    """Read each table back and return its name and row count."""
    row_count = count("*").alias("row_count")
    return union_by_name(
        *[folder.read(n).agg(lit(n).alias("table_name"), row_count) for n in names]
    )
