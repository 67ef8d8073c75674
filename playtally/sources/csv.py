"""Round-trip-safe readers and writers for CSV files with headers.

By default, Spark trims whitespace, truncates timestamps to milliseconds, escapes quotes with
backslashes and resolves columns by position. These readers and writers override those defaults.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from playtally.functions.numeric import replace_nans_with_null
from playtally.operators.skew import lookup_join
from playtally.sources import files
from playtally.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so keep each file small enough for a single task.
    "maxRecordsPerFile": 5_000_000,
}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_NULL_SENTINEL = "\uffffnull"


def export_csv(table: DataFrame, path: str) -> None:
    """Overwrite a CSV directory. Sort order is preserved when files are read in name order.

    Null and NaN are written as empty fields, and empty strings as a pair of quotes.
    """
    files.create_overwrite_writer(replace_nans_with_null(table), path).options(
        **_WRITE_OPTIONS
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``export_csv``, failing on a header mismatch or malformed record."""
    files.require_complete(spark, path)
    # Use a sentinel for nullValue so that quoted empty strings are not read as null.
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, nullValue=_NULL_SENTINEL)
        .csv(path)
    )


def read_text_columns(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV from any producer as string columns named by its header. Empty strings become null.

    Disabling ``multi_line`` makes files splittable across tasks, but multiline records then fail.
    """
    return spark.read.options(**_READ_OPTIONS, columnPruning=False).csv(
        path, multiLine=multi_line
    )


def materialize_with_position(records: DataFrame, position_col: str) -> DataFrame:
    """Parse and materialize CSV records once, numbering them in file order as ``position_col``."""
    split_id = format_string(
        "%s %019d", "_metadata.file_path", "_metadata.file_block_start"
    )
    materialized = materialize(
        records.withColumns(
            {"_split": split_id, "_position": monotonically_increasing_id()}
        )
    )
    # Compute one offset per input split. Positions are consecutive within each split.
    split_offsets = (
        materialized.groupBy("_split")
        .agg(F.max("_position").alias("last"), count("*").alias("size"))
        .selectExpr("_split", "sum(size) OVER (ORDER BY _split) - last AS _shift")
    )
    with_offsets = lookup_join(materialized, materialize(split_offsets), "_split")
    return with_offsets.select(
        expr("_position + _shift").alias(position_col), *records.columns
    )


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast and reorder string columns to match a schema. Missing or invalid values become null."""

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None).cast(field.dataType)
        if isinstance(field.dataType, IntegralType):
            # Spreadsheets and pandas write integer columns containing nulls as floats, e.g. 97.0.
            return regexp_replace(field.name, r"\.0*\z", "").try_cast(field.dataType)
        return col(field.name).try_cast(field.dataType)

    return df.select([cast_field(f).alias(f.name) for f in StructType.fromDDL(schema)])
