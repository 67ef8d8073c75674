"""Shared corpus helpers for reading tables, applying Python UDFs to text and selecting rows."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playtally.functions.draws import uniform

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory.

    Also sets an Arrow batch size suited to long texts, unless the session already configures one.
    With Spark's 64 MB default, each core holds several off-heap copies of a batch that size.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def null_safe_key(col_name: str) -> Column:
    """Build a non-null string join key, so that nulls match only each other."""
    return coalesce(concat(lit("="), col(col_name).cast("string")), lit(""))


def to_arrow_data_type(sql_type: str) -> pa.DataType:
    """Convert a DDL type or schema string to an Arrow type. Requires an active SparkSession."""
    return to_arrow_type(DataType.fromDDL(sql_type))


def map_texts(
    func: Callable[[bytes], Any], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes using a batched Arrow UDF."""
    arrow_type = to_arrow_data_type(result_type)

    @arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return map_batch(to_utf8_bytes(text_col))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices that exceed ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def sample_by_id(df: DataFrame, max_ids: int, seed: int, purpose: str) -> DataFrame:
    """Return the rows for up to ``max_ids`` random ``doc_id`` values, for model training."""
    sample_key = uniform(seed, purpose, "doc_id")
    sample_keys = df.select(sample_key.alias("ticket")).distinct()
    # Prefilter to about twice the required sample size to keep the final sort small.
    candidates = sample_keys.where(
        col("ticket") * sample_keys.count() < 2 * max_ids + 100
    )
    (threshold,) = (
        candidates.orderBy("ticket").limit(max_ids).agg(F.max("ticket")).first()
    )
    return df.where(sample_key <= lit(threshold))


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash to identify rows with null or duplicate ids."""
    return struct("doc_id", xxhash64(*content_cols).alias("content")).alias("row_key")


def select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return rows of ``docs`` matching ``selected_keys`` on ``row_key``, ``copies`` times per match.

    Rows with the same key are treated as duplicates and deduplicated before the shuffle. All input
    columns are preserved, regardless of their names.
    """
    # Cast both keys to string so their types match and the window and join share one shuffle.
    row = col("row")
    join_key = col("row_key").cast("string").alias("row_key")
    dedup_window = Window.partitionBy("row_key").orderBy(
        to_json(row.dropFields("text"))
    )
    return (
        docs.select(key, struct("*").alias("row"))
        .select(join_key, row)
        .withColumn("repeat", row_number().over(dedup_window))
        .where("repeat = 1")
        .join(selected_keys.select(join_key, "copies"), "row_key")
        .select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
        .select("row.*")
    )
