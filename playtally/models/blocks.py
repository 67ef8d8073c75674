"""Block-wise aggregation over a feature table for iterative model fitting.

The table is packed once into cached matrices. On each pass, every task reduces its matrices to one
NumPy array. The arrays are merged by tree aggregation, so only model-sized results reach the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playtally.session import cached

# Maps a block, with one matrix row per table column, to a flat array of partial aggregates.
Kernel = Callable[[np.ndarray], np.ndarray]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maximum number of partial aggregates merged by a single task or the driver.
_FAN_IN = 128


@dataclass(frozen=True)
class MatrixBlocks:
    """A table of ``width`` double columns, packed into matrices in ``tasks`` partitions."""

    matrices: DataFrame
    width: int
    tasks: int

    def total(self, kernel: Kernel, merge: Merge = np.add) -> np.ndarray:
        """Apply ``kernel`` to each block and reduce the results with ``merge`` (sum by default).

        ``merge`` must be commutative and associative.
        """
        zero_value = kernel(np.empty((self.width, 0)))
        aggregate = partial(_aggregate_partition, merge=merge, nothing=zero_value)
        partial_aggs = self.matrices.mapInArrow(
            partial(aggregate, kernel=kernel, width=self.width), "matrix binary"
        )
        num_partitions = self.tasks
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            partial_aggs = partial_aggs.repartition(num_partitions).mapInArrow(
                partial(aggregate, kernel=np.ravel, width=1), "matrix binary"
            )
        return reduce(
            merge, (np.frombuffer(row[0]) for row in partial_aggs.collect()), zero_value
        )


@contextmanager
def packed(df: DataFrame) -> Iterator[MatrixBlocks]:
    """Pack non-null numeric columns into matrix blocks, cached until the context exits."""
    with cached(df.mapInArrow(_pack_matrices, "matrix binary")) as matrices:
        max_partition_id = (
            matrices.select(spark_partition_id().alias("n")).agg(F.max("n")).first()[0]
        )
        yield MatrixBlocks(matrices, len(df.columns), (max_partition_id or 0) + 1)


def _pack_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = np.stack(
            [column.to_numpy() for column in batch.columns], dtype=np.float64
        )
        yield pa.record_batch({"matrix": [matrix.tobytes()]})


def _aggregate_partition(
    batches: Iterable[pa.RecordBatch],
    kernel: Kernel,
    width: int,
    merge: Merge,
    nothing: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.frombuffer(matrix.as_py()) for batch in batches for matrix in batch["matrix"]
    )
    partial_agg = reduce(
        merge, (kernel(matrix.reshape(width, -1)) for matrix in matrices), nothing
    )
    yield pa.record_batch({"matrix": [partial_agg.astype(np.float64).tobytes()]})
