"""Connected components on DataFrames using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows and a path of n nodes takes about log n steps. Each step is materialized in shared storage, so
losing an executor only recomputes part of one step. High-degree nodes are salted to reduce skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from playtally.operators.skew import lookup_join
from playtally.session import estimate_sort_partitions
from playtally.sources.scratch import materialize, materialize_result


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots have no output row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """

    def contract_to_stars() -> DataFrame:
        edges = materialize(
            _normalize_edges(raw_edges.toDF("a", "b"), col("a"), col("b"))
        )
        while not _is_star_forest(edges):
            for step in (_large_star, _small_star):
                # No step adds edges, so the input size is a safe basis for the output file count.
                edges = materialize(
                    step(edges).coalesce(estimate_sort_partitions(edges))
                )
        return edges.toDF("node", "root")

    return materialize_result(raw_edges.sparkSession, contract_to_stars)


def _normalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter("high > low").distinct()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of ``endpoint_col``, if it has any."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, endpoint_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(edges, "low")
    return _normalize_edges(joined_df, col("high"), coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src = expr("IF(low = least, high, low)")
    return _normalize_edges(_with_min_neighbour(edges, "high"), src, col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return nodes.filter("leaf AND edges > 1").count() == 0
