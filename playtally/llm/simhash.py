"""Near-duplicate detection with 64-bit SimHash fingerprints, compared exactly in tiles.

A tile holds distinct fingerprints with the same popcount. The Hamming distance between two
fingerprints is at least the difference in their popcounts, so tile pairs whose popcounts differ by
more than the radius are pruned. The remaining pairs are compared exhaustively using XOR and
popcount, and only a spanning forest of each pair's edges is emitted.

Tiling alone would take quadratic time, so tiles are built within buckets (the ``zone`` column) of a
few thousand fingerprints. Any two fingerprints within the radius share a bucket, so no match is
missed.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from playtally.llm.components import connected_components
from playtally.llm.corpus import map_texts, select_rows_by_key, row_key
from playtally.operators.skew import lookup_join
from playtally.sources.scratch import materialize, materialize_result

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
BUCKET_SIZE = 8192

_SEED = 42
# Comparisons per chunk, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16
# Maximum number of buckets a fingerprint is replicated to. Past this limit, buckets grow instead.
_MAX_MASKS = 128
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the word shingles' XXH64 hashes.

    Tied bits are 0. Only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in shingles], ">u8"
    )
    byte_columns = hashes.view("u1").reshape(-1, 8).T
    byte_counts = [np.bincount(column, minlength=256) for column in byte_columns]
    majority = 2 * (byte_counts @ _BYTE_TO_BITS) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster documents transitively by fingerprints within Hamming distance ``radius``.

    Returns for each row ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's minimum id),
    ``row_key`` and ``keep_key`` (the key of the cluster's canonical row). Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows share a cluster, and null ids sort
    last when choosing the canonical row.
    """

    def build_clusters() -> DataFrame:
        fingerprint_col = map_texts(
            lambda text: fingerprint(text, shingle_words), "long"
        )
        rows = materialize(
            docs.select(row_key("text"), fingerprint_col.alias("fingerprint"))
        )
        sort_key = struct(col("row_key.doc_id").isNull(), "row_key")
        fingerprints = materialize(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            build_similarity_edges(fingerprints, radius, bucket_size)
        )
        members = fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members = materialize(
            members.withColumn("root", coalesce("root", "fingerprint"))
        )
        canonical_keys = members.groupBy("root").agg(
            F.min("first")["row_key"].alias("keep_key")
        )
        canonical_lookup = lookup_join(
            members.select("fingerprint", "root"), canonical_keys, "root"
        )
        return lookup_join(rows, canonical_lookup, "fingerprint").drop("root")

    return materialize_result(docs.sparkSession, build_clusters).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "keep_key.doc_id AS component_id",
        "row_key",
        "keep_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicates`` cluster, with all columns."""
    canonical_keys = (
        find_near_duplicates(docs, shingle_words, radius)
        .filter("row_key = keep_key")
        .select("row_key")
    )
    return select_rows_by_key(
        docs, row_key("text"), canonical_keys.distinct().withColumn("copies", lit(1))
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the given distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    tiles = _build_tiles(fingerprints.select("fingerprint"), radius, bucket_size)
    # Pair each tile with the tiles in its bucket whose popcount is equal or up to ``radius`` higher.
    probes = (
        tiles.withColumn("more_ones", explode(sequence(lit(0), lit(radius))))
        .withColumn(
            "host", expr("explode(sequence(IF(more_ones = 0, shard, 0), shards - 1))")
        )
        .selectExpr(
            "zone", "ones + more_ones AS ones", "host AS shard", "tile AS visitor"
        )
    )
    pairs = tiles.join(probes, ["zone", "ones", "shard"]).select("tile", "visitor")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                compare_tiles(tile.values.to_numpy(), probe.values.to_numpy(), radius)
                for tile, probe in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(forests)), ["a", "b"])

    return pairs.mapInArrow(compare_partition, "a long, b long")


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare two tiles exhaustively and return a spanning forest of matches as a 2 x n edge array."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    chunk_rows = max(_CELLS_PER_CHUNK // len(right), 1)
    for start in range(0, len(left), chunk_rows):
        diff_bits = left[start : start + chunk_rows, None] ^ right
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        if len(matches):
            roots = _union_sets(
                roots, start + matches // len(right), len(left) + matches % len(right)
            )
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def choose_bucket_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Return bucketing masks such that any two fingerprints within ``radius`` match on at least one.

    Out of ``radius + m`` disjoint bit blocks, at least m are identical in such a pair. Each
    combination of m blocks therefore forms a mask, using the smallest m that gives enough bits.
    """
    required_bits = math.ceil(math.log2(max(num_fingerprints / bucket_size, 1)))
    masks = [0]
    for m in count(1):
        num_blocks = radius + m
        if (
            masks[0].bit_count() >= required_bits
            or num_blocks > 63
            or math.comb(num_blocks, m) > _MAX_MASKS
        ):
            return masks
        width = min(math.ceil(required_bits / m), 63 // num_blocks)
        block_masks = [
            ((1 << width) - 1) << (width * block) for block in range(num_blocks)
        ]
        masks = [sum(combination) for combination in combinations(block_masks, m)]


def _build_tiles(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Build one ``tile`` per bucket (``zone``), popcount (``ones``) and ``shard``.

    Skewed buckets are split into more shards.
    """
    masks = choose_bucket_masks(fingerprints.count(), radius, bucket_size)
    bucket_keys_sql = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    bucketed = fingerprints.withColumn(
        "zone", expr(f"explode(array({bucket_keys_sql}))")
    )
    skewed_buckets = (
        bucketed.groupBy("zone")
        .agg(expr(f"count(*) DIV {bucket_size}").alias("shards"))
        .filter("shards > 1")
    )
    return materialize(
        lookup_join(bucketed, materialize(skewed_buckets), "zone")
        .fillna(1, "shards")
        .groupBy(
            "zone",
            "shards",
            bit_count("fingerprint").alias("ones"),
            pmod(xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(sort_array(collect_list("fingerprint")).alias("tile"))
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each node pair's sets (union-find). ``roots`` maps each node to its set's minimum."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
