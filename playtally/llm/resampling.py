"""Select documents that resemble a target corpus using importance resampling.

A generative model over hashed unigrams and bigrams is fitted to each of the target and raw corpora.
A document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in proportion
to the weights.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

import math
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, ln

from playtally.functions.draws import DEFAULT_SEED, uniform
from playtally.llm.corpus import map_texts, sample_by_id, to_utf8_bytes
from playtally.operators.ordering import surrogate_keys
from playtally.sources.scratch import materialize

NUM_BUCKETS = 10_000
MAX_TARGET_DOCUMENTS = 200_000

_PUNCTUATION_REPLACEMENTS = [
    (bytes([char]), b" %c " % char) for char in punctuation.encode()
]
# An odd multiplier that mixes a pair of 32-bit hashes into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(text: bytes, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Hash each unigram and bigram to a bucket. Tokens are words and ASCII punctuation marks."""
    text = text.lower()
    for char, padded in _PUNCTUATION_REPLACEMENTS:
        text = text.replace(char, padded)
    tokens = np.fromiter(map(zlib.crc32, text.split()), np.uint64)
    ngrams = np.concatenate([tokens, tokens[:-1] << 32 | tokens[1:]])
    return ((ngrams * _HASH_MULTIPLIER >> 32) * np.uint64(buckets) >> 32).astype(
        np.intp
    )


def count_ngrams(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch[0]:
                np.add.at(counts, hash_ngrams(text.as_py(), buckets), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets]], ["bucket", "n"]
        )

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = np.zeros(buckets)
    for bucket, n in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = n
    return totals


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw model, so a small target gives log ratios near 0.
    """
    buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def importance_resample(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    fraction: float,
    buckets: int = NUM_BUCKETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a ``fraction`` of ``raw_docs``, rounded up, to resemble ``target_docs``.

    Returns ``doc_id``, ``log_weight``, ``gumbel_key``, a 1-based ``rank`` and ``kept`` for each raw
    row. Null and empty texts have log weight 0, as do all texts if the target is empty. The noise
    depends only on the seed, id and text, so duplicate rows tie and get consecutive ranks.
    """
    log_ratios = compute_log_ratios(
        count_ngrams(target_docs, buckets), count_ngrams(raw_docs, buckets)
    )
    log_weight = map_texts(
        lambda text: log_ratios[hash_ngrams(text, buckets)].sum(), "double"
    )
    noise = -ln(-ln(uniform(seed, "resampling", "doc_id", "text")))
    weighted = materialize(
        raw_docs.select("doc_id", log_weight.alias("log_weight"), noise.alias("noise"))
    )
    keyed = weighted.selectExpr(
        "doc_id", "log_weight", "log_weight + noise AS gumbel_key"
    )
    ranked = surrogate_keys(keyed, [desc("gumbel_key"), "doc_id"], "rank")
    k = math.ceil(round(fraction * weighted.count(), 6))
    return ranked.select(*keyed.columns, "rank", (col("rank") <= k).alias("kept"))


def sample_high_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample up to ``max_documents`` documents with ``quality`` 1 as a target corpus.

    Capping the sample size allows its ids to be broadcast, which avoids shuffling the texts.
    """
    good_ids = labels.filter("quality = 1").select("doc_id")
    sampled_ids = sample_by_id(good_ids, max_documents, seed, "target").distinct()
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
