"""Test importance weights against brute force and verify the Gumbel top-k sample distribution."""

import math
from collections import Counter

import numpy as np
import pytest

from playtally.llm import queries, resampling
from playtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generated, generate_text
from tests.support import assert_same_rows, data_dir, rows


def grams(text, buckets):
    return resampling.hash_ngrams((text or "").encode(), buckets).tolist()


def test_features_are_unigrams_and_bigrams_of_words_and_punctuation():
    a, comma, b, a_comma, comma_b = grams("A,\tb", 2**30)
    assert len({a, comma, b, a_comma, comma_b}) == 5
    assert grams("a , b a", 2**30)[:6] == [a, comma, b, a, a_comma, comma_b]
    assert grams("a b", 2**30)[-1] != grams("b a", 2**30)[-1]
    assert set(grams(generate_text(1, 2000), 50)) == set(range(50))


def test_edge_case_weights_match_brute_force(spark):
    target = [(1, generate_text(6)), (2, generate_text(7)), (3, None)]
    buckets = 500
    raw_counts = Counter(
        g for record in EDGE_CASE_DOCUMENTS for g in grams(record[1], buckets)
    )
    target_counts = Counter(g for _, text in target for g in grams(text, buckets))
    p_raw = [
        (raw_counts[g] + 1) / (raw_counts.total() + buckets) for g in range(buckets)
    ]
    smoothed_total = target_counts.total() + buckets
    p_target = [
        (target_counts[g] + buckets * p) / smoothed_total for g, p in enumerate(p_raw)
    ]
    expected = [
        (
            doc_id,
            math.fsum(math.log(p_target[g] / p_raw[g]) for g in grams(text, buckets)),
        )
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    raw_df = documents(spark, EDGE_CASE_DOCUMENTS)
    result = resampling.importance_resample(
        raw_df, documents(spark, target), 0.5, buckets
    )
    assert_same_rows(rows(result, "doc_id", "log_weight"), expected)
    ranks, keys, kept = zip(*rows(result, "rank", "gumbel_key", "kept"))
    assert ranks == tuple(range(1, 14)) and kept == (True,) * 7 + (False,) * 6
    assert list(keys) == sorted(keys, reverse=True)
    repartitioned_df = raw_df.repartition(3)
    rerun = resampling.importance_resample(
        repartitioned_df, documents(spark, target), 0.5, buckets
    )
    assert rows(rerun) == rows(result)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert rows(resampling.importance_resample(empty_df, docs, 0.5)) == []
    assert resampling.importance_resample(
        docs, empty_df, 0.5
    ).first().log_weight == pytest.approx(0)


def test_small_sample_is_proportional_to_weights(spark):
    raw_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'heads', 'tails') AS text"
    )
    target_df = spark.range(40_000).selectExpr(
        "IF(id % 5 < 4, 'heads', 'tails') AS text"
    )
    sampled_df = resampling.importance_resample(
        raw_df, target_df, 0.05, buckets=64
    ).filter("kept")
    is_heads = [doc_id % 2 == 0 for (doc_id,) in rows(sampled_df, "doc_id")]
    assert np.mean(is_heads) == pytest.approx(0.8, abs=0.03)


def test_target_is_bounded_sample_of_high_quality_documents(spark):
    docs = documents(spark, [(n, "text") for n in range(20)])
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in [*range(20), 1]], "doc_id long, quality int"
    )
    sample = rows(
        resampling.sample_high_quality_documents(docs, labels, max_documents=4),
        "doc_id",
    )
    assert len(set(sample)) == 4 and all(doc_id % 2 for (doc_id,) in sample)


def test_resampling_separates_held_out_documents_by_quality(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    train_labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(
        "doc_id % 2 = 0"
    )
    train_labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = dict(rows(queries.importance_sample(spark, str(tmp_path)), "doc_id", "kept"))
    labels = generated("labels", "doc_id", "quality", scale="sf0.1")
    held_out = [(doc_id, label) for doc_id, label in labels if doc_id % 2]
    assert np.mean([kept[doc_id] for doc_id, label in held_out if label]) > 0.95
    assert np.mean([kept[doc_id] for doc_id, label in held_out if not label]) < 0.2
