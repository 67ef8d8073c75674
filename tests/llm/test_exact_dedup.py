"""Test Grace hash deduplication against SQL and a dict, including tiny buckets and collisions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from playtally.llm import exact_dedup, queries
from playtally.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    fetch_sql_rows,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan, rows, settings


def find_duplicate_groups(records):
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [sorted(ids, key=lambda x: (x is None, x)) for ids in groups.values()]


def assert_duplicate_groups(result, records):
    groups = find_duplicate_groups(records)
    expected = [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups
        for i, doc_id in enumerate(ids)
    ]
    assert_same_rows(rows(result, "doc_id", "keep_id", "group_size", "kept"), expected)


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = fetch_sql_rows(EXACT_DUPLICATES_SQL, "documents", input_dir)
    assert_same_rows(queries.exact_duplicates(spark, input_dir).collect(), expected)


def test_deduplicates_edge_case_rows(spark, as_if_large):
    whitespace_variants = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "a\xa0b",
        "A b",
        " ",
    ]
    records = [
        *EDGE_CASE_DOCUMENTS,
        *((30 - n, text, "en", "a") for n, text in enumerate(whitespace_variants)),
    ]
    docs = documents(spark, records)
    assert_duplicate_groups(exact_dedup.find_exact_duplicates(docs), records)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert get_physical_plan(deduplicated).count(") Exchange") == 2
    expected = [(ids[0], "extra") for ids in find_duplicate_groups(records)]
    assert_same_rows(rows(deduplicated, "doc_id", "kept"), expected)
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []


def test_repartitions_oversized_buckets_until_they_fit(spark, monkeypatch):
    rng = random.Random(1)
    original_spill = exact_dedup._spill
    levels = []
    texts = [generate_text(rng.randrange(300)) for _ in range(800)]
    texts += [generate_text(0, 200)] * 400 + ["y" * 90_000] * 3
    records = list(enumerate(rng.sample(texts, len(texts))))

    def spy_on_spill(*args):
        spilled = original_spill(*args)
        levels.append(
            spilled.filter("number = leader")
            .select("bucket", "bytes", "copies")
            .collect()
        )
        return spilled

    monkeypatch.setattr(exact_dedup, "_spill", spy_on_spill)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        assert_duplicate_groups(
            exact_dedup.find_exact_duplicates(documents(spark, records), 30_000),
            records,
        )
    assert len(levels) > 1
    assert (
        sum(leader.copies > 20 for leader in levels[0])
        <= spark.sparkContext.defaultParallelism
    )
    bucket_counts, bucket_bytes = Counter(), Counter()
    for bucket, size, _ in levels[-1]:
        bucket_counts[bucket] += 1
        bucket_bytes[bucket] += size
    assert all(
        bucket_counts[bucket] == 1 or size <= 30_000
        for bucket, size in bucket_bytes.items()
    )


def test_spills_only_once_with_many_buckets_per_task(spark, monkeypatch):
    records = [(n, generate_text(n % 1500, 20)) for n in range(2000)]
    original_spill = exact_dedup._spill
    levels = []

    def spy_on_spill(*args):
        spilled = original_spill(*args)
        levels.append(rows(spilled.select("bucket", "_metadata.file_path").distinct()))
        return spilled

    monkeypatch.setattr(exact_dedup, "_spill", spy_on_spill)
    assert_duplicate_groups(
        exact_dedup.find_exact_duplicates(documents(spark, records), 40_000), records
    )
    (bucket_files,) = levels
    assert (
        len(bucket_files)
        == len(dict(bucket_files))
        == len(set(dict(bucket_files).values()))
        >= 24
    )


def test_groups_duplicates_that_each_fill_a_batch_and_bucket(spark):
    records = [(n, "ab"[n % 2] * 5000) for n in range(40, 0, -1)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        assert_duplicate_groups(
            exact_dedup.find_exact_duplicates(documents(spark, records), 4000), records
        )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_content_hash", lambda level: lit(-7).cast("long")
    )
    records = [(n, f"{'same start ' * 50}{n % 20}") for n in range(60)]
    assert_duplicate_groups(
        exact_dedup.find_exact_duplicates(documents(spark, records)), records
    )


def test_hash_table_finds_first_occurrence_with_collisions_and_wraparound():
    rng = np.random.default_rng(1)
    values = rng.integers(150, size=500)
    order = rng.permutation(500)
    first_occurrences = {}
    for index in order:
        first_occurrences.setdefault(values[index], index)
    actual = exact_dedup.find_first_occurrences(
        -1 - values % 3, pa.array(map(str, values)), order
    )
    assert actual.tolist() == [first_occurrences[value] for value in values]
