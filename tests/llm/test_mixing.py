"""Test source targets against iterative redistribution, and systematic sampling guarantees."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from playtally.llm import mixing, queries
from playtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generated
from tests.support import assert_same_rows, data_dir, recorded_plans


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(sizes, weights, share):
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        words_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped
        )
        targets |= {
            source: min(words_per_weight * weights[source], 3 * sizes[source])
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] < words_per_weight * weights[source]
        }
        remaining_budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


def assert_valid_mixing_plan(plan, records, weights=None, share=1.0):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in records:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, weights or dict(zip(sorted_sources, cycle((5, 2, 1)))), share
    )
    assert_same_rows(
        [(r.doc_id, r.size) for r in plan], [(r[0], count_words(r[1])) for r in records]
    )
    for row in plan:
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        assert {r.source_size for r in source_rows} == {sizes[source]}
        assert all(r.target == pytest.approx(targets[source]) for r in source_rows)
        assert all(
            math.floor(rate) <= r.copies <= math.ceil(rate) <= 3 for r in source_rows
        )
        assert all(r.taken == r.copies * r.size for r in source_rows)
        assert abs(sum(r.copies for r in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(r.taken for r in source_rows) - targets[source]) <= max(
            r.size for r in source_rows
        )


def test_query_meets_all_targets_without_python_udfs(spark):
    with recorded_plans(spark) as query_plans:
        plan = queries.source_mix(spark, data_dir("sf0.01")).collect()
    docs = generated("documents", "doc_id", "text", "lang", "source", scale="sf0.01")
    assert_valid_mixing_plan(plan, docs)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", "".join(query_plans)
    )


def test_mix_matches_plan_for_edge_case_rows_regardless_of_partitioning(
    spark, as_if_large
):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    plan = mixing.plan_mix(docs, weights).collect()
    assert_valid_mixing_plan(plan, EDGE_CASE_DOCUMENTS)
    mixed = mixing.mix(docs.repartition(3), weights)
    assert mixed.dtypes == docs.dtypes
    actual = [
        (r.doc_id, count_words(r.text), r.source, r.copies) for r in mixed.collect()
    ]
    expected = [
        (r.doc_id, r.size, r.source, "extra") for r in plan for _ in range(r.copies)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("share", [0.6, 9.0])
def test_skewed_source_spans_slices_and_small_sources_are_capped(
    spark, as_if_large, share
):
    counts = {
        "hot": 2000,
        "mid": 120,
        "small": 30,
        "tiny": 2,
        "unweighted": 9,
        "zero": 9,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [(n, "w " * (n % 17), "en", source) for n, source in enumerate(sources)]
    weights = {
        "hot": 1.0,
        "mid": 0.5,
        "small": 1.0,
        "tiny": 2.0,
        "zero": 0.0,
        "absent": 7.0,
    }
    weights_df = create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )
    plan = mixing.plan_mix(documents(spark, records), weights_df, share).collect()
    assert_valid_mixing_plan(plan, records, weights, share)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mixing.mix(docs, mixing.assign_cyclic_weights(docs, (1,))).collect() == []
