"""Test quality signals against a brute-force reference and verify the calibrated risk bound."""

import math
import random
import re
from collections import Counter

import pytest

from playtally.llm import quality_rules, queries
from playtally.llm.quality_rules import binomial_upper_bound
from playtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generated, generate_text
from tests.support import assert_same_rows, data_dir, get_physical_plan, rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_base_row(doc_id, text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    sizes = len(words), len("".join(words))
    return doc_id, *sizes, symbols, len(lines) - len(set(lines)), repeats, failed


def generate_text_with_symbols(seed, symbol_ratio):
    """Generate text with a symbol appended to the given fraction of its words."""
    words = generate_text(seed, 100).split()
    return " ".join(
        word + "#" * (n < 100 * symbol_ratio) for n, word in enumerate(words)
    )


def generate_labelled_documents(first_id, num_docs):
    """Yield good and bad documents with overlapping symbol ratios, higher in code than in prose."""
    rng = random.Random(first_id)
    for doc_id in range(first_id, first_id + num_docs):
        lang = rng.choice(["code", None])
        is_good = rng.random() < 0.6
        symbol_ratio = rng.gauss(
            (0.3 if lang else 0.1) + (0 if is_good else 0.06), 0.03
        )
        yield (
            doc_id,
            generate_text_with_symbols(doc_id, symbol_ratio),
            lang,
            "a",
        ), int(is_good)


def test_query_computes_exact_signals_and_filters_low_quality_documents(spark):
    result = queries.quality_verdicts(spark, data_dir("sf0.01"))
    docs = generated("documents", "doc_id", "text", scale="sf0.01")
    assert rows(result, *BASE_COLUMNS) == [
        compute_expected_base_row(*doc) for doc in sorted(docs)
    ]
    quality = dict(generated("labels", "doc_id", "quality", scale="sf0.01"))
    verdicts = rows(result, "doc_id", "base_failed", "kept")
    assert not any(failed and kept for _, failed, kept in verdicts)
    counts = Counter(
        (quality.get(doc_id), kept) for doc_id, failed, kept in verdicts if not failed
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, False] >= 3 * counts[0, True]


def test_only_base_rules_apply_to_edge_cases_without_usable_labels(spark):
    records = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a b\n\n \na b\na b \n\n \na b\r\n<$> a a a a a a", "en", "a"),
        (
            21,
            f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}",
            "en",
            "a",
        ),
        (
            22,
            f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}",
            "en",
            "a",
        ),
    ]
    docs = documents(spark, records)
    expected = [compute_expected_base_row(*r[:2]) for r in records]
    labels = create_local_dataframe(
        spark, [(None, 1), (6, None), (7, 1), (7, 0)], LABELS_SCHEMA
    )
    result = quality_rules.evaluate_quality(docs, labels)
    assert_same_rows(
        rows(result, *BASE_COLUMNS, "kept"), [(*e, not e[-1]) for e in expected]
    )

    filtered_df = quality_rules.drop_low_quality(docs, labels.limit(0))
    assert filtered_df.dtypes == docs.dtypes
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    passing = [
        (*record[:2], "extra") for record, e in zip(records, expected) if not e[-1]
    ]
    assert_same_rows(rows(filtered_df, "doc_id", "text", "kept"), passing)
    assert rows(quality_rules.evaluate_quality(documents(spark, []), labels)) == []


def test_cutoffs_differ_by_stratum_and_meet_risk_bound_on_unseen_documents(
    spark, as_if_large
):
    train, test = dict(generate_labelled_documents(0, 3000)), dict(
        generate_labelled_documents(10_000, 3000)
    )
    train |= {
        (5000 + n, generate_text_with_symbols(n, 0.6 * (n % 2)), "rare", "a"): 1 - n % 2
        for n in range(20)
    }
    labels = create_local_dataframe(
        spark, [(doc[0], label) for doc, label in train.items()], LABELS_SCHEMA
    )
    train_df, test_df = (
        quality_rules.compute_quality_signals(documents(spark, docs), "lang")
        for docs in (train, test)
    )
    cutoffs = quality_rules.calibrate_cutoffs(train_df, labels)

    prose, code = sorted(cutoffs.collect())
    assert prose.cutoffs.symbols < 0.2 and code.cutoffs.symbols > 0.3
    for row in (prose, code):
        bound = binomial_upper_bound(row.false_rejections, row.held_out, 0.05 / 3)
        assert row.risk_bound == pytest.approx(bound) and bound <= 0.05

    verdicts_df = quality_rules.apply_cutoffs(test_df, cutoffs)
    kept = dict(rows(verdicts_df, "doc_id", "kept"))
    for lang in ("code", None):
        counts = Counter(
            (label, kept[doc[0]]) for doc, label in test.items() if doc[2] == lang
        )
        assert counts[1, False] <= 0.05 * (counts[1, False] + counts[1, True])
        assert counts[0, False] >= 0.3 * (counts[0, False] + counts[0, True])


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 59), (1, 10), (7, 200), (400, 1000)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    counts = range(failures + 1)
    terms = [
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in counts
    ]
    assert sum(terms) == pytest.approx(0.01)


def test_upper_bound_is_one_without_successes():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(3, 3, 0.05) == 1
