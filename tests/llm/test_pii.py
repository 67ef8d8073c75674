"""Test base PII matches against regexes, the tagger against brute force, and held-out accuracy.

All addresses, numbers and names in these tests are synthetic.
"""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from playtally.llm import pii, queries, tagger
from playtally.llm.pii import CandidateSpan
from playtally.llm.pii_patterns import base_spans, find_heuristic_spans
from playtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generated, generate_text
from tests.support import assert_same_rows, data_dir, rows

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = re.findall("[0-9]", match)
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def find_expected_base_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def annotated(seed):
    """Generate labelled text with a name marked only by "Dr" and a variable-length account code."""
    rng, text, spans = random.Random(seed), "", []
    for kind in rng.sample(["name", "account", None, None], 4):
        text += generate_text(rng.random(), rng.randint(1, 25)) + (
            " Dr " if kind == "name" else " "
        )
        account_code = "#" + "".join(
            rng.choices("0123456789", k=rng.choice([6, 12, 30, 70]))
        )
        value = (
            account_code
            if kind == "account"
            else generate_text(rng.random(), 1).title()
        )
        spans += [(kind, len(text), len(text + value))] if kind else []
        text += value + " "
    return text, spans


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("ab", [None, (None, 0, 1), ("name", 1, 9), ("name", -1, 1)]),
    ]
    return pii.train_span_model(
        create_local_dataframe(
            spark, [*map(annotated, range(400)), *edge_cases], LABELLED_SCHEMA
        )
    )


def test_query_returns_exact_base_spans_and_adds_spans_that_fail_validation(spark):
    result = rows(queries.personal_data_spans(spark, data_dir("sf0.01")))
    model_spans, heuristic_spans = set(), set()
    docs = sorted(generated("documents", "doc_id", "text", scale="sf0.01"))
    for row, (doc_id, text) in zip(result, docs):
        base = sorted(find_expected_base_spans(text), key=lambda span: span[1])
        formatted_base = ["{}:{}:{}".format(*span) for span in base]
        counts = [sum(span[0] == kind for span in base) for kind in PATTERNS]
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(",".join(formatted_base).encode()).hexdigest(),
        )
        spans = set(filter(None, row[6].split(",")))
        assert spans >= set(formatted_base)
        model_spans |= {(doc_id, span) for span in spans - set(formatted_base)}
        heuristic_spans |= {
            (doc_id, "{}:{}:{}".format(*s))
            for s in find_heuristic_spans(text)
            if s not in base
        }
    assert (
        len(result) == 1000
        and len(model_spans & heuristic_spans)
        >= 0.9 * len(model_spans | heuristic_spans)
        > 0
    )


def test_base_spans_match_reference_regexes():
    parts = [
        *"0123456789..  --@@+()a_é",
        "255",
        "256",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    rng, seen_kinds = random.Random(1), set()
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert base_spans(text) == find_expected_base_spans(text)
        seen_kinds |= {span.kind for span in base_spans(text)}
    assert seen_kinds == set(PATTERNS)


def test_scans_long_character_runs_in_linear_time():
    zeros = "0" * 500_000
    text = f"{'a' * 500_000} @ {zeros} x {zeros}.1.2.3"
    assert base_spans(text) == [("ip", 1_000_006, len(text))]


def test_detects_held_out_spans_from_context_and_across_windows(model):
    texts, labels = zip(*map(annotated, range(1000, 1200)))
    predicted = {
        (i, *span) for i, spans in enumerate(model.predict(texts)) for span in spans
    }
    expected = {(i, *span) for i, spans in enumerate(labels) for span in spans}
    assert len(predicted & expected) >= 0.95 * len(predicted | expected)
    long_text = f"{generate_text(1, 30)} #{'1234567890' * 50} {generate_text(2, 30)}"
    assert model.predict([long_text]) == [
        [("account", long_text.index("#"), long_text.index("#") + 501)]
    ]


def test_redacts_pii_and_preserves_clean_edge_case_rows(spark, model):
    long_text = generate_text(3, 30_000)
    pii_records = [
        (
            20,
            f"🎲 a@b.org {long_text} Dr Lameno su #123456789012 ra 10.0.0.1",
            "en",
            "a",
        )
    ]
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS[:4], *EDGE_CASE_DOCUMENTS[5:], *pii_records]
    )
    redacted = pii.redact(docs, model)
    expected = [
        record[:2] for record in [*EDGE_CASE_DOCUMENTS[:4], *EDGE_CASE_DOCUMENTS[5:]]
    ]
    expected += [(20, f"🎲 [EMAIL] {long_text} Dr [NAME] su [ACCOUNT] ra [IP]")]
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(rows(redacted, "doc_id", "text"), expected)


def test_untrained_model_detects_only_base_spans(spark):
    untrained = pii.train_span_model(pii.label_by_heuristics(documents(spark, [])))
    docs = documents(
        spark, [(1, "+4111 1111 1117"), (2, None), (3, EDGE_CASE_DOCUMENTS[4][1])]
    )
    actual = rows(docs.select("doc_id", pii.detect_pii(untrained).alias("found")))
    assert actual == [
        (1, [("phone", 0, 15, True), ("card", 1, 15, True)]),
        (2, []),
        (3, []),
    ]


def test_span_resolution_merges_truncated_spans_and_maximizes_total_score():
    truncated = [
        CandidateSpan(0, 50, "a", 1, cut_right=True),
        CandidateSpan(30, 90, "a", 1, cut_left=True),
    ]
    overlapping = [
        CandidateSpan(100, 120, "a", 5),
        CandidateSpan(98, 108, "b", 3),
        CandidateSpan(108, 125, "b", 3),
    ]
    duplicates = [CandidateSpan(200, 210, "a", 1)] * 2
    expected = [("a", 0, 90), ("b", 98, 108), ("b", 108, 125), ("a", 200, 210)]
    assert (
        pii.resolve_candidate_spans([*duplicates, *overlapping, *truncated]) == expected
    )


def test_gradients_match_finite_differences():
    network = tagger.Tagger(kinds=2, hidden=3, embedding=2, seed=1)
    rng = np.random.default_rng(1)
    network.weights = {
        name: rng.normal(0, 0.5, w.shape) for name, w in network.weights.items()
    }
    symbols = rng.integers(130, size=(5, 2))
    tags = np.array([[0, 1, 2, 0, 3], [4, 4, 0, 1, 1]]).T
    _, gradients = network.loss(symbols, tags)
    for name, weights in network.weights.items():
        step = rng.normal(0, 1e-6, weights.shape)
        losses = []
        for multiplier in (1, -2, 1):
            weights += multiplier * step
            losses.append(network.loss(symbols, tags)[0])
        directional_derivative = (gradients[name] * step).sum()
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            directional_derivative, rel=1e-4
        )


def test_inference_scores_match_training_forward_pass():
    network = tagger.Tagger(kinds=2, hidden=5, embedding=3, seed=1)
    symbols = np.random.default_rng(1).integers(130, size=(40, 7))
    scores = network._emissions(
        np.stack([step.hidden for step in network._run(symbols)])
    )
    assert network._span_scores(symbols) == pytest.approx(
        scores[:, 1:] - scores[:, :1], abs=1e-5
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(-3, 1.5, (4, 5, 300))
    transitions = rng.normal(0, 0.7, (5, 5))
    scores[:, 0] = 0
    paths = np.array(list(product(range(5), repeat=4)))
    path_scores = scores[np.arange(4), paths].sum(axis=1)
    path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1, keepdims=True)
    best_paths = paths[path_scores.argmax(axis=0)].T
    assert (tagger.viterbi(scores, transitions) == best_paths).all()
    pruned = ~tagger._may_contain_span(scores[:, 1:], transitions)
    assert pruned.any() and not best_paths[:, pruned].any()
