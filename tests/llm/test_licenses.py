"""Test license scanning against a brute-force search at every word offset."""

import random
import re
from collections import defaultdict

import pytest

from playtally.llm import licenses, queries
from playtally.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generated, generate_text
from tests.support import assert_same_rows, data_dir, get_physical_plan, rows

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
MIT_GRANT = max((notice.text for notice in NOTICES if notice.label == "mit"), key=len)


def compute_expected_base_row(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (offset, label)
        for label, phrase, _ in BASE_PHRASES
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    starts = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def find_license_labels(text):
    index = licenses.LicenseIndex(NOTICES, [], defaultdict(lambda: 1.0))
    return [match.label for match in index.find(licenses.tokenize_words(text.encode()))]


def test_query_finds_all_base_phrases_and_labels_licenses(spark):
    result = queries.license_scan(spark, data_dir("sf0.001"))
    docs = generated("documents", "doc_id", "text")
    assert rows(result, *BASE_COLUMNS) == [
        compute_expected_base_row(*doc) for doc in sorted(docs)
    ]
    phrases = {
        "mit": "MIT License",
        "apache-2.0": "Apache License",
        "cc-by-nc-4.0": "CC BY-NC 4.0",
    }
    actual = rows(result, "doc_id", "labels", "score")
    for (_, text), (_, labels, score) in zip(sorted(docs), actual):
        assert phrases.keys() & labels.split(",") == {
            label for label in phrases if phrases[label] in text
        }
        assert score == (1 if labels else 0)
    assert "Exchange" not in get_physical_plan(result)


def test_scans_edge_case_rows(spark):
    records = [
        *EDGE_CASE_DOCUMENTS,
        (
            20,
            "CC-BY cc_by,CC\nBY écc by all rights reservedé ALL.RIGHTS.RESERVED",
            "en",
            "a",
        ),
        (21, generate_text(1, 50_000) + " General Public License", "en", "a"),
    ]
    result = licenses.scan_licenses(documents(spark, records))
    assert_same_rows(
        rows(result, *BASE_COLUMNS),
        [compute_expected_base_row(*r[:2]) for r in records],
    )
    assert rows(licenses.scan_licenses(documents(spark, []))) == []


def test_rarer_words_have_higher_idf(spark):
    docs = documents(spark, [(1, "the the the apache"), (2, "the"), (3, None)])
    idf = licenses.compute_idf(docs, [LicenseTemplate("x", "the apache license")])
    assert 0 < idf[b"the"] < idf[b"apache"] < idf[b"license"]
    index = licenses.LicenseIndex([], [LicenseTemplate("x", "the apache license")], idf)
    assert index.postings == {b"license": [(0, 2)], b"apache": [(0, 1)]}
    words = b"license apache x license an apache license".split()
    assert [start for _, start in index.candidates(words)] == [4]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_each_notice_matches_only_its_own_label(notice):
    assert find_license_labels(
        f"{generate_text(1)} {notice.text.upper()} {generate_text(2)}"
    ) == [notice.label]


def test_tolerates_small_edits_except_in_key_phrases():
    edited = MIT_GRANT.replace("any person", "any natural or legal person").replace(
        "merge, ", ""
    )
    assert find_license_labels(edited) == ["mit"]
    assert (
        find_license_labels(MIT_GRANT.replace("free of charge", "for a charge")) == []
    )
    assert find_license_labels("Licensed under the Apache License, Version 1.1") == []
    assert find_license_labels(" ".join(sorted(MIT_GRANT.split()))) == []


def test_finds_multiple_notices_in_one_document():
    text = f"{MIT_GRANT} {generate_text(3)} CC BY-SA 4.0 {generate_text(4)} {MIT_GRANT}"
    assert find_license_labels(text) == ["mit", "cc-by-sa-4.0", "mit"]


def test_rare_word_index_finds_every_match_meeting_min_score():
    rng = random.Random(1)
    template = LicenseTemplate("t", generate_text(5, 30), (generate_text(5, 1),))
    words = licenses.tokenize_words(template.text.encode())
    index = licenses.LicenseIndex(
        [template], [], {word: rng.uniform(1, 9) for word in words}
    )
    outcomes = set()
    for _ in range(300):
        noisy_words = [word if rng.random() < 0.8 else b"0" for word in words]
        expected = (
            index.patterns[0].verify(noisy_words, 0, licenses.MIN_SCORE) is not None
        )
        outcomes.add(expected)
        assert bool(index.find(noisy_words)) == expected
    assert outcomes == {True, False}
