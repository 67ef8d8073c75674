"""Licence scanning with a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its highest-IDF words, using just enough that every match must contain two of them. The second
pass looks up a file's rare words and intersects their postings: two postings that imply the same
template start position produce a candidate. A candidate matches if enough of the template's weight
occurs at the expected relative positions and all its key phrases are present. No text is
shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, inline

from playtally.llm.corpus import map_texts
from playtally.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate

MIN_SCORE = 0.8

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
).lower()
# The position tolerance grows by one word for each multiple of this many template words.
_WORDS_PER_SHIFT = 8
_SCAN_SCHEMA = """
    n_words long, matches array<struct<start: long, label: string, base: boolean, score: double>>"""


class LicenseMatch(NamedTuple):
    """A template match over words [start, stop), scored by the fraction of its weight matched."""

    start: int
    label: str
    base: bool
    score: float
    stop: int


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lower-casing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseTemplate] = NOTICES,
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find the base phrases and licence notices in each text.

    Returns one row per input row with ``doc_id``, ``n_words``, the base match count ``n_base``,
    their minimum and maximum start (``first_word``, ``last_word``; null if there are none),
    ``base_labels``, all ``labels``, the best match's ``score``, and ``matches``. Labels are
    distinct, sorted and comma-separated. Null and empty texts have no words, empty labels and
    score 0. Duplicate rows each count towards the document frequencies.
    """
    idf = compute_idf(docs, [*notices, *base_phrases])
    index = LicenseIndex(notices, base_phrases, idf, min_score)

    def scan(text: bytes) -> tuple[int, list[tuple]]:
        words = tokenize_words(text)
        return len(words), [match[:-1] for match in index.find(words)]

    # Wrap the UDF in a generator expression so a downstream filter does not evaluate it again.
    scanned = docs.select("doc_id", inline(array(map_texts(scan, _SCAN_SCHEMA))))
    return scanned.withColumn("base", expr("filter(matches, m -> m.base)")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
        "matches",
    )


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each template word over all documents."""
    vocabulary = {
        word
        for template in templates
        for word in tokenize_words(template.text.encode())
    }
    # Each document also emits an empty sentinel word, whose count is the total document count.
    doc_words = map_texts(
        lambda text: [b"", *vocabulary.intersection(tokenize_words(text))],
        "array<binary>",
    )
    counts = (
        docs.select(explode(doc_words).alias("word")).groupBy("word").count().collect()
    )
    doc_freqs = {bytes(word): count for word, count in counts}
    return {
        w: math.log1p((doc_freqs.get(b"", 0) + 1) / (doc_freqs.get(w, 0) + 1))
        for w in vocabulary
    }


class WeightedTemplate:
    """A tokenised licence template with an IDF weight for each word."""

    def __init__(
        self, template: LicenseTemplate, base: bool, idf: Mapping[bytes, float]
    ) -> None:
        self.label, self.base = template.label, base
        self.words = tokenize_words(template.text.encode())
        if not self.words:
            raise ValueError(f"the template for {template.label} has no words")
        self.weights = [idf[word] for word in self.words]
        self.verbatim = not template.key_phrases
        self.shift = 0 if self.verbatim else len(self.words) // _WORDS_PER_SHIFT + 1
        self.key_phrases = [
            _join_with_padding(tokenize_words(phrase.encode()))
            for phrase in template.key_phrases
        ]

    def rare_places(self, min_score: float) -> tuple[list[int], int]:
        """Return the word positions to index and the number of hits a match needs (the quorum).

        Selects the fewest highest-IDF words such that every match contains two of them. If a single
        word is enough for a match, returns all positions with a quorum of 1.
        """
        positions = sorted(range(len(self.words)), key=lambda pos: -self.weights[pos])
        weights = sorted(self.weights, reverse=True)
        required_weight = math.fsum(weights) * (1 if self.verbatim else min_score)
        for count in range(2, len(positions) + 1):
            if math.fsum([weights[0], *weights[count:]]) < required_weight:
                return positions[:count], 2
        return positions, 1

    def verify(
        self, words: list[bytes], start: int, min_score: float
    ) -> LicenseMatch | None:
        """Return the match for this template aligned at word ``start``, or None."""
        matched: dict[int, float] = {}
        for expected_pos, (word, weight) in enumerate(
            zip(self.words, self.weights), start
        ):
            window = range(
                max(expected_pos - self.shift, 0),
                min(expected_pos + self.shift + 1, len(words)),
            )
            match_pos = next(
                (pos for pos in window if words[pos] == word and pos not in matched),
                None,
            )
            if match_pos is not None:
                matched[match_pos] = weight
        score = math.fsum(matched.values()) / math.fsum(self.weights)
        if not matched or score < (1 if self.verbatim else min_score):
            return None
        passage = _join_with_padding(words[min(matched) : max(matched) + 1])
        if not all(phrase in passage for phrase in self.key_phrases):
            return None
        return LicenseMatch(
            min(matched), self.label, self.base, score, max(matched) + 1
        )


class LicenseIndex:
    """An inverted index from rare words to their positions in the templates."""

    def __init__(
        self,
        notices: Sequence[LicenseTemplate],
        base_phrases: Sequence[LicenseTemplate],
        idf: Mapping[bytes, float],
        min_score: float = MIN_SCORE,
    ) -> None:
        self.min_score = min_score
        self.patterns = [WeightedTemplate(template, False, idf) for template in notices]
        self.patterns += [
            WeightedTemplate(template, True, idf) for template in base_phrases
        ]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.quorums = []
        for pattern_id, pattern in enumerate(self.patterns):
            positions, quorum = pattern.rare_places(min_score)
            self.quorums.append(quorum)
            for pos in positions:
                self.postings.setdefault(pattern.words[pos], []).append(
                    (pattern_id, pos)
                )

    def candidates(self, words: list[bytes]) -> Iterator[tuple[WeightedTemplate, int]]:
        """Yield the (template, start) pairs with enough rare-word hits to meet the quorum."""
        postings = self.postings
        votes = Counter(
            (pattern_id, text_pos - template_pos)
            for text_pos, word in enumerate(words)
            if word in postings
            for pattern_id, template_pos in postings[word]
        )
        for pattern_id, start in votes:
            pattern = self.patterns[pattern_id]
            window = range(start - pattern.shift, start + pattern.shift + 1)
            if (
                sum(votes[pattern_id, pos] for pos in window)
                >= self.quorums[pattern_id]
            ):
                yield pattern, start

    def find(self, words: list[bytes]) -> list[LicenseMatch]:
        """Return all base matches and the notices not covered by stronger ones, in text order."""
        candidates = self.candidates(words)
        verified = (
            pattern.verify(words, start, self.min_score)
            for pattern, start in candidates
        )
        matches = [match for match in verified if match]
        base_matches = [match for match in matches if match.base]
        return sorted(
            [
                *base_matches,
                *_drop_nested_matches([match for match in matches if not match.base]),
            ]
        )


def _drop_nested_matches(matches: list[LicenseMatch]) -> Iterator[LicenseMatch]:
    """Yield matches strongest first, skipping any more than half covered by stronger ones."""
    covered: set[int] = set()
    for match in sorted(matches, key=lambda m: (m.score * (m.start - m.stop), m)):
        span = range(match.start, match.stop)
        if 2 * len(covered.intersection(span)) <= len(span):
            covered.update(span)
            yield match


def _join_with_padding(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)
