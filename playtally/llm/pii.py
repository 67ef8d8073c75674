"""PII detection and redaction with a character-level BiLSTM-CRF and base regex patterns.

Each text is split into overlapping windows, which the tagger decodes. A window's spans are kept if
they overlap its core, the central region with context on both sides. Spans are then resolved across
the whole text: fragments split at window boundaries are merged, and remaining overlaps are resolved
by selecting the non-overlapping set with the highest total score.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, when

from playtally.functions.draws import DEFAULT_SEED, uniform
from playtally.llm.corpus import (
    to_arrow_data_type,
    slice_by_size,
    map_texts,
    sample_by_id,
    to_utf8_bytes,
)
from playtally.llm.pii_patterns import PII_KINDS, Span, base_spans, find_heuristic_spans
from playtally.llm.tagger import NON_ASCII, PADDING, Tagger
from playtally.operators.skew import lookup_join
from playtally.sources.scratch import materialize, temporary_tables

MAX_TRAINING_DOCUMENTS = 10_000
MAX_WINDOWS_PER_KIND = 1000

# A window is a core plus a context margin on each side. The cores cover the text without overlap.
_CORE, _MARGIN = 160, 16
_WINDOW_SIZE = _CORE + 2 * _MARGIN
_WINDOWS_PER_BATCH = 768
_TEXT_BATCH_BYTES = 4 << 20
# Sampling strata for training windows with no spans. Other strata are named after a span kind.
_PLAIN, _DIGITS = "plain", "digits"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_TRAINING_WINDOWS_SCHEMA = f"stratum string, symbols binary, spans {_SPANS_SCHEMA}"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"


class CandidateSpan(NamedTuple):
    """A span predicted in one window, with flags for truncation at the window boundaries."""

    start: int
    end: int
    kind: str
    score: float
    cut_left: bool = False
    cut_right: bool = False


class SpanModel(NamedTuple):
    """A trained tagger and its span kinds. Predicts no spans if ``kinds`` is empty."""

    kinds: Sequence[str]
    tagger: Tagger

    def predict(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return sorted, non-overlapping spans for each text."""
        candidates = defaultdict(list)
        for text_indices, starts, symbols in _iter_window_batches(
            texts if self.kinds else []
        ):
            tags, margins = self.tagger.decode(symbols)
            tags[symbols == PADDING] = 0
            for n in np.flatnonzero(tags[_MARGIN:-_MARGIN].any(axis=0)):
                candidates[text_indices[n]] += self._candidates(
                    tags[:, n], margins[:, n], int(starts[n])
                )
        return [
            resolve_candidate_spans(candidates[text_index])
            for text_index in range(len(texts))
        ]

    def _candidates(
        self, tags: np.ndarray, margins: np.ndarray, offset: int
    ) -> Iterator[CandidateSpan]:
        is_inside_tag = (tags > 0) & (tags % 2 == 0)
        bounds = [0, *(np.flatnonzero(~is_inside_tag[1:]) + 1).tolist(), _WINDOW_SIZE]
        for start, end in zip(bounds, bounds[1:]):
            if tags[start] and start < _MARGIN + _CORE and end > _MARGIN:
                kind = self.kinds[(tags[start] - 1) // 2]
                score = float(margins[start:end].sum())
                yield CandidateSpan(
                    offset + start,
                    offset + end,
                    kind,
                    score,
                    start == 0,
                    end == _WINDOW_SIZE,
                )


def resolve_candidate_spans(candidates: Iterable[CandidateSpan]) -> list[Span]:
    """Merge truncated spans, then select the non-overlapping set with the highest total score."""
    merged, last_index_by_kind = [], {}
    for candidate in sorted(candidates):
        previous = (
            merged[last_index_by_kind[candidate.kind]]
            if candidate.kind in last_index_by_kind
            else None
        )
        if (
            previous
            and candidate.start < previous.end
            and (previous.cut_right or candidate.cut_left)
        ):
            rightmost = max(previous, candidate, key=lambda span: span.end)
            merged[last_index_by_kind[candidate.kind]] = previous._replace(
                end=rightmost.end,
                cut_right=rightmost.cut_right,
                score=previous.score + candidate.score,
            )
        else:
            last_index_by_kind[candidate.kind] = len(merged)
            merged.append(candidate)
    merged.sort(key=lambda span: span.end)
    ends = [span.end for span in merged]
    best_scores, selected = [0.0], []
    for span in merged:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, span.start)] + span.score,
            )
        )
    remaining = len(merged)
    while remaining:
        span, remaining = merged[remaining - 1], remaining - 1
        if best_scores[remaining + 1] > best_scores[remaining]:
            selected.append(Span(span.kind, span.start, span.end))
            remaining = bisect_right(ends, span.start)
    return selected[::-1]


def label_by_heuristics(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build weakly labelled training rows (``text``, ``spans``) from an unannotated corpus.

    Samples at most ``max_documents`` ids and labels their texts with heuristic PII patterns.
    """
    sample = sample_by_id(docs, max_documents, seed, "annotation")
    return sample.select(
        "text",
        map_texts(lambda t: find_heuristic_spans(_decode(t)), _SPANS_SCHEMA).alias(
            "spans"
        ),
    )


def train_span_model(
    labelled: DataFrame,
    max_windows_per_kind: int = MAX_WINDOWS_PER_KIND,
    hidden: int = 10,
    embedding: int = 6,
    steps: int = 300,
    seed: int = DEFAULT_SEED,
) -> SpanModel:
    """Fit a model to ``text`` and its ``spans``, an array of (``kind``, ``start``, ``end``).

    Spark splits all rows into windows and samples at most ``max_windows_per_kind`` distinct windows
    per stratum: each span kind, plain text, and unlabelled text with digits. Only this sample is
    used for training. Null texts, null lists and incomplete spans produce no labels. Training is
    skipped if there are no spans.
    """
    sample = _sample_windows(labelled, max_windows_per_kind, seed)
    kinds = sorted({span.kind for row in sample for span in row.spans})
    tagger = Tagger(len(kinds), hidden, embedding, seed)
    if kinds:
        # Add negatives that repeat a few symbols so the network does not drift on repetitive text.
        plain_texts = [
            row.symbols[_MARGIN:] for row in sample if row.stratum == _PLAIN
        ][::4]
        synthetic_negatives = [
            (text[: n % 4 + 1] * _WINDOW_SIZE)[:_WINDOW_SIZE]
            for n, text in enumerate(plain_texts)
        ]
        buffer = b"".join([*(row.symbols for row in sample), *synthetic_negatives])
        symbols = np.frombuffer(buffer, np.uint8).reshape(-1, _WINDOW_SIZE).T
        tags = np.zeros(symbols.shape, np.int8)
        for n, row in enumerate(sample):
            for kind, start, end in row.spans:
                tags[max(start, 0) : end, n] = 2 * kinds.index(kind) + 2
                tags[max(start, 0), n] -= start >= 0
        tagger.fit(symbols, tags, steps, seed)
    return SpanModel(kinds, tagger)


def detect_pii(model: SpanModel, text_col: str = "text") -> Column:
    """Return PII findings as an array of (``kind``, ``start``, ``end``, ``base``), in text order.

    Includes all base matches and any predicted spans not contained in a base match. Offsets are in
    code points, with ``end`` exclusive. Null and empty texts produce an empty array.
    """
    result_type = to_arrow_data_type(_FINDINGS_SCHEMA)

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_personal_data(batch: pa.Array) -> pa.Array:
        findings = []
        for chunk in slice_by_size(
            pc.binary_length(batch).to_numpy(), _TEXT_BATCH_BYTES
        ):
            texts = [_decode(text) for text in batch[chunk].to_pylist()]
            findings += map(
                _merge_findings, map(base_spans, texts), model.predict(texts)
            )
        return pa.array(findings, result_type)

    return find_personal_data(to_utf8_bytes(text_col))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping findings share the first one's placeholder. Null text and all other columns are
    unchanged.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_findings, texts.to_pylist(), findings.to_pylist()), pa.string()
        )

    masked = mask(to_utf8_bytes("text"), detect_pii(model))
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def _decode(text: bytes) -> str:
    return text.decode("utf-8", "replace")


def _split_into_windows(text: str) -> np.ndarray:
    """Encode text as a [window, time] symbol array; window n starts at ``n * _CORE - _MARGIN``."""
    symbols = np.full(
        max(-(-len(text) // _CORE), 1) * _CORE + 2 * _MARGIN, PADDING, np.uint8
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols[_MARGIN : _MARGIN + len(text)] = np.minimum(code_points, NON_ASCII)
    return sliding_window_view(symbols, _WINDOW_SIZE)[::_CORE]


def _iter_window_batches(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the windows of all texts in batches of (text indices, start offsets, symbols)."""
    if not texts:
        return
    windows_per_text = [_split_into_windows(text) for text in texts]
    text_indices = np.repeat(
        np.arange(len(windows_per_text)), [len(windows) for windows in windows_per_text]
    )
    starts = (
        np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    ) * _CORE - _MARGIN
    symbols = np.concatenate(windows_per_text)
    for batch_start in range(0, len(symbols), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        yield text_indices[batch], starts[batch], np.ascontiguousarray(
            symbols[batch].T, np.intp
        )


def _sample_windows(labelled: DataFrame, limit: int, seed: int) -> list[Row]:
    """Sample up to ``limit`` windows per stratum on the executors, at a rate based on its size."""
    encoded = labelled.select(to_utf8_bytes("text").alias("text"), "spans")
    build_windows = partial(
        _build_training_windows, row_type=to_arrow_data_type(_TRAINING_WINDOWS_SCHEMA)
    )
    with temporary_tables(labelled.sparkSession):
        windows = materialize(
            encoded.mapInArrow(build_windows, _TRAINING_WINDOWS_SCHEMA).distinct()
        )
        sample = (
            lookup_join(
                windows, materialize(windows.groupBy("stratum").count()), "stratum"
            )
            .withColumn("ticket", uniform(seed, "windows", "symbols"))
            .filter(col("ticket") * col("count") < limit)
            .collect()
        )
    sample.sort(key=attrgetter("stratum", "ticket", "spans"))
    return [
        row
        for _, group in groupby(sample, attrgetter("stratum"))
        for row in islice(group, limit)
    ]


def _build_training_windows(
    batches: Iterator[pa.RecordBatch], row_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Yield batches of windows with their sampling stratum, symbols and window-relative spans."""
    for batch in batches:
        unique_windows = {}
        for encoded, labels in zip(*batch.to_pydict().values()):
            text = _decode(encoded)
            spans_by_window = _group_spans_by_window(labels or [], len(text))
            for n, window in enumerate(map(bytes, _split_into_windows(text))):
                stratum = (
                    _PLAIN
                    if window.translate(None, b"0123456789") == window
                    else _DIGITS
                )
                stratum = (
                    f"={spans_by_window[n][0].kind}" if spans_by_window[n] else stratum
                )
                unique_windows[window, *spans_by_window[n]] = (
                    stratum,
                    window,
                    spans_by_window[n],
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(unique_windows.values(), row_type)
        )


def _group_spans_by_window(
    labels: list[dict | None], text_length: int
) -> dict[int, list[Span]]:
    """Group valid spans by the windows they intersect, keeping the first of any that overlap."""
    spans_by_window = defaultdict(list)
    previous_end = 0
    spans = [(label["start"], label["end"], label["kind"]) for label in labels if label]
    for start, end, kind in sorted(span for span in spans if None not in span):
        if previous_end <= start < end <= text_length:
            previous_end = end
            for n in range(
                (start - _MARGIN) // _CORE, (end + _MARGIN - 1) // _CORE + 1
            ):
                offset = n * _CORE - _MARGIN
                spans_by_window[n].append(Span(kind, start - offset, end - offset))
    return spans_by_window


def _merge_findings(base: list[Span], predicted: list[Span]) -> list[tuple]:
    base.sort(key=lambda span: span.start)
    starts = [span.start for span in base]
    max_ends = [0, *accumulate((span.end for span in base), max)]
    model_spans = [
        span
        for span in predicted
        if span.end > max_ends[bisect_right(starts, span.start)]
    ]
    kind_order = {kind: n for n, kind in enumerate(PII_KINDS)}
    findings = [(*span, True) for span in base] + [
        (*span, False) for span in model_spans
    ]
    return sorted(
        findings,
        key=lambda s: (s[1], kind_order.get(s[0], len(kind_order)), s[0], s[2]),
    )


def _mask_findings(encoded: bytes, findings: list[dict]) -> str:
    text, parts, cursor = _decode(encoded), [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], f"[{finding['kind'].upper()}]"]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
