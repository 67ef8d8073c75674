"""Text statistics used by the quality rules, computed over each full text in a single pass."""

from itertools import count
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
from pyspark.sql import Column

from playtally.llm.corpus import map_texts

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutters",
    "n_capitals",
    "n_non_letters",
)

_SYMBOL_CHARS = "#*$%&|<>"
_WINDOW_WORDS = 5

_BYTES = np.arange(256)
# Byte masks for word characters (first UTF-8 byte only), symbols, capitals and non-letters.
_BYTE_CLASSES = np.array(
    [
        ~np.isin(_BYTES, list(whitespace.encode())) & (_BYTES >> 6 != 0b10),
        np.isin(_BYTES, list(_SYMBOL_CHARS.encode())),
        np.isin(_BYTES, list(ascii_uppercase.encode())),
        np.isin(_BYTES, list((digits + punctuation).encode())),
    ]
)


def text_signals(text: str = "text") -> Column:
    """Return a struct column of the ``SIGNALS``, all 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line is identical
    to an earlier line. ``n_repeat_words`` counts the words covered by a 5-gram that occurs more
    than once. ``n_stutters`` counts the words identical to the preceding word.
    """
    return map_texts(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS), text
    )


def _compute_signals(text: bytes) -> tuple[int, ...]:
    word_ids = np.fromiter(map({}.setdefault, text.split(), count()), np.int32)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars, symbols, capitals, non_letters = _BYTE_CLASSES @ byte_counts
    return (
        len(word_ids),
        word_chars,
        symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        len(lines),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        capitals,
        non_letters,
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    if len(word_ids) <= _WINDOW_WORDS:
        return 0
    # Use a zero-copy strided view to treat each window of word ids as a single opaque value.
    num_windows = len(word_ids) - _WINDOW_WORDS + 1
    stride = word_ids.itemsize
    windows = np.ndarray(
        num_windows, f"V{_WINDOW_WORDS * stride}", word_ids, strides=stride
    )
    _, window_ids, occurrences = np.unique(
        windows, return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(occurrences[window_ids] > 1)
    return np.minimum(np.diff(starts, prepend=-_WINDOW_WORDS), _WINDOW_WORDS).sum()
