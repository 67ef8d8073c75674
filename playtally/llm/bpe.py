"""Byte-level BPE encoding and decoding using DuckDB queries inside each Spark task.

A partition's distinct words are exploded to one row per byte. A recursive query joins these rows to
the merge table and merges each word's leftmost lowest-rank pair until no mergeable pair remains. An
ordered aggregation decodes ids back to bytes. Token ids match tiktoken's ordinary encoding.
"""

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce

from playtally.llm.corpus import slice_by_size, to_utf8_bytes

# The pre-tokenization pattern that the rank files were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The Unicode White_Space characters matched by \s in the pattern.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Fast path: most phrases are already a single pattern match and need no further splitting.
_SINGLE_WORD_PATTERN = r"^ ?\pL+$"

# Each split of a token into two tokens defines a merge, ranked by the merged token's id.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS following, whole.id AS rank
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each row holds the token at bytes [start, stop) of a word and the next token's id. Each iteration
# packs rank and position into one integer so that min() selects the leftmost lowest-rank pair. The
# pair's right row becomes the merged token, and its left row is dropped.
APPLY_MERGES_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, done) AS (
    SELECT word, start, (start + 1)::SMALLINT, token, following, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN start = pair_middle THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = pair_middle THEN merged ELSE token END,
        CASE WHEN stop = pair_start THEN merged ELSE following END,
        merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            min((rank::BIGINT << 32) + (start::BIGINT << 16) + stop) AS best,
            (best >> 32)::INTEGER AS merged,
            ((best >> 16) & 65535)::SMALLINT AS pair_start,
            (best & 65535)::SMALLINT AS pair_middle
        FROM tokens JOIN merges USING (token, following)
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

DECODE_SQL = """
SELECT row, unhex(string_agg(hex, '' ORDER BY position)) AS decoded
FROM token_rows JOIN vocabulary USING (id)
GROUP BY row
"""

# Size limits: text bytes per batch, rows per query, and cached phrases per task.
_TEXT_BATCH_BYTES = 4 << 20
_QUERY_ROWS = 1 << 19
_KNOWN_PHRASES = 1 << 19
# Each merge takes one iteration, so long words are encoded in overlapping windows.
_WINDOW, _STRIDE = 128, 96

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BpeCodec:
    """BPE column expressions for a vocabulary whose ``tokens`` are ordered by rank.

    Null and empty text encode to an empty list. Null and empty lists decode to empty bytes. Null
    and out-of-vocabulary ids are skipped when decoding.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = list(tokens)
        self.pattern = _build_split_pattern()

    @classmethod
    def from_rank_file(cls, name: str, directory: str | None = None) -> "BpeCodec":
        """Load a ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        by_rank = {
            int(rank): token for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(
            [
                base64.b64decode(by_rank.get(rank, b""))
                for rank in range(max(by_rank) + 1)
            ]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Special token strings are treated as ordinary text."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_BpeEngine(self)) as engine:
                yield from map(engine.encode, _split_batches(batches))

        return bpe_encode(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to bytes."""

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_BpeEngine(self)) as engine:
                yield from map(engine.decode, batches)

        return bpe_decode(coalesce(ids, array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one worker, returning a struct of ``ids`` and ``decoded`` bytes."""

        @arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_BpeEngine(self)) as engine:
                for ids in map(engine.encode, _split_batches(batches)):
                    yield pa.StructArray.from_arrays(
                        [ids, engine.decode(ids)], ["ids", "decoded"]
                    )

        return bpe_round_trip(to_utf8_bytes(text))


class _BpeEngine:
    """Per-task BPE engine with an in-memory DuckDB database and a cache of encoded phrases."""

    def __init__(self, codec: BpeCodec) -> None:
        self.tokens = tokens = codec.tokens
        self.vocabulary = pa.array(tokens, pa.binary())
        self.id_of_byte = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )
        self.split = re.compile(codec.pattern).findall
        self._forget()
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ranks = pa.table(
            {"id": np.arange(len(tokens), dtype=np.int32), "token": self.vocabulary}
        )
        self.database.from_arrow(ranks).select("id, hex(token) AS hex").create(
            "vocabulary"
        )
        self.database.execute(MERGE_TABLE_SQL)

    def close(self) -> None:
        """Release memory to the OS, since the Python worker is reused for other tasks."""
        self.database.close()
        self._forget()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        phrases = _split_phrases(texts)
        dict_array = phrases.values.dictionary_encode()
        return _concat_lists(
            self._phrase_ids(dict_array.dictionary).take(dict_array.indices),
            phrases.offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = [b""] * len(ids)
        for chunk in slice_by_size(pc.list_value_length(ids).to_numpy(), _QUERY_ROWS):
            flat_ids = ids[chunk].flatten()
            row_indices = pc.list_parent_indices(ids[chunk])
            columns = {
                "row": row_indices,
                "position": np.arange(len(flat_ids), dtype=np.int32),
                "id": flat_ids,
            }
            result = self._query(DECODE_SQL, "token_rows", columns).to_pydict()
            for row_index, value in zip(result["row"], result["decoded"]):
                decoded[chunk.start + row_index] = value
        return pa.array(decoded, pa.binary())

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _phrase_ids(self, phrases: pa.Array) -> pa.ListArray:
        """Return token ids for distinct phrases. Only cache misses are split and merged."""
        if len(self.known) > _KNOWN_PHRASES:
            self._forget()
        uncached = phrases.filter(pc.invert(pc.is_in(phrases, self.known)))
        is_word = pc.match_substring_regex(
            uncached.view(pa.string()), _SINGLE_WORD_PATTERN
        )
        single_words = uncached.filter(is_word)
        to_split = uncached.filter(pc.invert(is_word))
        matches = []
        offsets = list(range(len(single_words) + 1))
        for phrase in to_split.to_numpy(zero_copy_only=False):
            matches += self.split(phrase.decode("utf-8", "replace"))
            offsets.append(len(single_words) + len(matches))
        words = pa.concat_arrays(
            [single_words, pa.array(matches, pa.binary())]
        ).dictionary_encode()
        new_ids = _concat_lists(
            self._word_ids(words.dictionary).take(words.indices), offsets
        )
        self.known = pa.concat_arrays([self.known, single_words, to_split])
        self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        return self.known_ids.take(pc.index_in(phrases, self.known))

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. Words already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(words, self.vocabulary)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~in_vocab & (pc.binary_length(words).to_numpy() > _WINDOW)
        is_short = ~in_vocab & ~is_long
        ids = [
            pa.ListArray.from_arrays(
                np.arange(in_vocab.sum() + 1), vocab_ids.drop_null()
            ),
            self._contract(words.filter(is_short)),
            self._contract_in_windows(words.filter(is_long).to_pylist()),
        ]
        positions = np.concatenate(
            [np.flatnonzero(mask) for mask in (in_vocab, is_short, is_long)]
        )
        return pa.concat_arrays(ids).take(np.argsort(positions))

    def _contract(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each word's bytes until no mergeable pair remains."""
        encoded_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in slice_by_size(pc.binary_length(words).to_numpy(), _QUERY_ROWS):
            offsets, data = _get_offsets_and_bytes(words[chunk])
            word_indices = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            ids = self.id_of_byte[data]
            next_ids = np.roll(ids, -1)
            next_ids[offsets[1:] - 1] = -1
            starts = pa.array(np.arange(len(data)) - offsets[word_indices]).cast(
                pa.int16()
            )
            columns = {
                "word": word_indices,
                "start": starts,
                "token": ids,
                "following": next_ids,
            }
            merged = self._query(APPLY_MERGES_SQL, "word_bytes", columns)
            token_offsets = np.searchsorted(
                merged["word"].to_numpy(), np.arange(len(offsets))
            )
            encoded_chunks.append(
                pa.ListArray.from_arrays(
                    token_offsets, merged["token"].combine_chunks()
                )
            )
        return pa.concat_arrays(encoded_chunks)

    def _contract_in_windows(self, words: list[bytes]) -> pa.ListArray:
        """Encode long words in overlapping windows and splice the results at a shared token.

        A token sequence is the BPE encoding of its bytes if and only if each adjacent token pair
        is, so the splice is exact. A window that shares no token with the preceding output is
        re-encoded from progressively earlier token boundaries, back to the word's start if needed.
        """
        windows = [
            *{
                word[pos : pos + _WINDOW]
                for word in words
                for pos in _window_starts(word)
            }
        ]
        ids_by_window = dict(
            zip(windows, self._contract(pa.array(windows, pa.binary())).to_pylist())
        )

        def encode_window(word: bytes, start: int, stop: int) -> list[tuple[int, int]]:
            window = word[start:stop]
            if window not in ids_by_window:
                ids_by_window[window] = self._contract(pa.array([window]))[0].as_py()
            token_lengths = (
                len(self.tokens[token_id]) for token_id in ids_by_window[window]
            )
            return list(
                zip(accumulate(token_lengths, initial=start), ids_by_window[window])
            )

        def encode_word(word: bytes) -> list[int]:
            encoded: list[tuple[int, int]] = []
            for start in _window_starts(word):
                stop, lookback = start + _WINDOW, 2
                while not _merge_window(encoded, encode_window(word, start, stop)):
                    start = encoded[max(len(encoded) - lookback, 0)][0]
                    lookback = 2 * lookback
            return [token_id for _, token_id in encoded]

        return pa.array(map(encode_word, words), _TOKEN_IDS_TYPE)

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        return self.database.register(name, pa.table(columns)).sql(sql).to_arrow_table()


def _build_split_pattern() -> str:
    """Expand the character classes in ``PATTERN`` using Arrow's Unicode tables.

    Each Unicode version adds letters, and regex engines support different versions. Arrow 23 and
    tiktoken 0.14 agree on the letter and number classes.
    """
    code_points = np.arange(0x110000, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    characters = pa.array(code_points.view("U1"))

    def to_ranges(mask: pa.Array) -> str:
        bounds = np.flatnonzero(np.diff(np.asarray(mask), prepend=False, append=False))
        return "".join(
            f"{chr(start)}-{chr(stop - 1)}" for start, stop in bounds.reshape(-1, 2)
        )

    letters = to_ranges(pc.utf8_is_alpha(characters))
    numbers = to_ranges(pc.utf8_is_numeric(characters))
    return (
        PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{_WHITESPACE_CHARS}{letters}{numbers}]")
        .replace(r"\p{L}", f"[{letters}]")
        .replace(r"\p{N}", f"[{numbers}]")
        .replace(r"\s", f"[{_WHITESPACE_CHARS}]")
        .replace(r"\S", f"[^{_WHITESPACE_CHARS}]")
    )


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for chunk in slice_by_size(
            pc.binary_length(texts).to_numpy(), _TEXT_BATCH_BYTES
        ):
            yield texts[chunk]


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of a binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Split between ASCII characters where a letter run ends or a space follows a visible character.

    No pattern match or lookahead crosses these boundaries, so phrases can be encoded independently.
    """
    offsets, data = _get_offsets_and_bytes(texts)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & (data[1:] == 0x20)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    phrases = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), phrases)


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | list[int]) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _window_starts(word: bytes) -> range:
    return range(0, len(word) - _WINDOW + _STRIDE, _STRIDE)


def _merge_window(
    encoded: list[tuple[int, int]], window: list[tuple[int, int]]
) -> bool:
    """Splice ``window`` into ``encoded`` at their first shared (offset, id); return success."""
    if window[0][0] == 0:
        encoded[:] = window
        return True
    for index, token in enumerate(window):
        position = bisect_left(encoded, token)
        if encoded[position : position + 1] == [token]:
            encoded[position:] = window[index:]
            return True
    return False
