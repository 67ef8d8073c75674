"""Test BPE token IDs against tiktoken and check that round trips are lossless."""

import random
from contextlib import closing
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import bpe, queries
from playtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generated, generate_text
from tests.support import assert_same_rows, data_dir, get_physical_plan, rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
TRICKY_CHARACTERS = " \n\t\r\x1c\x85\xa0\u2003'sStdlrve.,!0٣é中🎲\u0301"


def build_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec.from_rank_file(queries.RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(codec):
    return build_tiktoken_encoder(codec.tokens)


@pytest.fixture(scope="module")
def engine(codec):
    with closing(bpe._BpeEngine(codec)) as bpe_engine:
        yield bpe_engine


def assert_encodes(engine, expected_ids, texts):
    text_bytes = pa.array(texts, pa.binary())
    ids = engine.encode(text_bytes)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert engine.decode(ids) == text_bytes


def test_query_digests_match_tiktoken_without_shuffle(spark, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), text)
        )

    result = queries.token_round_trip(spark, data_dir("sf0.001"))
    docs = generated("documents", "doc_id", "text")
    assert rows(result) == sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    )
    assert "Exchange" not in get_physical_plan(result)


def test_round_trips_edge_case_rows(spark, codec, expected_ids):
    records = [*EDGE_CASE_DOCUMENTS, (20, "<|endoftext|>", "en", "a")]
    encoded = documents(spark, records).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text, *_ in records
    ]
    assert_same_rows(
        encoded.select("*", codec.decode("ids")).coalesce(2).collect(), expected
    )
    assert (
        rows(documents(spark, []).select(codec.round_trip("text").alias("coded"))) == []
    )


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(spark, codec):
    lead_byte_id = codec.tokens.index(b"\xc3")
    id_lists = [None, [], [-1, None, lead_byte_id, 10**6]]
    df = create_local_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    decoded = df.coalesce(1).select("n", codec.decode("ids").alias("decoded"))
    assert rows(decoded) == [(0, b""), (1, b""), (2, b"\xc3")]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=30), min_size=1))
def test_encodes_mixed_whitespace_contractions_and_scripts(engine, expected_ids, texts):
    assert_encodes(engine, expected_ids, texts)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(engine, kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {token: rank for rank, token in enumerate(BYTE_TOKENS)}
    class_encoding = tiktoken.Encoding(
        "t", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    class_chars = bytes(class_encoding.encode_ordinary(all_chars)).decode()
    assert [len(word) for word in engine.split(class_chars)] == [len(class_chars)]


def test_encodes_recently_added_unicode_letters(engine, expected_ids):
    texts = [f"a{letter}'s 1{letter}'ll" for letter in "\u1c89\u088f\U00011de0"]
    assert_encodes(engine, expected_ids, texts)


def test_encodes_very_long_words(engine, expected_ids):
    letters = "".join(random.Random(1).choices("aeinrst中", k=5000))
    texts = [
        "b" + "a" * 20_000,
        "=" * 5001,
        " " * 999 + "x",
        "\n" * 301,
        "12345" * 900,
        letters,
    ]
    assert_encodes(
        engine, expected_ids, [*texts, *("z" * size for size in range(120, 330, 7))]
    )


@pytest.mark.parametrize("seed", range(3))
def test_supports_vocabularies_not_ranked_in_merge_order(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)}
    )
    tokens = BYTE_TOKENS + rng.sample(merged_tokens, len(merged_tokens))
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(40), 500, 900]]
    with closing(bpe._BpeEngine(bpe.BpeCodec(tokens))) as engine:
        assert_encodes(
            engine,
            build_tiktoken_encoder(tokens),
            [*texts, "ab" * 200, "b" + "aab" * 150],
        )


def test_small_memory_limits_do_not_affect_output(engine, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_QUERY_ROWS", 100)
    monkeypatch.setattr(bpe, "_KNOWN_PHRASES", 10)
    for seed in range(2):
        assert_encodes(
            engine,
            expected_ids,
            [generate_text(seed), "", generate_text(9), generate_text(seed), ""],
        )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BpeCodec(BYTE_TOKENS[1:])
