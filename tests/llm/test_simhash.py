"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from playtally.llm import queries, simhash
from playtally.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generated,
    find_connected_components,
    generate_text,
)
from tests.support import assert_same_rows, data_dir, rows


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, radius):
    pairs = combinations_with_replacement(set(fingerprints), 2)
    return find_connected_components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    )


def deduplicate_by_brute_force(records):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text, *_ in records
    ]
    roots = cluster_fingerprints([fp for _, fp in fingerprints], 4)
    min_ids = {}
    for doc_id, fp in sorted(
        fingerprints, key=lambda pair: (pair[0] is None, pair[0] or 0)
    ):
        min_ids.setdefault(roots[fp], doc_id)
    return [(doc_id, fp, min_ids[roots[fp]]) for doc_id, fp in fingerprints], list(
        min_ids.values()
    )


def test_query_matches_brute_force(spark):
    expected, _ = deduplicate_by_brute_force(generated("documents", "doc_id", "text"))
    result = queries.near_duplicates(spark, data_dir("sf0.001"))
    assert rows(result) == sorted(
        (n, f"{fp:016x}", min_id) for n, fp, min_id in expected
    )
    assert any(doc_id != min_id for doc_id, _, min_id in expected)


def test_deduplicates_edge_cases_and_near_duplicates(spark):
    variants = [
        (30 - n, f"{generate_text(1, 900)} {generate_text(n, 3)}", "en", "a")
        for n in range(6)
    ]
    records = [
        *EDGE_CASE_DOCUMENTS,
        *variants,
        (40, "a B\tc", "en", "a"),
        (41, "A b c", "en", "a"),
    ]
    docs, (expected, retained_ids) = documents(
        spark, records
    ), deduplicate_by_brute_force(records)
    actual = rows(
        simhash.find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows([(n, fp % 2**64, min_id) for n, fp, min_id in actual], expected)
    assert len({fp for _, fp, min_id in actual if min_id == 25}) > 1
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        rows(deduped_df, "doc_id", "fingerprint"), [(n, "extra") for n in retained_ids]
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("radius", "zone_size"), [(4, 40), (4, 10_000), (1, 100)])
def test_tiling_preserves_connected_components(spark, as_if_large, radius, zone_size):
    rng, fingerprints = random.Random(radius), {0, 15, 2**64 - 1, 2**60 - 1}
    for cluster_size in [300, *[8] * 60]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randrange(6)) for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed = [fp - (fp >> 63 << 64) for fp in fingerprints]
    df = create_local_dataframe(spark, zip(signed), "fingerprint long")
    edges = rows(simhash.build_similarity_edges(df, radius, zone_size))
    assert find_connected_components(
        [*edges, *zip(signed, signed)]
    ) == cluster_fingerprints(signed, radius)


def test_dense_tile_yields_spanning_forest_instead_of_all_pairs():
    tile = np.array([(1 << a) | (1 << b) for a, b in combinations(range(40), 2)])
    assert simhash.compare_tiles(tile, tile, 4).shape[1] < 2 * len(tile)


@pytest.mark.parametrize("fingerprints", [0, 10**4, 10**7, 10**9, 10**11, 10**18])
def test_fingerprints_within_hamming_radius_share_a_bucket(fingerprints):
    masks = simhash.choose_bucket_masks(fingerprints, 4, simhash.BUCKET_SIZE)
    rng = random.Random(1)
    used_bits = [
        bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)
    ] or range(64)
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(used_bits, 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert (
        fingerprints > 10**12
        or fingerprints / 2 ** masks[0].bit_count() <= simhash.BUCKET_SIZE
    )
