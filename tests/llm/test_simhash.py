"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from matinee.llm import queries, simhash
from tests.llm.support import (
    read_input_rows,
    label_components,
    prose,
    create_texts_df,
    words,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    collect_rows,
    work_done,
)

LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def reference_fingerprint(text):
    tokens = words((text or "").translate(LOWER_ASCII))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return label_components(
        len(fingerprints),
        (
            (i, j)
            for i, j in pairs
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
        ),
    )


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 4)
    for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups):
        ids = [
            other
            for (other, _), label in zip(rows, groups)
            if label == group and other is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    base = prose(rng, 300)
    rows = [(i, f"{base} {prose(rng, rng.randrange(8))}") for i in range(20, 60)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "One Two"),
        (5, "one\ntwo"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, prose(rng, 70_000)),
        (9, "twice"),
        (9, "twice"),
        (9, "same id, other text"),
    ]
    return rows + [(None, base), (None, "no id at all"), (10, "a\u00a0b\x1cc")]


def test_groups_match_brute_force_on_edge_cases(spark, odd_rows):
    expected = [
        (i, to_signed_int64(fingerprint), group)
        for i, fingerprint, group in brute_force(odd_rows)
    ]
    assert_same_rows(
        collect_rows(simhash.group_by_simhash(create_texts_df(spark, odd_rows))),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    documents = create_texts_df(spark, odd_rows)
    deduplicated = simhash.drop_near_duplicates(documents)
    groups = reference_groups([reference_fingerprint(text) for _, text in odd_rows], 4)
    min_ids = {
        group: (min_id,) for group, (*_, min_id) in zip(groups, brute_force(odd_rows))
    }
    assert deduplicated.columns == documents.columns
    assert_same_rows(collect_rows(deduplicated, "doc_id"), min_ids.values())


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(0, 500), (4, 150), (6, 400), (7, 400)]
)
def test_index_preserves_connectivity_in_skewed_shards(spark, max_distance, block_rows):
    rng = random.Random(max_distance)

    def flip_bits(fingerprint, n_bits):
        """Flip ``n_bits`` bits, each in a different byte (the worst case for the index)."""
        return fingerprint ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), n_bits)
        )

    seeds = [rng.getrandbits(64) for _ in range(400)]
    near_duplicates = [flip_bits(seeds[0], rng.randrange(5)) for _ in range(600)]
    fingerprints = list(
        {
            *seeds,
            *near_duplicates,
            *(flip_bits(seed, max_distance + rng.randrange(2)) for seed in seeds),
        }
    )
    indices = {
        to_signed_int64(fingerprint): i for i, fingerprint in enumerate(fingerprints)
    }
    df = create_df(
        spark, [(fingerprint,) for fingerprint in indices], "fingerprint BIGINT"
    )
    links = collect_rows(simhash.link_fingerprints(df, max_distance, block_rows))
    actual = label_components(
        len(fingerprints), ((indices[a], indices[b]) for a, b in links)
    )
    assert actual == reference_groups(fingerprints, max_distance)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, tmp_path):
    # As in real near-duplicates, a few bits have nearly tied votes and flip often; the rest rarely do.
    rng = np.random.default_rng(5)
    flips = rng.random((30_000, 64)) < rng.permutation(0.5 * 0.8 ** np.arange(64))
    fingerprints = np.unique(np.packbits(flips, axis=1).view(np.int64))
    df = create_df(spark, zip(fingerprints.tolist()), "fingerprint BIGINT")
    with work_done(spark, tmp_path / "events") as metrics:
        links = collect_rows(simhash.link_fingerprints(df, block_rows=64))
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= simhash.MAX_DISTANCE
    )
    expected = label_components(
        len(fingerprints), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (
        label_components(
            len(fingerprints), np.searchsorted(fingerprints, links).tolist()
        )
        == expected
    )
    # Comparing every block pair in the skewed shards would shuffle 250 rows per fingerprint.
    assert metrics["shuffled"] < 70 * len(fingerprints)


def test_job_matches_brute_force_on_realistic_documents(spark):
    rows = read_input_rows("sf0.001", "documents", "doc_id", "text")
    expected = [
        (i, f"{fingerprint:016x}", group) for i, fingerprint, group in brute_force(rows)
    ]
    assert_same_rows(
        collect_rows(queries.simhash_components(spark, data_folder("sf0.001"))),
        expected,
    )
