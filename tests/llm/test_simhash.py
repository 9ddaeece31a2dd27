"""Test SimHash fingerprints, the Gray-code index and connected components against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lotwatch.llm.arrays.gray_index import GrayIndex, gray_rank
from lotwatch.llm.simhash import (
    drop_near_duplicates,
    bucket_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components


def compute_reference_fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, about a third within a few bits of one centre and the rest around many others."""
    rng = np.random.default_rng(3)
    centres = rng.integers(2**64, size=count // 4, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((count, 64)) < 0.045, axis=1).view(np.uint64)[
        :, 0
    ]
    return np.unique(
        centres[rng.integers(len(centres), size=count) * (np.arange(count) % 3 > 0)]
        ^ flip_masks
    )


def compute_hamming_distances(fingerprints):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize("max_distance", [0, 4, 9, 64])
def test_index_finds_each_near_pair_once_per_bucket(max_distance):
    fingerprints = np.tile(generate_clustered_fingerprints(600), 2)
    buckets = np.random.default_rng(0).choice(
        [-5, 7, 8, 9], len(fingerprints), p=[0.8, 0.19, 0.009, 0.001]
    )
    actual = np.hstack(
        [
            np.sort(pairs, axis=0)
            for pairs in GrayIndex(fingerprints, buckets).near_pairs(max_distance)
        ]
    )
    expected = np.triu(
        (compute_hamming_distances(fingerprints) <= max_distance)
        & (buckets[:, None] == buckets),
        1,
    )
    assert sorted(actual.T.tolist()) == np.argwhere(expected).tolist()


def test_shared_bits_are_stored_once_in_ancestor_nodes():
    fingerprints = np.uint64(0xABCD << 48) + np.arange(16, dtype=np.uint64)
    leaves, middle, root = GrayIndex(fingerprints, np.zeros(16)).levels
    assert (set(leaves.mask), set(middle.mask), list(root.mask)) == (
        {0b11},
        {0b1100},
        [2**64 - 16],
    )


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    fingerprints = generate_clustered_fingerprints(600)
    signed = fingerprints.view(np.int64).tolist()
    rows = bucket_fingerprints(
        spark.createDataFrame(zip(signed), "fingerprint bigint"), 4, bucket_rows=60
    ).collect()
    bucket_ids = defaultdict(set)
    bucket_members = defaultdict(set)
    for bucket, fingerprint in rows:
        bucket_ids[fingerprint].add(bucket)
        bucket_members[bucket].add(fingerprint)
    assert len(rows) > 5 * len(signed) and max(map(len, bucket_members.values())) <= 60
    assert all(
        bucket_ids[signed[a]] & bucket_ids[signed[b]]
        for a, b in np.argwhere(compute_hamming_distances(fingerprints) <= 4)
    )


def test_components_and_deduplicated_rows_match_brute_force(spark, dice):
    texts = [generate_text(dice, dice.randint(1, 200)) for _ in range(60)] + [
        generate_text(dice, 30_000)
    ]
    mutated_words = generate_text(dice, 600).split()
    for _ in range(80):
        mutated_words[dice.randrange(600)] = generate_text(dice, 1)
        texts.append(" ".join(mutated_words))
    texts += [texts[3].upper().replace(" ", "\n ")] * 70
    dice.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    fingerprints = np.array(
        [compute_reference_fingerprint(text) for _, text in rows], np.uint64
    )
    roots = find_connected_components(compute_hamming_distances(fingerprints) <= 4)
    assert (
        compute_hamming_distances(fingerprints)[np.arange(len(rows)), roots] > 4
    ).any()

    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints.view("i8").tolist(), roots)
    ]
    actual_df = find_near_duplicates(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        rows[n] for n in set(roots)
    )


def test_drop_near_duplicates_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
