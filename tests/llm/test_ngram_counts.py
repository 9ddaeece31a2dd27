"""Test that n-gram counting avoids slow sorts and downcasts integers losslessly."""

from collections import Counter

import numpy as np
import pytest

from lotwatch.llm import ngram_counts
from lotwatch.llm.arrays import hash_arrays


def test_ngram_counts_are_summed_exactly_without_argsort(monkeypatch):
    rng = np.random.default_rng(1)
    ngrams = rng.integers(30, size=(3, 40_000), dtype=np.uint64)
    counts = rng.integers(256, size=(1, 40_000))
    expected = Counter()
    for ngram, count in zip(ngrams.T.tolist(), counts[0].tolist()):
        expected[tuple(ngram)] += count

    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "argsort",
            lambda *_, **__: pytest.fail("the hashes were sorted indirectly"),
        )
        keys, unique_ngrams, (sums,) = ngram_counts._sum_ngram_counts(
            ngrams, counts.astype(np.uint64)
        )
    assert np.array_equal(keys, np.unique(hash_arrays.column_hashes(ngrams)))
    assert np.array_equal(keys, hash_arrays.column_hashes(unique_ngrams))
    assert dict(zip(map(tuple, unique_ngrams.T.tolist()), sums.tolist())) == dict(
        expected
    )


@pytest.mark.parametrize("size", [0, 1, 1024])
@pytest.mark.parametrize(
    ("low", "high"), [(0, 3), (0, 2**32), (0, 2**64), (2**64 - 50, 2**64)]
)
def test_sort_is_stable_even_when_only_low_bits_differ(size, low, high):
    values = hash_arrays.narrowed(
        np.random.default_rng(1).integers(low, high, size, np.uint64)
    )
    sorted_values, sort_indices = hash_arrays.sort_with_indices(values)
    assert np.array_equal(sort_indices, np.argsort(values, kind="stable"))
    assert np.array_equal(sorted_values, np.sort(values))


@pytest.mark.parametrize("high", [2, 2**8, 2**17, 2**33, 2**64])
def test_block_packing_round_trips_all_integer_widths(high):
    matrix = np.random.default_rng(1).integers(high, size=(3, 600), dtype=np.uint64)
    indices = np.arange(0, 600, 2)
    block = ngram_counts._pack_matrix(list(map(hash_arrays.narrowed, matrix)), indices)
    assert sorted(
        np.vstack(ngram_counts._unpack_blocks([block], 2, 1)).T.tolist()
    ) == sorted(matrix[:, indices].T.tolist())


def test_column_hashes_match_splitmix64_for_large_array():
    assert set(hash_arrays.column_hashes(np.zeros((1, 40_000), np.uint8)).tolist()) == {
        0xE220A8397B1DCDAF
    }
