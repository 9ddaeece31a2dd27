"""A hierarchical index of 64-bit fingerprints for Hamming distance search.

See Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015). In Gray code order, adjacent fingerprints differ in
few bits. Bits common to a run of adjacent nodes are recursively factored out into their parent, so
each bit of a fingerprint is stored in exactly one node on its path. A search accumulates the Hamming
distance as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotwatch.llm.arrays.ragged import concat_ranges, run_offsets

_FAN_OUT = 4
_VISITS_PER_STEP = 2**16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned fingerprint in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


class Level(NamedTuple):
    """The nodes at one tree level: their bit masks and patterns, last leaf indices, and child offsets."""

    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    children: np.ndarray | None


class GrayIndex:
    """A forest of equal-height trees, one per bucket of fingerprints. ``levels[0]`` holds the leaves."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._rows = np.lexsort((gray_rank(fingerprints), buckets))
        self._fingerprints = fingerprints[self._rows]
        nodes_per_tree = np.diff(run_offsets(buckets[self._rows]))
        self._trees = np.repeat(np.arange(len(nodes_per_tree)), nodes_per_tree)

        # Masks of the bits that are 1, and the bits that are 0, in every leaf under a node.
        ones = self._fingerprints
        zeros = ~self._fingerprints
        self.levels = [Level(ones | zeros, ones, np.arange(len(ones)), None)]
        while len(ones) > len(nodes_per_tree):
            starts = np.flatnonzero(
                concat_ranges(np.zeros_like(nodes_per_tree), nodes_per_tree) % _FAN_OUT
                == 0
            )
            child_offsets = np.append(starts, len(ones))
            child_level = self.levels[-1]
            ones = np.bitwise_and.reduceat(ones, starts)
            zeros = np.bitwise_and.reduceat(zeros, starts)
            child_level.mask[:] &= ~np.repeat(ones | zeros, np.diff(child_offsets))
            self.levels.append(
                Level(
                    ones | zeros,
                    ones,
                    child_level.last_leaf[child_offsets[1:] - 1],
                    child_offsets,
                )
            )
            nodes_per_tree = -(-nodes_per_tree // _FAN_OUT)

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each same-bucket pair within ``max_distance`` once, in bounded batches."""
        leaves = np.arange(len(self._rows))
        stack = [
            (len(self.levels) - 1, leaves, self._trees, np.zeros(len(leaves), np.uint8))
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_STEP:
                stack.append(
                    (height, *(column[_VISITS_PER_STEP:] for column in visits))
                )
            queries, nodes, distances = (column[:_VISITS_PER_STEP] for column in visits)

            level = self.levels[height]
            diff_bits = (
                self._fingerprints[queries] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (level.last_leaf[nodes] > queries)
            )
            queries = queries[candidates]
            nodes = nodes[candidates]
            distances = distances[candidates]
            if height == 0:
                yield self._rows[queries], self._rows[nodes]
            elif len(candidates):
                starts = level.children[nodes]
                counts = level.children[nodes + 1] - starts
                stack.append(
                    (
                        height - 1,
                        queries.repeat(counts),
                        concat_ranges(starts, counts),
                        distances.repeat(counts),
                    )
                )
