"""Byte-pair merging using a segment tree over byte positions.

Leaf ``i`` stores the rank of the pair starting at byte ``i``, with ``i`` packed into its low bits.
Each internal node stores the minimum of its two children, so the root is the leftmost pair with the
lowest rank. A merge updates three leaves: those of the pair's two symbols and of the preceding live
symbol. A sequence of n bytes therefore takes O(n log n) steps in the worst case.

Sequences are padded with ``BOUNDARY`` to a power of two and stored as circular doubly linked lists,
so every symbol has two neighbours. Symbols removed by a merge are also set to ``BOUNDARY``.
"""

import numpy as np

from lotwatch.llm.arrays.pair_ranks import BOUNDARY, NO_MERGE, PairRanks
from lotwatch.llm.arrays.ragged import Ragged, lengths_to_offsets, concat_ranges

_POSITION_MASK = 2**32 - 1
_NO_MERGE_KEY = NO_MERGE << 32

# Trees of equal width are vectorized in batches of this many leaves. Small batches are faster row by row.
_FOREST_LEAVES = 2**17
_MIN_FOREST_SIZE = 16


def merge_sequences(sequences: Ragged, pair_ranks: PairRanks) -> Ragged:
    """Apply BPE merges to each sequence until no ranked pair remains. A merged symbol's id is its pair's rank."""
    merged = sequences.values.astype(np.int32)
    lengths = sequences.lengths
    depths = np.frexp(lengths)[1]
    for depth in np.unique(depths[lengths > 1]).tolist():
        rows_at_depth = np.flatnonzero(depths == depth)
        width = 1 << depth
        batch_size = max(1, _FOREST_LEAVES // width)
        for rows in np.split(
            rows_at_depth, range(batch_size, len(rows_at_depth), batch_size)
        ):
            flat_indices = concat_ranges(sequences.bounds[rows], lengths[rows])
            is_symbol = np.arange(width) < lengths[rows, None]
            batch = np.full(is_symbol.shape, BOUNDARY, np.int32)
            batch[is_symbol] = merged[flat_indices]
            if len(rows) >= _MIN_FOREST_SIZE:
                _merge_rows_vectorized(batch, pair_ranks)
            else:
                batch = np.array([_merge_single_row(row, pair_ranks) for row in batch])
            merged[flat_indices] = batch[is_symbol]
    is_live = merged != BOUNDARY
    return Ragged(merged[is_live], lengths_to_offsets(is_live)[sequences.bounds])


def _build_trees(batch: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Build one segment tree per row of symbols. Node 1 is the root, and node n has children 2n and 2n + 1."""
    n_rows, width = batch.shape
    ranks = pair_ranks.of(batch.ravel(), np.roll(batch.ravel(), -1)).astype(np.int64)
    trees = np.zeros((n_rows, 2 * width), np.int64)
    trees[:, width:] = ranks.reshape(batch.shape) << 32 | np.arange(width)
    while width > 1:
        trees[:, width // 2 : width] = np.minimum(
            trees[:, width : 2 * width : 2], trees[:, width + 1 : 2 * width : 2]
        )
        width //= 2
    return trees


def _merge_single_row(row: np.ndarray, pair_ranks: PairRanks) -> list[int]:
    width = len(row)
    symbols = row.tolist()
    tree = _build_trees(row[None], pair_ranks)[0].tolist()
    next_index = [*range(1, width), 0]
    prev_index = [width - 1, *range(width - 1)]

    def set_rank(position: int, rank: int) -> None:
        node = width + position
        min_key = rank << 32 | position
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    while tree[1] < _NO_MERGE_KEY:
        symbol = tree[1] >> 32
        left = tree[1] & _POSITION_MASK
        right = next_index[left]
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = symbol, BOUNDARY
        next_index[left], prev_index[after] = after, left
        set_rank(right, NO_MERGE)
        set_rank(left, pair_ranks.of_one(symbol, symbols[after]))
        set_rank(before, pair_ranks.of_one(symbols[before], symbol))
    return symbols


def _merge_rows_vectorized(batch: np.ndarray, pair_ranks: PairRanks) -> None:
    """Apply BPE merges to all rows of ``batch`` in place, one merge per unfinished row in each iteration."""
    width = batch.shape[1]
    symbols = batch.ravel()
    trees = _build_trees(batch, pair_ranks).ravel()
    flat_indices = np.arange(batch.size).reshape(batch.shape)
    next_index = np.roll(flat_indices, -1, axis=1).ravel()
    prev_index = np.roll(flat_indices, 1, axis=1).ravel()

    def set_ranks(
        row_starts: np.ndarray, symbol_indices: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        positions = symbol_indices - row_starts
        tree_offsets = 2 * row_starts
        nodes = width + positions
        min_keys = np.asarray(ranks, np.int64) << 32 | positions
        for _ in range(width.bit_length()):
            node_indices = tree_offsets + nodes
            trees[node_indices] = min_keys
            nodes = nodes >> 1
            min_keys = np.minimum(min_keys, trees[node_indices ^ 1])

    row_starts = flat_indices[:, 0]
    while len(row_starts := row_starts[trees[2 * row_starts + 1] < _NO_MERGE_KEY]):
        roots = trees[2 * row_starts + 1]
        symbol = roots >> 32
        left = row_starts + (roots & _POSITION_MASK)
        right = next_index[left]
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = symbol, BOUNDARY
        next_index[left], prev_index[after] = after, left
        set_ranks(row_starts, right, NO_MERGE)
        set_ranks(row_starts, left, pair_ranks.of(symbol, symbols[after]))
        set_ranks(row_starts, before, pair_ranks.of(symbols[before], symbol))
