"""Batch many small groups of a sorted partition together, and find the connected components within them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lotwatch.llm.arrays.ragged import run_offsets


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound the group size."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        carryover = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from carryover


class DisjointSets:
    """Union-find over the rows of a batch. Reduces any number of edges to at most one per row."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left_ids: np.ndarray, right_ids: np.ndarray) -> None:
        """Merge the sets of each pair of rows. Afterwards ``roots`` maps each row to the lowest index in its set."""
        while len(left_ids):
            left_ids = self.roots[left_ids]
            right_ids = self.roots[right_ids]
            is_disjoint = left_ids != right_ids
            left_ids = left_ids[is_disjoint]
            right_ids = right_ids[is_disjoint]
            np.minimum.at(
                self.roots,
                np.maximum(left_ids, right_ids),
                np.minimum(left_ids, right_ids),
            )
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
