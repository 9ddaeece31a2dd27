"""The merge table of a byte-pair encoding (BPE) vocabulary."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

# Sentinel rank for pairs that cannot merge. Greater than every valid rank.
NO_MERGE = 2**31 - 1

# End-of-sequence sentinel symbol that never merges.
BOUNDARY = 2**31 - 1


class PairRanks:
    """A lookup table from symbol pairs to merge ranks. The lowest rank merges first."""

    def __init__(self, ranks: Mapping[tuple[int, int], int]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in ranks], dtype=np.int64
        )
        # Unknown pairs get index -1, which selects the trailing NO_MERGE entry.
        self._ranks = np.array([*ranks.values(), NO_MERGE], np.int32)

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merge ranks of a batch of pairs."""
        return self._ranks[
            self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
        ]

    def of_one(self, left: int, right: int) -> int:
        """Look up the merge rank of a single pair."""
        pair_key = left << 32 | right
        return (
            int(self._ranks[self._pairs.get_loc(pair_key)])
            if pair_key in self._pairs
            else NO_MERGE
        )
