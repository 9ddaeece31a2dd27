"""Build and intersect positional posting lists for a single segment of documents."""

from collections.abc import Iterator

import numpy as np

from lotwatch.llm.arrays.ragged import Ragged, bounded_slices, lengths_to_offsets

_POSITION_MASK = 2**32 - 1
_CANDIDATES_PER_STEP = 2**19


def build_inverted_index(term_ids: np.ndarray) -> Ragged:
    """Return the positions of each term in ``term_ids``, in ascending order."""
    sorted_keys = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    return Ragged(
        sorted_keys & _POSITION_MASK, lengths_to_offsets(np.bincount(term_ids))
    )


def delta_encode(positions: Ragged) -> Ragged:
    """Encode each non-empty, ascending position list as its first value followed by deltas, which compress well."""
    deltas = np.diff(positions.values, prepend=0)
    row_starts = positions.bounds[:-1]
    deltas[row_starts] = positions.values[row_starts]
    return Ragged(deltas.astype(np.int32), positions.bounds)


def delta_decode(deltas: Ragged) -> Ragged:
    """Restore absolute positions from the output of ``delta_encode``."""
    prefix_sums = lengths_to_offsets(deltas.values)
    return Ragged(
        prefix_sums[1:] - prefix_sums[deltas.bounds[:-1]].repeat(deltas.lengths),
        deltas.bounds,
    )


class Postings:
    """Positional posting lists for a set of terms, with vectorized seeks."""

    def __init__(self, positions: Ragged):
        self._positions = positions
        terms = np.arange(len(positions)).repeat(positions.lengths)
        self._keys = np.append(terms << 32 | positions.values, np.iinfo(np.int64).max)

    def _next(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or ``_POSITION_MASK`` if there is none."""
        next_keys = self._keys[
            np.searchsorted(self._keys, (terms << 32) + min_positions)
        ]
        return np.minimum(next_keys - (terms << 32), _POSITION_MASK)

    def matches(
        self, phrases: Ragged, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase id, start and stop of every match, in batches of bounded size.

        A match is the shortest span from a given start that contains a phrase's terms in order, with
        at most ``slop`` other words between them. Candidate starts are the rarest term's positions
        minus its offset in the phrase. The remaining terms filter the candidates in order of increasing
        frequency, so the long posting lists of common terms are probed rather than scanned.
        """
        term_freqs = self._positions.lengths[phrases.values]
        lengths = phrases.lengths
        all_ids = np.arange(len(phrases))
        freq_order = np.lexsort((term_freqs, all_ids.repeat(lengths)))
        terms = phrases.values[freq_order]
        offsets = freq_order - phrases.bounds[:-1].repeat(lengths)
        rarest = phrases.bounds[:-1]
        for batch in bounded_slices(
            term_freqs[freq_order[rarest]] * (slop + 1), _CANDIDATES_PER_STEP
        ):
            anchors = self._positions.take(terms[rarest[batch]])
            candidates = (
                anchors.values - offsets[rarest[batch]].repeat(anchors.lengths)
            )[:, None] - np.arange(slop + 1)
            keys = np.unique(
                (all_ids[batch].repeat(anchors.lengths)[:, None] << 32 | candidates)[
                    candidates >= 0
                ]
            )
            ids, starts = keys >> 32, keys & _POSITION_MASK

            for term_rank in range(1, lengths[batch].max()):
                term_indices = rarest[ids] + np.minimum(term_rank, lengths[ids] - 1)
                expected = starts + offsets[term_indices]
                within_slop = (
                    self._next(terms[term_indices], expected) <= expected + slop
                )
                ids = ids[within_slop]
                starts = starts[within_slop]
            yield (
                self._in_order(phrases, ids, starts, slop)
                if slop
                else (ids, starts, starts + lengths[ids])
            )

    def _in_order(
        self, phrases: Ragged, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily match each candidate's terms in order and keep the candidates that fit within ``slop``."""
        phrase_offsets = phrases.bounds[phrase_ids]
        lengths = phrases.lengths[phrase_ids]
        stops = starts.copy()
        for offset in range(lengths.max(initial=0)):
            active = offset < lengths
            stops[active] = (
                self._next(
                    phrases.values[phrase_offsets[active] + offset], stops[active]
                )
                + 1
            )
        is_match = (self._next(phrases.values[phrase_offsets], starts) == starts) & (
            stops - starts <= lengths + slop
        )
        return phrase_ids[is_match], starts[is_match], stops[is_match]
