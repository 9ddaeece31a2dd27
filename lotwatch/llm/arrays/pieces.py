"""Split text into pieces and cache the tokenization of each distinct piece.

The pre-tokenization patterns of byte-level tokenizers attach a space to the following word, and never
let a match extend from a visible character into whitespace. Text can therefore be split at these
boundaries before the pattern is applied, and a piece yields the same tokens regardless of context.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from lotwatch.llm.arrays.ragged import Ragged
from lotwatch.llm.arrays.words import BATCH_BYTES, SPACE, Words, text_batches

# A task clears its piece cache once it exceeds this many entries or this many bytes.
REMEMBERED_PIECES = 350_000
PIECE_CACHE_BYTES = 8 * 2**20

_PIECES_PER_STEP = 2**15

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}


def _byte_class(byte_values: Iterable[int]) -> bytes:
    return np.isin(np.arange(256), list(byte_values)).tobytes()


_WHITESPACE = _byte_class(string.whitespace.encode())
_VISIBLE = _byte_class(range(0x21, 0x7F))
_WORD_START = _byte_class(
    {*(string.ascii_letters + string.digits).encode(), *range(0xC2, 256)}
    - _MULTIBYTE_SPACE_LEAD_BYTES
)


def split_pieces(texts: Ragged) -> Words:
    """Split texts before whitespace that follows visible ASCII, and before a space that precedes a word."""
    data = texts.values.tobytes()
    is_whitespace, is_visible, is_word_start = (
        np.frombuffer(data.translate(table), bool)
        for table in (_WHITESPACE, _VISIBLE, _WORD_START)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & is_visible[:-1]
    is_boundary[:-2] |= (texts.values[:-1] == SPACE) & is_word_start[1:]
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return Words.of(
        Ragged(texts.values, offsets), np.searchsorted(offsets, texts.bounds)
    )


def map_pieces(
    columns: Iterable[pa.Array], tokenize: Callable[[list[str]], list]
) -> Iterator[tuple[list, Ragged]]:
    """For each batch, yield the ``tokenize`` results for its distinct pieces and each text's indices into them."""
    cache, cache_bytes = {}, 0
    for texts in text_batches(columns, BATCH_BYTES // 2):
        if len(cache) > REMEMBERED_PIECES or cache_bytes > PIECE_CACHE_BYTES:
            cache, cache_bytes = {}, 0
        vocabulary, indices = split_pieces(texts)
        pieces = vocabulary.to_numpy(zero_copy_only=False)
        results = list(map(cache.get, pieces))
        cache_misses = (index for index, result in enumerate(results) if result is None)
        while miss_indices := list(islice(cache_misses, _PIECES_PER_STEP)):
            for index, result in zip(
                miss_indices,
                tokenize(
                    [piece.decode(errors="replace") for piece in pieces[miss_indices]]
                ),
            ):
                results[index] = cache[pieces[index]] = result
            cache_bytes += sum(map(len, pieces[miss_indices]))
        yield results, indices
