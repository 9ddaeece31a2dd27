"""Tokenize batches of UTF-8 texts into words without allocating a Python object per occurrence."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from lotwatch.llm.arrays.ragged import Ragged, bounded_slices

# Bytes of text that a task processes per batch. A longer text gets its own batch and is never split.
BATCH_BYTES = 4 * 2**20

# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42

SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Translation tables that split on ASCII whitespace or on any non-alphanumeric ASCII character.
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words(NamedTuple):
    """The vocabulary of a batch, and each text encoded as vocabulary indices."""

    vocabulary: pa.Array
    texts: Ragged

    @classmethod
    def of(cls, occurrences: Ragged, text_offsets: np.ndarray) -> "Words":
        """Dictionary-encode ``occurrences`` and group the indices into texts by ``text_offsets``."""
        encoded = occurrences.to_arrow().dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), text_offsets))


def text_batches(
    columns: Iterable[pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[Ragged]:
    """Yield texts in order, in batches of at most ``max_bytes`` or one oversized text. Nulls become empty texts."""
    for column in columns:
        texts = Ragged.from_arrow(column)
        yield from map(texts.part, bounded_slices(texts.lengths, max_bytes))


def word_occurrences(
    texts: Ragged, translation_table: bytes
) -> tuple[Ragged, np.ndarray]:
    """Return the bytes of every word in order, and the word offsets that delimit each text."""
    normalized = np.frombuffer(
        texts.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = normalized != SPACE
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = texts.bounds[:-1][texts.lengths > 0]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = normalized[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return Ragged(word_bytes, word_offsets), np.searchsorted(
        np.flatnonzero(is_word_start), texts.bounds
    )


def split_words(texts: Ragged, translation_table: bytes) -> Words:
    """Tokenize ``texts`` using ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``."""
    return Words.of(*word_occurrences(texts, translation_table))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value in a binary array."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxh64_intdigest(word, HASH_SEED) for word in values), np.uint64, len(words)
    )
