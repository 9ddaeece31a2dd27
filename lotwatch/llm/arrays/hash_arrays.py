"""A read-only lookup table from 64-bit hashes to count vectors, stored as memory-mapped sorted arrays.

Each shard is one file. The high bits of a hash select a small bucket of sorted entries, and only the
following bits are stored. Count vectors repeat, so they are dictionary-encoded within each slice of
the shard. Lookups read directly from the memory map: all workers on a machine share one copy in the
page cache, and only the pages they access are loaded.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from lotwatch.llm.arrays.ragged import lengths_to_offsets

_ENTRIES_PER_BUCKET = 16
_MAX_OPEN_SHARDS = 4096

# Chunk size that keeps hashes in a core's CPU cache between mixing steps.
_CACHED_HASHES = 2**14


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with one more value, using the SplitMix64 mixer and its constants."""
    mixed = hashes + values
    for start in range(0, len(mixed), _CACHED_HASHES):
        chunk = mixed[start : start + _CACHED_HASHES]
        chunk += 0x9E3779B97F4A7C15
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            chunk ^= chunk >> shift
            chunk *= multiplier
        chunk ^= chunk >> 31
    return mixed


def column_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of an unsigned integer matrix."""
    hashes = np.zeros(matrix.shape[1], np.uint64)
    for values in matrix:
        hashes = extend_hashes(hashes, values)
    return hashes


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that fits them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned ``values`` in ascending order and return them with their original indices.

    Packing each index into the value's low bits and sorting is several times faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = np.right_shift(values, dropped_bits, dtype=np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_values = values.take(order)
    # Values that differ only in the bits dropped to fit the index may still be out of order.
    if dropped_bits and (sorted_values[1:] < sorted_values[:-1]).any():
        permutation = np.argsort(sorted_values, kind="stable")
        return sorted_values.take(permutation), order.take(permutation)
    return sorted_values, order


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard's ID with the indices of its ``hashes`` in ascending order."""
    # In NumPy, division by a scalar is much faster than modulo.
    shard_ids = narrowed(hashes - hashes // num_shards * num_shards)
    order = np.argsort(shard_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(shard_ids))
    for shard in np.flatnonzero(np.diff(offsets)).tolist():
        yield shard, order[offsets[shard] : offsets[shard + 1]]


def hash_slice_ids(hashes: np.ndarray, num_slices: int) -> np.ndarray:
    """Assign each hash to one of ``num_slices`` equal ranges of the hash space."""
    return (hashes >> 32) * num_slices >> 32


def _bucket_and_remainder(
    hashes: np.ndarray, num_buckets: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bits = num_buckets.bit_length() - 1
    return (hashes >> (64 - bits)).astype(np.int64), (
        hashes << bits >> (64 - 8 * dtype.itemsize)
    ).astype(dtype)


def _distinct_columns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the columns of ``counts``, returning each column's code and the distinct columns."""
    encoded = pa.array(column_hashes(counts)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representatives = np.zeros(len(encoded.dictionary), np.int64)
    representatives[codes] = np.arange(len(codes))
    return narrowed(codes), counts[:, representatives]


class _Slice(NamedTuple):
    """The encoded entries of one hash range, with the number of entries per bucket."""

    sizes: np.ndarray
    rests: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def _concat_slices(slices: list[_Slice]) -> pa.RecordBatch:
    """Concatenate slices into the single-row record batch stored in a shard file."""
    arrays = {
        "bounds": narrowed(sum(lengths_to_offsets(part.sizes) for part in slices)),
        "rests": np.concatenate([part.rests for part in slices]),
        "numbers": np.concatenate([part.numbers for part in slices]),
        "first_rows": lengths_to_offsets([part.counts.shape[1] for part in slices])[
            :-1
        ],
        "counts": narrowed(np.hstack([part.counts for part in slices]).T.ravel()),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )


@dataclass(frozen=True)
class HashArrays:
    """A handle to a sharded lookup table: its directory, number of shards, and number of counts per hash.

    If ``whole_hashes`` is false, only 32 bits are stored beyond those that select the shard and bucket.
    The false positive rate for absent hashes is then below one in 250 million lookups.
    """

    folder: str
    shards: int
    columns: int
    whole_hashes: bool

    @contextmanager
    def writer(
        self, shard: int, num_slices: int = 1
    ) -> Iterator[Callable[[np.ndarray, np.ndarray], None]]:
        """Yield a function that appends sorted, distinct hashes to a shard, each with its column of counts.

        Call it once for each of the ``num_slices`` slices defined by ``hash_slice_ids``, in ascending
        order. The write is atomic and idempotent: a retried task writes the same content.
        """
        slices = []
        remainder_dtype = np.dtype(np.uint64 if self.whole_hashes else np.uint32)

        def add_slice(hashes: np.ndarray, counts: np.ndarray) -> None:
            expected_entries = num_slices * len(slices[0].rests if slices else hashes)
            num_buckets = (
                2 << (expected_entries // _ENTRIES_PER_BUCKET // 2).bit_length()
            )
            bucket_ids, remainders = _bucket_and_remainder(
                hashes, num_buckets, remainder_dtype
            )
            slices.append(
                _Slice(
                    narrowed(np.bincount(bucket_ids, minlength=num_buckets)),
                    remainders,
                    *_distinct_columns(counts),
                )
            )

        yield add_slice
        batch = _concat_slices(slices)
        filesystem, path = self._locate(shard)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up the column of counts for each hash, with zeros for missing hashes."""
        load_shard = lru_cache(_MAX_OPEN_SHARDS)(self._map_shard)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            # Each hash points to its matched row, defaulting to the all-zero row at index 0.
            matches = [np.zeros((1, self.columns), np.uint8)]
            pointers = np.zeros(len(hashes), np.int64)
            num_rows = 1
            for shard, indices in (
                group_by_shard(hashes, self.shards) if self.shards else ()
            ):
                offsets, remainders, codes, first_rows, counts = load_shard(shard)
                shard_hashes = hashes.take(indices)
                hits, entries = _lookup_hashes(offsets, remainders, shard_hashes)
                rows = first_rows[
                    hash_slice_ids(shard_hashes.take(hits), len(first_rows))
                ] + codes.take(entries)
                matches.append(counts.reshape(-1, self.columns).take(rows, axis=0))
                pointers[indices.take(hits)] = np.arange(num_rows, num_rows + len(hits))
                num_rows += len(hits)
            return (
                np.concatenate(matches)
                .take(pointers, axis=0)
                .T.astype(np.int64, order="C")
            )

        return lookup_counts

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        folder_uri = quote(self.folder, safe=":/@").replace("s3a://", "s3://", 1)
        return fs.FileSystem.from_uri(f"{folder_uri}/{shard}.arrow")

    def _map_shard(self, shard: int) -> list[np.ndarray]:
        with pa.memory_map(get_mmap_path(*self._locate(shard))) as file:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0)
            ]


def get_mmap_path(filesystem: fs.FileSystem, path: str) -> str:
    """Return a local path to memory-map, downloading a remote file to the executor on first use.

    The local copy is only a cache, which Spark removes when the application ends.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_path = Path(
        SparkFiles.getRootDirectory(), xxh3_128_hexdigest(path.encode())
    ).absolute()
    if not cache_path.exists():
        temp_path = f"{cache_path}.{uuid.uuid4().hex}"
        fs.copy_files(
            path,
            temp_path,
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, cache_path)
    return str(cache_path)


def _lookup_hashes(
    offsets: np.ndarray, remainders: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and entry indices of ``hashes`` found in a shard, by vectorised binary search of the buckets."""
    bucket_ids, targets = _bucket_and_remainder(
        hashes, len(offsets) - 1, remainders.dtype
    )
    starts = offsets.take(bucket_ids)
    stops = offsets[1:].take(bucket_ids)
    candidates = np.flatnonzero(starts < stops)
    entries = starts.take(candidates)
    last_entries = stops.take(candidates) - 1
    targets = targets.take(candidates)
    for power in reversed(
        range(int((last_entries - entries).max(initial=0)).bit_length())
    ):
        steps = np.minimum(last_entries - entries, 1 << power)
        entries += steps * (remainders.take(entries + steps) <= targets)
    hits = np.flatnonzero(remainders.take(entries) == targets)
    return candidates.take(hits), entries.take(hits)
