"""Count every word and n-gram in a corpus into sorted hash arrays, without pruning.

Each task pre-aggregates its input. Partial counts are shuffled by the hash of the full n-gram, so a
frequent word or phrase costs one entry per batch and causes no skew. There is one shard, and one
task, per fixed number of tokens. After aggregating a shard of n-grams, a task writes it and emits
the partial counts for the next lower order, so a single corpus scan covers all orders.

Tasks buffer their shuffle input compressed and aggregate it one hash-range slice at a time, which
allows a few large shards with low memory use. Each task sends to at most ``FAN_OUT`` others. With
more shards than that, the shuffle takes multiple hops, with partial aggregation at each one. This
keeps shuffle blocks large regardless of corpus size.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from lotwatch.llm.arrays.hash_arrays import (
    HashArrays,
    group_by_shard,
    column_hashes,
    narrowed,
    hash_slice_ids,
    sort_with_indices,
)
from lotwatch.llm.arrays.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from lotwatch.llm.arrays.words import (
    SPLIT_ON_WHITESPACE,
    hash_words,
    split_words,
    text_batches,
)
from lotwatch.session import session_setting

# Reserved ids for out-of-vocabulary words and start-of-text padding. Vocabulary ids come after these.
UNKNOWN, START = 0, 1

# Values stored per n-gram: its own count, the total count of the words that follow it, and the
# number of those words with a count of 1, 2 and 3 or more.
GRAM_COLUMNS = 5

FAN_OUT = 1024

# Past ENOUGH_SHARDS, scale by adding slices to each shard. Past MOST_SLICES, add shards again.
ENOUGH_SHARDS = 32
MOST_SLICES = 16

# A shuffle row holds either a block of partial counts for a shard or the statistics of a written shard.
_SCHEMA = "shard int, block binary, order int, tally array<bigint>"
_ARROW_SCHEMA = pa.schema(
    dict(
        shard=pa.int32(),
        block=pa.binary(),
        order=pa.int32(),
        tally=pa.list_(pa.int64()),
    )
)
_COUNTING_BATCH_BYTES = 8 * 2**20
_ENTRIES_PER_STEP = 2**18


class CountStats(NamedTuple):
    """A table's counts of counts for 1 to 4, its number of nonzero entries, and its total count."""

    once: int = 0
    twice: int = 0
    thrice: int = 0
    four_times: int = 0
    distinct: int = 0
    total: int = 0


def padded_tokens(texts: Ragged, padding: int) -> tuple[np.ndarray, Ragged]:
    """Return a batch's distinct token hashes, and each text as indexes into them, left-padded with -1.

    A text's tokens are its words followed by an end token, which is hashed as the empty string.
    """
    vocabulary, words = split_words(texts, SPLIT_ON_WHITESPACE)
    offsets = lengths_to_offsets(words.lengths + padding + 1)
    indexes = np.full(offsets[-1], -1, np.int32)
    indexes[concat_ranges(offsets[:-1] + padding, words.lengths)] = words.values
    indexes[offsets[1:] - 1] = len(vocabulary)
    return np.append(hash_words(vocabulary), hash_words(pa.array([b""]))), Ragged(
        indexes, offsets
    )


def count_words(
    texts: DataFrame, output_dir: str, slice_tokens: int
) -> tuple[HashArrays, CountStats]:
    """Write each token's id and count, keyed by the ``column_hashes`` of its hash.

    Ids are assigned by descending count and interleaved across shards. This gives frequent words
    small ids, which compress well, without a global sort.
    """
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    num_shards, num_slices = _plan_shard_layout(total_bytes / 16 / slice_tokens)
    table = HashArrays(output_dir, num_shards, 2, whole_hashes=True)
    if not total_bytes:
        return table, CountStats()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(
            (rows["text"] for rows in batches), _COUNTING_BATCH_BYTES
        ):
            token_hashes, indexes = padded_tokens(batch, 0)
            yield _build_shuffle_blocks(
                token_hashes[None],
                np.bincount(indexes.values).astype(np.uint64)[None],
                num_shards,
            )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, (
            blocks_by_slice,
            _,
        ) = TaskContext.get().partitionId(), _collect_shard_blocks(
            batches, 1, num_slices
        )
        with table.writer(shard, num_slices) as write_slice:
            for slice_id, blocks in enumerate(blocks_by_slice, shard * num_slices):
                keys, _, (counts,) = _sum_ngram_counts(*_unpack_blocks(blocks, 1, 1))
                ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
                write_slice(
                    keys,
                    np.array(
                        [START + 1 + ranks * num_shards * num_slices + slice_id, counts]
                    ),
                )
                yield _count_stats_row(shard, 1, counts)

    partial_counts = texts.select("text").mapInArrow(count_partition, _SCHEMA)
    return (
        table,
        _collect_count_stats(
            _shuffle_to_shards(partial_counts, num_shards, num_slices, 1, 1).mapInArrow(
                write_shard, _SCHEMA
            )
        )[0],
    )


def count_ngrams(
    texts: DataFrame,
    vocabulary: HashArrays,
    word_stats: CountStats,
    order: int,
    output_dir: str,
    slice_tokens: int,
) -> tuple[list[HashArrays], list[CountStats]]:
    """Write the ``GRAM_COLUMNS`` of all n-grams up to ``order``, keyed by the ``column_hashes`` of their word ids.

    The highest order uses raw counts. Lower orders use continuation counts (the number of distinct
    preceding words), as Kneser-Ney smoothing requires.
    """
    (num_shards, num_slices), widths = _plan_shard_layout(
        word_stats.total / slice_tokens
    ), [GRAM_COLUMNS] * (order - 1) + [1]
    tables = [
        HashArrays(f"{output_dir}/{n}", num_shards, width, whole_hashes=False)
        for n, width in enumerate(widths, 1)
    ]
    if not num_shards:
        return tables, [CountStats()] * order

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = vocabulary.reader()
        for batch in text_batches(
            (rows["text"] for rows in batches), _COUNTING_BATCH_BYTES
        ):
            token_hashes, indexes = padded_tokens(batch, order - 1)
            ids = narrowed(
                np.append(lookup(column_hashes(token_hashes[None]))[0], START)
            ).take(indexes.values)
            ends = np.flatnonzero(indexes.values >= 0)
            ngrams = np.array([ids[ends - lag] for lag in reversed(range(order))])
            yield _build_shuffle_blocks(
                ngrams, np.ones((1, len(ends)), np.uint8), num_shards
            )

    def aggregate_order(partial_counts: DataFrame, ngram_length: int) -> DataFrame:
        table = tables[ngram_length - 1]

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, (
                blocks_by_slice,
                stats_batches,
            ) = TaskContext.get().partitionId(), _collect_shard_blocks(
                batches, ngram_length, num_slices
            )
            yield from stats_batches
            with table.writer(shard, num_slices) as write_slice:
                while blocks_by_slice:
                    keys, ngrams, sums = _sum_ngram_counts(
                        *_unpack_blocks(
                            blocks_by_slice.pop(0), ngram_length, table.columns
                        )
                    )
                    write_slice(keys, sums)
                    yield _count_stats_row(shard, ngram_length, sums[0])
                    if ngram_length > 1:
                        observed = sums[0] > 0
                        yield from _lower_order_blocks(
                            ngrams.compress(observed, axis=1),
                            narrowed(sums[0][observed]),
                            num_shards,
                        )
                    del keys, ngrams, sums

        return _shuffle_to_shards(
            partial_counts, num_shards, num_slices, ngram_length, table.columns
        ).mapInArrow(write_shard, _SCHEMA)

    rows = texts.select("text").mapInArrow(count_partition, _SCHEMA)
    for ngram_length in range(order, 0, -1):
        rows = aggregate_order(rows, ngram_length)
    return tables, _collect_count_stats(rows)


def _lower_order_blocks(
    ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield lower-order counts from distinct n-grams: continuation counts for suffixes, successor counts for prefixes."""
    yield _build_shuffle_blocks(ngrams[1:], np.ones_like(counts)[None], num_shards)
    yield _build_shuffle_blocks(
        ngrams[:-1],
        np.array([0 * counts, counts, counts == 1, counts == 2, counts > 2]),
        num_shards,
    )


def _plan_shard_layout(total_slices: float) -> tuple[int, int]:
    """Return the number of shards and slices per shard needed for at least ``total_slices`` slices."""
    slices_per_shard = min(max(math.ceil(total_slices / ENOUGH_SHARDS), 1), MOST_SLICES)
    return _plan_shuffle_hops(total_slices / slices_per_shard)[-1], slices_per_shard


def _plan_shuffle_hops(min_shards: float) -> list[int]:
    """Return the number of hash buckets after each hop. The last is the shard count, at least ``min_shards``."""
    num_hops = next(
        num_hops for num_hops in itertools.count(1) if FAN_OUT**num_hops >= min_shards
    )
    fan_out = next(
        fan_out for fan_out in itertools.count() if fan_out**num_hops >= min_shards
    )
    return [fan_out**hop for hop in range(1, num_hops + 1)]


def _shuffle_to_shards(
    rows: DataFrame, num_shards: int, num_slices: int, ngram_length: int, columns: int
) -> DataFrame:
    """Shuffle n-gram blocks to their shard's partition. ``columns`` is the number of counts per n-gram."""

    def combine_partition(
        hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks_by_slice, stats_batches = _collect_shard_blocks(
            batches, ngram_length, num_slices
        )
        yield from stats_batches
        yield from (
            _build_shuffle_blocks(
                *_unpack_blocks(blocks, ngram_length, columns), num_shards, hop
            )
            for blocks in blocks_by_slice
        )

    for hop in range(1, len(_plan_shuffle_hops(num_shards))):
        rows = rows.repartitionById(num_shards, "shard").mapInArrow(
            functools.partial(combine_partition, hop), _SCHEMA
        )
    return rows.repartitionById(num_shards, "shard")


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``counts`` by n-gram (one per column). Return the sorted hashes, the distinct n-grams and their sums."""
    keys, order = sort_with_indices(column_hashes(ngrams))
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    duplicates = np.flatnonzero(~is_first)
    first_indexes = order.take(group_starts)
    duplicate_indexes = order.take(duplicates)
    group_ids = duplicates - np.arange(1, len(duplicates) + 1)
    sums = np.empty((len(counts), len(group_starts)), np.uint64)
    for row, total in zip(map(narrowed, counts), sums):
        total[:] = row.take(first_indexes)
        np.add.at(total, group_ids, row.take(duplicate_indexes).astype(np.uint64))
    return keys.take(group_starts), narrowed(ngrams).take(first_indexes, axis=1), sums


def _build_shuffle_blocks(
    ngrams: np.ndarray, counts: np.ndarray, num_shards: int, hop: int = 0
) -> pa.RecordBatch:
    """Pre-aggregate n-gram counts and build one row per target partition that receives data.

    Adjacent tasks send to one contiguous range of partitions, with one partition per hash bucket.
    """
    keys, ngrams, counts = _sum_ngram_counts(ngrams, counts)
    partition_id = TaskContext.get().partitionId()
    num_buckets = _plan_shuffle_hops(num_shards)[hop]
    first_target = (
        partition_id - partition_id % num_buckets
        if hop
        else partition_id * num_buckets % num_shards
    )
    entries = [*ngrams, *map(narrowed, counts)]
    rows = [
        {"shard": first_target + bucket, "block": _pack_matrix(entries, indexes)}
        for bucket, indexes in group_by_shard(keys, num_buckets)
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def _pack_matrix(matrix: list[np.ndarray], indexes: np.ndarray) -> bytes:
    """Compress the matrix columns at ``indexes``, sorting by the first row and delta-encoding that row.

    Values are split into byte planes for compression. All-zero high-order planes are omitted.
    """
    deltas, order = sort_with_indices(matrix[0].take(indexes))
    deltas[1:], indexes = np.diff(deltas), indexes.take(order)
    entries = [deltas, *(row.take(indexes) for row in matrix[1:])]
    byte_widths = [(int(row.max()).bit_length() + 7) // 8 for row in entries]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(byte_widths) * len(indexes)
    )
    parts = [bytes([len(byte_widths), *byte_widths])]
    for row, width in zip(entries, byte_widths):
        for byte in range(width):
            plane = (row >> 8 * byte).astype(np.uint8)
            parts += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def _read_block_header(block: bytes) -> tuple[bytes, int]:
    """Return the bytes per value for each row of a packed matrix, and its number of columns."""
    byte_widths = block[1 : 1 + block[0]]
    return byte_widths, zstandard.frame_content_size(
        memoryview(block)[1 + len(byte_widths) :]
    ) // sum(byte_widths)


def _unpack_blocks(
    blocks: list[bytes], ngram_length: int, columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress ``blocks`` into n-grams and their counts, zero-padded to ``columns`` counts per n-gram."""
    headers = list(map(_read_block_header, blocks))
    offsets = lengths_to_offsets([count for _, count in headers])
    entries = np.zeros((ngram_length + columns, offsets[-1]), "<u8")
    decompressor = zstandard.ZstdDecompressor()
    for block, (byte_widths, _), start, stop in zip(
        blocks, headers, offsets, offsets[1:]
    ):
        data = decompressor.decompress(block[1 + len(byte_widths) :])
        planes = iter(np.frombuffer(data, np.uint8).reshape(sum(byte_widths), -1))
        for row, width in zip(entries[:, start:stop], byte_widths):
            for byte in range(width):
                row.view(np.uint8)[byte::8] = next(planes)
        np.cumsum(entries[0, start:stop], out=entries[0, start:stop])
    return entries[:ngram_length], entries[ngram_length:]


def _collect_shard_blocks(
    batches: Iterable[pa.RecordBatch], ngram_length: int, num_slices: int
) -> tuple[list[list[bytes]], list[pa.RecordBatch]]:
    """Return a shard's blocks grouped by ascending hash-range slice, and the pass-through statistics batches."""
    blocks_by_slice = [[] for _ in range(num_slices)]
    stats_batches = []
    for batch in batches:
        stats_batches.append(
            batch.filter(batch["tally"].is_valid()).cast(_ARROW_SCHEMA)
        )
        blocks = batch["block"].drop_null().to_pylist()
        if num_slices == 1:
            blocks_by_slice[0] += blocks
            continue
        for chunk in bounded_slices(
            [_read_block_header(block)[1] for block in blocks], _ENTRIES_PER_STEP
        ):
            ngrams, counts = _unpack_blocks(
                blocks[chunk],
                ngram_length,
                max(block[0] for block in blocks[chunk]) - ngram_length,
            )
            entries = list(map(narrowed, [*ngrams, *counts]))
            for slice_id, indexes in group_by_shard(
                hash_slice_ids(column_hashes(ngrams), num_slices), num_slices
            ):
                blocks_by_slice[slice_id].append(_pack_matrix(entries, indexes))
    return blocks_by_slice, stats_batches


def _count_stats_row(shard: int, order: int, counts: np.ndarray) -> pa.RecordBatch:
    stats = [
        *(np.count_nonzero(counts == k) for k in (1, 2, 3, 4)),
        np.count_nonzero(counts),
        counts.sum(),
    ]
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "order": order, "tally": list(map(int, stats))}],
        _ARROW_SCHEMA,
    )


def _collect_count_stats(rows: DataFrame) -> list[CountStats]:
    """Run the counting job and return each order's statistics summed across shards, lowest order first."""
    sums = (F.sum(col("tally")[field]) for field in range(len(CountStats._fields)))
    # Shuffle files are not needed once the tables are written. Spark reads this setting at DataFrame creation.
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return [
            CountStats(*fields)
            for _, *fields in sorted(rows.groupBy("order").agg(*sums).collect())
        ]
