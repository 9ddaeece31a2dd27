"""Near-duplicate document detection using SimHash and a Gray-order hierarchical index.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of exact duplicates costs one row. The distinct fingerprints are assigned to bounded-size buckets such
that every near-duplicate pair shares a bucket, and each bucket is indexed and searched within one
task. Tasks emit one edge per fingerprint instead of all pairs, and Spark computes connected components.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lotwatch.distributed.components import connected_components
from lotwatch.distributed.keyed import salted_join, selective_join
from lotwatch.llm.arrays.gray_index import GrayIndex
from lotwatch.llm.arrays.groups import DisjointSets, rebatch_by_group
from lotwatch.llm.arrays.ragged import Ragged, lengths_to_offsets, concat_ranges
from lotwatch.llm.arrays.words import (
    SPLIT_ON_WHITESPACE,
    HASH_SEED,
    SPACE,
    text_batches,
    word_occurrences,
)
from lotwatch.llm.documents import (
    doc_key,
    with_small_arrow_batches,
    filter_by_doc_keys,
    drop_rejected_docs,
)
from lotwatch.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 8192

_BITS = np.int64(1) << np.arange(64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a ``bigint``.

    A bit is set if it is set in the XXH64 of over half of the text's shingles. Words are split on ASCII
    whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    Null texts and texts without words have fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches(batches):
            yield pa.array(
                _majority_bits(_shingle_hashes(texts, shingle_words)).view(np.int64)
            )

    return simhash(text)


def _shingle_hashes(texts: Ragged, shingle_words: int) -> Ragged:
    words, text_bounds = word_occurrences(texts, SPLIT_ON_WHITESPACE)
    joined_words = np.insert(words.values, words.bounds[1:], SPACE).tobytes()
    offsets = words.bounds + np.arange(len(words.bounds))
    word_counts = np.diff(text_bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_indices = concat_ranges(text_bounds[:-1], shingle_counts)
    end_offsets = (
        offsets[
            start_indices
            + np.minimum(word_counts, shingle_words).repeat(shingle_counts)
        ]
        - 1
    )
    digests = (
        xxh64_intdigest(joined_words[start:end], HASH_SEED)
        for start, end in zip(offsets[start_indices].data, end_offsets.data)
    )
    return Ragged(
        np.fromiter(digests, np.uint64, len(start_indices)),
        lengths_to_offsets(shingle_counts),
    )


def _majority_bits(hashes: Ragged) -> np.ndarray:
    signed_hashes = hashes.values.view(np.int64)
    fingerprints = np.zeros(len(hashes), np.uint64)
    for bit in range(64):
        bit_counts = Ragged(signed_hashes >> bit & 1, hashes.bounds).sums()
        fingerprints[2 * bit_counts > hashes.lengths] |= 1 << bit
    return fingerprints


def bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``bucket, fingerprint`` rows in which distinct ``fingerprints`` within ``max_distance`` share a bucket.

    By the pigeonhole principle, any such pair matches on at least one of ``max_distance + 1`` disjoint
    bit masks. Buckets larger than ``bucket_rows`` are split again the same way, on the bits that still
    vary within them, until none is oversized. Buckets are never truncated, so no pair is missed.
    """
    # A bucket above this limit varies in more than max_distance bits, so splitting it always makes progress.
    max_bucket_size = max(bucket_rows, 2**max_distance)
    num_masks = max_distance + 1
    initial_masks = np.array(
        [_BITS[index::num_masks].sum() for index in range(num_masks)]
    )
    buckets_df = _split_buckets(
        fingerprints.withColumn("masks", lit(initial_masks)), lit(0)
    )
    completed_dfs = []
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        stats_df = buckets_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _split_bit_mask(col("varying"), num_masks)
        oversized_df = reliable_checkpoint(
            stats_df.filter(col("size") > max_bucket_size).select(
                "bucket", masks.alias("masks")
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs, buckets_df)
        joined_df = reliable_checkpoint(
            selective_join(
                buckets_df, oversized_df, ["bucket"], "left", spread_by=["fingerprint"]
            )
        )
        completed_dfs.append(
            joined_df.filter(isnull("masks")).select("bucket", "fingerprint")
        )
        buckets_df = _split_buckets(joined_df, col("bucket"))


def _split_bit_mask(mask: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``num_masks`` masks."""

    def assign_bit(acc: Column, bit: Column) -> Column:
        rotated = array_append(F.slice(acc, 2, num_masks), acc[0].bitwiseOR(bit))
        return when(mask.bitwiseAND(bit) != 0, rotated).otherwise(acc)

    return aggregate(lit(_BITS), lit(np.zeros(num_masks, np.int64)), assign_bit)


def _split_buckets(df: DataFrame, parent_bucket: Column) -> DataFrame:
    exploded_df = df.withColumn("mask", explode("masks"))
    child_bucket = xxhash64(
        parent_bucket, "mask", col("fingerprint").bitwiseAND(col("mask"))
    )
    return exploded_df.select(child_bucket.alias("bucket"), "fingerprint")


def _spanning_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges for each bucket, with the same connectivity as all of its near-duplicate pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket"):
            fingerprints = batch["fingerprint"].to_numpy()
            union_find = DisjointSets(len(batch))
            for pairs in GrayIndex(
                fingerprints.view(np.uint64), batch["bucket"].to_numpy()
            ).near_pairs(max_distance):
                union_find.link(*pairs)
            peers = fingerprints[union_find.roots]
            yield pa.record_batch({"node": fingerprints, "peer": peers}).filter(
                fingerprints != peers
            )

    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_edges, "node bigint, peer bigint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id, doc_key, fingerprint, component_id, keeper`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, including those of texts without
    words. ``component_id`` is the smallest id in the connected component, and ``keeper`` is that canonical
    document's key. Null ids sort last, so ``component_id`` is null only if all ids in the component are.
    Rows with duplicate ids are matched on their own texts. ``bucket_rows`` limits the work per task and
    does not affect the result.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_df = reliable_checkpoint(
        with_small_arrow_batches(docs).select("doc_id", doc_key(), simhash)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_key")
    aggregations = [F.min(sort_key).alias("first"), count("*").alias("rows")]
    distinct_df = reliable_checkpoint(
        hashed_df.groupBy("fingerprint").agg(*aggregations)
    )
    buckets_df = bucket_fingerprints(
        distinct_df.select("fingerprint"), max_distance, bucket_rows
    )
    roots_df = connected_components(_spanning_links(buckets_df, max_distance))

    # Most documents are singleton components and can be left out of the lookup.
    members_df = roots_df.union(
        roots_df.select("root", "root").distinct()
    ).withColumnRenamed("node", "fingerprint")
    duplicates_df = distinct_df.join(members_df, "fingerprint", "left").filter(
        isnotnull("root") | (col("rows") > 1)
    )
    duplicates_df = reliable_checkpoint(
        duplicates_df.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_df = duplicates_df.groupBy("root").agg(
        F.min("first")["doc_key"].alias("keeper")
    )
    lookup_df = salted_join(
        duplicates_df, canonical_df, ["root"], "inner", spread_by=["fingerprint"]
    ).select("fingerprint", "keeper")
    canonical_key = coalesce("keeper", "doc_key")
    return selective_join(
        hashed_df,
        reliable_checkpoint(lookup_df),
        ["fingerprint"],
        "left",
        spread_by=["doc_key"],
    ).select(
        "doc_id",
        "doc_key",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.alias("keeper"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one canonical row, with all its columns, per ``find_near_duplicates`` component.

    Ties between rows with the same id and text go to the row whose JSON serialization sorts first.
    """
    counts_df = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_key", "keeper")
        .count()
    )
    duplicates_df = reliable_checkpoint(
        counts_df.filter((col("doc_key") != col("keeper")) | (col("count") > 1))
    )
    unique_df = drop_rejected_docs(docs, duplicates_df)
    tied_keys_df = duplicates_df.filter(col("doc_key") == col("keeper"))
    if tied_keys_df.isEmpty():
        return unique_df
    first_row = min_by("row", to_json("row")).alias("row")
    return unique_df.union(
        filter_by_doc_keys(docs, tied_keys_df, "left_semi")
        .groupBy("doc_key")
        .agg(first_row)
        .select("row.*")
    )
