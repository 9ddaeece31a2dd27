"""Skew-resistant deduplication, joins and id generation that avoid sending all rows of a key to one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from lotwatch.distributed.hot_keys import salts_per_key
from lotwatch.session import reliable_checkpoint, estimate_size_bytes

ID_BUCKETS = 65_536
BROADCAST_BYTES = 16 * 2**20
FILTER_WORDS = 2**19

# A layered Bloom filter uses up to this many layers of ``FILTER_WORDS`` words to stay within ``KEYS_PER_WORD``.
MAX_FILTER_LAYERS = 8
KEYS_PER_WORD = 8


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, with any additional named ``aggregates``.

    The ``order`` columns must be non-null, and only exact duplicate rows may tie on them.
    """
    return _select_row_per_key(min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key."""
    return _select_row_per_key(max_by, rows, keys, order, aggregates)


def _select_row_per_key(
    select_fn: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Unlike a ranking window, an aggregate is reduced to one row per key before the shuffle.
    value_cols = [column for column in rows.columns if column not in keys]
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    if len(order) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation for numeric columns.
        selected_df = rows.groupBy(*keys).agg(
            *(select_fn(column, order[0]).alias(column) for column in value_cols),
            *agg_exprs,
        )
    else:
        row_struct = select_fn(struct(*value_cols), struct(*order)).alias("_row")
        selected_df = (
            rows.groupBy(*keys).agg(row_struct, *agg_exprs).select("*", "_row.*")
        )
    return selected_df.select(*rows.columns, *aggregates)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    hot: bool = True,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` many-to-one to ``lookup``, salting skewed keys. ``how`` is inner or any left join.

    Fact rows of a skewed key are salted by a hash of the ``spread_by`` columns, with the salt count scaled
    to the key's row count. Only the lookup rows of those keys are replicated. Counts are estimated by
    sampling the keys of ``facts``, or of ``sized_like`` where that is cheaper to scan. Sampling is skipped
    if ``hot`` is false or Spark will broadcast the lookup. Join key types must match.
    """
    may_skew = hot and not _is_auto_broadcastable(lookup)
    num_salts = (
        salts_per_key(facts if sized_like is None else sized_like, keys)
        if may_skew
        else None
    )
    if num_salts is None:
        return facts.join(lookup, list(keys), how)
    salted_df = facts.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _is_auto_broadcastable(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether the JSON-serialized size of ``rows`` is within ``BROADCAST_BYTES``."""
    return (
        rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index (``_word``) and its bit mask within that word."""
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(FILTER_WORDS)).alias("_word")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (40, 46, 52)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos % 64)
            for pos in bit_positions
        ),
    )
    return word_index, mask


def bloom_prefilter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``facts`` to rows whose key may be in ``lookup``, without shuffling them.

    Broadcasts a Bloom filter of ``FILTER_WORDS`` words regardless of the lookup's size. The false positive
    rate is 1 in 600 at one million keys and 1 in 5 at ten million. Join key types must match.
    """
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_df = broadcast(lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits")))
    probed_df = facts.select("*", word_index).join(bloom_df, "_word")
    return probed_df.filter(mask.bitwiseAND(col("_bits")) == mask).drop(
        "_word", "_bits"
    )


def selective_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``salted_join``, optimized for a lookup that is usually a tiny subset of a large table.

    Spark would estimate the lookup's size from the large table and shuffle all facts before seeing its actual
    size, so the lookup is measured first and broadcast if it fits. Otherwise, inner and semi joins prefilter
    the facts with a Bloom filter before the shuffle. Omit ``spread_by`` if the join key is nearly unique.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    if how in ("inner", "left_semi"):
        facts = bloom_prefilter(facts, lookup, keys)
    return salted_join(
        facts, lookup, keys, how, spread_by=spread_by, hot=bool(spread_by)
    )


def sparse_left_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a stored table with nearly unique keys to a ``lookup`` that matches a small fraction of its rows.

    If the lookup is too large to broadcast, ``facts`` is scanned twice: rows ruled out by the lookup's
    Bloom filter bypass the join, and only the rest are shuffled. Join key types must match.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), "left")
    lookup = reliable_checkpoint(lookup)
    num_layers = min(
        MAX_FILTER_LAYERS, 1 + lookup.count() // (FILTER_WORDS * KEYS_PER_WORD)
    )
    word_index, mask = _bloom_word_and_mask(keys)
    layer_index = pmod(F.hash(*keys), lit(num_layers))
    layer_words = array(
        *(bit_or(when(layer_index == i, mask)) for i in range(num_layers))
    )
    bloom_df = reliable_checkpoint(
        lookup.groupBy(word_index).agg(layer_words.alias("_bits"))
    )
    probed_df = facts.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    may_match = mask.bitwiseAND(get("_bits", layer_index)).eqNullSafe(mask)
    joined_df = (
        probed_df.filter(may_match)
        .select(*facts.columns)
        .join(lookup, list(keys), "left")
    )
    return joined_df.unionByName(
        probed_df.filter(~may_match).select(*facts.columns), allowMissingColumns=True
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key. Use this before joining ``rows`` to an aggregate of itself.

    Spark would infer this filter on one side only, so the two subplans would differ and be computed separately.
    """
    return reduce(DataFrame.where, map(isnotnull, keys), rows)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    hot: bool,
) -> DataFrame:
    """Add the named ``aggregates`` to each row, computed over its entire group."""
    if not hot:
        return rows.withColumns(
            {
                name: agg.over(Window.partitionBy(*keys))
                for name, agg in aggregates.items()
            }
        )
    rows = drop_null_keys(rows, keys)
    aggregated_df = rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return salted_join(rows, aggregated_df, keys, "inner", spread_by=spread_by)


def with_new_ids(
    rows: DataFrame, id_column: str, last_id: int, unique_by: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id greater than ``last_id``.

    Rows are hashed into buckets with interleaved id sequences, so no global counter is needed. The ids
    have gaps but are deterministic: they depend only on the ``unique_by`` values, so a retried task
    or restarted job assigns the same ids.
    """
    bucket = pmod(xxhash64(*unique_by), lit(ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_by))
        .cast("bigint")
    )
    return rows.withColumn(
        id_column, (row_number - 1) * ID_BUCKETS + bucket + (last_id + 1)
    )
