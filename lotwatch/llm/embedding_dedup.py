"""Find near-duplicate embeddings: generate candidates from binary codes, then verify by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector's code is assigned to one bucket per
Hamming table, and full vectors are fetched only for candidate pairs. A pair is counted only in the first
table where it collides, so tasks emit link counts and one spanning edge per vector instead of all pairs.

Large clusters of near-duplicates are covered by balls in which the triangle inequality guarantees that
all pairs link. Those pairs are counted without comparison. The rest of a skewed bucket is split into
blocks, and each pair of blocks forms an independent tile, which bounds per-task work and memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from lotwatch.distributed.components import connected_components
from lotwatch.distributed.keyed import salted_join, selective_join
from lotwatch.llm.arrays.groups import DisjointSets, rebatch_by_group
from lotwatch.llm.arrays.itq import (
    Balls,
    BinaryCoder,
    HammingTables,
    as_matrix,
    hamming,
    make_threshold_pairs,
    normalize_vectors,
)
from lotwatch.llm.arrays.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from lotwatch.session import reliable_checkpoint

_PAIRS_PER_STEP = 2**17
_NUMBERS_PER_STEP = 2**20


def _to_ragged(list_array: pa.Array) -> Ragged:
    return Ragged(
        list_array.flatten().to_numpy(),
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    all_finite = forall(
        vector_col, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return all_finite & exists(vector_col, lambda x: x != 0)


def _digest(vector_col: str) -> Column:
    return struct(
        xxhash64(vector_col).alias("high"), xxhash64(lit(1), vector_col).alias("low")
    )


def _sample_unit_vectors(vectors: DataFrame, sample_rows: int) -> np.ndarray:
    """Sample the vectors with the lowest digests and return them normalized, at their most common dimension."""
    sample_digests = vectors.select("digest").orderBy("digest").limit(sample_rows)
    sample = vectors.join(broadcast(sample_digests), "digest", "left_semi").select(
        "digest.high", "vector"
    )
    unit_vectors = normalize_vectors(
        _to_ragged(sample.toArrow().sort_by("high")["vector"].combine_chunks())
    )
    return as_matrix(unit_vectors, np.bincount(unit_vectors.lengths).argmax())


def _encode_vectors(vectors: DataFrame, coder: BinaryCoder, balls: Balls) -> DataFrame:
    """Return ``node, copies, width, code, ball`` for each vector. ``ball`` is 0 if no ball contains it."""

    @arrow_udf("code array<bigint>, ball int")
    def binary_code(list_array: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(_to_ragged(list_array))
        matrix = as_matrix(unit_vectors, len(coder.mean))
        codes = coder.encode(matrix).view(np.int64)
        code_array = pa.ListArray.from_arrays(
            np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1], codes.ravel()
        )
        ball_ids = balls.holding(matrix) * (unit_vectors.lengths == len(coder.mean))
        return pa.StructArray.from_arrays(
            [code_array, ball_ids.astype(np.int32)], ["code", "ball"]
        )

    encoded = vectors.select(
        "node",
        "copies",
        size("vector").alias("width"),
        binary_code("vector").alias("place"),
    )
    return encoded.select("node", "copies", "width", "place.*")


def _ball_links(coded: DataFrame) -> DataFrame:
    """Return ``node, links, peer`` for pairs within each ball. There are always few enough balls to broadcast."""
    members = coded.filter(col("ball") > 0)
    ball_totals = members.groupBy("ball").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("peer")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return members.join(broadcast(ball_totals), "ball").select(
        "node", link_count, "peer"
    )


def _tiles(coded: DataFrame, tables: HammingTables, block_rows: int) -> DataFrame:
    """Assign codes to comparison tiles, returning ``tile, side, table, node, code, ball``.

    Within a tile, side -1 is compared with side 1, and side 0 with itself. In a skewed bucket, members
    of the largest ball get dedicated (inner) blocks that are compared only with the other (outer) blocks.
    """
    masks = from_json(
        lit(str(tables.masks.view(np.int64).tolist())), "array<array<bigint>>"
    )
    masked_code = [
        col("code")[word].bitwiseAND(col("mask")[word])
        for word in range(tables.masks.shape[1])
    ]
    entries = coded.select("*", posexplode(masks).alias("table", "mask"))
    entries = entries.select(
        xxhash64("table", "width", *masked_code).alias("bucket"),
        "table",
        "node",
        "code",
        "ball",
    )

    ball_size = when(col("ball") > 0, col("count")).otherwise(0)
    bucket_sizes = entries.groupBy("bucket", "ball").count()
    bucket_sizes = bucket_sizes.groupBy("bucket").agg(
        nullif(max_by("ball", ball_size), lit(0)).alias("largest_ball"),
        ceil(F.max(ball_size) / block_rows).alias("inner_blocks"),
        greatest(ceil((F.sum("count") - F.max(ball_size)) / block_rows), lit(1)).alias(
            "outer_blocks"
        ),
    )
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    other_block = col("other")
    skewed_buckets = reliable_checkpoint(
        bucket_sizes.filter((num_inner > 1) | (num_outer > 1))
    )
    with_block_counts = selective_join(
        entries, skewed_buckets, ["bucket"], "left", spread_by=["node"]
    )
    with_block_counts = with_block_counts.fillna({"inner_blocks": 0, "outer_blocks": 1})

    is_inner = col("ball") == col("largest_ball")
    node_hash = xxhash64("node")
    block = when(is_inner, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return with_block_counts.withColumn("other", explode(paired_blocks)).select(
        xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        signum(block - other_block).cast("tinyint").alias("side"),
        *entries.drop("bucket").columns,
    )


def _map_tiles(
    tiles: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(
        lambda batches: map(batch_fn, rebatch_by_group(batches, "tile")), schema
    )


def _candidate_pairs(
    rows: pa.RecordBatch, tables: HammingTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to rerank for a batch of tiles, in chunks of bounded size."""
    codes = rows["code"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    offsets = run_offsets(rows["tile"].to_numpy())
    sides = rows["side"].to_numpy()
    indices = np.arange(len(rows))
    tile_ends = offsets[1:].repeat(np.diff(offsets))
    ball_ids = rows["ball"].to_numpy()
    right_side_sizes = Ragged(sides > 0, offsets).sums().repeat(np.diff(offsets))
    num_pairs = np.select(
        [sides == 0, sides < 0], [tile_ends - indices - 1, right_side_sizes]
    )
    for chunk in bounded_slices(num_pairs, _PAIRS_PER_STEP):
        left = indices[chunk].repeat(num_pairs[chunk])
        right = concat_ranges((tile_ends - num_pairs)[chunk], num_pairs[chunk])
        same_ball = (ball_ids[left] == ball_ids[right]) & (ball_ids[left] > 0)
        is_candidate = ~same_ball & (
            hamming(codes[left], codes[right]) <= tables.radius
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_first_collision = (
            tables.first_shared(codes[left], codes[right])
            == rows["table"].to_numpy()[left]
        )
        yield left[is_first_collision], right[is_first_collision]


def _cosines(unit_vectors: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each pair of unit vectors. Paired vectors must have the same dimension."""
    cosines = np.empty(len(left))
    dims = unit_vectors.lengths[left]
    for dim in np.unique(dims):
        rows = np.lib.stride_tricks.sliding_window_view(unit_vectors.values, dim)
        pair_indices = np.flatnonzero(dims == dim)
        for chunk in np.array_split(
            pair_indices, 1 + len(pair_indices) * dim // _NUMBERS_PER_STEP
        ):
            cosines[chunk] = np.vecdot(
                rows[unit_vectors.bounds[left[chunk]]],
                rows[unit_vectors.bounds[right[chunk]]],
            )
    return cosines


def _find_tile_links(
    vectors: DataFrame, tiles: DataFrame, tables: HammingTables, threshold: float
) -> DataFrame:
    """Return ``node, links, peer`` per tile: each node's linked row count and its local component representative."""

    def filter_candidates(rows: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _candidate_pairs(rows, tables):
            is_candidate[left] = is_candidate[right] = True
        return rows.filter(is_candidate)

    def rerank(rows: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = normalize_vectors(_to_ragged(rows["vector"]))
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        components = DisjointSets(len(rows))
        for left, right in _candidate_pairs(rows, tables):
            is_match = _cosines(unit_vectors, left, right) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            components.link(left, right)
        return pa.record_batch(
            {"node": nodes, "links": link_counts, "peer": nodes[components.roots]}
        ).filter(link_counts > 0)

    candidates = _map_tiles(tiles, filter_candidates, tiles.schema).join(
        vectors.select("node", "copies", "vector"), "node"
    )
    return _map_tiles(candidates, rerank, "node bigint, links bigint, peer bigint")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    sample_rows: int = 10_000,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Pairs with cosine similarity below ``threshold`` are never linked. The index is fitted on at most
    ``sample_rows`` distinct vectors and sized to achieve ``recall`` for pairs exactly at the threshold.
    Recall is higher for more similar pairs, and identical vectors are always found. ``block_rows`` only
    limits the work per task.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Neither
    are pairs with different dimensions. Duplicate rows link to each other. ``component_id`` is the
    smallest non-null ID in the connected component, and rows with that ID are marked ``kept``.
    """
    if not -1 < threshold < 1:
        raise ValueError(f"the threshold must lie between -1 and 1, not at {threshold}")
    rows = embeddings.select("vec_id", col("embedding").alias("vector"))
    rows = rows.withColumn(
        "digest", when(_is_finite_nonzero("vector"), _digest("vector"))
    )
    agg_exprs = [
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    ]
    deduplicated = rows.filter(isnotnull("digest")).groupBy("digest").agg(*agg_exprs)
    vectors = reliable_checkpoint(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    links = vectors.select("node", lit(0).alias("links"), col("node").alias("peer"))
    if (num_vectors := vectors.count()) > 1:
        sample = _sample_unit_vectors(vectors, sample_rows)
        rng = np.random.default_rng(0)
        coder = BinaryCoder.fit(sample, rng)
        tables = HammingTables.plan(
            *map(coder.encode, make_threshold_pairs(sample, threshold, rng)),
            num_vectors,
            recall,
            rng,
        )
        coded = reliable_checkpoint(
            _encode_vectors(vectors, coder, Balls.fit(sample, threshold))
        )
        tile_links = _find_tile_links(
            vectors, _tiles(coded, tables, block_rows), tables, threshold
        )
        links = reliable_checkpoint(tile_links.union(_ball_links(coded)))

    linked = _linked_vectors(vectors, links)
    component_id = coalesce("component_id", "vec_id")
    return selective_join(
        rows.drop("vector"), linked, ["digest"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _linked_vectors(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, n_links, component_id`` for distinct vectors that have an exact or near duplicate."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = vectors.join(
        link_counts.join(
            connected_components(links.select("node", "peer")), "node", "left"
        ),
        "node",
        "left",
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked = joined.select(
        "digest",
        "first_id",
        n_links.alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    linked = reliable_checkpoint(linked.filter(col("n_links") > 0))
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labeled = salted_join(
        linked, component_ids, ["root"], "inner", spread_by=["digest"]
    )
    return reliable_checkpoint(labeled.select("digest", "n_links", "component_id"))
