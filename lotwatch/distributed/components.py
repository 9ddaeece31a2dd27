"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and a chain of n nodes converges in about log n
iterations. A node's neighbors are aggregated with ``min`` and joined back, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lotwatch.distributed.keyed import salted_join
from lotwatch.session import reliable_checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the two-column edge list ``pairs_df``.

    The root is the smallest node in its component and has no row of its own.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("peer")
    )
    edges_df = reliable_checkpoint(
        edges_df.filter(col("node") != col("peer")).distinct()
    )
    while not _has_converged(edges_df):
        edges_df = reliable_checkpoint(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("peer", "root")


def _reverse_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(col("peer").alias("node"), col("node").alias("peer"))


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("peer").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbors."""
    joined_df = salted_join(
        _reverse_edges(edges_df),
        _min_neighbors(edges_df),
        ["node"],
        "left",
        spread_by=["peer"],
    )
    return joined_df.select(
        col("peer").alias("node"), coalesce("lowest", "node").alias("peer")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    joined_df = salted_join(
        edges_df, _min_neighbors(edges_df), ["node"], "inner", spread_by=["peer"]
    )
    source_node = when(col("peer") == col("lowest"), col("node")).otherwise(col("peer"))
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("peer")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which leads to a root."""
    endpoints_df = edges_df.select(
        posexplode(array("peer", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("links"), F.max("points_down").alias("points_down")
    )
    return degrees_df.filter((col("points_down") == 1) & (col("links") > 1)).isEmpty()
