"""Change the number or capacities of a corpus's shards with minimal data movement.

A shard is a list of Parquet files, and a layout lists the files of all shards. A minimum-cost flow
determines how many bytes to transfer between shards. Each transfer maps to a block of whole rows at
the end of the source shard. Only files containing such a block are rewritten, by the tasks that read
them, so no text is shuffled. The new layout references all other files in place. Nothing is deleted,
so the old layout stays valid and an interrupted job can be rerun.

Like Spark's own file listing, planning handles only per-file metadata, never row data.
"""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.distributed.keyed import selective_join
from lotwatch.distributed.ordered import RunningAggregate, with_running_aggregates
from lotwatch.llm.min_cost_flow import Edge, min_cost_flow
from lotwatch.session import reliable_checkpoint

# Row size in bytes is the UTF-8 length of the text (0 if null) plus this overhead.
ROW_OVERHEAD = 16

_MANIFEST = "layout"


class ShardFile(NamedTuple):
    """One file of a shard, with its row count and total row size in bytes."""

    shard: int
    path: str
    rows: int
    size: int


class Transfer(NamedTuple):
    """The number of bytes to move from a source shard to a target shard."""

    source: int
    target: int
    size: int


@dataclass(frozen=True)
class Layout:
    """The files of a sharded table, ordered by shard and then by slot (row index within the shard)."""

    spark: SparkSession
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Build a layout from a Parquet table with a ``text`` column: one shard per non-empty file, in path order."""
        df = spark.read.parquet(path, recursiveFileLookup=True)
        return cls(
            spark,
            df.schema,
            [ShardFile(shard, *file) for shard, file in enumerate(_file_sizes(df))],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the layout that ``reshard`` wrote to ``path``."""
        entries = sorted(spark.read.parquet(f"{path}/{_MANIFEST}").collect())
        files = [ShardFile(shard, *file) for shard, _, *file in entries]
        return cls(spark, spark.read.parquet(f"{path}/columns").schema, files)

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def manifest(self) -> DataFrame:
        """Return ``shard, first_slot, path, rows, size`` for every file."""
        next_slots, entries = Counter(), []
        for file in self.files:
            entries.append((file.shard, next_slots[file.shard], *file[1:]))
            next_slots[file.shard] += file.rows
        return _create_planning_df(
            self.spark,
            entries,
            "shard int, first_slot bigint, path string, rows bigint, size bigint",
        )

    def read(self) -> DataFrame:
        """Return ``shard, slot, size, row`` for every row. Slots start at 0, and ``row`` is a struct of all columns."""
        rows_df = self._scan([file.path for file in self.files])
        manifest_df = self.manifest().drop("size")
        joined_df = selective_join(
            rows_df, manifest_df, ["path"], spread_by=["position"]
        )
        return joined_df.select(
            "shard", (col("first_slot") + col("position")).alias("slot"), "size", "row"
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        # Spark reports URL-encoded paths but reads paths as globs, so decode and escape them.
        patterns = [re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(path)) for path in paths]
        return _row_locations(
            self.spark.read.schema(self.schema).parquet(
                *patterns, recursiveFileLookup=True
            )
        )


def _create_planning_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of planning metadata, using Arrow to avoid a Python task on every read."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def _row_locations(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("position"),
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD).alias(
            "size"
        ),
        struct("*").alias("row"),
    )


def _file_sizes(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        _row_locations(df).groupBy("path").agg(count("*"), F.sum("size")).collect()
    )


def even_capacities(total_bytes: int, num_shards: int) -> list[int]:
    """Return shard capacities that sum to ``total_bytes`` and differ by at most one byte."""
    return [
        (total_bytes + shard) // num_shards for shard in reversed(range(num_shards))
    ]


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers that fit shards of the given ``sizes`` into ``capacities`` while moving the fewest bytes.

    A byte costs 0 to keep in its current shard and 1 to move to any other. All moves are routed
    through a single hub node, so the edge count is linear rather than quadratic in the shard count.
    """
    total_bytes = sum(sizes.values())
    if sum(capacities) < total_bytes:
        raise ValueError(
            f"the shards hold {total_bytes} bytes, but the capacities add up to {sum(capacities)}"
        )
    edges = [
        Edge("supply", ("old", shard), size) for shard, size in sorted(sizes.items())
    ]
    edges += [
        Edge(("new", shard), "demand", capacity)
        for shard, capacity in enumerate(capacities)
    ]
    edges += [
        Edge(("old", shard), ("new", shard), total_bytes)
        for shard in sizes
        if shard < len(capacities)
    ]
    edges += [
        Edge(("old", shard), "hub", total_bytes, cost=1) for shard in sorted(sizes)
    ]
    edges += [
        Edge("hub", ("new", shard), total_bytes) for shard in range(len(capacities))
    ]
    edge_flows = [
        (edge, flow)
        for edge, flow in zip(edges, min_cost_flow(edges, "supply", "demand"))
        if flow
    ]

    inflows = deque(
        (edge.head[1], flow) for edge, flow in edge_flows if edge.tail == "hub"
    )
    transfers = []
    for source, outflow in (
        (edge.tail[1], flow) for edge, flow in edge_flows if edge.head == "hub"
    ):
        while outflow:
            target, inflow = inflows.popleft()
            transfers.append(Transfer(source, target, min(outflow, inflow)))
            if inflow > outflow:
                inflows.appendleft((target, inflow - outflow))
            outflow -= transfers[-1].size
    return transfers


class _SplitPoint(NamedTuple):
    """The byte offset in a file where the block for ``target`` starts. ``first`` marks a source shard's first block."""

    path: str
    offset: int
    target: int
    first: bool


def _plan_split_points(
    layout: Layout, transfers: Sequence[Transfer]
) -> Iterator[_SplitPoint]:
    files_by_shard = {
        shard: deque(files)
        for shard, files in groupby(layout.files, lambda file: file.shard)
    }
    sizes = layout.sizes()
    for source, group in groupby(transfers, lambda transfer: transfer.source):
        blocks = list(group)
        offset = sizes[source] - sum(block.size for block in blocks)
        for block in blocks:
            while offset >= files_by_shard[source][0].size:
                offset -= files_by_shard[source].popleft().size
            yield _SplitPoint(
                files_by_shard[source][0].path, offset, block.target, block is blocks[0]
            )
            offset += block.size


def _find_split_rows(
    layout: Layout, splits: Sequence[_SplitPoint]
) -> dict[tuple[str, int], tuple[int, int, int]]:
    """Return the position, byte offset and size of the row containing each split point."""
    splits_df = _create_planning_df(
        layout.spark, [split[:2] for split in splits], "path string, cut bigint"
    )
    sizes_df = reliable_checkpoint(
        layout._scan(sorted({split.path for split in splits})).drop("row")
    )
    offsets_df = with_running_aggregates(
        sizes_df,
        ["path"],
        ["position"],
        {"offset": RunningAggregate(F.sum, col("size"))},
        hot=True,
    )
    joined_df = selective_join(
        offsets_df.fillna(0, "offset"), splits_df, ["path"], spread_by=["position"]
    )
    matched_df = joined_df.where(
        col("cut").between(col("offset"), col("offset") + col("size") - 1)
    )
    return {
        (row.path, row.cut): (row.position, row.offset, row.size)
        for row in matched_df.collect()
    }


def _plan_routes(
    layout: Layout, transfers: Sequence[Transfer]
) -> dict[str, dict[int, int]]:
    """For each affected file, map the start position of each row range to its target shard."""
    splits = list(_plan_split_points(layout, transfers))
    split_rows = _find_split_rows(layout, splits)
    block_starts = defaultdict(list)
    excess_bytes = 0

    # Round each split point to the row boundary that keeps the cumulative bytes moved closest to the plan.
    for split in splits:
        position, offset, size = split_rows[split.path, split.offset]
        round_up = (
            2 * (excess_bytes + split.offset - offset) > size and split.offset > offset
        )
        if split.first:
            excess_bytes += split.offset - offset - round_up * size
        block_starts[split.path].append((position + round_up, split.target))

    routes = {}
    for shard, files in groupby(layout.files, lambda file: file.shard):
        target = shard
        for file in files:
            route = {0: target}
            for position, target in block_starts[file.path]:
                route[max(position, next(reversed(route)))] = target
            route.pop(file.rows, None)
            if route != {0: shard}:
                routes[file.path] = route
    return routes


def _rewrite_files(
    layout: Layout, routes: Mapping[str, Mapping[int, int]], path: str
) -> list[ShardFile]:
    """Rewrite the files in ``routes`` partitioned by target shard, preserving row order."""
    entries = [
        (file, list(route), list(route.values())) for file, route in routes.items()
    ]
    routes_df = _create_planning_df(
        layout.spark, entries, "path string, starts array<bigint>, targets array<int>"
    )
    joined_df = selective_join(
        layout._scan(list(routes)), routes_df, ["path"], spread_by=["position"]
    )
    block_index = F.size(F.filter("starts", lambda start: start <= col("position")))
    assigned_df = joined_df.withColumn("shard", element_at("targets", block_index))
    sorted_df = assigned_df.sortWithinPartitions("shard", "path", "position")

    partition_col = "shard"
    while partition_col in map(str.lower, layout.schema.names):
        partition_col += "_"
    sorted_df.select("row.*", col("shard").alias(partition_col)).write.parquet(
        path, partitionBy=partition_col
    )
    written_files = _file_sizes(
        layout.spark.read.schema(layout.schema).parquet(path, recursiveFileLookup=True)
    )
    return [
        ShardFile(int(file[0].split("/")[-2].removeprefix(f"{partition_col}=")), *file)
        for file in written_files
    ]


def reshard(layout: Layout, capacities: Sequence[int], path: str) -> Layout:
    """Reshard ``layout`` to the given capacities, writing new files and the new layout under ``path``.

    Shards beyond the last capacity are drained. Rows are never split, so a shard can deviate from its
    planned size by up to the largest row, and can be empty. All rows are preserved unchanged, including
    duplicates and nulls, whatever their column names. No data is rewritten if the layout already fits.
    """
    transfers = plan_transfers(layout.sizes(), capacities)
    routes = _plan_routes(layout, transfers) if transfers else {}
    files = [file for file in layout.files if file.path not in routes]
    files += _rewrite_files(layout, routes, f"{path}/data") if routes else []
    new_layout = Layout(
        layout.spark, layout.schema, sorted(files, key=lambda file: file.shard)
    )
    new_layout._scan([]).select("row.*").write.parquet(f"{path}/columns")
    new_layout.manifest().coalesce(1).write.parquet(f"{path}/{_MANIFEST}")
    return new_layout
