"""Shared helpers for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lotwatch.session import new_scratch_path
from lotwatch.sources.snapshots import spread_over_cores
from lotwatch.sources.store import DayFilter, MarketStore
from lotwatch.sources.tables import SNAPSHOTS, Table, read_table, table_path

# Default as-of time for queries. The reference SQL uses the same value.
AS_OF = datetime(2025, 3, 31, tzinfo=UTC)


def source(
    spark: SparkSession, data_dir: str, table: Table, days: DayFilter | None = None
) -> DataFrame:
    """Read a table from ``data_dir``, which is either a store or a directory of ``<table>.parquet``.

    For a store, ``days`` prunes the partition directories that are listed. It is not a row-level filter.
    """
    version = MarketStore(spark, data_dir).current()
    return (
        version.read(table, days)
        if version.exists(table)
        else read_table(spark, data_dir, table)
    )


def read_source_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot table from ``data_dir``, partitioned for parallel parsing."""
    return spread_over_cores(source(spark, data_dir, SNAPSHOTS))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> MarketStore:
    """Create a scratch store with zero-copy clones of ``tables`` from ``data_dir``."""
    version = MarketStore(spark, data_dir).current()
    store = MarketStore(spark, new_scratch_path(spark, "store"))
    with store.commit() as commit:
        for table in tables:
            commit.adopt(
                table,
                (
                    version.locations(table)
                    if version.exists(table)
                    else [table_path(data_dir, table)]
                ),
            )
    return store
