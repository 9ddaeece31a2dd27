"""Initialize a store and describe its tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from lotwatch.sources.files import HadoopFolder
from lotwatch.sources.store import ConstraintError, MarketStore
from lotwatch.sources.tables import (
    COLOR_TIERS,
    DEALS,
    ITEM_LINKS,
    ITEMS,
    PRICE_LOG,
    QUARANTINED_ITEMS,
    Table,
    read_table,
    table_path,
)

LOADED_TABLES = (DEALS, ITEMS, ITEM_LINKS, PRICE_LOG, COLOR_TIERS)
CORE_TABLES = (*LOADED_TABLES, QUARANTINED_ITEMS)


def init_market_store(store: MarketStore, source_dir: str | None = None) -> list[str]:
    """Create any missing core tables, seeding them from ``source_dir`` where data is available.

    Returns the names of the tables created. Raises ``ConstraintError``, and creates nothing, if a
    source table has a null in a required column or a duplicate key.
    """
    if source_dir and not HadoopFolder(store.spark, source_dir).exists():
        raise FileNotFoundError(source_dir)
    with store.commit() as commit:
        missing_tables = [table for table in CORE_TABLES if not commit.exists(table)]
        for table in missing_tables:
            if (
                source_dir
                and table in LOADED_TABLES
                and HadoopFolder(store.spark, table_path(source_dir, table)).exists()
            ):
                check_unique_key(
                    table,
                    commit.append(
                        table, read_table(store.spark, source_dir, table)
                    ).rows,
                )
            commit.create(table)
    return [table.name for table in missing_tables]


def check_unique_key(table: Table, df: DataFrame) -> None:
    """Raise ``ConstraintError`` if the table's key is not unique in ``df``."""
    duplicate_key = (
        df.groupBy(*table.key).count().filter(col("count") > 1).drop("count").first()
    )
    if duplicate_key:
        raise ConstraintError(f"{table.name} repeats the key {duplicate_key.asDict()}")


def describe_tables(
    store: MarketStore, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return one row per column of each table, with its position, its type and the table's ``row_count``."""
    version = store.current()

    def describe_table(table: Table) -> DataFrame:
        df = version.read(table)
        columns = [
            struct(*map(lit, (name, position, dtype)))
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ]
        return (
            df.groupBy()
            .count()
            .select(lit(table.name), inline(array(*columns)), "count")
        )

    column_metadata = reduce(DataFrame.union, map(describe_table, tables))
    return column_metadata.toDF(
        "table_name", "column_name", "position", "column_type", "row_count"
    )
