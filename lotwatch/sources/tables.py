"""Market table definitions. Every read uses these explicit schemas instead of schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    ``key`` is the unique key and ``required`` lists the non-nullable columns. ``id_column`` names an
    increasing id assigned by the store. ``day_column`` names the timestamp whose UTC date partitions
    the stored files. A table with ``buckets`` is partitioned by a hash of its key instead.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    id_column: str | None = None
    day_column: str | None = None
    buckets: int = 0
    file_format: str = "parquet"

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def extended(self, **extra_columns: str) -> "Table":
        """Return a definition of the same stored table with additional nullable columns.

        The columns read as null from files that lack them, and readers of the base table never see them.
        """
        return replace(self, columns={**self.columns, **extra_columns})

    def like(self, name: str, **extra_columns: str) -> "Table":
        """Define an unpartitioned table for rows moved out of this one."""
        return Table(name, {**self.columns, **extra_columns}, self.key, self.required)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the declared schema, filling missing columns with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({column if column in input_columns else 'NULL'} AS {data_type}) AS {column}"
                for column, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.conform(spark.range(0).select()).filter(lit(False))


# Natural key of a sale: rows that match on these columns are duplicates.
SALE_KEY = ["item_url", "deal_ts", "price"]

_SALE_COLUMNS = {
    "deal_id": "bigint",
    "item_url": "string",
    "deal_ts": "timestamp",
    "quantity": "int",
    "price": "double",
    "enchant_level": "int",
    "row_color": "string",
}

DEALS = Table(
    "deals",
    {**_SALE_COLUMNS, "name": "string"},
    key=("deal_id",),
    required=tuple(_SALE_COLUMNS),
    id_column="deal_id",
    day_column="deal_ts",
)

# Stored deals with their lineage, where known: the source page or the legacy id.
DEALS_WITH_LINEAGE = DEALS.extended(page_id="bigint", legacy_id="bigint")

# Legacy files have no name column. Under the current schema it reads as null.
LEGACY_DEALS = replace(DEALS, name="legacy_deals")

ITEMS = Table(
    "market_items",
    {
        "item_url": "string",
        "name": "string",
        "min_price": "double",
        "liquidity": "double",
        "last_updated": "timestamp",
    },
    key=("item_url",),
    required=("item_url", "name"),
    buckets=16,
)

# Stored items with the source poll of each price. poll_id is null for prices from other sources.
POLLED_ITEMS = ITEMS.extended(poll_id="bigint")

QUARANTINED_ITEMS = ITEMS.like("quarantined_items")

ITEM_EXPORT = Table("item_export", dict.fromkeys(ITEMS.columns, "string"))

ITEM_LINKS = Table(
    "item_links",
    {"item_id": "string", "name": "string", "item_url": "string"},
    key=("item_id",),
    required=("item_id", "name", "item_url"),
)

WATCHLIST = Table("watchlist", {"name": "string"}, required=("name",))

COLOR_TIERS = Table(
    "color_tiers",
    {
        "tier_id": "bigint",
        "tier_name": "string",
        "row_color": "string",
        "sort_order": "int",
    },
    key=("tier_id",),
    required=("tier_id",),
)

PRICE_LOG = Table(
    "price_log",
    {
        "obs_id": "bigint",
        "name": "string",
        "price": "double",
        "observed_at": "timestamp",
    },
    key=("obs_id",),
    required=("obs_id", "name", "price"),
    id_column="obs_id",
    day_column="observed_at",
)

# The stored price log with each observation's source page or poll, where known.
PRICE_LOG_WITH_LINEAGE = PRICE_LOG.extended(page_id="bigint", poll_id="bigint")

QUOTE_POLLS = Table(
    "quote_polls",
    {
        "poll_id": "bigint",
        "item_url": "string",
        "fetched_at": "timestamp",
        "quote_text": "string",
    },
    required=("poll_id", "item_url", "fetched_at"),
)

HISTORY_ROWS = Table(
    "history_rows",
    {
        "row_id": "bigint",
        "item_url": "string",
        "fetched_at": "timestamp",
        "label_text": "string",
        "price_text": "string",
        "style": "string",
    },
    key=("row_id",),
    required=("row_id", "item_url", "fetched_at"),
)

SNAPSHOTS = Table(
    "snapshots",
    {"page_id": "bigint", "url": "string", "fetched_at": "timestamp", "html": "string"},
    key=("page_id",),
    required=("page_id", "url", "fetched_at", "html"),
    day_column="fetched_at",
)


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a source table under ``data_dir``, either a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files using the table's declared schema."""
    return spark.read.schema(table.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return read_files(spark, table_path(data_dir, table), table)
