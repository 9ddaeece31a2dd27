"""Materialized summary tables that serve later queries without rescanning the deals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwatch.operators import estimates
from lotwatch.operators.price_history import daily_price_bars
from lotwatch.sources.store import Transform, MarketStore, WriteResult
from lotwatch.sources.tables import DEALS, Table

_ITEM_DAY_COLUMNS = {"item_url": "string", "deal_date": "date"}

DAILY_PRICE_BARS = Table(
    "daily_price_bars",
    {
        **_ITEM_DAY_COLUMNS,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), "double"
        ),
        "deal_count": "bigint",
        "pieces": "bigint",
        "turnover": "double",
        "mean_price": "double",
    },
    key=tuple(_ITEM_DAY_COLUMNS),
)
PRICE_SKETCHES = Table(
    "price_sketches",
    {**_ITEM_DAY_COLUMNS, "deal_count": "bigint", "sketch": "binary"},
    key=tuple(_ITEM_DAY_COLUMNS),
)
SALE_BLOOM_FILTER = Table(
    "sale_filter",
    dict.fromkeys(("block", *estimates.FILTER_WORDS), "bigint"),
    key=("block",),
)

_BLOOM_FILTER_BLOCKS_KEY = "sale_filter.blocks"


def build_daily_price_bars(
    store: MarketStore, since: date | None = None
) -> WriteResult:
    """Rebuild the daily price bars, either in full or from the UTC date ``since`` onward."""
    return _rebuild_daily_summary(store, DAILY_PRICE_BARS, daily_price_bars, since)


def build_price_sketches(store: MarketStore, since: date | None = None) -> WriteResult:
    """Rebuild the price sketches per item and date, either in full or from ``since`` onward."""
    return _rebuild_daily_summary(
        store, PRICE_SKETCHES, estimates.daily_price_sketches, since
    )


def _rebuild_daily_summary(
    store: MarketStore, table: Table, aggregate: Transform, since: date | None
) -> WriteResult:
    with store.commit() as commit:
        if since is None:
            return commit.replace(table, aggregate(commit.read(DEALS)))
        retained_rows = commit.read(table).filter(col("deal_date") < since)
        return commit.replace(
            table, retained_rows.unionByName(aggregate(commit.read_days(DEALS, since)))
        )


def build_sale_filter(store: MarketStore) -> WriteResult:
    """Rebuild the Bloom filter of the stored sales. It does not cover deals appended later."""
    with store.commit() as commit:
        deals = commit.read(DEALS)
        num_blocks = commit.notes[_BLOOM_FILTER_BLOCKS_KEY] = (
            estimates.bloom_filter_block_count(deals.count())
        )
        return commit.replace(
            SALE_BLOOM_FILTER, estimates.build_sale_bloom_filter(deals, num_blocks)
        )


def screen_sales(store: MarketStore, incoming: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` flag to incoming sales, reading only the stored Bloom filter."""
    version = store.current()
    if not version.exists(SALE_BLOOM_FILTER):
        raise LookupError(
            "the store has no sale filter yet; run build_sale_filter first"
        )
    return estimates.probe_sale_bloom_filter(
        incoming,
        version.read(SALE_BLOOM_FILTER),
        version.notes[_BLOOM_FILTER_BLOCKS_KEY],
    )
