"""Queries that ingest pages, polls and external tables into the store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, when

from lotwatch.operators import cleaning, items, marks
from lotwatch.plans import catalog, imports, page_load, plain_refresh, quotes, refresh
from lotwatch.queries import advice
from lotwatch.queries.context import (
    AS_OF,
    read_source_snapshots,
    create_scratch_store,
    source,
)
from lotwatch.sources.tables import (
    DEALS,
    HISTORY_ROWS,
    ITEM_EXPORT,
    ITEM_LINKS,
    ITEMS,
    LEGACY_DEALS,
    PRICE_LOG,
    QUOTE_POLLS,
    DEALS_WITH_LINEAGE,
    WATCHLIST,
)


def refresh_and_advise(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    wait: timedelta = items.REFRESH_INTERVAL,
    zone: str = "UTC",
) -> DataFrame:
    """Refresh watchlist items from page snapshots and return a buy or wait signal for each."""
    store = create_scratch_store(spark, data_dir, ITEMS, DEALS)
    watchlist = source(spark, data_dir, WATCHLIST)
    signals = refresh.refresh_and_advise(
        store,
        read_source_snapshots(spark, data_dir),
        watchlist,
        as_of,
        wait=wait,
        zone=zone,
    )
    return signals.drop("last_updated")


def refresh_market(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    wait: timedelta = items.REFRESH_INTERVAL,
    zone: str = "UTC",
) -> DataFrame:
    """Load new deals and quotes for watchlist items due for a refresh and return the item table."""
    store = create_scratch_store(spark, data_dir, ITEMS, DEALS)
    watchlist = source(spark, data_dir, WATCHLIST)
    return refresh.refresh_market(
        store,
        read_source_snapshots(spark, data_dir),
        watchlist,
        as_of,
        wait=wait,
        zone=zone,
    )


def load_page_deals(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Load deals from the overlapping histories of all item pages and return the appended rows."""
    appended = page_load.load_page_deals(
        create_scratch_store(spark, data_dir, DEALS),
        read_source_snapshots(spark, data_dir),
        zone,
    )
    return appended.rows.select(*DEALS.columns)


def refresh_with_liquidity(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Load deals, quotes and liquidity with the plain collector and return the item table."""
    store = create_scratch_store(spark, data_dir, ITEMS, DEALS)
    return plain_refresh.refresh_with_liquidity(
        store, read_source_snapshots(spark, data_dir), zone
    )


def register_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new items from the catalog pages and return the item table."""
    return catalog.register_catalog_items(
        create_scratch_store(spark, data_dir, ITEMS),
        read_source_snapshots(spark, data_dir),
    )


def load_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new ids from the catalog pages and return the link table with each link's count of conflicting cards."""
    return catalog.load_item_links(
        create_scratch_store(spark, data_dir, ITEM_LINKS),
        read_source_snapshots(spark, data_dir),
    )


def log_quote_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the item pages' cheapest listings to the price log and return the new observations."""
    store = create_scratch_store(spark, data_dir, ITEMS, PRICE_LOG)
    appended = quotes.log_quote_prices(
        store, read_source_snapshots(spark, data_dir), as_of
    )
    return appended.rows.select("page_id", *PRICE_LOG.columns)


def update_item_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each item with its latest polled price and return the item table."""
    return quotes.update_item_quotes(
        create_scratch_store(spark, data_dir, ITEMS),
        source(spark, data_dir, QUOTE_POLLS),
    )


def migrate_legacy_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing legacy sales and return the deal table with each row's lineage."""
    store = create_scratch_store(spark, data_dir, ITEMS, DEALS)
    imports.migrate_legacy_deals(store, source(spark, data_dir, LEGACY_DEALS))
    return store.read(DEALS_WITH_LINEAGE).select(
        when(isnull("legacy_id"), "current").otherwise("legacy").alias("source"),
        coalesce("legacy_id", "deal_id").alias("source_id"),
        *DEALS.columns,
    )


def import_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the item table exports and return the typed rows with their status."""
    return imports.import_item_export(
        create_scratch_store(spark, data_dir), source(spark, data_dir, ITEM_EXPORT)
    )


def merge_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each item's latest exported record into the item table and return the table."""
    return imports.merge_item_export(
        create_scratch_store(spark, data_dir, ITEMS),
        source(spark, data_dir, ITEM_EXPORT),
    )


def items_due_for_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return watchlist items with a stale quote, for the scraper to fetch."""
    stale_items = items.items_due_for_refresh(
        advice.select_watchlist(spark, data_dir), as_of
    )
    return stale_items.select("item_url", "name", "last_updated", "age_minutes")


def lookup_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored quote and update time for every catalog link."""
    state = items.lookup_item_state(
        source(spark, data_dir, ITEM_LINKS), source(spark, data_dir, ITEMS)
    )
    return state.select("item_id", "item_url", "min_price", "last_updated", "found")


def latest_deal_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's watermark, the timestamp of its latest stored deal. Loads skip earlier deals."""
    return marks.compute_item_watermarks(source(spark, data_dir, DEALS))


def new_deals_since_mark(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Flag whether each history row is new relative to its item's watermark and to the global watermark."""
    incoming = cleaning.parse_history_timestamps(
        source(spark, data_dir, HISTORY_ROWS), zone
    )
    flagged_rows = marks.new_deals_since_mark(incoming, source(spark, data_dir, DEALS))
    return flagged_rows.select(
        "row_id",
        "item_url",
        "deal_ts",
        "item_mark",
        "global_mark",
        "new_for_item",
        "new_for_table",
    )
