"""Data quality checks for completeness and consistency of the collected data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import audits, pages
from lotwatch.queries.context import read_source_snapshots, source
from lotwatch.sources.tables import DEALS, HISTORY_ROWS, ITEM_LINKS, ITEMS, WATCHLIST


def audit_mark_losses(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Count the sales lost with a global watermark compared with per-item watermarks."""
    return audits.audit_mark_losses(source(spark, data_dir, HISTORY_ROWS), zone)


def history_coverage_gaps(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Find intervals where sales may be missing because more than a page of them occurred between scrapes."""
    return audits.history_coverage_gaps(source(spark, data_dir, HISTORY_ROWS), zone)


def reconcile_history(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Reconcile sales per item: scraped sales that are stored, lost or pending, and stored sales never scraped."""
    return audits.reconcile_history(
        source(spark, data_dir, HISTORY_ROWS), source(spark, data_dir, DEALS), zone
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect items that were added, renamed or removed in the crawled catalog."""
    cards = pages.extract_catalog(read_source_snapshots(spark, data_dir))
    return audits.catalog_changes(cards, source(spark, data_dir, ITEMS))


def scrape_health(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Count usable item pages and history rows per hour."""
    return audits.scrape_health(
        pages.parse_item_pages(read_source_snapshots(spark, data_dir)), zone
    )


def unmatched_watchlist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist names that match no item and suggest the most likely match."""
    return audits.unmatched_watchlist_names(
        source(spark, data_dir, WATCHLIST), source(spark, data_dir, ITEMS)
    )


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that have ever shared a name, which makes the name ambiguous as a key."""
    url_name_dfs = (
        source(spark, data_dir, table).select("item_url", "name")
        for table in (ITEMS, ITEM_LINKS, DEALS)
    )
    return audits.item_identity_groups(reduce(DataFrame.unionByName, url_name_dfs))
