"""Queries that extract raw fields from pages and parse them into typed values."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import cleaning, pages
from lotwatch.plans import validation
from lotwatch.queries.context import read_source_snapshots, create_scratch_store, source
from lotwatch.sources.tables import HISTORY_ROWS


def classify_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page snapshot as usable or with the reason it is unusable."""
    return pages.classify_snapshots(read_source_snapshots(spark, data_dir))


def extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, name and URL of every item card on the catalog pages."""
    return pages.extract_catalog(read_source_snapshots(spark, data_dir))


def extract_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cheapest listing from every item page."""
    return pages.extract_quotes(
        pages.parse_item_pages(
            read_source_snapshots(spark, data_dir), with_history=False
        )
    )


def extract_deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw history rows from every item page."""
    return pages.extract_deal_rows(
        pages.parse_item_pages(read_source_snapshots(spark, data_dir))
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each history row's price using the lenient rule."""
    rows = cleaning.normalize_prices(source(spark, data_dir, HISTORY_ROWS))
    return rows.select("row_id", "price", "price_ok", "fallback_price")


def normalize_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each history row's exact price using the strict rule, and store the invalid rows."""
    rows = validation.validate_prices(
        create_scratch_store(spark, data_dir), source(spark, data_dir, HISTORY_ROWS)
    )
    return rows.select("row_id", "price", "valid")


def decode_deal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each history row's label into a sale timestamp, lot size and upgrade level."""
    rows = cleaning.decode_deal_labels(source(spark, data_dir, HISTORY_ROWS))
    return rows.select(
        "row_id", "deal_ts", "quantity", "enchant_level", "label_status", "fallback_ts"
    )


def decode_plain_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each history row's label contains only a timestamp, and store the invalid rows."""
    rows = validation.validate_plain_labels(
        create_scratch_store(spark, data_dir), source(spark, data_dir, HISTORY_ROWS)
    )
    return rows.select(
        "row_id", "valid", "deal_ts", "quantity", "enchant_level", "row_color"
    )


def extract_row_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each history row's rarity color from its style using both parsing rules."""
    rows = cleaning.extract_row_colors(source(spark, data_dir, HISTORY_ROWS))
    return rows.select("row_id", "row_color", "first_color")
