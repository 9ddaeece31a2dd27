"""Data profiling reports on the stored deals and items."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotwatch.operators import liquidity, reports
from lotwatch.queries.context import AS_OF, source
from lotwatch.sources.tables import DEALS, HISTORY_ROWS, ITEMS


def rare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items sold in multiple rarity colors or with upgrades."""
    return reports.rare_items(source(spark, data_dir, DEALS))


def multi_color_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items sold in multiple rarity colors."""
    return reports.multi_color_items(source(spark, data_dir, DEALS))


def enchanted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items sold with an upgrade and their highest observed level."""
    return reports.enchanted_items(source(spark, data_dir, DEALS))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the deal and item tables."""
    deals_profile = reports.null_profile(
        source(spark, data_dir, DEALS), DEALS.name, list(DEALS.columns)
    )
    items_profile = reports.null_profile(
        source(spark, data_dir, ITEMS), ITEMS.name, ["item_url", "min_price", "name"]
    )
    return deals_profile.unionByName(items_profile)


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity range and the price range, mean and median across the item table."""
    return reports.catalog_stats(source(spark, data_dir, ITEMS))


def upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper median of price and of liquidity across all items, sorting nulls first."""
    return _summarise_item_measures(
        reports.upper_median, source(spark, data_dir, ITEMS)
    )


def count_cheapest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items tied at the minimum price and at the minimum liquidity. Many zeros suggest failed scrapes."""
    return _summarise_item_measures(
        reports.count_cheapest_items, source(spark, data_dir, ITEMS)
    )


def _summarise_item_measures(
    summary_fn: Callable[[DataFrame, str], DataFrame], items: DataFrame
) -> DataFrame:
    summaries = (
        summary_fn(items, name).select(lit(name).alias("measure"), "*")
        for name in ("min_price", "liquidity")
    )
    return DataFrame.unionByName(*summaries)


def rank_by_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalog items from slowest-selling to fastest-selling."""
    return reports.rank_by_liquidity(source(spark, data_dir, ITEMS))


def color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per stored color to show which colors and spellings occur."""
    return reports.color_counts(source(spark, data_dir, DEALS))


def item_deal_history(
    spark: SparkSession, data_dir: str, name: str = "Янтарный предохранитель"
) -> DataFrame:
    """Return all stored deals for items with the given name, newest first."""
    return reports.item_deal_history(
        source(spark, data_dir, ITEMS), source(spark, data_dir, DEALS), name
    )


def item_liquidity(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Compute liquidity as the hours of history covered by each item's latest page."""
    return liquidity.item_liquidity(
        source(spark, data_dir, ITEMS), source(spark, data_dir, HISTORY_ROWS), zone
    )


def liquidity_from_deals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute liquidity as the age in hours of each item's 200th most recent stored sale."""
    return liquidity.liquidity_from_deals(
        source(spark, data_dir, ITEMS), source(spark, data_dir, DEALS), as_of
    )
