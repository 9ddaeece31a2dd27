"""Approximate queries backed by sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import cleaning, estimates
from lotwatch.plans import summaries
from lotwatch.queries.context import create_scratch_store, source
from lotwatch.sources.tables import DEALS, HISTORY_ROWS, SALE_KEY


def approx_percentile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's median, 80th and 90th percentile unit price over its full history."""
    quantiles = {"p50_price": 0.5, "p80_price": 0.8, "p90_price": 0.9}
    return estimates.estimate_percentile_prices(
        source(spark, data_dir, DEALS), quantiles
    )


def approx_weekly_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing seven-day percentiles per item and date using only the stored daily sketches."""
    sketches = summaries.build_price_sketches(
        create_scratch_store(spark, data_dir, DEALS)
    ).rows
    return estimates.trailing_sketch_quantiles(
        sketches, {"p50_price": 0.5, "p90_price": 0.9}
    )


def approx_distinct_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sales and items per day and overall, to show whether deduplication is needed."""
    return estimates.approx_distinct_deals(source(spark, data_dir, DEALS))


def approx_seen_deal_filter(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Flag parseable history rows that may already be stored, using only a stored Bloom filter."""
    store = create_scratch_store(spark, data_dir, DEALS)
    summaries.build_sale_filter(store)
    incoming = cleaning.shown_deals(source(spark, data_dir, HISTORY_ROWS), zone)
    return summaries.screen_sales(store, incoming.select("row_id", *SALE_KEY))
