"""Price analytics over the full history of deals, quotes and observations."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import cleaning, price_guides, price_history, quote_matching
from lotwatch.plans import summaries
from lotwatch.queries.context import create_scratch_store, source
from lotwatch.sources.tables import COLOR_TIERS, DEALS, PRICE_LOG, QUOTE_POLLS


def rolling_percentile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's trailing 24-hour percentile price at the end of every hour in which it sold."""
    return price_history.rolling_percentile_prices(source(spark, data_dir, DEALS))


def backtest_buy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the buy rule on every historical quote and report when a purchased unit could have been resold."""
    quotes = cleaning.parse_poll_quotes(source(spark, data_dir, QUOTE_POLLS))
    return quote_matching.backtest_buy_signals(quotes, source(spark, data_dir, DEALS))


def deals_with_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each deal to the latest preceding quote (the cheapest listing)."""
    quotes = cleaning.parse_poll_quotes(source(spark, data_dir, QUOTE_POLLS))
    return quote_matching.deals_with_prevailing_quote(
        source(spark, data_dir, DEALS), quotes
    )


def variant_price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per item, rarity and upgrade level."""
    tiers = source(spark, data_dir, COLOR_TIERS)
    return price_guides.variant_price_guide(source(spark, data_dir, DEALS), tiers)


def lot_size_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit price discount for each lot size relative to same-day single-unit sales."""
    return price_guides.lot_size_discounts(source(spark, data_dir, DEALS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals priced far from that day's typical price for the same goods."""
    return price_guides.price_outliers(source(spark, data_dir, DEALS))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and return the table of OHLC prices and turnover per item and day."""
    return summaries.build_daily_price_bars(
        create_scratch_store(spark, data_dir, DEALS)
    ).rows


def price_log_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the price log into validity intervals for each price."""
    return price_history.price_log_intervals(source(spark, data_dir, PRICE_LOG))
