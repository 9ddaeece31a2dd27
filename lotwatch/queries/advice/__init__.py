"""Queries for buy signals and their underlying metrics over the last 24 hours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.times import as_utc
from lotwatch.operators import deals, items, signals
from lotwatch.operators.signals import BuyRule
from lotwatch.plans import refresh
from lotwatch.queries.context import AS_OF, create_scratch_store, source
from lotwatch.sources.tables import DEALS, ITEMS, WATCHLIST


def _read_recent_deals(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return source(
        spark,
        data_dir,
        DEALS,
        lambda day: day >= (as_utc(as_of) - deals.LOOKBACK).date(),
    )


def select_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose name exactly matches a watchlist entry."""
    return items.select_watchlist(
        source(spark, data_dir, ITEMS), source(spark, data_dir, WATCHLIST)
    )


def recent_unit_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the deals from the last 24 hours with their unit price."""
    recent_deals = deals.recent_unit_prices(
        _read_recent_deals(spark, data_dir, as_of), as_of
    )
    return recent_deals.select(
        "deal_id", "item_url", "deal_ts", "quantity", "price", "unit_price"
    )


def percentile_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each traded item's exact 80th and 90th percentile unit prices and the time span of its deals."""
    recent_deals = recent_unit_prices(spark, data_dir, as_of)
    prices = signals.percentile_prices(
        recent_deals, {"p80_price": 0.8, "p90_price": 0.9}
    )
    return prices.join(signals.deal_time_span(recent_deals), "item_url")


def deal_time_span(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each item's first and last deal time in the last 24 hours, showing how fresh its percentile price is."""
    return signals.deal_time_span(recent_unit_prices(spark, data_dir, as_of))


def deals_near_percentile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the deals from the last 24 hours that traded near their item's percentile price."""
    return signals.deals_near_percentile(recent_unit_prices(spark, data_dir, as_of))


def lot_size_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count deals per item and lot size, both overall and at the item's percentile price."""
    return signals.lot_size_histogram(recent_unit_prices(spark, data_dir, as_of))


def typical_lot_size(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each traded item's typical lot size at its percentile price."""
    return signals.typical_lot_size(recent_unit_prices(spark, data_dir, as_of))


def buy_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    percentile: float = 0.9,
    buy_factor: float = 0.9,
) -> DataFrame:
    """Return a signal per watchlist item indicating whether its cheapest listing is below the buy threshold."""
    watched_items = select_watchlist(spark, data_dir)
    rule = BuyRule(percentile, buy_factor)
    item_signals = signals.compute_buy_signals(
        watched_items, _read_recent_deals(spark, data_dir, as_of), as_of, rule
    )
    return item_signals.drop("liquidity", "last_updated")


def write_buy_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the buy report as text files, and return one report line per watchlist item."""
    store = create_scratch_store(spark, data_dir, ITEMS, DEALS)
    return signals.render_report(
        refresh.write_buy_report(store, source(spark, data_dir, WATCHLIST), as_of)
    )


def top_bargains(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 100 bargains in the full catalog, ranked by the gain on one typical lot."""
    return signals.top_bargains(
        source(spark, data_dir, ITEMS),
        _read_recent_deals(spark, data_dir, as_of),
        as_of,
    )


def signal_parameter_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count buy signals for each combination of percentile and buy factor."""
    return signals.signal_parameter_sweep(
        source(spark, data_dir, ITEMS),
        _read_recent_deals(spark, data_dir, as_of),
        as_of,
    )
