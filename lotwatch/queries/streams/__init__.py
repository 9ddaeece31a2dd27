"""Queries that run each streaming job to completion by replaying source tables as streams."""

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators.price_history import VOLUME_COLUMNS
from lotwatch.queries.context import create_scratch_store, source
from lotwatch.sources.tables import (
    DEALS,
    ITEMS,
    PRICE_LOG,
    QUOTE_POLLS,
    SNAPSHOTS,
    WATCHLIST,
    Table,
)
from lotwatch.streaming.deals import BuyoutBursts, HourlyVolume
from lotwatch.streaming.fills import QuoteFills
from lotwatch.streaming.pages import BuySignals, IngestDeals, RegisterItems
from lotwatch.streaming.quotes import (
    BargainAlerts,
    ItemQuotes,
    PriceLog,
    ThrottleQuotes,
)
from lotwatch.streaming.replay import Recording, replay


def _load_recording(
    spark: SparkSession, data_dir: str, table: Table, arrival: str
) -> Recording:
    return Recording(source(spark, data_dir, table), arrival)


def _load_sales_recording(
    spark: SparkSession, data_dir: str, arrival: str
) -> Recording:
    """Load deals for replay, pruned to the columns that the streaming jobs use."""
    return Recording(source(spark, data_dir, DEALS).select(*VOLUME_COLUMNS), arrival)


def stream_ingest_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the page stream and return the appended deals. Each page advances its item's watermark."""
    job = IngestDeals(create_scratch_store(spark, data_dir, DEALS))
    return replay(job, _load_recording(spark, data_dir, SNAPSHOTS, "fetched_at"))


def stream_buy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh watchlist items from the page stream and return the signal table."""
    job = BuySignals(
        create_scratch_store(spark, data_dir, ITEMS, DEALS),
        source(spark, data_dir, WATCHLIST),
    )
    return replay(job, _load_recording(spark, data_dir, SNAPSHOTS, "fetched_at"))


def stream_register_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register items from the catalog page stream and return each with the page where it first appeared."""
    job = RegisterItems(create_scratch_store(spark, data_dir, ITEMS))
    return replay(job, _load_recording(spark, data_dir, SNAPSHOTS, "page_id"))


def stream_throttle_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the quote stream to at most one quote per item per hour."""
    job = ThrottleQuotes(create_scratch_store(spark, data_dir))
    return replay(job, _load_recording(spark, data_dir, QUOTE_POLLS, "fetched_at"))


def stream_item_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the item table, handling late, out-of-order and duplicate polls."""
    job = ItemQuotes(create_scratch_store(spark, data_dir, ITEMS))
    return replay(job, _load_recording(spark, data_dir, QUOTE_POLLS, "poll_id"))


def stream_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the poll stream to the price log and return the log's last seven days."""
    job = PriceLog(create_scratch_store(spark, data_dir, ITEMS, PRICE_LOG))
    return replay(job, _load_recording(spark, data_dir, QUOTE_POLLS, "poll_id"))


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an item's quote drops below the previous day's buy threshold."""
    job = BargainAlerts(create_scratch_store(spark, data_dir, DEALS))
    return replay(job, _load_recording(spark, data_dir, QUOTE_POLLS, "fetched_at"))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sales totals per item, handling duplicate and late deals."""
    return replay(
        HourlyVolume(create_scratch_store(spark, data_dir)),
        _load_sales_recording(spark, data_dir, "deal_id"),
    )


def stream_buyout_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rapid sales of an item, which indicate a buyout of its listings."""
    return replay(
        BuyoutBursts(create_scratch_store(spark, data_dir)),
        _load_sales_recording(spark, data_dir, "deal_ts"),
    )


def stream_quote_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes filled by a deal at the quoted price within an hour, with the time to fill."""
    polls = _load_recording(spark, data_dir, QUOTE_POLLS, "fetched_at")
    deals = _load_sales_recording(spark, data_dir, "deal_ts")
    return replay(QuoteFills(create_scratch_store(spark, data_dir)), polls, deals)
