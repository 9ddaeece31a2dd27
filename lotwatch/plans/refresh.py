"""The main job: refresh watchlist items from page snapshots, then generate buy or wait signals."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, when

from lotwatch.distributed.keyed import salted_join
from lotwatch.functions.times import as_utc
from lotwatch.operators.deals import LOOKBACK
from lotwatch.operators.items import (
    REFRESH_INTERVAL,
    is_after_last_update,
    items_due_for_refresh,
    select_watchlist,
    update_item_quotes,
)
from lotwatch.operators.pages import PAGE_ORDER, page_reject_reason
from lotwatch.operators.signals import BuyRule, compute_buy_signals, render_report
from lotwatch.plans.edits import store_items
from lotwatch.plans.page_load import PageLoad, append_deals, prepare_page_load
from lotwatch.plans.rejects import REJECTS
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.store import Commit, MarketStore
from lotwatch.sources.tables import DEALS, ITEMS, Table

BUY_SIGNALS = Table(
    "buy_signals",
    {
        "item_url": "string",
        "name": "string",
        "min_price": "double",
        "deal_count": "bigint",
        "percentile_price": "double",
        "typical_quantity": "int",
        "buy_below": "double",
        "signal": "string",
        "last_updated": "timestamp",
    },
    key=("item_url",),
)
BUY_REPORT = Table("buy_report", {"line": "string"}, file_format="text")


def refresh_market(
    store: MarketStore,
    snapshots: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    *,
    wait: timedelta = REFRESH_INTERVAL,
    zone: str = "UTC",
) -> DataFrame:
    """Refresh the watchlist items that are due: append their new deals, then update their quotes.

    Returns the item table with a ``refreshed`` flag and a ``new_deals`` count.
    """
    with store.commit() as commit:
        return _refresh(commit, snapshots, watchlist, as_of, wait, zone)


def write_buy_report(
    store: MarketStore, watchlist: DataFrame, as_of: datetime, rule: BuyRule = BuyRule()
) -> DataFrame:
    """Overwrite the stored signals and their text report, and return the signals."""
    with store.commit() as commit:
        return _store_signals_and_report(commit, watchlist, as_of, rule)


def refresh_and_advise(
    store: MarketStore,
    snapshots: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    rule: BuyRule = BuyRule(),
    *,
    wait: timedelta = REFRESH_INTERVAL,
    zone: str = "UTC",
) -> DataFrame:
    """Refresh, then report on every watchlist item from the updated tables, all in one commit.

    Returns the signals with a ``refreshed`` flag and a ``new_deals`` count.
    """
    with store.commit() as commit:
        refresh_result = _refresh(commit, snapshots, watchlist, as_of, wait, zone)
        signals = _store_signals_and_report(commit, watchlist, as_of, rule)
    return signals.join(
        refresh_result.select("item_url", "refreshed", "new_deals"), "item_url"
    )


def prepare_item_page_load(
    commit: Commit, snapshots: DataFrame, items: DataFrame, predicate: Column, zone: str
) -> PageLoad:
    """Parse and validate the items' pages that match a ``predicate`` on ``fetched_at`` and ``last_updated``.

    Pages are selected without reading any HTML. A page with a non-numeric quote cannot refresh its
    item and is rejected along with its deals.
    """
    update_times = items.select(col("item_url").alias("url"), "last_updated")
    page_metadata = snapshots.drop("html")
    selected_pages = reliable_checkpoint(
        salted_join(
            page_metadata, update_times, ["url"], "inner", spread_by=["page_id"]
        ).filter(predicate)
    )
    reject_reason = coalesce(
        page_reject_reason(), when(isnull("min_price"), "bad_quote")
    )
    return prepare_page_load(
        commit, snapshots, reject_reason, zone, only=selected_pages
    )


def store_page_quotes(commit: Commit, pages: DataFrame) -> DataFrame:
    """Set each item's quote and update time from its latest page. Returns the item table with an ``updated`` flag."""
    return store_items(
        commit, update_item_quotes(commit.read(ITEMS), pages, PAGE_ORDER)
    )


def store_signals(
    commit: Commit, watchlist: DataFrame, as_of: datetime, rule: BuyRule
) -> DataFrame:
    """Overwrite the signal table, reading only the deal partitions from the start of the lookback window onward."""
    deals = commit.read_days(DEALS, (as_utc(as_of) - LOOKBACK).date())
    watched_items = select_watchlist(commit.read(ITEMS), watchlist)
    return commit.replace(
        BUY_SIGNALS, compute_buy_signals(watched_items, deals, as_of, rule)
    ).rows


def _refresh(
    commit: Commit,
    snapshots: DataFrame,
    watchlist: DataFrame,
    as_of: datetime,
    wait: timedelta,
    zone: str,
) -> DataFrame:
    due_items = items_due_for_refresh(
        select_watchlist(commit.read(ITEMS), watchlist), as_of, wait
    )
    load = prepare_item_page_load(
        commit, snapshots, due_items, is_after_last_update(), zone
    )
    commit.append_missing(REJECTS, load.rejects)
    deal_counts = (
        append_deals(commit, load.rows)
        .rows.groupBy("item_url")
        .agg(count("*").alias("new_deals"))
    )
    items = store_page_quotes(commit, load.pages).withColumnRenamed(
        "updated", "refreshed"
    )
    return items.join(deal_counts, "item_url", "left").fillna(0, "new_deals")


def _store_signals_and_report(
    commit: Commit, watchlist: DataFrame, as_of: datetime, rule: BuyRule
) -> DataFrame:
    signals = store_signals(commit, watchlist, as_of, rule)
    commit.replace(BUY_REPORT, render_report(signals))
    return signals
