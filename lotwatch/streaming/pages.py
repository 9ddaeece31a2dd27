"""Streaming jobs that consume page snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from lotwatch.functions.times import shift_timestamp
from lotwatch.operators.items import (
    REFRESH_INTERVAL,
    select_new_cards,
    select_watchlist,
    throttle_quotes,
)
from lotwatch.operators.marks import not_overtaken
from lotwatch.operators.pages import (
    BASE_URL,
    PAGE_ORDER,
    extract_catalog,
    page_reject_reason,
)
from lotwatch.operators.signals import BuyRule
from lotwatch.plans import refresh
from lotwatch.plans.page_load import append_deals, prepare_page_load
from lotwatch.plans.rejects import REJECTS
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.snapshots import spread_over_cores
from lotwatch.sources.store import Commit, MarketStore
from lotwatch.sources.tables import ITEMS, SNAPSHOTS, DEALS_WITH_LINEAGE, Table
from lotwatch.streaming.job import StreamJob

REGISTRATIONS = Table(
    "registrations",
    {
        "item_url": "string",
        "name": "string",
        "page_id": "bigint",
        "fetched_at": "timestamp",
    },
    required=("item_url", "name"),
)


class IngestDeals(StreamJob):
    """Appends new deals from page snapshots. Pages must arrive in fetch order.

    A page holds several days of history and Spark's watermark is global, so one active item would
    cause every other item's deals to be treated as late data. Instead, the job tracks a high-water
    mark per item, which every page advances.
    """

    name = "ingest_deals"
    feed_tables = (SNAPSHOTS,)

    def __init__(self, store: MarketStore, zone: str = "UTC"):
        super().__init__(store)
        self.zone = zone

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        page_load = prepare_page_load(
            commit, spread_over_cores(batch), page_reject_reason(), self.zone
        )
        commit.append(REJECTS, page_load.rejects)
        append_deals(commit, not_overtaken(page_load.rows))

    def result(self) -> DataFrame:
        """Return the stored deals that were ingested from pages, with their source ``page_id``."""
        return (
            self.store.read(DEALS_WITH_LINEAGE)
            .filter(isnotnull("page_id"))
            .drop("name", "legacy_id")
        )


class BuySignals(StreamJob):
    """Refreshes watchlist items and updates the buy signals table. Pages must arrive in fetch order.

    A page is accepted only if it was fetched at least ``wait`` after the item's last update. Signals
    are computed as of the latest fetch time across all pages, so old deals also age out of the
    window for inactive items.
    """

    name = "buy_signals"
    feed_tables = (SNAPSHOTS,)

    def __init__(
        self,
        store: MarketStore,
        watchlist: DataFrame,
        rule: BuyRule = BuyRule(),
        wait: timedelta = REFRESH_INTERVAL,
        zone: str = "UTC",
    ):
        super().__init__(store)
        self.watchlist = watchlist
        self.rule = rule
        self.wait = wait
        self.zone = zone

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        self.advance_clocks(commit, batch, as_of=col("fetched_at"))
        as_of = self.clock(commit, "as_of")
        if as_of is None:
            return
        watched_items = select_watchlist(commit.read(ITEMS), self.watchlist)
        is_due = isnull("last_updated") | (
            col("fetched_at") >= shift_timestamp("last_updated", self.wait)
        )
        page_load = refresh.prepare_item_page_load(
            commit, spread_over_cores(batch), watched_items, is_due, self.zone
        )
        commit.append(REJECTS, page_load.rejects)
        accepted_pages = reliable_checkpoint(
            throttle_quotes(page_load.pages, PAGE_ORDER, self.wait)
        )
        append_deals(
            commit,
            not_overtaken(page_load.rows.join(accepted_pages, "page_id", "left_semi")),
        )
        refresh.store_page_quotes(commit, accepted_pages)
        refresh.store_signals(commit, self.watchlist, as_of, self.rule)

    def result(self) -> DataFrame:
        return self.store.read(refresh.BUY_SIGNALS)


class RegisterItems(StreamJob):
    """Inserts an item from the first catalog card seen for each new URL, and records its registration once."""

    name = "register_items"
    feed_tables = (SNAPSHOTS,)

    def __init__(self, store: MarketStore, base_url: str = BASE_URL):
        super().__init__(store)
        self.base_url = base_url

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        cards = extract_catalog(batch, self.base_url)
        new_cards = select_new_cards(
            cards, commit.read(ITEMS), "item_url", order=["page_id", "card_pos"]
        )
        registrations = commit.append(REGISTRATIONS, new_cards)
        if registrations.row_count:
            commit.append(ITEMS, registrations.rows)

    def result(self) -> DataFrame:
        return self.store.read(REGISTRATIONS)
