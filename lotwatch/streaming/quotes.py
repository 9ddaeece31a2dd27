"""Streaming jobs that consume quote polls with at-least-once delivery."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lotwatch.distributed.keyed import last_per_key, salted_join
from lotwatch.functions.times import MINUTE, shift_timestamp, utc_date
from lotwatch.operators.cleaning import POLL_ORDER, parse_poll_quotes
from lotwatch.operators.deals import with_unit_prices
from lotwatch.operators.items import (
    REFRESH_INTERVAL,
    is_after_last_update,
    throttle_quotes,
)
from lotwatch.operators.price_history import day_prices
from lotwatch.operators.quote_matching import bargain_changes
from lotwatch.operators.signals import BuyRule
from lotwatch.plans.quotes import append_price_log, as_observations
from lotwatch.plans.upkeep import RETENTION_DAYS, expire_observations, is_expired
from lotwatch.session import cached, reliable_checkpoint
from lotwatch.sources.store import Commit, MarketStore
from lotwatch.sources.tables import (
    DEALS,
    ITEMS,
    POLLED_ITEMS,
    QUOTE_POLLS,
    PRICE_LOG_WITH_LINEAGE,
    Table,
)
from lotwatch.streaming.job import StreamJob

QUOTE_COLUMNS = {
    "poll_id": "bigint",
    "item_url": "string",
    "fetched_at": "timestamp",
    "min_price": "double",
}

THROTTLED_QUOTES = Table(
    "throttled_quotes", QUOTE_COLUMNS, key=("poll_id",), day_column="fetched_at"
)
BARGAIN_ALERTS = Table(
    "bargain_alerts", {**QUOTE_COLUMNS, "buy_below": "double"}, key=("poll_id",)
)
ALERT_PRICES = Table(
    "alert_prices",
    {"item_url": "string", "deal_date": "date", "percentile_price": "double"},
)
ITEMS_BELOW_THRESHOLD = Table(
    "items_on_bargain", {"item_url": "string"}, key=("item_url",)
)
THROTTLED_ITEMS = Table(
    "waiting_items", {"item_url": "string", "due_at": "timestamp"}, key=("item_url",)
)


class ThrottleQuotes(StreamJob):
    """Emits at most one quote per item per ``wait`` interval. Polls must arrive in fetch order.

    The state table holds one row for each item that is currently throttled.
    """

    name = "throttle_quotes"
    feed_tables = (QUOTE_POLLS,)

    def __init__(self, store: MarketStore, wait: timedelta = REFRESH_INTERVAL):
        super().__init__(store)
        self.wait = wait

    def prepare(self, polls: DataFrame) -> DataFrame:
        return parse_poll_quotes(polls)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch) as quotes:
            state = commit.read(THROTTLED_ITEMS)
            joined = salted_join(
                quotes, state, ["item_url"], "left", spread_by=["poll_id"]
            )
            due_quotes = joined.filter(
                isnull("due_at") | (col("fetched_at") >= col("due_at"))
            ).drop("due_at")
            emitted = commit.append(
                THROTTLED_QUOTES, throttle_quotes(due_quotes, POLL_ORDER, self.wait)
            )
        if emitted.row_count:
            # Future polls cannot predate the latest emitted quote, so state that expired by then can be evicted.
            new_state = emitted.rows.select(
                "item_url", shift_timestamp("fetched_at", self.wait)
            )
            max_fetched_at = emitted.rows.agg(F.max("fetched_at")).scalar()
            commit.replace(
                THROTTLED_ITEMS,
                state.union(new_state).filter(col("due_at") > max_fetched_at),
            )

    def result(self) -> DataFrame:
        return self.store.read(THROTTLED_QUOTES)


class ItemQuotes(StreamJob):
    """Updates each item's price from its latest quote, even when polls arrive out of order."""

    name = "item_quotes"
    feed_tables = (QUOTE_POLLS,)

    def prepare(self, polls: DataFrame) -> DataFrame:
        return parse_poll_quotes(polls)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        latest_quotes = batch.groupBy("item_url").agg(
            F.max(struct(*POLL_ORDER, "min_price")).alias("quote")
        )
        # On equal timestamps, a quote only replaces a price that came from a poll with a lower ID.
        wins_tie = (col("quote.fetched_at") == col("last_updated")) & (
            col("quote.poll_id") > col("poll_id")
        )
        is_newer = is_after_last_update("quote.fetched_at") | wins_tie
        column_map = {
            "min_price": "quote.min_price",
            "last_updated": "quote.fetched_at",
            "poll_id": "quote.poll_id",
        }
        stale_items = (
            commit.read(POLLED_ITEMS).join(latest_quotes, "item_url").filter(is_newer)
        )
        updated_items = stale_items.withColumns(
            {target: col(source) for target, source in column_map.items()}
        )
        commit.upsert(POLLED_ITEMS, reliable_checkpoint(updated_items.drop("quote")))

    def result(self) -> DataFrame:
        return self.store.read(POLLED_ITEMS)


class PriceLog(StreamJob):
    """Logs deduplicated polls by item name, and expires entries more than ``days`` older than the latest poll."""

    name = "price_log"
    feed_tables = (QUOTE_POLLS,)

    def __init__(self, store: MarketStore, days: float = RETENTION_DAYS):
        super().__init__(store)
        self.retention = timedelta(days=days)

    def prepare(self, polls: DataFrame) -> DataFrame:
        # Polls older than the watermark are past retention, so Spark can evict their state and drop late duplicates.
        watermark_delay = f"{self.retention // MINUTE + 2} minutes"
        return polls.withWatermark("fetched_at", watermark_delay).dropDuplicates(
            POLL_ORDER
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        with cached(batch) as polls:
            self.advance_clocks(commit, polls, clock=col("fetched_at"))
            if as_of := self.clock(commit, "clock"):
                cutoff = as_of - self.retention
                expire_observations(commit, cutoff)
                should_log = (
                    isnotnull("name") & isnotnull("price") & ~is_expired(cutoff)
                )
                observations = as_observations(polls, commit.read(ITEMS)).filter(
                    should_log
                )
                append_price_log(commit, observations, as_of, ["poll_id"])

    def result(self) -> DataFrame:
        """Return the price log, with ``source`` and ``source_id`` tracing each row to a poll or stored observation."""
        source = when(isnull("poll_id"), "stored").otherwise("poll").alias("source")
        source_id = coalesce("poll_id", "obs_id").alias("source_id")
        return self.store.read(PRICE_LOG_WITH_LINEAGE).select(
            source, source_id, "name", "price", "observed_at"
        )


class BargainAlerts(StreamJob):
    """Raises an alert when an item's quote drops below the buy threshold of the previous UTC day.

    Polls must arrive in fetch order. Further alerts for the item are suppressed until one of its
    quotes no longer qualifies as a bargain.
    """

    name = "bargain_alerts"
    feed_tables = (QUOTE_POLLS,)

    def __init__(self, store: MarketStore, rule: BuyRule = BuyRule()):
        super().__init__(store)
        self.rule = rule

    def prepare(self, polls: DataFrame) -> DataFrame:
        return parse_poll_quotes(polls).filter(col("min_price") > 0)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        state = commit.read(ITEMS_BELOW_THRESHOLD)
        changes = reliable_checkpoint(
            bargain_changes(batch, self._day_prices(batch, commit), state, self.rule)
        )
        commit.append(BARGAIN_ALERTS, changes.filter("bargain"))

        latest_changes = last_per_key(
            changes.select("item_url", *POLL_ORDER, "bargain"), ["item_url"], POLL_ORDER
        )
        updated_state = state.join(latest_changes, "item_url", "full").filter(
            coalesce("bargain", lit(True))
        )
        commit.replace(ITEMS_BELOW_THRESHOLD, updated_state)

    def result(self) -> DataFrame:
        return self.store.read(BARGAIN_ALERTS)

    def _day_prices(self, batch: DataFrame, commit: Commit) -> DataFrame:
        """Return daily percentile prices for the batch's lookback dates, reading each day's deals only once."""
        previous_date = date_sub(utc_date("fetched_at"), 1)
        note_key = f"{self.name}.last_priced_day"
        start_date, end_date = batch.agg(
            F.min(previous_date), F.max(previous_date)
        ).first()
        first_unprocessed_date = date.fromordinal(commit.notes.get(note_key, 0) + 1)
        if end_date and end_date >= first_unprocessed_date:
            deals = with_unit_prices(
                commit.read_days(
                    DEALS, max(start_date, first_unprocessed_date), end_date
                )
            )
            new_prices = day_prices(deals, self.rule.percentile).select(
                "item_url", "deal_date", "day_price"
            )
            commit.replace(
                ALERT_PRICES,
                commit.read(ALERT_PRICES)
                .filter(col("deal_date") >= start_date)
                .union(new_prices),
            )
            commit.notes[note_key] = end_date.toordinal()
        return commit.read(ALERT_PRICES)
