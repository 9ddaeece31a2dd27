"""Streaming job that joins the quotes feed with the deals feed to find quote fills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lotwatch.functions.prices import unit_price
from lotwatch.functions.times import timestamp_literal
from lotwatch.operators.cleaning import parse_poll_quotes
from lotwatch.operators.quote_matching import QUOTE_LIFETIME, match_quote_fills
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.store import Commit
from lotwatch.sources.tables import DEALS, QUOTE_POLLS, Table
from lotwatch.streaming.job import StreamJob
from lotwatch.streaming.quotes import QUOTE_COLUMNS

QUOTE_FILLS = Table(
    "quote_fills",
    {**QUOTE_COLUMNS, "deal_id": "bigint", "wait_seconds": "double"},
    key=("poll_id",),
)

# A common schema for quotes and deals, so they can be unioned into one stream. ``price`` is the unit price.
FILL_BACKLOG = Table(
    "fill_backlog",
    {
        "is_quote": "boolean",
        "id": "bigint",
        "item_url": "string",
        "time": "timestamp",
        "price": "double",
    },
)


class QuoteFills(StreamJob):
    """Matches each quote to the first deal that fills it. Both feeds arrive in event-time order, and either may lag.

    Spark's stream-stream join would pair every quote of an item with every deal in the next hour.
    Instead, a quote is buffered in a backlog until both feeds have passed its hour, then matched
    once. The backlog holds that hour of events, plus any lag between the two feeds.
    """

    name = "quote_fills"
    feed_tables = (QUOTE_POLLS, DEALS)

    def prepare(self, polls: DataFrame, deals: DataFrame) -> DataFrame:
        quotes = parse_poll_quotes(polls).select(
            lit(True), "poll_id", "item_url", "fetched_at", "min_price"
        )
        sales = deals.filter(col("quantity") > 0).select(
            lit(False), "deal_id", "item_url", "deal_ts", unit_price()
        )
        return quotes.union(sales).toDF(*FILL_BACKLOG.columns)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        is_quote = col("is_quote")
        event_time = col("time")
        self.advance_clocks(
            commit,
            batch,
            quotes=when(is_quote, event_time),
            deals=when(~is_quote, event_time),
        )
        max_quote_time = self.clock(commit, "quotes")
        max_deal_time = self.clock(commit, "deals")
        if max_quote_time is None or max_deal_time is None:
            commit.append(FILL_BACKLOG, batch)
            return

        # Every quote before the watermark has arrived, along with its duplicates and all deals that could fill it.
        watermark = min(max_quote_time, max_deal_time - QUOTE_LIFETIME)
        is_pending = event_time >= timestamp_literal(watermark)
        events = batch.unionByName(commit.read(FILL_BACKLOG))
        # A micro-batch has no predicate pushdown, so each use rescans both feeds. Checkpoint the reused rows once.
        checkpointed = reliable_checkpoint(events.filter(is_quote | is_pending))
        commit.append(
            QUOTE_FILLS, _match_due_quotes(checkpointed.filter(~is_pending), events)
        )
        commit.replace(FILL_BACKLOG, checkpointed.filter(is_pending))

    def flush(self, commit: Commit) -> None:
        backlog = commit.read(FILL_BACKLOG)
        commit.append(QUOTE_FILLS, _match_due_quotes(backlog, backlog))
        commit.clear(FILL_BACKLOG)

    def result(self) -> DataFrame:
        return self.store.read(QUOTE_FILLS)


def _match_due_quotes(due_events: DataFrame, events: DataFrame) -> DataFrame:
    """Match the quotes in ``due_events`` to the deals in ``events`` that fill them."""
    quotes = due_events.filter("is_quote").drop("is_quote").toDF(*QUOTE_COLUMNS)
    deals = (
        events.filter(~col("is_quote"))
        .drop("is_quote")
        .toDF("deal_id", "item_url", "deal_ts", "unit_price")
    )
    return match_quote_fills(quotes, deals)
