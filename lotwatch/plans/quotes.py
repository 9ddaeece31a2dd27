"""Write quotes as each item's current price and as observations in the price log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from lotwatch.distributed.keyed import salted_join, with_new_ids
from lotwatch.functions.prices import parse_price_strict
from lotwatch.functions.times import timestamp_literal
from lotwatch.operators import items as item_rules
from lotwatch.operators.cleaning import POLL_ORDER, parse_poll_quotes, with_parsed
from lotwatch.operators.pages import extract_quotes, parse_item_pages
from lotwatch.plans.edits import store_items
from lotwatch.plans.rejects import REJECTS, rejected
from lotwatch.session import cached
from lotwatch.sources.store import Commit, MarketStore, WriteResult
from lotwatch.sources.tables import ITEMS, PRICE_LOG, PRICE_LOG_WITH_LINEAGE


def update_item_quotes(store: MarketStore, polls: DataFrame) -> DataFrame:
    """Update each item with its latest polled price. Returns the item table with changed items flagged ``updated``."""
    with store.commit() as commit:
        items = item_rules.update_item_quotes(
            commit.read(ITEMS), parse_poll_quotes(polls), POLL_ORDER
        )
        return store_items(commit, items)


def as_observations(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Add the price log columns to quotes. The item ``name`` and strictly parsed ``price`` are null if unavailable."""
    parsed = with_parsed(
        quotes, price=parse_price_strict(col("quote_text")).cast("double")
    )
    enriched = salted_join(
        parsed,
        items.select("item_url", "name"),
        ["item_url"],
        "left",
        spread_by=["fetched_at"],
    )
    return enriched.withColumn("observed_at", col("fetched_at"))


def append_price_log(
    commit: Commit, observations: DataFrame, as_of: datetime, unique_key: Sequence[str]
) -> WriteResult:
    """Append observations with new ids. A missing ``observed_at`` defaults to ``as_of``, the run timestamp."""
    ts_columns = [col("observed_at")] if "observed_at" in observations.columns else []
    timestamped = observations.withColumn(
        "observed_at", coalesce(*ts_columns, timestamp_literal(as_of))
    )
    return commit.append(
        PRICE_LOG_WITH_LINEAGE,
        with_new_ids(timestamped, "obs_id", commit.last_id(PRICE_LOG), unique_key),
    )


def log_quote_prices(
    store: MarketStore, snapshots: DataFrame, as_of: datetime
) -> WriteResult:
    """Log the cheapest listing of every item page that has not been logged yet."""
    reject_reason = when(isnull("price"), "inexact_quote").when(
        isnull("name"), "unknown_item"
    )
    quotes = extract_quotes(parse_item_pages(snapshots, with_history=False))
    with store.commit() as commit, cached(quotes):
        observations = as_observations(quotes, commit.read(ITEMS))
        commit.append_missing(
            REJECTS, rejected(observations, reject_reason, ["quote_text"])
        )
        logged_page_ids = commit.read(PRICE_LOG_WITH_LINEAGE).select("page_id")
        new_observations = observations.filter(reject_reason.isNull()).join(
            logged_page_ids, "page_id", "left_anti"
        )
        return append_price_log(commit, new_observations, as_of, ["page_id"])
