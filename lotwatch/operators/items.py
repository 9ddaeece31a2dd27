"""Queries, updates and upserts for the item table, which holds each item's current state."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from lotwatch.distributed.hot_keys import handle_key_skew
from lotwatch.distributed.keyed import first_per_key, last_per_key, salted_join
from lotwatch.distributed.throttle import throttle
from lotwatch.functions.times import MINUTE, as_utc, elapsed, timestamp_literal
from lotwatch.operators.pages import CARD_ORDER, is_complete_card

REFRESH_INTERVAL = timedelta(minutes=60)


def select_watchlist(
    items: DataFrame, watchlist: DataFrame | Iterable[str]
) -> DataFrame:
    """Select items by exact name match against ``watchlist``, a DataFrame with a ``name`` column or a short list."""
    if not isinstance(watchlist, DataFrame):
        return items.filter(col("name").isin(list(watchlist)))
    names = watchlist.select("name").distinct()
    return salted_join(
        items, names, ["name"], "left_semi", spread_by=["item_url"]
    ).select(*items.columns)


def items_due_for_refresh(
    items: DataFrame, as_of: datetime, wait: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Select items never updated or last updated at least ``wait`` before ``as_of``, and add ``age_minutes``."""
    is_due = isnull("last_updated") | (
        col("last_updated") <= timestamp_literal(as_utc(as_of) - wait)
    )
    return items.filter(is_due).withColumn(
        "age_minutes", elapsed("last_updated", timestamp_literal(as_of), MINUTE)
    )


@handle_key_skew("item_url")
def throttle_quotes(
    quotes: DataFrame,
    order: Sequence[str],
    wait: timedelta = REFRESH_INTERVAL,
    *,
    hot: bool,
) -> DataFrame:
    """Keep each item's first quote by ``order``, then each quote at least ``wait`` after the last one kept."""
    return throttle(quotes, "item_url", order, wait, hot=hot)


def lookup_item_state(keys: DataFrame, items: DataFrame) -> DataFrame:
    """Look up the stored quote and update timestamp by ``item_url``, and add a ``found`` flag."""
    state = items.select(
        "item_url", "min_price", "last_updated", lit(True).alias("found")
    )
    return keys.join(state, "item_url", "left").fillna(False, "found")


def is_after_last_update(timestamp_column: str = "fetched_at") -> Column:
    """Check whether ``timestamp_column`` is non-null and later than the item's last update, if any."""
    return isnotnull(timestamp_column) & (
        isnull("last_updated") | (col(timestamp_column) > col("last_updated"))
    )


def update_item_quotes(
    items: DataFrame,
    quotes: DataFrame,
    order: Sequence[str],
    *,
    values: Sequence[str] = ("min_price",),
    only_newer: bool = True,
) -> DataFrame:
    """Update each item's ``values`` and ``last_updated`` from its latest quote by ``order``, and flag it ``updated``.

    No rows are inserted. With ``only_newer``, a quote applies only if it was fetched after the last update.
    """
    latest_quotes = last_per_key(
        quotes.select("item_url", *order, *values), ["item_url"], order
    )
    updates = latest_quotes.select(
        "item_url",
        struct(col("fetched_at").alias("last_updated"), *values).alias("_quote"),
    )
    should_update = (
        is_after_last_update("_quote.last_updated")
        if only_newer
        else isnotnull("_quote")
    )
    return (
        items.join(updates, "item_url", "left")
        .withColumn("updated", should_update)
        .withColumns(
            _conditional_updates("_quote", [*values, "last_updated"], col("updated"))
        )
        .drop("_quote")
    )


def merge_item_states(items: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert external item states, keeping the latest state per item and preserving existing names.

    ``action`` indicates whether an item was ``inserted``, ``updated`` or ``kept``.
    """
    state_columns = ["last_updated", "min_price", "liquidity"]
    latest_states = states.groupBy("item_url").agg(
        F.max(struct(*state_columns, "name")).alias("_state")
    )
    action = (
        when(isnull("name"), "inserted")
        .when(is_after_last_update("_state.last_updated"), "updated")
        .otherwise("kept")
    )
    return (
        items.join(latest_states, "item_url", "full")
        .withColumn("action", action)
        .withColumns(
            _conditional_updates("_state", state_columns, col("action") != "kept")
        )
        .withColumn("name", coalesce("name", "_state.name"))
        .drop("_state")
    )


def _conditional_updates(
    source_struct: str, columns: Sequence[str], condition: Column
) -> dict[str, Column]:
    return {
        column: when(condition, col(source_struct)[column]).otherwise(col(column))
        for column in columns
    }


def select_new_cards(
    cards: DataFrame, existing: DataFrame, key: str, order: Sequence[str] = CARD_ORDER
) -> DataFrame:
    """Select the first complete card for each ``key`` value not already in ``existing``."""
    first_cards = first_per_key(cards.filter(is_complete_card()), [key], order)
    return first_cards.join(existing.select(key), key, "left_anti")


def is_unmeasured(column: str = "liquidity") -> Column:
    """Check whether an item was never measured. Pass ``last_updated`` to check whether it was never priced."""
    return isnull(column)


def mark_unmeasured_items(items: DataFrame, column: str = "liquidity") -> DataFrame:
    """Add an ``unmeasured`` flag, leaving other columns unchanged."""
    return items.withColumn("unmeasured", is_unmeasured(column))
