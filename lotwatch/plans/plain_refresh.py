"""Refresh job that loads only plain deals (single-unit sales without upgrades) and measures liquidity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from lotwatch.distributed.keyed import with_new_ids
from lotwatch.functions.labels import parse_plain_label_time
from lotwatch.functions.prices import (
    parse_decimal,
    normalize_number_text,
    parse_price_strict,
)
from lotwatch.operators.cleaning import PLAIN_DEAL_VALUES
from lotwatch.operators.items import update_item_quotes
from lotwatch.operators.liquidity import liquidity_hours
from lotwatch.operators.pages import PAGE_ORDER, page_reject_reason, parse_item_pages
from lotwatch.plans.edits import store_items
from lotwatch.plans.rejects import REJECTS, rejected
from lotwatch.session import cached
from lotwatch.sources.store import MarketStore
from lotwatch.sources.tables import DEALS, ITEMS, DEALS_WITH_LINEAGE


def parse_plain_pages(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse item pages strictly into plain ``deals``, ``min_price``, ``liquidity`` and a reject reason (``fault``)."""

    def parse_history_row(row: Column) -> Column:
        deal_ts = parse_plain_label_time(row.label_text, zone)
        number_text = normalize_number_text(row.price_text)
        return struct(deal_ts.alias("deal_ts"), number_text.alias("number"))

    def parse_row_price(row: Column) -> Column:
        return struct(
            row.deal_ts.alias("deal_ts"),
            parse_decimal(row.number).cast("double").alias("price"),
        )

    plain_rows = F.filter(
        transform("history", parse_history_row), lambda row: row.deal_ts.isNotNull()
    )
    reject_reason = (
        when(page_reject_reason().isNotNull(), page_reject_reason())
        .when(isnull("min_price"), "inexact_quote")
        .when(exists("deals", lambda deal: deal.price.isNull()), "inexact_price")
    )
    last_deal_on_page = try_element_at("deals", lit(-1))
    return (
        parse_item_pages(snapshots)
        .withColumns(
            {
                "deals": transform(plain_rows, parse_row_price),
                "min_price": parse_price_strict(col("quote_text")).cast("double"),
            }
        )
        .withColumns(
            {
                "fault": reject_reason,
                "liquidity": liquidity_hours(last_deal_on_page.deal_ts, "fetched_at"),
            }
        )
        .drop("history")
    )


def refresh_with_liquidity(
    store: MarketStore, snapshots: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Append all plain deals from valid pages, and update each item's quote and liquidity from its latest valid page.

    A single unparseable price rejects the whole page. Deals are neither filtered by age nor
    deduplicated, so overlapping pages leave duplicates for ``deduplicate_deals``. Returns the item
    table with an ``appended_deals`` count.
    """
    with store.commit() as commit, cached(parse_plain_pages(snapshots, zone)) as pages:
        commit.append_missing(REJECTS, rejected(pages, col("fault"), ["quote_text"]))
        valid_pages = pages.filter(isnull("fault"))
        deals = (
            valid_pages.select(
                "item_url", "page_id", posexplode("deals").alias("position", "deal")
            )
            .select("item_url", "page_id", "position", "deal.*")
            .withColumns(
                {column: lit(value) for column, value in PLAIN_DEAL_VALUES.items()}
            )
        )
        deals_with_ids = with_new_ids(
            deals, "deal_id", commit.last_id(DEALS), ["page_id", "position"]
        )
        appended = commit.append(DEALS_WITH_LINEAGE, deals_with_ids)

        update_columns = ["min_price", "liquidity"]
        updated = update_item_quotes(
            commit.read(ITEMS),
            valid_pages,
            PAGE_ORDER,
            values=update_columns,
            only_newer=False,
        )
        items = store_items(commit, updated).drop("updated")

    deal_counts = appended.rows.groupBy("item_url").agg(
        count("*").alias("appended_deals")
    )
    return items.join(deal_counts, "item_url", "left").fillna(0, "appended_deals")
