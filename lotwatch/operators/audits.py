"""Data quality audits for scraped data: coverage gaps, data loss, renamed items and parse failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    unix_seconds,
    when,
)

from lotwatch.distributed.components import connected_components
from lotwatch.distributed.hot_keys import colocate_by_key, handle_key_skew
from lotwatch.distributed.keyed import last_per_key, salted_join, with_group_aggregates
from lotwatch.distributed.ordered import RunningAggregate, with_running_aggregates
from lotwatch.functions.text import loose_name
from lotwatch.functions.times import hour_start
from lotwatch.operators.cleaning import shown_deals, parse_history_timestamps
from lotwatch.operators.marks import is_at_or_after_watermark
from lotwatch.operators.pages import (
    CARD_ORDER,
    decode_page_lines,
    is_complete_card,
    page_reject_reason,
    is_first_page_line,
)
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.tables import SALE_KEY

# Identifies the history rows from a single page load.
VISIT_KEY = ["item_url", "fetched_at"]


def audit_mark_losses(history: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count each item's scraped sales and how many would pass a per-item watermark and a table-wide watermark.

    Assumes visits are loaded sequentially in fetch order. A visit's latest deal is either stored
    or below the watermark, so the watermark is a running maximum over earlier visits.
    """
    scraped_deals = shown_deals(history, zone)
    showings = reliable_checkpoint(
        scraped_deals.groupBy(*VISIT_KEY, "deal_ts", "price").agg(
            count("*").alias("rows")
        )
    )
    visits = _visits_with_item_watermarks(showings)
    table_watermark = {"table_mark": RunningAggregate(F.max, col("newest"))}
    visits = with_running_aggregates(
        visits, [], ["fetched_at", "item_url"], table_watermark, hot=True
    )
    return (
        salted_join(
            showings, visits, VISIT_KEY, "inner", spread_by=["deal_ts", "price"]
        )
        .groupBy(*SALE_KEY)
        .agg(
            bool_or(is_at_or_after_watermark("item_mark")).alias("kept_by_item_rule"),
            F.sum(
                when(is_at_or_after_watermark("table_mark"), col("rows")).otherwise(0)
            ).alias("table_rule_rows"),
        )
        .groupBy("item_url")
        .agg(
            count("*").alias("seen_deals"),
            count_if("kept_by_item_rule").alias("item_rule_deals"),
            count_if(col("table_rule_rows") > 0).alias("table_rule_deals"),
            F.sum("table_rule_rows").alias("table_rule_rows"),
        )
    )


@handle_key_skew("item_url")
def _visits_with_item_watermarks(showings: DataFrame, *, hot: bool) -> DataFrame:
    visits = showings.groupBy(*VISIT_KEY).agg(F.max("deal_ts").alias("newest"))
    item_watermark = {"item_mark": RunningAggregate(F.max, col("newest"))}
    return with_running_aggregates(
        visits, ["item_url"], ["fetched_at"], item_watermark, hot=hot
    )


@handle_key_skew("item_url")
def history_coverage_gaps(
    history: DataFrame, zone: str = "UTC", *, hot: bool
) -> DataFrame:
    """Find the time ranges between an item's visits that none of its history pages cover."""
    visits = parse_history_timestamps(history, zone).groupBy(*VISIT_KEY)
    intervals = visits.agg(
        F.min("deal_ts").alias("gap_end"), F.max("deal_ts").alias("newest")
    )
    covered_until = {"gap_start": RunningAggregate(F.max, col("newest"))}
    coverage = with_running_aggregates(
        intervals, ["item_url"], ["gap_end", "fetched_at"], covered_until, hot=hot
    )
    gap_seconds = unix_seconds("gap_end") - unix_seconds("gap_start")
    return coverage.filter(gap_seconds > 0).select(
        "item_url", "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
    )


@handle_key_skew("item_url")
def reconcile_history(
    history: DataFrame, deals: DataFrame, zone: str = "UTC", *, hot: bool
) -> DataFrame:
    """Reconcile scraped sales against stored sales for each visited item.

    A scraped sale is ``matched`` if stored, ``lost`` if not stored and older than the watermark, and
    ``pending`` otherwise. A stored sale is ``unconfirmed`` if it falls within the scraped time range
    but is missing from the scraped history.
    """
    is_scraped = col("shown")
    is_stored = col("stored")
    deal_ts = col("deal_ts")
    scraped_sales = shown_deals(history, zone).select(
        *SALE_KEY, lit(True).alias("shown")
    )
    stored_sales = deals.select(*SALE_KEY, lit(False).alias("shown"))
    sales = (
        colocate_by_key(scraped_sales.unionByName(stored_sales), "item_url", hot)
        .groupBy(*SALE_KEY)
        .agg(bool_or(is_scraped).alias("shown"), bool_or(~is_scraped).alias("stored"))
    )
    bounds = {
        "first_shown": F.min(when(is_scraped, deal_ts)),
        "last_shown": F.max(when(is_scraped, deal_ts)),
        "item_mark": F.max(when(is_stored, deal_ts)),
    }
    return (
        with_group_aggregates(
            sales, ["item_url"], bounds, spread_by=["deal_ts", "price"], hot=hot
        )
        .filter(isnotnull("first_shown"))
        .groupBy("item_url")
        .agg(
            count_if(is_scraped & is_stored).alias("matched"),
            count_if(~is_stored & ~is_at_or_after_watermark("item_mark")).alias("lost"),
            count_if(~is_stored & is_at_or_after_watermark("item_mark")).alias(
                "pending"
            ),
            count_if(
                ~is_scraped & deal_ts.between(col("first_shown"), col("last_shown"))
            ).alias("unconfirmed"),
        )
    )


def catalog_changes(cards: DataFrame, items: DataFrame) -> DataFrame:
    """Find ``new``, ``missing`` and ``renamed`` items by comparing the latest complete cards with the item table."""
    latest_cards = last_per_key(
        cards.filter(is_complete_card()).drop("item_id"), ["item_url"], CARD_ORDER
    )
    stored_name = col("stored_name")
    catalog_name = col("catalog_name")
    change_type = (
        when(stored_name.isNull(), "new")
        .when(catalog_name.isNull(), "missing")
        .otherwise("renamed")
    )
    return (
        items.select("item_url", col("name").alias("stored_name"))
        .join(
            latest_cards.select("item_url", col("name").alias("catalog_name")),
            "item_url",
            "full",
        )
        .filter(~stored_name.eqNullSafe(catalog_name))
        .select("item_url", change_type.alias("change"), stored_name, catalog_name)
    )


def scrape_health(pages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute hourly counts of parsed item pages by status and of row parse failures on usable pages."""
    status = when(is_first_page_line(), col("page_status"))
    is_deal_row = isnotnull("row_pos")
    statuses = ("ok", "rate_limited", "no_quote", "no_history")
    return (
        decode_page_lines(pages, page_reject_reason(), zone)
        .groupBy(hour_start("fetched_at").alias("hour_start"))
        .agg(
            *(count_if(status == name).alias(f"{name}_pages") for name in statuses),
            count_distinct(when(status == "ok", col("item_url"))).alias(
                "items_refreshed"
            ),
            count_if(is_deal_row).alias("deal_rows"),
            count_if(is_deal_row & (col("label_status") != "ok")).alias("bad_labels"),
            count_if(is_deal_row & ~col("price_ok")).alias("bad_prices"),
        )
    )


def unmatched_watchlist_names(watchlist: DataFrame, items: DataFrame) -> DataFrame:
    """Find watchlist names that match no item, suggesting a name that differs only in case or whitespace, if any."""
    item_names = items.groupBy("name").agg(count("*").alias("items"))
    unmatched = (
        watchlist.groupBy("name")
        .agg(count("*").alias("listed"))
        .join(item_names, "name", "left_anti")
    )
    suggestions = (
        item_names.withColumn("loose", loose_name(col("name")))
        .groupBy("loose")
        .agg(F.sum("items").alias("near_items"), F.min("name").alias("suggestion"))
    )
    normalized = unmatched.withColumn("loose", loose_name(col("name")))
    return (
        salted_join(normalized, suggestions, ["loose"], "left", spread_by=["name"])
        .fillna(0, "near_items")
        .drop("loose")
    )


def item_identity_groups(item_names: DataFrame) -> DataFrame:
    """Group URLs into connected components linked by shared names, given rows of ``item_url`` and ``name``."""
    pairs = reliable_checkpoint(
        item_names.select("item_url", nullif("name", lit("")).alias("name")).distinct()
    )
    named_pairs = pairs.filter(isnotnull("name"))

    # Link each URL to the smallest URL with the same name, so only one edge per URL and name is needed.
    representatives = named_pairs.groupBy("name").agg(F.min("item_url").alias("owner"))
    edges = salted_join(
        named_pairs, representatives, ["name"], "inner", spread_by=["item_url"]
    ).select("item_url", "owner")
    roots = connected_components(edges).withColumnRenamed("node", "item_url")

    # Each name belongs to exactly one group, so it can be counted once at its representative URL.
    members = (
        pairs.select("item_url", lit(0).alias("names"))
        .unionByName(
            representatives.select(
                col("owner").alias("item_url"), lit(1).alias("names")
            )
        )
        .groupBy("item_url")
        .agg(F.sum("names").alias("names"))
        .join(roots, "item_url", "left")
        .withColumn("group_url", coalesce("root", "item_url"))
    )
    group_sizes = {"group_items": count("*"), "group_names": F.sum("names")}
    grouped = with_group_aggregates(
        members, ["group_url"], group_sizes, spread_by=["item_url"], hot=True
    )
    return grouped.select("item_url", "group_url", "group_items", "group_names")
