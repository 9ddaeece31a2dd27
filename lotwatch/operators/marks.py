"""Identify new deals for incremental loads. An item's watermark is the timestamp of its latest stored deal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from lotwatch.distributed.hot_keys import handle_key_skew
from lotwatch.distributed.keyed import first_per_key, salted_join, selective_join
from lotwatch.distributed.ordered import RunningAggregate, with_running_aggregates
from lotwatch.operators.pages import PAGE_ORDER, ROW_ORDER
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.tables import SALE_KEY


def compute_item_watermarks(deals: DataFrame) -> DataFrame:
    """Return each item's latest deal timestamp as ``item_mark``."""
    return deals.groupBy("item_url").agg(F.max("deal_ts").alias("item_mark"))


def is_at_or_after_watermark(watermark_column: str) -> Column:
    """Check whether a deal is at or after the watermark. Always true when the watermark is null."""
    return isnull(watermark_column) | (col("deal_ts") >= col(watermark_column))


def new_deals_since_mark(incoming: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare timestamped history rows with their item's watermark and the table-wide watermark."""
    watermarks = compute_item_watermarks(deals)
    return (
        salted_join(incoming, watermarks, ["item_url"], "left", spread_by=["row_id"])
        .withColumn("global_mark", deals.agg(F.max("deal_ts")).scalar())
        .withColumns(
            {
                "new_for_item": is_at_or_after_watermark("item_mark"),
                "new_for_table": is_at_or_after_watermark("global_mark"),
            }
        )
    )


def get_sales_at_watermarks(deals: DataFrame) -> DataFrame:
    """Return the distinct sales exactly at their item's watermark, the only stored deals an incremental load needs."""
    watermarks = reliable_checkpoint(
        compute_item_watermarks(deals).withColumnRenamed("item_mark", "deal_ts")
    )
    return selective_join(
        deals.select(*SALE_KEY),
        watermarks,
        watermarks.columns,
        "left_semi",
        spread_by=["price"],
    ).distinct()


def select_new_deals(rows: DataFrame, watermark_sales: DataFrame) -> DataFrame:
    """Select the first occurrence of each sale not already stored. Expects rows at or after their watermark."""
    return first_per_key(rows, SALE_KEY, ROW_ORDER).join(
        watermark_sales, SALE_KEY, "left_anti"
    )


@handle_key_skew("item_url")
def not_overtaken(rows: DataFrame, *, hot: bool) -> DataFrame:
    """Filter to history rows at or after the running watermark set by the item's earlier pages.

    A page's latest sale is either already stored or appended, so the watermark is a running maximum.
    Rows within a page are processed oldest first, so none advances the watermark past another row of that page.
    """
    page_watermark = {"page_mark": RunningAggregate(F.max, col("deal_ts"))}
    rows_with_watermark = with_running_aggregates(
        rows, ["item_url"], [*PAGE_ORDER, "deal_ts"], page_watermark, hot=hot
    )
    return rows_with_watermark.filter(is_at_or_after_watermark("page_mark")).drop(
        "page_mark"
    )
