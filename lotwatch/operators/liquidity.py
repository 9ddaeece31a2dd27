"""Item liquidity, measured as the age in hours of the oldest sale on one history page. Lower means faster sales."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    when,
)

from lotwatch.distributed.hot_keys import colocate_by_key, handle_key_skew
from lotwatch.distributed.keyed import last_per_key
from lotwatch.distributed.quantiles import values_at_ranks
from lotwatch.functions.labels import parse_label_time
from lotwatch.functions.times import HOUR, elapsed, timestamp_literal, period_number
from lotwatch.sources.tables import SALE_KEY

# The liquidity cap for items that rarely sell, and the number of sales on a full history page.
MAX_LIQUIDITY_HOURS = 24.0
PAGE_LENGTH = 200


def liquidity_hours(oldest_sale_ts: Column | str, measured_at: Column | str) -> Column:
    """Return the capped hours from ``oldest_sale_ts`` to ``measured_at``. A null timestamp yields the cap."""
    return least(elapsed(oldest_sale_ts, measured_at, HOUR), lit(MAX_LIQUIDITY_HOURS))


def item_liquidity(
    items: DataFrame, history: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Compute each item's liquidity from the last row with a valid timestamp in its latest page visit."""
    visits = (
        history.withColumn("deal_ts", parse_label_time(col("label_text"), time_zone))
        .groupBy("item_url", col("fetched_at").alias("measured_at"))
        .agg(
            count("deal_ts").alias("deal_rows"),
            max_by("deal_ts", when(isnotnull("deal_ts"), col("row_id"))).alias("reach"),
        )
    )
    return (
        items.select("item_url")
        .join(last_per_key(visits, ["item_url"], ["measured_at"]), "item_url", "left")
        .fillna(0, "deal_rows")
        .select(
            "item_url",
            "measured_at",
            "deal_rows",
            liquidity_hours("reach", "measured_at").alias("liquidity"),
        )
    )


@handle_key_skew("item_url", summarises=True)
def liquidity_from_deals(
    items: DataFrame,
    deals: DataFrame,
    as_of: datetime,
    depth: int = PAGE_LENGTH,
    *,
    hot: bool
) -> DataFrame:
    """Compute each item's liquidity from its ``depth``-th most recent distinct stored sale."""
    sales = (
        colocate_by_key(
            deals.filter(col("deal_ts") <= timestamp_literal(as_of)), "item_url", hot
        )
        .select(*SALE_KEY)
        .distinct()
    )
    cutoff_timestamps = values_at_ranks(
        sales,
        ["item_url"],
        "deal_ts",
        {"reach_ts": lambda sale_count: greatest(sale_count - depth + 1, lit(1))},
        size_as="sale_count",
        hot=hot,
        band=lambda timestamp: period_number(timestamp, HOUR),
    )
    return (
        items.select("item_url")
        .join(cutoff_timestamps, "item_url", "left")
        .fillna(0, "sale_count")
        .withColumn("liquidity", liquidity_hours("reach_ts", timestamp_literal(as_of)))
    )
