"""Price statistics by item variant and lot size, and price outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from lotwatch.distributed.hot_keys import handle_key_skew
from lotwatch.distributed.keyed import salted_join
from lotwatch.distributed.quantiles import (
    nearest_rank,
    values_at_ranks,
    with_values_at_ranks,
)
from lotwatch.functions.colors import normalize_color
from lotwatch.functions.times import utc_date
from lotwatch.operators.deals import filter_paid_deals

MEDIAN = {"median_price": nearest_rank(0.5)}


def with_variant(deals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the rarity ``tier`` (0 for colors missing from ``tiers``) and the 1-based upgrade ``level``."""
    tier_lookup = tiers.groupBy(col("row_color").alias("_color")).agg(
        F.min("sort_order").alias("tier")
    )
    normalized = deals.withColumn("_color", normalize_color(col("row_color")))
    return (
        salted_join(
            normalized, tier_lookup, ["_color"], "left", spread_by=["item_url", "price"]
        )
        .fillna(0, "tier")
        .withColumn("level", greatest("enchant_level", lit(1)))
        .drop("_color")
    )


@handle_key_skew("item_url")
def variant_price_guide(deals: DataFrame, tiers: DataFrame, *, hot: bool) -> DataFrame:
    """Compute prices per item, tier and level. ``premium`` is relative to the item's lowest known tier and level."""
    variants = values_at_ranks(
        with_variant(filter_paid_deals(deals), tiers),
        ["item_url", "tier", "level"],
        "unit_price",
        MEDIAN | {"p90_price": nearest_rank(0.9)},
        size_as="deal_count",
        hot=hot,
    )
    known_variant = when(col("tier") > 0, struct("tier", "level", "median_price"))
    base_variant = F.min(known_variant).over(Window.partitionBy("item_url"))
    return variants.withColumn(
        "premium", try_divide("median_price", base_variant["median_price"])
    )


@handle_key_skew("item_url")
def lot_size_discounts(deals: DataFrame, *, hot: bool) -> DataFrame:
    """Compute the mean ratio of the daily median unit price to that of single-unit lots, per item and lot size."""
    dated_deals = filter_paid_deals(deals).withColumn("deal_date", utc_date("deal_ts"))
    day_keys = ["item_url", "deal_date"]
    day_prices = values_at_ranks(
        dated_deals,
        [*day_keys, "quantity"],
        "unit_price",
        MEDIAN,
        size_as="deals",
        hot=hot,
    )
    base_price = F.max(when(col("quantity") == 1, col("median_price"))).over(
        Window.partitionBy(*day_keys)
    )
    return (
        day_prices.withColumn("ratio", try_divide("median_price", base_price))
        .filter((col("quantity") > 1) & isnotnull("ratio"))
        .groupBy("item_url", "quantity")
        .agg(
            count("*").alias("days"),
            F.sum("deals").alias("deal_count"),
            avg("ratio").alias("price_ratio"),
        )
    )


@handle_key_skew("item_url")
def price_outliers(
    deals: DataFrame, factor: float = 5, min_peers: int = 5, *, hot: bool
) -> DataFrame:
    """Return deals priced more than ``factor`` times above or below the daily median for the same item variant."""
    keys = ["item_url", "deal_date", "enchant_level", "row_color"]
    dated_deals = filter_paid_deals(deals).withColumn("deal_date", utc_date("deal_ts"))
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        with_values_at_ranks(
            dated_deals,
            keys,
            "unit_price",
            MEDIAN,
            size_as="peer_count",
            row_id="deal_id",
            hot=hot,
        )
        .select(
            "deal_id",
            "item_url",
            "deal_ts",
            price,
            median,
            "peer_count",
            direction.alias("direction"),
        )
        .filter((col("peer_count") >= min_peers) & isnotnull("direction"))
    )
