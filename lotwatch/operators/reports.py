"""Data profiling reports for the deal and item tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    shiftright,
    struct,
)

from lotwatch.distributed.keyed import selective_join
from lotwatch.distributed.ordered import number_rows
from lotwatch.distributed.quantiles import values_at_ranks
from lotwatch.session import reliable_checkpoint

# Maximum number of URLs to push down as a scan filter. Above this, only the join filters the deals.
MAX_PUSHDOWN_URLS = 1000


def item_deal_history(items: DataFrame, deals: DataFrame, name: str) -> DataFrame:
    """Return all deals for items with this name, newest first. Unsold items get one row with null deal columns."""
    matching_items = items.filter(col("name") == name).select("name", "item_url")
    lots = deals.select("deal_id", "item_url", "deal_ts", "price", "quantity")
    if (
        len(item_rows := matching_items.take(MAX_PUSHDOWN_URLS + 1))
        <= MAX_PUSHDOWN_URLS
    ):
        lots = lots.filter(col("item_url").isin([item.item_url for item in item_rows]))
    # A left join cannot broadcast its left side, so the unsold items are added separately.
    sold = reliable_checkpoint(
        selective_join(lots, matching_items, ["item_url"], spread_by=["deal_id"])
    )
    unsold = matching_items.join(
        sold.select("item_url").distinct(), "item_url", "left_anti"
    )
    return (
        sold.unionByName(unsold, allowMissingColumns=True)
        .orderBy(desc_nulls_last("deal_ts"), "deal_id")
        .select("name", "item_url", "deal_ts", "price", "quantity")
    )


def _aggregate_variant_stats(deals: DataFrame) -> DataFrame:
    """Compute the distinct color count and highest upgrade level per item and stored name."""
    return deals.groupBy("item_url", "name").agg(
        count_distinct("row_color").alias("color_count"),
        F.max("enchant_level").alias("max_enchant"),
    )


def multi_color_items(deals: DataFrame, min_colors: int = 2) -> DataFrame:
    """Return items sold in at least ``min_colors`` rarity colors."""
    return (
        _aggregate_variant_stats(deals)
        .filter(col("color_count") >= min_colors)
        .drop("max_enchant")
    )


def enchanted_items(deals: DataFrame) -> DataFrame:
    """Return items sold with an upgrade, along with their highest level."""
    return _aggregate_variant_stats(deals.filter(col("enchant_level") > 1)).drop(
        "color_count"
    )


def rare_items(deals: DataFrame) -> DataFrame:
    """Return multi-color items, then upgraded items, each by descending ``value``, in one pass over the deals."""
    metrics = create_map(
        lit("MultiColor"), "color_count", lit("HighEnchant"), "max_enchant"
    )
    return (
        _aggregate_variant_stats(deals)
        .select("item_url", "name", explode(metrics).alias("item_type", "value"))
        .filter(col("value") > 1)
        .select("item_type", "item_url", "name", "value")
        .orderBy(desc("item_type"), desc("value"), asc_nulls_first("name"), "item_url")
    )


def color_counts(deals: DataFrame) -> DataFrame:
    """Count deals per stored color, most frequent first."""
    counts = (
        deals.filter(isnotnull("row_color"))
        .groupBy("row_color")
        .agg(count("*").alias("deal_count"))
    )
    return counts.orderBy(desc("deal_count"), "row_color")


def tier_coverage(tiers: DataFrame, deals: DataFrame) -> DataFrame:
    """Add deal and distinct item counts to each rarity tier, matching on the exact stored color."""
    usage = deals.groupBy("row_color").agg(
        count("*").alias("deal_count"), count_distinct("item_url").alias("item_count")
    )
    count_columns = ["deal_count", "item_count"]
    return (
        tiers.join(usage, "row_color", "left")
        .fillna(0, count_columns)
        .select(*tiers.columns, *count_columns)
    )


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``null_count``, which is null for an empty table."""
    profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            F.sum(isnull(column).cast("bigint")).alias("null_count"),
            count("*").alias("total_rows"),
        )
        for column in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def upper_median(items: DataFrame, column: str = "min_price") -> DataFrame:
    """Return one row with the upper ``median`` of ``column``. Nulls are included and sort first."""
    null_sentinel = lit(-math.inf)
    values = items.select(coalesce(column, null_sentinel).alias("value"))
    ranks = {"median": lambda size: shiftright(size, 1) + 1}
    median = values_at_ranks(values, [], "value", ranks, size_as="size", hot=True)
    return median.agg(nullif(F.max("median"), null_sentinel).alias("median"))


def count_cheapest_items(items: DataFrame, column: str = "min_price") -> DataFrame:
    """Return one row with ``cheapest_count``, the number of items tied for the lowest value of ``column``."""
    counts = items.groupBy(column).count()
    return counts.agg(coalesce(min_by("count", column), lit(0)).alias("cheapest_count"))


def catalog_stats(items: DataFrame) -> DataFrame:
    """Return one row of price and liquidity summary statistics across all items."""
    summary = items.agg(
        F.min("liquidity").alias("min_liquidity"),
        F.max("liquidity").alias("max_liquidity"),
        F.min("min_price").alias("lowest_price"),
        F.max("min_price").alias("highest_price"),
        avg("min_price").alias("mean_price"),
    )
    return summary.withColumns(
        {
            "median_price": upper_median(items).scalar(),
            "cheapest_count": count_cheapest_items(items).scalar(),
        }
    )


def rank_by_liquidity(items: DataFrame) -> DataFrame:
    """Rank items from slowest- to fastest-selling, with null liquidity last, and sort by that ``position``."""
    ranked = number_rows(items, [desc_nulls_last("liquidity"), "item_url"], "position")
    return ranked.select("position", *items.columns).orderBy("position")
