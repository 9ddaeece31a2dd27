"""Maintenance transformations for stored tables. These compute the changes; ``plans.upkeep`` writes them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
)

from lotwatch.distributed.keyed import salted_join, selective_join
from lotwatch.distributed.ordered import number_rows
from lotwatch.functions.colors import repaired_color
from lotwatch.operators.deals import has_placeholder_time
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.tables import SALE_KEY

DEAL_QUALITY_FLAGS = ("placeholder_time", "bad_price", "bad_quantity", "unknown_item")


def repair_row_colors(deals: DataFrame) -> DataFrame:
    """Strip leftover CSS syntax from ``row_color`` and flag the deals that ``changed``."""
    repaired = repaired_color(col("row_color"))
    return deals.withColumns(
        {"row_color": repaired, "changed": repaired != col("row_color")}
    )


def find_duplicate_deals(
    deals: DataFrame, key_columns: Sequence[str] = SALE_KEY
) -> DataFrame:
    """Return ``deal_id, deal_ts`` of each duplicate on ``key_columns``, with its group's lowest id as ``keep_id``.

    The lowest-id deal is excluded. Only the key columns are read, and only duplicated keys are joined back.
    """
    sales = deals.select("deal_id", "deal_ts", struct(*key_columns).alias("sale"))
    groups = sales.groupBy("sale").agg(
        F.min("deal_id").alias("keep_id"), count("*").alias("copies")
    )
    duplicate_keys = reliable_checkpoint(
        groups.filter(col("copies") > 1).drop("copies")
    )
    duplicates = selective_join(sales, duplicate_keys, ["sale"], spread_by=["deal_id"])
    return duplicates.filter(col("deal_id") != col("keep_id")).drop("sale")


def duplicate_groups(deals: DataFrame) -> DataFrame:
    """Return duplicated sales. ``variants`` above 1 means the duplicates differ in quantity, level or color."""
    return (
        deals.groupBy(*SALE_KEY, "quantity", "enchant_level", "row_color")
        .agg(F.min("deal_id").alias("keep_id"), count("*").alias("copies"))
        .groupBy(*SALE_KEY)
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        .filter(col("copies") > 1)
        .select("keep_id", *SALE_KEY, "copies", "variants")
    )


def backfill_deal_names(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Set each deal's name from ``items`` (null if unmatched) and flag updated rows with ``name_changed``."""
    item_names = items.select("item_url", col("name").alias("_item_name"))
    joined = salted_join(deals, item_names, ["item_url"], "left", spread_by=["deal_id"])
    new_name = col("_item_name")
    updated = joined.withColumns(
        {"name": new_name, "name_changed": ~new_name.eqNullSafe(col("name"))}
    )
    return updated.select(*deals.columns, "name_changed")


def flag_bad_deals(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Add a boolean column for each of ``DEAL_QUALITY_FLAGS``, and set ``faulty`` if any of them is true."""
    known_items = items.select("item_url", lit(True).alias("_known"))
    checks = (
        has_placeholder_time(),
        col("price") <= 0,
        col("quantity") <= 0,
        isnull("_known"),
    )
    return (
        salted_join(deals, known_items, ["item_url"], "left", spread_by=["deal_id"])
        .select(
            *deals.columns,
            *(
                check.alias(flag)
                for flag, check in zip(DEAL_QUALITY_FLAGS, checks, strict=True)
            )
        )
        .withColumn("faulty", greatest(*DEAL_QUALITY_FLAGS))
    )


def renumber_color_tiers(tiers: DataFrame) -> DataFrame:
    """Reassign ``tier_id`` sequentially from 1, ordered by ``sort_order`` with nulls last."""
    numbered = number_rows(tiers, [asc_nulls_last("sort_order"), "tier_id"], "_number")
    return numbered.withColumn("tier_id", col("_number")).select(*tiers.columns)
