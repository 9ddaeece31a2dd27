"""Queries for store setup and maintenance."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lotwatch.distributed.keyed import sparse_left_join
from lotwatch.operators import items
from lotwatch.operators import upkeep as rules
from lotwatch.operators.reports import tier_coverage
from lotwatch.plans import setup, upkeep
from lotwatch.queries.context import AS_OF, create_scratch_store, source
from lotwatch.sources.tables import (
    COLOR_TIERS,
    DEALS,
    ITEMS,
    PRICE_LOG,
    QUARANTINED_ITEMS,
    SALE_KEY,
)


def _join_deal_annotations(deals: DataFrame, notes: DataFrame) -> DataFrame:
    return sparse_left_join(deals.select(*DEALS.columns), notes, ["deal_id"])


def init_market_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a new store twice to exercise idempotency, and return its tables' columns and sizes."""
    store = create_scratch_store(spark, data_dir)
    setup.init_market_store(store, data_dir)
    setup.init_market_store(store, data_dir)
    return setup.describe_tables(store)


def run_store_upkeep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run routine maintenance and return the number of rows affected by each step."""
    counts = upkeep.run_store_upkeep(
        create_scratch_store(spark, data_dir, DEALS, ITEMS, PRICE_LOG), as_of
    )
    return spark.createDataFrame(
        pa.table({"measure": list(counts), "row_count": list(counts.values())})
    )


def deduplicate_deals(
    spark: SparkSession, data_dir: str, key: Sequence[str] = SALE_KEY
) -> DataFrame:
    """Deduplicate the deal table on ``key`` and return it with the number of duplicates removed per sale."""
    deduplicated, edits = upkeep.deduplicate_deals(
        create_scratch_store(spark, data_dir, DEALS), key=key
    )
    duplicate_counts = edits.groupBy(col("keep_id").alias("deal_id")).agg(
        count("*").alias("removed_copies")
    )
    return _join_deal_annotations(deduplicated, duplicate_counts).fillna(
        0, "removed_copies"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview deduplication by listing groups of duplicate sales and whether their rows differ."""
    return rules.duplicate_groups(source(spark, data_dir, DEALS))


def backfill_deal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deal names from the item table and return the deal table."""
    return upkeep.backfill_deal_names(
        create_scratch_store(spark, data_dir, DEALS, ITEMS)
    ).rows.select(*DEALS.columns)


def repair_row_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip CSS syntax from stored colors and return the deal table with changed rows flagged."""
    repaired, edits = upkeep.repair_row_colors(
        create_scratch_store(spark, data_dir, DEALS)
    )
    return _join_deal_annotations(
        repaired, edits.select("deal_id", lit(True).alias("changed"))
    ).fillna(False, "changed")


def quarantine_bad_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid deals and return them with their data quality flags."""
    quarantined = upkeep.quarantine_bad_deals(
        create_scratch_store(spark, data_dir, DEALS, ITEMS)
    )
    return quarantined.rows.select(*DEALS.columns, *rules.DEAL_QUALITY_FLAGS)


def mark_unmeasured_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the item quarantine by returning all items and flagging those whose liquidity was never measured."""
    flagged_items = items.mark_unmeasured_items(source(spark, data_dir, ITEMS))
    return flagged_items.select("item_url", "name", "liquidity", "unmeasured")


def quarantine_unmeasured_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine items with no measured liquidity and return every item with its ``location``."""
    store = create_scratch_store(spark, data_dir, ITEMS)
    active = upkeep.quarantine_unmeasured_items(store).rows.withColumn(
        "location", lit("active")
    )
    return active.unionByName(
        store.read(QUARANTINED_ITEMS).withColumn("location", lit("quarantined"))
    )


def expire_price_log(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: float = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Expire observations more than ``days`` days old and return the retained price log."""
    retained = upkeep.expire_price_log(
        create_scratch_store(spark, data_dir, PRICE_LOG), as_of, days
    )
    return retained.rows.select(*PRICE_LOG.columns)


def rebuild_color_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the rarity tiers and return each tier's deal and item coverage."""
    tiers = upkeep.rebuild_color_tiers(
        create_scratch_store(spark, data_dir), source(spark, data_dir, COLOR_TIERS)
    )
    return tier_coverage(tiers.rows, source(spark, data_dir, DEALS))
