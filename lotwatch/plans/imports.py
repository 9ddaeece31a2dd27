"""Import external data: legacy deal tables, item table exports and JSON page snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotwatch.distributed.keyed import with_new_ids
from lotwatch.functions.times import utc_date
from lotwatch.operators.cleaning import parse_item_export
from lotwatch.operators.deals import deduplicate_sales
from lotwatch.operators.items import merge_item_states
from lotwatch.operators.upkeep import backfill_deal_names
from lotwatch.plans.edits import store_items
from lotwatch.session import cached
from lotwatch.sources.snapshots import parse_snapshot_lines
from lotwatch.sources.store import MarketStore, WriteResult
from lotwatch.sources.tables import (
    DEALS,
    ITEM_EXPORT,
    ITEMS,
    SALE_KEY,
    SNAPSHOTS,
    DEALS_WITH_LINEAGE,
    Table,
)

IMPORTED_ITEMS = Table(
    "imported_items",
    {**ITEMS.columns, "unmeasured": "boolean"},
    required=ITEMS.required,
)
REJECTED_EXPORT_ROWS = ITEM_EXPORT.like("rejected_export_rows", status="string")
MALFORMED_LINES = Table(
    "damaged_snapshot_lines", {"line": "string"}, key=("line",), file_format="text"
)


def migrate_legacy_deals(store: MarketStore, legacy_deals: DataFrame) -> WriteResult:
    """Append the legacy sales that are not yet stored, assigning new ids and backfilling item names.

    The original id is preserved as ``legacy_id``. The migration is idempotent.
    """
    first_day, last_day = legacy_deals.agg(
        utc_date(F.min("deal_ts")), utc_date(F.max("deal_ts"))
    ).first()
    with store.commit() as commit:
        existing_keys = (
            commit.read_days(DEALS, first_day, last_day).select(*SALE_KEY).distinct()
        )
        new_deals = deduplicate_sales(DEALS.conform(legacy_deals)).join(
            existing_keys, SALE_KEY, "left_anti"
        )
        enriched = backfill_deal_names(new_deals, commit.read(ITEMS)).withColumnRenamed(
            "deal_id", "legacy_id"
        )
        return commit.append(
            DEALS_WITH_LINEAGE,
            with_new_ids(enriched, "deal_id", commit.last_id(DEALS), ["legacy_id"]),
        )


def import_item_export(store: MarketStore, export: DataFrame) -> DataFrame:
    """Write an export's valid rows parsed and its rejected rows raw. Returns all parsed rows with their ``status``."""
    parsed = parse_item_export(export)
    is_valid = col("status") == "ok"
    with store.commit() as commit:
        commit.replace(IMPORTED_ITEMS, parsed.filter(is_valid))
        commit.replace(
            REJECTED_EXPORT_ROWS, parsed.filter(~is_valid).select("raw.*", "status")
        )
    return parsed.drop("raw")


def merge_item_export(store: MarketStore, export: DataFrame) -> DataFrame:
    """Upsert an export's valid rows into the item table. Returns the table with the ``action`` taken on each item."""
    item_states = parse_item_export(export).filter(col("status") == "ok")
    with store.commit() as commit:
        return store_items(
            commit,
            merge_item_states(commit.read(ITEMS), item_states),
            "action",
            unchanged="kept",
        )


def import_snapshot_files(store: MarketStore, path: str) -> WriteResult:
    """Append new pages from a JSON Lines directory to the snapshot table, and quarantine malformed lines."""
    raw_lines = store.spark.read.text(path, recursiveFileLookup=True)
    with store.commit() as commit, cached(
        parse_snapshot_lines(raw_lines)
    ) as parsed_lines:
        commit.append_missing(MALFORMED_LINES, parsed_lines.filter(~col("intact")))
        return commit.append_missing(SNAPSHOTS, parsed_lines.filter("intact"))
