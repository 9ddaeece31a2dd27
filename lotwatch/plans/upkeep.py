"""Store maintenance jobs. Each can run standalone; ``run_store_upkeep`` runs the routine ones in order.

Deal repairs first scan a few columns to find the deals to edit, then rewrite only the affected
daily partitions. A rerun therefore rewrites no files.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from lotwatch.distributed.keyed import selective_join
from lotwatch.functions.colors import STANDARD_SCALE
from lotwatch.functions.times import as_utc, timestamp_literal
from lotwatch.operators import upkeep as rules
from lotwatch.operators.items import is_unmeasured
from lotwatch.operators.reports import rare_items
from lotwatch.plans.edits import apply_deal_edits, rewrite_affected_partitions
from lotwatch.plans.page_load import marks_kept
from lotwatch.session import reliable_checkpoint, limit_task_size
from lotwatch.sources.store import Commit, MarketStore, WriteResult
from lotwatch.sources.tables import (
    COLOR_TIERS,
    DEALS,
    ITEMS,
    POLLED_ITEMS,
    QUARANTINED_ITEMS,
    SALE_KEY,
    DEALS_WITH_LINEAGE,
    PRICE_LOG_WITH_LINEAGE,
    Table,
)

RETENTION_DAYS = 7

QUARANTINED_DEALS = DEALS_WITH_LINEAGE.like(
    "quarantined_deals", **dict.fromkeys(rules.DEAL_QUALITY_FLAGS, "boolean")
)
RARE_ITEMS = Table(
    "rare_items",
    {"item_type": "string", "item_url": "string", "name": "string", "value": "bigint"},
)


class RemovalResult(NamedTuple):
    """The rows remaining from a job's input, and the number of rows it removed."""

    rows: DataFrame
    removed_rows: int


class RepairResult(NamedTuple):
    """The deal table after a repair, and one row in ``edits`` for each updated or deleted deal.

    An edit holds the deal's ``new_color``, a ``renamed`` flag with the ``new_name``, and, for a
    removed duplicate, the ``keep_id`` of the surviving deal. Columns that do not apply are null.
    """

    rows: DataFrame
    edits: DataFrame

    @property
    def removed_rows(self) -> int:
        """The number of duplicates removed."""
        return self.edits.filter(isnotnull("keep_id")).count()


_EDIT_COLUMNS = {
    "new_color": "string",
    "renamed": "boolean",
    "new_name": "string",
    "keep_id": "bigint",
}
_EDITS = Table(
    "deal_edits", {"deal_id": "bigint", "deal_ts": "timestamp", **_EDIT_COLUMNS}
)


def repair_row_colors(store: MarketStore) -> RepairResult:
    """Strip style syntax from the stored colors."""
    with store.commit() as commit:
        edits = reliable_checkpoint(_EDITS.conform(_find_color_edits(commit)))
        # The new color is derived from the old one, so no join to the edits is needed.
        with marks_kept(commit):
            rewrite_affected_partitions(commit, edits, rules.repair_row_colors)
        return RepairResult(commit.read(DEALS_WITH_LINEAGE), edits)


def deduplicate_deals(
    store: MarketStore, since: date | None = None, key: Sequence[str] = SALE_KEY
) -> RepairResult:
    """Deduplicate deals by ``key``, keeping the first one stored.

    If ``since`` is given, deals from earlier UTC dates are neither read nor changed.
    """
    with store.commit() as commit:
        deals = commit.read_days(DEALS, since) if since else commit.read(DEALS)
        with limit_task_size(deals):
            return _apply_repairs(
                commit, rules.find_duplicate_deals(deals, key), copy_key=key
            )


def backfill_deal_names(store: MarketStore) -> RepairResult:
    """Set every stored deal's name from the item table, including in files that have no name column yet."""
    with store.commit() as commit, limit_task_size(commit.read(DEALS)):
        return _apply_repairs(commit, _find_name_edits(commit))


def quarantine_bad_deals(store: MarketStore) -> WriteResult:
    """Move deals with a placeholder value or an unknown item to the quarantine table, with their quality flags."""
    with store.commit() as commit, limit_task_size(commit.read(DEALS)):
        # Record the highest id first so that the ids of quarantined deals are not reused.
        commit.last_id(DEALS_WITH_LINEAGE)
        deals = commit.read(DEALS_WITH_LINEAGE)
        flagged = rules.flag_bad_deals(deals, commit.read(ITEMS)).filter("faulty")
        quality_flags = reliable_checkpoint(
            flagged.select("deal_id", "deal_ts", "faulty", *rules.DEAL_QUALITY_FLAGS)
        )
        invalid_deals = selective_join(
            deals, quality_flags.drop("deal_ts"), ["deal_id"]
        )
        apply_deal_edits(commit, quality_flags, lambda df: df.filter(isnull("faulty")))
        return commit.append(QUARANTINED_DEALS, invalid_deals)


def quarantine_unmeasured_items(
    store: MarketStore, column: str = "liquidity"
) -> RemovalResult:
    """Move the items whose ``column`` was never measured to the quarantine table."""
    with store.commit() as commit:
        return _quarantine_items(commit, column)


def expire_price_log(
    store: MarketStore, as_of: datetime, retention_days: float = RETENTION_DAYS
) -> RemovalResult:
    """Delete observations made more than ``retention_days`` before ``as_of``. Rows with a null timestamp are retained."""
    with store.commit() as commit:
        return expire_observations(
            commit, as_utc(as_of) - timedelta(days=retention_days)
        )


def rebuild_color_tiers(
    store: MarketStore, tiers: DataFrame | None = None
) -> WriteResult:
    """Reload the rarity scale from ``tiers``, renumbered in order. Defaults to the stored scale, then the standard one."""
    if tiers is None and (tiers := store.read(COLOR_TIERS)).isEmpty():
        default_tiers = [
            (order, name, color, order)
            for order, (name, color) in enumerate(STANDARD_SCALE.items(), 1)
        ]
        tiers = store.spark.createDataFrame(default_tiers, COLOR_TIERS.schema)
    with store.commit() as commit:
        return commit.replace(COLOR_TIERS, rules.renumber_color_tiers(tiers))


def compact_table(store: MarketStore, table: Table) -> WriteResult:
    """Compact the small data directories left by frequent appends, without changing any rows."""
    with store.commit() as commit:
        return commit.replace(table, commit.read(table).hint("rebalance"))


def run_store_upkeep(
    store: MarketStore,
    as_of: datetime,
    retention_days: float = RETENTION_DAYS,
    key: Sequence[str] = SALE_KEY,
) -> dict[str, int]:
    """Repair colors, deduplicate by ``key``, backfill names, quarantine items, expire the log and report rare items.

    Names are backfilled before their items can be quarantined, and the report runs last because
    it groups by name and color. The three deal repairs share one rewrite. Returns the number of
    rows affected by each step.
    """
    with store.commit() as commit, limit_task_size(commit.read(DEALS)):
        duplicates = rules.find_duplicate_deals(
            rules.repair_row_colors(commit.read(DEALS)), key
        )
        deals, edits = _apply_repairs(
            commit,
            _find_color_edits(commit),
            duplicates,
            _find_name_edits(commit),
            copy_key=key,
        )
        count_exprs = (
            count("new_color"),
            count("keep_id"),
            count_if(col("renamed") & isnull("keep_id")),
        )
        num_recolored, num_removed, num_renamed = edits.agg(*count_exprs).first()
        quarantine_result = _quarantine_items(commit, "liquidity")
        expiry_result = expire_observations(
            commit, as_utc(as_of) - timedelta(days=retention_days)
        )
        return {
            "colors_repaired": num_recolored,
            "deals_removed": num_removed,
            "deals_left": deals.count(),
            "names_changed": num_renamed,
            "items_quarantined": quarantine_result.removed_rows,
            "items_left": quarantine_result.rows.count(),
            "observations_expired": expiry_result.removed_rows,
            "rare_item_rows": commit.replace(RARE_ITEMS, rare_items(deals)).row_count,
        }


def is_expired(cutoff: datetime) -> Column:
    """Return whether an observation was made strictly before ``cutoff``; never null."""
    return isnotnull("observed_at") & (col("observed_at") < timestamp_literal(cutoff))


def expire_observations(commit: Commit, cutoff: datetime) -> RemovalResult:
    """Delete observations before the UTC timestamp ``cutoff``. Partitions for later days are not touched."""

    def is_affected_partition(day: date) -> bool:
        return day <= cutoff.date()

    expired = is_expired(cutoff)
    num_removed = (
        commit.read(PRICE_LOG_WITH_LINEAGE, is_affected_partition)
        .filter(expired)
        .count()
    )
    if num_removed:
        commit.rewrite(
            PRICE_LOG_WITH_LINEAGE,
            lambda df: df.filter(~expired),
            is_affected_partition,
        )
    return RemovalResult(commit.read(PRICE_LOG_WITH_LINEAGE), num_removed)


def _find_color_edits(commit: Commit) -> DataFrame:
    return (
        rules.repair_row_colors(commit.read(DEALS))
        .filter("changed")
        .withColumnRenamed("row_color", "new_color")
    )


def _find_name_edits(commit: Commit) -> DataFrame:
    backfilled = rules.backfill_deal_names(commit.read(DEALS), commit.read(ITEMS))
    return backfilled.filter("name_changed").withColumnsRenamed(
        {"name_changed": "renamed", "name": "new_name"}
    )


def _apply_repairs(
    commit: Commit, *edit_dfs: DataFrame, copy_key: Sequence[str] = SALE_KEY
) -> RepairResult:
    """Merge the edits from one or more repairs and apply them in a single rewrite."""
    edits = reduce(DataFrame.union, map(_EDITS.conform, edit_dfs))
    if len(edit_dfs) > 1:
        edits = edits.groupBy("deal_id", "deal_ts").agg(
            *(F.max(column).alias(column) for column in _EDIT_COLUMNS)
        )
    edits = reliable_checkpoint(edits)

    def apply_edits(deals: DataFrame) -> DataFrame:
        name = when(col("renamed"), col("new_name")).otherwise(col("name"))
        deduplicated = deals.filter(isnull("keep_id"))
        return deduplicated.withColumns(
            {"row_color": coalesce("new_color", "row_color"), "name": name}
        )

    # Deduplicating on a key coarser than SALE_KEY may remove an item's latest sale and invalidate its watermark.
    with marks_kept(commit) if set(SALE_KEY) <= set(copy_key) else nullcontext():
        apply_deal_edits(commit, edits, apply_edits)
    return RepairResult(commit.read(DEALS_WITH_LINEAGE), edits)


def _quarantine_items(commit: Commit, column: str) -> RemovalResult:
    unmeasured = commit.read(ITEMS).filter(is_unmeasured(column))
    if num_quarantined := unmeasured.count():
        # Upsert: an item that was re-registered and is quarantined again replaces its previous row.
        retained_rows = commit.read(QUARANTINED_ITEMS).join(
            unmeasured, "item_url", "left_anti"
        )
        commit.replace(QUARANTINED_ITEMS, retained_rows.unionByName(unmeasured))
        commit.replace(
            POLLED_ITEMS, commit.read(POLLED_ITEMS).filter(~is_unmeasured(column))
        )
    commit.create(QUARANTINED_ITEMS)
    return RemovalResult(commit.read(ITEMS), num_quarantined)
