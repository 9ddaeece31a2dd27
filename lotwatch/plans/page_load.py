"""Incremental loading of item page deal histories, which overlap each other and the stored deals."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from lotwatch.distributed.keyed import (
    fits_broadcast,
    bloom_prefilter,
    salted_join,
    with_new_ids,
)
from lotwatch.operators.marks import (
    compute_item_watermarks,
    is_at_or_after_watermark,
    get_sales_at_watermarks,
    select_new_deals,
)
from lotwatch.operators.pages import (
    ROW_ORDER,
    decode_page_lines,
    page_reject_reason,
    parse_item_pages,
    is_first_page_line,
)
from lotwatch.plans.rejects import REJECTS, WHOLE_PAGE_POSITION, rejected
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.store import Commit, MarketStore, WriteResult
from lotwatch.sources.tables import DEALS, SALE_KEY, DEALS_WITH_LINEAGE, Table

WATERMARK_SALES = Table(
    "mark_sales",
    {column: DEALS.columns[column] for column in SALE_KEY},
    key=tuple(SALE_KEY),
)

_WATERMARK_VERSION_KEY = "mark_sales.version"


class PageLoad(NamedTuple):
    """Parsed and validated pages, ready to be written.

    ``pages`` holds the quote of each valid page, and ``rows`` their valid history rows at or after
    the item's watermark. ``rejects`` holds the invalid pages and the unparseable rows.
    """

    pages: DataFrame
    rows: DataFrame
    rejects: DataFrame


def load_page_deals(
    store: MarketStore, snapshots: DataFrame, zone: str = "UTC"
) -> WriteResult:
    """Append the new deals from all valid item pages, parsing their timestamps in ``zone``. The load is idempotent."""
    with store.commit() as commit:
        load = prepare_page_load(commit, snapshots, page_reject_reason(), zone)
        commit.append_missing(REJECTS, load.rejects)
        return append_deals(commit, load.rows)


def prepare_page_load(
    commit: Commit,
    snapshots: DataFrame,
    reject_reason: Column,
    zone: str,
    only: DataFrame | None = None,
) -> PageLoad:
    """Parse item pages once and split off those with a ``reject_reason``. ``only`` selects pages by ``page_id, url``.

    Most rows on a page are already loaded and fall before the watermark, so the checkpoint is small.
    """
    page_columns = ["page_id", "item_url", "fetched_at", "min_price"]
    row_columns = [*SALE_KEY, "quantity", "enchant_level", "row_color", *ROW_ORDER]
    text_columns = ["quote_text", "label_text", "price_text"]
    watermarks = compute_item_watermarks(_refresh_watermark_sales(commit))
    pages = (
        _parse_with_watermarks(snapshots, watermarks)
        if only is None
        else _parse_selected_with_watermarks(snapshots, watermarks, only)
    )
    is_valid = isnull("problem")
    is_new = isnotnull("row_pos") & is_valid & is_at_or_after_watermark("item_mark")
    lines = reliable_checkpoint(
        decode_page_lines(pages, reject_reason, zone)
        .filter(is_first_page_line() | is_new | ~is_valid)
        .select(
            *dict.fromkeys([*page_columns, *row_columns, *text_columns]),
            "problem",
            is_new.alias("is_new")
        )
    )
    return PageLoad(
        pages=lines.filter(
            is_first_page_line() & (is_valid | isnotnull("row_pos"))
        ).select(*page_columns),
        rows=lines.filter("is_new").select(*row_columns),
        rejects=rejected(
            lines.fillna(WHOLE_PAGE_POSITION, "row_pos"),
            col("problem"),
            text_columns,
            "row_pos",
        ),
    )


def append_deals(commit: Commit, history_rows: DataFrame) -> WriteResult:
    """Append the sales in the prefiltered ``history_rows`` that are not yet stored, assigning new ids."""
    new_deals = select_new_deals(history_rows, commit.read(WATERMARK_SALES))
    return commit.append(
        DEALS_WITH_LINEAGE,
        with_new_ids(new_deals, "deal_id", commit.last_id(DEALS), SALE_KEY),
    )


@contextmanager
def marks_kept(commit: Commit) -> Iterator[None]:
    """Preserve the watermarks across a deal rewrite that adds or removes no sale, so the next load avoids a full scan."""
    folders_before = commit.folders.get(DEALS.name)
    appended = _read_deals_since_watermark_version(commit)
    yield
    if (
        commit.folders.get(DEALS.name) != folders_before
        and commit.exists(WATERMARK_SALES)
        and appended is not None
    ):
        _advance_watermarks(commit, appended)
        commit.notes[_WATERMARK_VERSION_KEY] = commit.number + 1


def _parse_with_watermarks(snapshots: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Parse pages and add their ``item_mark`` watermark. Each page is parsed before any shuffle and joined once."""
    pages = parse_item_pages(snapshots)
    if fits_broadcast(watermarks):
        return pages.join(broadcast(watermarks), "item_url", "left")
    urls = snapshots.select(col("url").alias("item_url"))
    return salted_join(
        pages, watermarks, ["item_url"], "left", spread_by=["page_id"], sized_like=urls
    )


def _parse_selected_with_watermarks(
    snapshots: DataFrame, watermarks: DataFrame, selected_pages: DataFrame
) -> DataFrame:
    """Parse ``selected_pages`` and add their ``item_mark``. Parsing is expensive, so other pages are dropped in the scan."""
    page_keys = selected_pages.select("page_id", col("url").alias("item_url"))
    page_watermarks = reliable_checkpoint(
        salted_join(
            page_keys, watermarks, ["item_url"], "left", spread_by=["page_id"]
        ).drop("item_url")
    )
    if fits_broadcast(page_watermarks):
        page_watermarks = broadcast(page_watermarks)
        return parse_item_pages(
            snapshots.join(page_watermarks, "page_id", "left_semi")
        ).join(page_watermarks, "page_id")
    return parse_item_pages(
        bloom_prefilter(snapshots, page_watermarks, ["page_id"])
    ).join(page_watermarks, "page_id")


def _read_deals_since_watermark_version(commit: Commit) -> DataFrame | None:
    return commit.appended_since(DEALS, commit.notes.get(_WATERMARK_VERSION_KEY, 0))


def _advance_watermarks(commit: Commit, appended: DataFrame) -> None:
    if not appended.isEmpty():
        commit.replace(
            WATERMARK_SALES,
            get_sales_at_watermarks(
                commit.read(WATERMARK_SALES).unionByName(appended.select(*SALE_KEY))
            ),
        )


def _refresh_watermark_sales(commit: Commit) -> DataFrame:
    """Update the watermarks incrementally from appended deals, or rebuild them if sales may have been removed."""
    appended = _read_deals_since_watermark_version(commit)
    if appended is None or not commit.exists(WATERMARK_SALES):
        commit.clear(WATERMARK_SALES)
    _advance_watermarks(commit, commit.read(DEALS) if appended is None else appended)
    commit.notes[_WATERMARK_VERSION_KEY] = commit.number
    return commit.read(WATERMARK_SALES)
