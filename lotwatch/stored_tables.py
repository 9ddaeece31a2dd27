"""Registry of every table that jobs can write to a store, with all the columns they rely on."""

from lotwatch.plans import (
    catalog,
    imports,
    page_load,
    refresh,
    rejects,
    summaries,
    upkeep,
    validation,
)
from lotwatch.sources import tables
from lotwatch.streaming import deals, fills, pages, quotes

MARKET_TABLES = (
    tables.DEALS_WITH_LINEAGE,
    tables.POLLED_ITEMS,
    tables.ITEM_LINKS,
    tables.PRICE_LOG_WITH_LINEAGE,
    tables.COLOR_TIERS,
    tables.SNAPSHOTS,
    imports.IMPORTED_ITEMS,
)
RESULT_TABLES = (
    refresh.BUY_SIGNALS,
    refresh.BUY_REPORT,
    upkeep.RARE_ITEMS,
    summaries.DAILY_PRICE_BARS,
    summaries.PRICE_SKETCHES,
    summaries.SALE_BLOOM_FILTER,
    pages.REGISTRATIONS,
    quotes.THROTTLED_QUOTES,
    quotes.BARGAIN_ALERTS,
    deals.HOURLY_VOLUME,
    deals.BUYOUT_BURSTS,
    fills.QUOTE_FILLS,
)
QUARANTINE_TABLES = (
    rejects.REJECTS,
    tables.QUARANTINED_ITEMS,
    upkeep.QUARANTINED_DEALS,
    catalog.LINK_CONFLICTS,
    imports.REJECTED_EXPORT_ROWS,
    imports.MALFORMED_LINES,
    validation.INEXACT_PRICE_ROWS,
    validation.NON_PLAIN_ROWS,
)
JOB_STATE_TABLES = (
    page_load.WATERMARK_SALES,
    quotes.THROTTLED_ITEMS,
    quotes.ALERT_PRICES,
    quotes.ITEMS_BELOW_THRESHOLD,
    deals.SEEN_SALES,
    deals.OPEN_BURSTS,
    deals.NEWEST_SALES,
    fills.FILL_BACKLOG,
)

STORED_TABLES = {
    table.name: table
    for table in (*MARKET_TABLES, *RESULT_TABLES, *QUARANTINE_TABLES, *JOB_STATE_TABLES)
}
