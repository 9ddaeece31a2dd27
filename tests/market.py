"""Builders for small test tables and HTML pages. All items, names and prices in the tests are synthetic."""

from datetime import UTC, datetime, timedelta
from html import escape

import pyarrow as pa

from lotwatch.sources.tables import DEALS, HISTORY_ROWS, ITEMS, QUOTE_POLLS, SNAPSHOTS

NOW = datetime(2025, 3, 31, tzinfo=UTC)
GRAY = "rgb(238, 238, 238)"
BASE_URL = "https://market.example/auction"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULTS = {
    DEALS.name: {
        "item_url": "a",
        "deal_ts": NOW,
        "quantity": 1,
        "price": 100,
        "enchant_level": 1,
        "row_color": GRAY,
    },
    HISTORY_ROWS.name: {"item_url": "a", "fetched_at": NOW},
    ITEMS.name: {"name": "watched"},
    QUOTE_POLLS.name: {"item_url": "a", "fetched_at": NOW, "quote_text": "100 ₽"},
    SNAPSHOTS.name: {"url": BASE_URL, "fetched_at": NOW},
}


def url(item_id):
    return f"{BASE_URL}?item={item_id}"


def ago(**duration):
    return NOW - timedelta(**duration)


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts, using defaults for missing columns and 1-based row numbers for missing IDs."""
    first_column, first_dtype = next(iter(table.columns.items()))
    defaults = _DEFAULTS.get(table.name, {})
    records = [
        defaults | ({first_column: row_number} if first_dtype == "bigint" else {}) | row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_rows(store, table, rows):
    with store.commit() as commit:
        commit.append(table, make_dataframe(store.spark, table, rows))


def collect_records(rows):
    """Collect a DataFrame as a list of dicts with UTC timestamps."""
    return rows.toArrow().to_pylist()


def values(rows, *columns):
    """Collect the given columns as tuples (scalars for a single column), sorted with nulls first."""
    collected = [tuple(row.values()) for row in collect_records(rows.select(*columns))]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return collected if len(columns) > 1 else [value for (value,) in collected]


def label(timestamp, suffix=""):
    return f"{timestamp:%d.%m.%Y, %H:%M:%S}{suffix}"


def make_history_row_html(label_text, price_text, style=f"color: {GRAY};"):
    style_attr = "" if style is None else f' style="{style}"'
    return f"<tr><td{style_attr}>{escape(label_text, False)}</td><td>{escape(price_text, False)}</td></tr>"


def make_item_html(quote="100 ₽", rows=(), dialog='style="display: none;"'):
    return (
        f'<html><body><div id="modelWaitRequest" {dialog}></div><span id="tempMinPrice">{escape(quote, False)}</span>'
        f'<table><tbody id="contentHistoryLoots">{"".join(rows)}</tbody></table></body></html>'
    )


def make_item_snapshot(item_id, fetched_at, sales, quote="100 ₽", **html_kwargs):
    """Build an item page snapshot listing ``sales``, given as (timestamp, price) pairs."""
    rows = [
        make_history_row_html(label(timestamp), f"{price} ₽")
        for timestamp, price in sales
    ]
    return {
        "url": url(item_id),
        "fetched_at": fetched_at,
        "html": make_item_html(quote, rows, **html_kwargs),
    }


def make_card_html(item_id, name):
    onclick_attr = "" if item_id is None else f''' onclick="selectItem('{item_id}')"'''
    title_html = (
        ""
        if name is None
        else f'<span class="nameItemText">{escape(name, False)}</span>'
    )
    return f'<div class="contentItem"{onclick_attr}>{title_html}</div>'
