"""Parse page snapshots into quotes, deal rows and catalog cards.

Python is only used to extract HTML elements, once per page and without a shuffle. The extracted
text is interpreted with Spark expressions.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.functions.prices import parse_price_lenient
from lotwatch.functions.text import WHITE_SPACE_PATTERN, remove_substrings
from lotwatch.operators.cleaning import (
    decode_deal_labels,
    extract_row_colors,
    normalize_prices,
)
from lotwatch.session import limit_arrow_batches
from lotwatch.sources.markup import Page

# Site URLs and HTML selectors.
BASE_URL = "https://market.example/auction"
ITEM_QUERY = "?item="
WAIT_DIALOG_ID = "modelWaitRequest"
QUOTE_ID = "tempMinPrice"
HISTORY_ID = "contentHistoryLoots"
CARD_CLASS = "contentItem"
CARD_NAME_CLASS = "nameItemText"
CARD_CLICK_SYNTAX = ("selectItem('", "')")

PAGE_ORDER = ["fetched_at", "page_id"]
ROW_ORDER = [*PAGE_ORDER, "row_pos"]
CARD_ORDER = [*PAGE_ORDER, "card_pos"]

# Target bytes of HTML to parse at a time. The parsed Python objects use several times as much memory.
SLICE_BYTES = 2**19

_ITEM_PAGE_SCHEMA = """
    dialog struct<hidden: boolean, style: string>,
    quote_text string,
    has_history boolean,
    history array<struct<label_text: string, price_text: string, style: string>>
"""
_CATALOG_PAGE_SCHEMA = "cards array<struct<onclick: string, name: string>>"


def _parse_item_html(html: str, with_history: bool) -> dict:
    page = Page(html, whole_rows=True)
    dialog, quote, history = map(page.with_id, (WAIT_DIALOG_ID, QUOTE_ID, HISTORY_ID))
    rows = page.rows(history) if with_history and history is not None else ()
    dialog_attributes = None if dialog is None else page.attributes(dialog)
    return {
        "dialog": dialog_attributes
        and ("hidden" in dialog_attributes, dialog_attributes.get("style", "")),
        "quote_text": None if quote is None else page.text(quote) or None,
        "has_history": history is not None and page.has_rows(history),
        "history": [row for row in rows if row],
    }


def _parse_catalog_html(html: str) -> dict:
    page = Page(html)

    def parse_card(element: int) -> tuple[str | None, str | None]:
        names = map(page.text, page.with_class(CARD_NAME_CLASS, element))
        return page.attributes(element).get("onclick"), next(names, None)

    return {"cards": [parse_card(element) for element in page.with_class(CARD_CLASS)]}


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices, ending each slice once its total HTML size reaches ``SLICE_BYTES``."""
    for batch in batches:
        start = size = 0
        for end, length in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
            size += length or 0
            if size >= SLICE_BYTES or end == len(batch):
                yield batch.slice(start, end - start)
                start, size = end, 0


def _with_parsed_html(
    snapshots: DataFrame, parser: Callable[[str], dict], schema_ddl: str
) -> DataFrame:
    """Replace the ``html`` column with the fields that ``parser`` extracts from it."""
    parsed_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            parsed = pa.RecordBatch.from_pylist(
                [parser(html.as_py() or "") for html in batch["html"]], arrow_schema
            )
            base = batch.drop_columns("html")
            yield pa.record_batch(
                base.columns + parsed.columns,
                names=base.column_names + parsed.column_names,
            )

    limit_arrow_batches(snapshots.sparkSession)
    return snapshots.mapInArrow(
        parse_batches,
        StructType(snapshots.drop("html").schema.fields + parsed_schema.fields),
    )


def _is_item_page() -> Column:
    return col("url").contains(ITEM_QUERY)


def parse_item_pages(snapshots: DataFrame, with_history: bool = True) -> DataFrame:
    """Return one row per item page with its ``page_status``, quote and ``history`` array of raw rows.

    If ``with_history`` is false, the array is left empty, which halves the parsing work.
    """
    pages = snapshots.where(_is_item_page()).select(
        "page_id", col("url").alias("item_url"), "fetched_at", "html"
    )
    style = regexp_replace("dialog.style", f"{WHITE_SPACE_PATTERN}+", "")
    is_dialog_visible = ~(
        col("dialog.hidden") | style.rlike("(?i)display:none|visibility:hidden")
    )
    status = (
        when(is_dialog_visible, "rate_limited")
        .when(isnull("quote_text"), "no_quote")
        .when(~col("has_history"), "no_history")
        .otherwise("ok")
    )
    return (
        _with_parsed_html(
            pages,
            partial(_parse_item_html, with_history=with_history),
            _ITEM_PAGE_SCHEMA,
        )
        .withColumns(
            {"page_status": status, "min_price": parse_price_lenient("quote_text")}
        )
        .drop("dialog", "has_history")
    )


def page_reject_reason() -> Column:
    """Return the reject reason for a parsed page's history, or null if the history is usable."""
    return nullif("page_status", lit("ok"))


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Classify each page as ``catalog``, ``rate_limited``, ``no_quote``, ``no_history`` or ``ok``."""
    catalog = (
        snapshots.where(~_is_item_page())
        .drop("html")
        .withColumn("page_status", lit("catalog"))
    )
    items = parse_item_pages(snapshots, with_history=False).withColumnRenamed(
        "item_url", "url"
    )
    return catalog.unionByName(items.select(*catalog.columns))


def extract_quotes(pages: DataFrame) -> DataFrame:
    """Extract the lowest listed price from each parsed page that has one; ``min_price`` is null if non-numeric."""
    return pages.where(isnotnull("quote_text")).select(
        "page_id", "item_url", "fetched_at", "quote_text", "min_price"
    )


def extract_deal_rows(pages: DataFrame) -> DataFrame:
    """Explode each parsed page's history into one row per sale, indexed by ``row_pos`` in page order."""
    rows = pages.select(
        "page_id",
        "item_url",
        "fetched_at",
        posexplode("history").alias("row_pos", "row"),
    )
    return rows.select("page_id", "row_pos", "item_url", "fetched_at", "row.*")


def decode_page_lines(
    pages: DataFrame, page_error: Column, time_zone: str = "UTC"
) -> DataFrame:
    """Flatten parsed pages and their decoded history into one table so both can be processed in a single pass.

    Each page produces one line per history row. A page with a ``page_error`` or no history produces a
    single line with a null ``row_pos``. ``problem`` holds the page error or the row's parse error.
    """
    history = when(isnull("fault"), col("history"))
    lines = pages.withColumn("fault", page_error).select(
        "*", posexplode_outer(history).alias("row_pos", "row")
    )
    lines = lines.select("*", "row.*").drop("history", "row")
    row_error = coalesce(
        nullif("label_status", lit("ok")), when(~col("price_ok"), "bad_price")
    )
    decoded = extract_row_colors(normalize_prices(decode_deal_labels(lines, time_zone)))
    return decoded.withColumn(
        "problem", when(isnull("row_pos"), col("fault")).otherwise(row_error)
    )


def is_first_page_line() -> Column:
    """Check whether a ``decode_page_lines`` line is the first of its page, to select one line per page."""
    return coalesce("row_pos", lit(0)) == 0


def extract_catalog(snapshots: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Extract all item cards from catalog pages, indexed by ``card_pos``. A missing id or name is null."""
    pages = snapshots.where(~_is_item_page()).select("page_id", "fetched_at", "html")
    cards = _with_parsed_html(pages, _parse_catalog_html, _CATALOG_PAGE_SCHEMA)
    return (
        cards.select(
            "page_id", "fetched_at", posexplode("cards").alias("card_pos", "card")
        )
        .withColumn(
            "item_id", remove_substrings(col("card.onclick"), *CARD_CLICK_SYNTAX)
        )
        .select("page_id", "card_pos", "fetched_at", "item_id", "card.name")
        .withColumn("item_url", concat(lit(base_url + ITEM_QUERY), "item_id"))
    )


def is_complete_card() -> Column:
    """Check whether a card has both an id and a name."""
    return isnotnull("item_id") & isnotnull("name")
