"""Parse scraped text into typed columns. Parse failures are surfaced so they can be counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    trim,
    when,
)

from lotwatch.functions import labels
from lotwatch.functions.colors import PLAIN_GRAY, first_style_value, extract_style_color
from lotwatch.functions.prices import (
    parse_finite_double,
    parse_price_lenient,
    parse_price_strict,
)
from lotwatch.functions.text import is_blank, full_match
from lotwatch.functions.times import timestamp_literal, parse_time
from lotwatch.operators.deals import INVALID_TIME_PLACEHOLDER, MISSING_TIME_PLACEHOLDER

POLL_ORDER = ["fetched_at", "poll_id"]

# Default deal values for the plain collector, whose labels contain only a timestamp.
PLAIN_DEAL_VALUES = {"quantity": 1, "enchant_level": 0, "row_color": PLAIN_GRAY}

# Timestamp pattern and "not measured" sentinel used in text exports of the item table.
EXPORT_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,7})?"
)
UNMEASURED_SENTINEL = "0001-01-01 00:00:00"


def normalize_prices(rows: DataFrame) -> DataFrame:
    """Parse ``price_text`` leniently into ``price`` and ``price_ok``.

    ``fallback_price`` is 0 when parsing fails, for comparison with data written by legacy loaders.
    """
    return with_parsed(rows, price=parse_price_lenient("price_text")).withColumns(
        {
            "price_ok": col("price").isNotNull(),
            "fallback_price": coalesce("price", lit(0.0)),
        }
    )


def normalize_prices_strict(rows: DataFrame) -> DataFrame:
    """Parse ``price_text`` strictly into an exact decimal ``price`` and add a ``valid`` flag."""
    parsed = with_parsed(rows, price=parse_price_strict(col("price_text")))
    return parsed.withColumn("valid", col("price").isNotNull())


def decode_deal_labels(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse ``label_text`` into ``deal_ts``, ``quantity`` and ``enchant_level``, using time zone ``zone``.

    ``label_status`` is ``no_match``, ``bad_date``, ``bad_number`` or ``ok``. ``fallback_ts`` replaces
    null timestamps with the placeholders used by legacy loaders.
    """
    label = col("label_text")
    time_text = col("_stamp")
    deal_ts = col("deal_ts")
    status = (
        when(time_text.isNull(), "no_match")
        .when(deal_ts.isNull(), "bad_date")
        .when(isnull("quantity") | isnull("enchant_level"), "bad_number")
        .otherwise("ok")
    )
    placeholder = when(
        time_text.isNull(), timestamp_literal(MISSING_TIME_PLACEHOLDER)
    ).otherwise(timestamp_literal(INVALID_TIME_PLACEHOLDER))
    suffix = when(deal_ts.isNotNull(), col("_suffix"))
    return (
        with_parsed(
            rows,
            _stamp=labels.extract_time_text(label),
            _suffix=labels.extract_suffix(label),
        )
        .transform(with_parsed, deal_ts=parse_time(time_text, labels.TIME_FORMAT, zone))
        .withColumns(
            {
                "quantity": labels.parse_suffix_number(suffix, labels.QUANTITY_SIGN),
                "enchant_level": labels.parse_suffix_number(suffix, labels.LEVEL_SIGN),
            }
        )
        .withColumns(
            {"label_status": status, "fallback_ts": coalesce(deal_ts, placeholder)}
        )
        .drop("_stamp", "_suffix")
    )


def decode_plain_deals(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Flag rows whose entire label is a timestamp as ``valid``, and populate deal columns only for those rows."""
    parsed = with_parsed(
        rows, deal_ts=labels.parse_plain_label_time(col("label_text"), zone)
    )
    is_valid = col("deal_ts").isNotNull()
    defaults = {
        name: when(is_valid, value) for name, value in PLAIN_DEAL_VALUES.items()
    }
    return parsed.withColumns({"valid": is_valid, **defaults})


def extract_row_colors(rows: DataFrame) -> DataFrame:
    """Parse ``style`` into ``row_color`` (CSS syntax stripped) and ``first_color`` (its first value)."""
    style = col("style")
    return rows.withColumns(
        {
            "row_color": extract_style_color(style),
            "first_color": first_style_value(style),
        }
    )


def parse_history_timestamps(history: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse ``deal_ts`` from history labels, dropping rows without a valid timestamp."""
    return with_parsed(
        history, deal_ts=labels.parse_label_time(col("label_text"), zone)
    ).filter(isnotnull("deal_ts"))


def shown_deals(history: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse ``deal_ts`` and ``price`` from history rows, dropping rows where either fails to parse."""
    return with_parsed(
        parse_history_timestamps(history, zone), price=parse_price_lenient("price_text")
    ).filter(isnotnull("price"))


def parse_poll_quotes(polls: DataFrame) -> DataFrame:
    """Parse ``quote_text`` into ``min_price``, dropping non-numeric quotes. Redelivered polls are not deduplicated."""
    return (
        with_parsed(polls, min_price=parse_price_lenient("quote_text"))
        .filter(isnotnull("min_price"))
        .drop("quote_text")
    )


def parse_item_export(export: DataFrame) -> DataFrame:
    """Parse an item table export into typed columns with a row ``status``, keeping the original strings in ``raw``.

    Missing and malformed values both become null, but only malformed values are errors.
    ``unmeasured`` indicates that liquidity was missing.
    """

    def get_text_or_null(column: str) -> Column:
        text = trim(col("raw")[column])
        return when(~text.isin("", UNMEASURED_SENTINEL), text)

    def is_malformed(column: str) -> Column:
        return get_text_or_null(column).isNotNull() & isnull(column)

    truncated_time_text = substring(
        full_match(get_text_or_null("last_updated"), EXPORT_TIME_PATTERN), 1, 26
    )
    parsed = with_parsed(
        export.select("item_url", "name", struct("*").alias("raw")),
        min_price=parse_finite_double(get_text_or_null("min_price")),
        liquidity=parse_finite_double(get_text_or_null("liquidity")),
        last_updated=parse_time(truncated_time_text, "yyyy-MM-dd HH:mm:ss[.SSSSSS]"),
    )
    status = (
        when(is_blank(col("item_url")), "no_url")
        .when(is_blank(col("name")), "no_name")
        .when(is_malformed("min_price"), "bad_price")
        .when(is_malformed("liquidity"), "bad_liquidity")
        .when(is_malformed("last_updated"), "bad_time")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {"unmeasured": get_text_or_null("liquidity").isNull(), "status": status}
    )


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    With plain ``withColumns``, predicate pushdown would copy the expression into every filter on the
    column. Spark does not push filters on a generator's output below the generator.
    """
    return rows.withColumns(columns).select(
        *rows.columns, inline(array(struct(*columns)))
    )
