"""Parse price strings and format prices for display."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exp,
    format_string,
    get,
    greatest,
    least,
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    try_divide,
    when,
)

from lotwatch.functions.text import (
    WHITE_SPACE_PATTERN,
    first_match,
    full_match,
    remove_substrings,
)

CURRENCY_SIGN = "₽"
EXACT_PRICE_TYPE = "decimal(38,10)"

# An optional sign, digits with at most one decimal point, and an optional exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# exp(x) is a positive, finite double whenever abs(x) is within this bound.
_MAX_LOG_PRICE = 700.0


def parse_price_lenient(text: Column | str) -> Column:
    """Parse a double after replacing commas with dots and keeping only digits and dots; null if invalid."""
    digits = regexp_replace(replace(text, lit(","), lit(".")), "[^0-9.]+", "")
    return nullif(digits.try_cast("double"), lit(math.inf))


def parse_price_strict(text: Column) -> Column:
    """Parse an exact decimal from text containing only a number, whitespace and the currency sign; else null."""
    return parse_decimal(normalize_number_text(text))


def normalize_number_text(text: Column) -> Column:
    """Normalize price text to a numeric string with a dot separator and no spaces or currency; null if invalid."""
    cleaned = replace(
        remove_substrings(text, "&nbsp;", CURRENCY_SIGN, " "), lit(","), lit(".")
    )
    return first_match(
        cleaned,
        rf"\A{WHITE_SPACE_PATTERN}*+({NUMBER_PATTERN}){WHITE_SPACE_PATTERN}*+\z",
    )


def parse_decimal(number_text: Column) -> Column:
    """Cast a well-formed numeric string to a decimal price, rounding half up; return null on overflow."""
    # Map tiny values to 0 and huge ones to null before casting: expanding 1e-999999999 would stall the task.
    magnitude = F.abs(number_text.try_cast("double"))
    magnitude_bucket = (magnitude >= 1e-11).cast("int") + (magnitude >= 1e29).cast(
        "int"
    )
    return get(array(lit("0"), number_text), magnitude_bucket).try_cast(
        EXACT_PRICE_TYPE
    )


def parse_finite_double(text: Column) -> Column:
    """Parse all of ``text`` as a finite double in decimal or scientific notation; return null if invalid."""
    number = full_match(text, NUMBER_PATTERN).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def unit_price() -> Column:
    """Return a deal's price per unit, or null if the quantity is zero."""
    return try_divide("price", "quantity")


def price_from_log(log_price: Column) -> Column:
    """Convert a natural-log price to a price, clamped to stay positive and finite."""
    return exp(least(greatest(log_price, lit(-_MAX_LOG_PRICE)), lit(_MAX_LOG_PRICE)))


def format_price(price: Column) -> Column:
    """Format ``price`` as ``1 234 567.89 ₽``, regardless of the system locale."""
    # Round to six decimals first so that floating-point error doesn't round a half kopeck down.
    formatted = format_string(f"%,.2f {CURRENCY_SIGN}", F.round(F.round(price, 6), 2))
    return when(price.isNotNull(), translate(formatted, ",", " "))
