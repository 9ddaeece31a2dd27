"""Parse and normalize rarity colors, which the site renders as the CSS color of a history row."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, substring_index, trim, when

from lotwatch.functions.text import trim_white_space, remove_substrings

# Row color for each standard rarity tier, ordered from most common to rarest.
STANDARD_SCALE = {
    "gray": "rgb(238, 238, 238)",
    "green": "rgb(113, 214, 113)",
    "blue": "rgb(127, 127, 228)",
    "purple": "rgb(194, 94, 176)",
    "red": "rgb(228, 79, 94)",
    "gold": "rgb(220, 191, 91)",
}

# The most common tier's color, as it appears on pages and as the plain collector stores it.
GRAY = STANDARD_SCALE["gray"]
PLAIN_GRAY = "#EEEEEE"

# CSS syntax surrounding a color value, in removal order.
STYLE_SYNTAX = ("color: ", ";")


def extract_style_color(style: Column) -> Column:
    """Strip the CSS color syntax from a style attribute. A null style returns an empty string."""
    return trim_white_space(remove_substrings(coalesce(style, lit("")), *STYLE_SYNTAX))


def first_style_value(style: Column) -> Column:
    """Return the value of the first declaration in a style attribute, or null if that declaration has no colon."""
    return trim_white_space(get(split(substring_index(style, ";", 1), ":"), 1))


def repaired_color(color: Column) -> Column:
    """Strip leftover CSS syntax from a stored color that starts with ``color:``; leave other values unchanged."""
    return when(
        color.rlike(r"\A(?i)color:"), remove_substrings(trim(color), *STYLE_SYNTAX)
    ).otherwise(color)


def normalize_color(color: Column) -> Column:
    """Normalize a stored color to the rarity scale's format: strip leftover CSS syntax and canonicalize gray."""
    repaired = repaired_color(color)
    return when(repaired == PLAIN_GRAY, GRAY).otherwise(repaired)
