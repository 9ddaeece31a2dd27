"""Reading the label cell of a deal-history row, such as ``05.03.2025, 14:07:09 x25``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, substr, when

from lotwatch.functions.text import WHITE_SPACE_PATTERN, first_match
from lotwatch.functions.times import parse_time

# The site's sale label format: a timestamp, optionally followed by a sign and the lot size or upgrade level.
TIME_FORMAT = "dd.MM.yyyy, HH:mm:ss"
TIME_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}"
QUANTITY_SIGN = "x"
LEVEL_SIGN = "+"


def extract_time_text(label: Column) -> Column:
    """Extract the first substring of ``label`` that matches the timestamp pattern, or null if there is none."""
    return first_match(label, f"({TIME_PATTERN})")


def extract_suffix(label: Column) -> Column:
    """Extract the suffix (e.g. ``x25`` or ``+7``) directly after the first timestamp; empty string if absent."""
    suffix_pattern = f"[{QUANTITY_SIGN}{LEVEL_SIGN}][0-9]+"
    return regexp_extract(
        label, f"{TIME_PATTERN}{WHITE_SPACE_PATTERN}*+({suffix_pattern})?", 1
    )


def parse_suffix_number(suffix: Column, sign: str) -> Column:
    """Parse the integer in a suffix starting with ``sign``. Return null on overflow and 1 for any other suffix."""
    return when(
        suffix.startswith(sign), substr(suffix, lit(2)).try_cast("int")
    ).otherwise(1)


def parse_label_time(label: Column, time_zone: str = "UTC") -> Column:
    """Parse the first timestamp anywhere in ``label``; return null if it is missing or invalid."""
    return parse_time(extract_time_text(label), TIME_FORMAT, time_zone)


def parse_plain_label_time(label: Column, time_zone: str = "UTC") -> Column:
    """Parse a label containing only a timestamp and optional surrounding whitespace; otherwise return null."""
    anchored_pattern = (
        rf"\A{WHITE_SPACE_PATTERN}*+({TIME_PATTERN}){WHITE_SPACE_PATTERN}*+\z"
    )
    return parse_time(first_match(label, anchored_pattern), TIME_FORMAT, time_zone)
