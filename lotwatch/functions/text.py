"""String cleaning helpers shared by the price, label, color and name rules."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring from ``text``, in the order given."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def first_match(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of the first match of ``pattern``; return null if it is missing or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Return ``text`` if the entire string matches ``pattern``, otherwise null."""
    return first_match(text, rf"\A({pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or contains only ASCII spaces."""
    return coalesce(trim(text), lit("")) == ""


def _normalize_and_lowercase(names: pd.Series) -> pd.Series:
    """NFC-normalize and lowercase ``names``. Runs in Python because Spark has no Unicode normalization."""
    return names.astype("string").str.normalize("NFC").str.lower()


def loose_name(name: Column) -> Column:
    """Normalize a name for matching regardless of case, whitespace and Unicode composition."""
    normalized = pandas_udf(_normalize_and_lowercase, "string")(name)
    return trim(regexp_replace(normalized, f"{WHITE_SPACE_PATTERN}+", " "))
