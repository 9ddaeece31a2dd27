"""Validate history rows against the strict parsing rules and quarantine invalid rows in their raw form."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotwatch.operators.cleaning import decode_plain_deals, normalize_prices_strict
from lotwatch.sources.store import MarketStore
from lotwatch.sources.tables import HISTORY_ROWS, Table

INEXACT_PRICE_ROWS = HISTORY_ROWS.like("inexact_price_rows")
NON_PLAIN_ROWS = HISTORY_ROWS.like("non_plain_rows")


def validate_prices(store: MarketStore, history_rows: DataFrame) -> DataFrame:
    """Return all rows with a strictly parsed ``price``. Rows that are not ``valid`` are also quarantined."""
    return _quarantine_invalid_rows(
        store, INEXACT_PRICE_ROWS, normalize_prices_strict(history_rows)
    )


def validate_plain_labels(
    store: MarketStore, history_rows: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Return all rows parsed as plain deals. Rows that are not ``valid`` are also quarantined."""
    return _quarantine_invalid_rows(
        store, NON_PLAIN_ROWS, decode_plain_deals(history_rows, zone)
    )


def _quarantine_invalid_rows(
    store: MarketStore, table: Table, df: DataFrame
) -> DataFrame:
    with store.commit() as commit:
        commit.append_missing(table, df.filter(~col("valid")))
    return df
