"""Filter and deduplicate deals for price calculations."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotwatch.distributed.keyed import first_per_key
from lotwatch.functions.prices import unit_price
from lotwatch.functions.times import DAY, as_utc, timestamp_literal
from lotwatch.sources.tables import SALE_KEY

# Placeholders written by legacy loaders for labels with a missing or invalid timestamp.
MISSING_TIME_PLACEHOLDER = datetime(2025, 1, 1, tzinfo=UTC)
INVALID_TIME_PLACEHOLDER = datetime(1970, 1, 1, tzinfo=UTC)

LOOKBACK = DAY


def has_placeholder_time() -> Column:
    """Check whether ``deal_ts`` is a placeholder for a missing or invalid timestamp."""
    return col("deal_ts").isin(
        timestamp_literal(MISSING_TIME_PLACEHOLDER),
        timestamp_literal(INVALID_TIME_PLACEHOLDER),
    )


def with_unit_prices(deals: DataFrame) -> DataFrame:
    """Filter to deals with a nonzero quantity and add ``unit_price``."""
    return deals.filter(col("quantity") != 0).withColumn("unit_price", unit_price())


def recent_unit_prices(
    deals: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return deals at or after ``as_of - lookback``, with their ``unit_price``.

    Deals after ``as_of`` are included to allow for clock skew.
    """
    return with_unit_prices(
        deals.filter(col("deal_ts") >= timestamp_literal(as_utc(as_of) - lookback))
    )


def filter_paid_deals(deals: DataFrame) -> DataFrame:
    """Filter to deals with a positive price and quantity and add ``unit_price``."""
    return deals.filter((col("price") > 0) & (col("quantity") > 0)).withColumn(
        "unit_price", unit_price()
    )


def genuine_deals(deals: DataFrame) -> DataFrame:
    """Filter to paid deals with a non-placeholder timestamp."""
    return filter_paid_deals(deals.filter(~has_placeholder_time()))


def deduplicate_sales(deals: DataFrame) -> DataFrame:
    """Deduplicate on ``SALE_KEY``, keeping the first stored row."""
    return first_per_key(deals, SALE_KEY, ["deal_id"])
