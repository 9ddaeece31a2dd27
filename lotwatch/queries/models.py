"""Queries that fit statistical models to the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.times import DAY, as_utc
from lotwatch.models import (
    clipping,
    fair_price,
    forecast,
    price_index,
    resale,
    segments,
)
from lotwatch.operators import cleaning
from lotwatch.queries.context import AS_OF, source
from lotwatch.sources.tables import COLOR_TIERS, DEALS, QUOTE_POLLS


def clipped_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's reference price and range after removing outliers."""
    return clipping.clipped_reference_prices(source(spark, data_dir, DEALS))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index that controls for the mix of items traded."""
    return price_index.market_price_index(source(spark, data_dir, DEALS))


def fair_price_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict a fair price for each deal in the last day, training on earlier deals."""
    tiers = source(spark, data_dir, COLOR_TIERS)
    return fair_price.predict_fair_prices(
        source(spark, data_dir, DEALS), tiers, train_until=as_of - DAY
    )


def next_day_price_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each item's forecast and actual percentile price for the last full day."""
    return forecast.next_day_price_forecast(
        source(spark, data_dir, DEALS), (as_utc(as_of) - DAY).date()
    )


def resale_chance_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the probability of resale at a margin for the latest two days of quotes with known outcomes."""
    return resale.predict_resale_probabilities(
        cleaning.parse_poll_quotes(source(spark, data_dir, QUOTE_POLLS)),
        source(spark, data_dir, DEALS),
        train_until=as_of - 4 * DAY,
        score_from=as_of - 3 * DAY,
        score_until=as_of - DAY,
    )


def item_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to one of five market segments."""
    return segments.item_market_segments(source(spark, data_dir, DEALS))
