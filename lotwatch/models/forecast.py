"""Next-day percentile price forecasting by exponential smoothing of daily log prices.

Days with more deals get more weight because their percentiles are less noisy. The half-life is
selected by backtesting: each candidate forecasts every past day from the days before it, and the one
with the lowest mean absolute error across all items is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_diff,
    lead,
    log,
    sqrt,
    try_divide,
    when,
)

from lotwatch.functions.prices import price_from_log
from lotwatch.operators.deals import genuine_deals
from lotwatch.operators.price_history import day_prices
from lotwatch.session import reliable_checkpoint

HALF_LIVES_DAYS = (0.5, 1.0, 2.0, 4.0, 8.0)


def next_day_price_forecast(
    deals: DataFrame, target_date: date, percentile: float = 0.9
) -> DataFrame:
    """Return ``last_price``, ``forecast_price`` and, if known, ``actual_price`` per item traded before ``target_date``."""
    item_window = Window.partitionBy("item_url").orderBy("deal_date")
    deal_date = col("deal_date")
    unbounded_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_df = reliable_checkpoint(
        day_prices(genuine_deals(deals), percentile)
        .filter(deal_date <= target_date)
        .withColumns(
            {
                "age": date_diff(
                    F.max(when(deal_date < target_date, deal_date)).over(
                        unbounded_window
                    ),
                    deal_date,
                ),
                "next_price": lead("day_price").over(item_window),
            }
        )
        .filter(deal_date < target_date)
        .withColumn(
            "forecasts",
            array(
                *(
                    _smoothed_log_price(half_life, item_window)
                    for half_life in HALF_LIVES_DAYS
                )
            ),
        )
    )

    is_latest = col("age") == 0
    forecasts = [col("forecasts")[index] for index in range(len(HALF_LIVES_DAYS))]
    errors = (
        history_df.filter(~is_latest)
        .agg(*(avg(F.abs(forecast - log("next_price"))) for forecast in forecasts))
        .first()
    )
    best_index = min(range(len(forecasts)), key=lambda index: errors[index] or 0.0)
    return history_df.filter(is_latest).select(
        "item_url",
        col("day_price").alias("last_price"),
        col("next_price").alias("actual_price"),
        price_from_log(forecasts[best_index]).alias("forecast_price"),
    )


def _smoothed_log_price(half_life: float, window: WindowSpec) -> Column:
    """Return the running weighted mean log price, falling back to the day's own log price if its weight underflows."""
    weight = sqrt("deal_count") * F.pow(0.5, col("age") / half_life)
    log_price = log("day_price")
    weighted_mean = try_divide(
        F.sum(weight * log_price).over(window), F.sum(weight).over(window)
    )
    return coalesce(weighted_mean, log_price)
