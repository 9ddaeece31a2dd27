"""Fair unit price prediction from item, lot size, upgrade level, rarity and time of day.

Log price is modelled as the item's recent baseline plus feature effects shared by all items. The
coefficients are fitted by least squares with item-day fixed effects, so that neither price differences
between items nor price drift can confound them.
"""

from datetime import datetime
from itertools import combinations_with_replacement
from math import tau

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    isnotnull,
    lit,
    log,
    nullif,
    pmod,
    sin,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from lotwatch.distributed.keyed import salted_join
from lotwatch.functions.prices import price_from_log
from lotwatch.functions.times import DAY, SECOND, timestamp_literal, period_number
from lotwatch.operators.deals import genuine_deals
from lotwatch.operators.price_guides import with_variant
from lotwatch.session import reliable_checkpoint

FEATURES = ["log_quantity", "level", "tier", "clock_sine", "clock_cosine"]
_MEASURES = [*FEATURES, "log_price"]
_MEASURE_PAIRS = list(combinations_with_replacement(_MEASURES, 2))

# Half-life of a deal's weight in its item's baseline.
HALF_LIFE_DAYS = 1.0


def predict_fair_prices(
    deals: DataFrame, tiers: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on deals before ``train_until`` and return ``predicted_price`` for every valid deal at or after it."""
    features_df = _with_features(deals, tiers)
    is_training = col("deal_ts") < timestamp_literal(train_until)
    daily_moments_df = reliable_checkpoint(
        _compute_daily_moments(features_df.filter(is_training))
    )
    coefficients = _fit_coefficients(daily_moments_df)

    # Unseen items fall back to the market average, and a color with no known tier has no effect.
    market_means = daily_moments_df.agg(
        *(avg(measure).alias(measure) for measure in _MEASURES)
    ).first()
    baseline = {
        name: coalesce(col("usual")[name], lit(market_means[name]).cast("double"))
        for name in _MEASURES
    }
    log_price = coalesce(baseline["log_price"], lit(0.0))
    for feature, coefficient in coefficients.items():
        log_price += coefficient * coalesce(col(feature) - baseline[feature], lit(0.0))

    holdout_df = features_df.filter(~is_training)
    joined_df = salted_join(
        holdout_df,
        _compute_item_baselines(daily_moments_df),
        ["item_url"],
        "left",
        spread_by=["deal_id"],
    )
    return joined_df.select(
        "deal_id",
        "item_url",
        "unit_price",
        price_from_log(log_price).alias("predicted_price"),
    )


def _with_features(deals: DataFrame, tiers: DataFrame) -> DataFrame:
    angle = pmod(unix_seconds("deal_ts"), lit(DAY // SECOND)) * (tau * (SECOND / DAY))
    return with_variant(genuine_deals(deals), tiers).withColumns(
        {
            "log_price": log("unit_price"),
            "log_quantity": log("quantity"),
            "tier": nullif("tier", lit(0)),
            "clock_sine": sin(angle),
            "clock_cosine": cos(angle),
        }
    )


def _compute_daily_moments(training_deals: DataFrame) -> DataFrame:
    """Compute the deal count, means and sums of centered cross-products per item and day."""

    def sum_centered_products(x_col: str, y_col: str) -> Column:
        x, y = (
            when(isnotnull("tier"), col(name).cast("double")) for name in (x_col, y_col)
        )
        return F.sum(x * y) - try_divide(F.sum(x) * F.sum(y), count("tier"))

    return training_deals.groupBy(
        "item_url", period_number("deal_ts", DAY).alias("day")
    ).agg(
        count("*").alias("deals"),
        *(avg(measure).alias(measure) for measure in _MEASURES),
        *(
            sum_centered_products(*pair).alias("_by_".join(pair))
            for pair in _MEASURE_PAIRS
        ),
    )


def _fit_coefficients(daily_moments: DataFrame) -> dict[str, float]:
    """Solve the normal equations. A small ridge penalty gives constant features a zero coefficient."""
    sums = daily_moments.agg(
        *(F.sum("_by_".join(pair)) for pair in _MEASURE_PAIRS)
    ).first()
    gram_matrix = np.zeros((len(_MEASURES), len(_MEASURES)))
    gram_matrix[np.triu_indices_from(gram_matrix)] = [value or 0.0 for value in sums]
    gram_matrix += np.triu(gram_matrix, 1).T
    coefficients = np.linalg.lstsq(
        gram_matrix[:-1, :-1] + 1e-3 * np.eye(len(FEATURES)), gram_matrix[:-1, -1]
    )[0]
    return dict(zip(FEATURES, coefficients.tolist(), strict=True))


def _compute_item_baselines(daily_moments: DataFrame) -> DataFrame:
    """Compute each item's baseline (``usual``): the recency-weighted means of its features and log price."""
    age_days = F.max("day").over(Window.partitionBy("item_url")) - col("day")
    weight = col("weight")

    def weighted_mean(measure: str) -> Column:
        return try_divide(
            F.sum(weight * col(measure)), F.sum(when(isnotnull(measure), weight))
        ).alias(measure)

    weighted_df = daily_moments.withColumn(
        "weight", col("deals") * F.pow(0.5, age_days / HALF_LIFE_DAYS)
    )
    return weighted_df.groupBy("item_url").agg(
        struct(*map(weighted_mean, _MEASURES)).alias("usual")
    )
