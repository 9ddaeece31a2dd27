"""Predict the probability that a unit bought at its quoted price can be resold at a margin within a day.

The model is a logistic regression comparing the target resale price with the item's sale prices in
the day and the week before the quote. Lookback windows include only complete hours before the quote.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    tanh,
    try_divide,
)

from lotwatch.distributed.hot_keys import colocate_by_key, handle_key_skew
from lotwatch.distributed.keyed import salted_join
from lotwatch.functions.times import HOUR, as_utc, timestamp_literal, period_number
from lotwatch.operators.deals import filter_paid_deals
from lotwatch.operators.quote_matching import (
    RESALE_HORIZON,
    filter_deals_to_quote_range,
    with_best_resale_price,
)
from lotwatch.session import reliable_checkpoint

LOOKBACK_HOURS = (24, 168)

# Lower bound on the standard deviation of log prices, so a constant-price item still has a nonzero scale.
_MIN_SPREAD = 0.05


def predict_resale_probabilities(
    quotes: DataFrame,
    deals: DataFrame,
    train_until: datetime,
    score_from: datetime,
    score_until: datetime,
    buy_factor: float = 0.9,
) -> DataFrame:
    """Return the predicted ``chance`` and the ``resold`` label for each positive quote in the scoring period.

    A quote is labelled resold if it is below ``buy_factor`` times a unit price paid within the next day.
    The model is trained on quotes before ``train_until``.
    """
    if as_utc(train_until) + RESALE_HORIZON > as_utc(score_from):
        raise ValueError(
            "the outcomes of all training quotes must be known before scoring starts"
        )
    is_training = col("fetched_at") < timestamp_literal(train_until)
    is_scoring = col("fetched_at") >= timestamp_literal(score_from)
    is_eligible = (
        (col("min_price") > 0)
        & (is_training | is_scoring)
        & (col("fetched_at") < timestamp_literal(score_until))
    )
    quotes = reliable_checkpoint(quotes.filter(is_eligible).distinct())
    sales = filter_paid_deals(
        filter_deals_to_quote_range(
            quotes, deals, (max(LOOKBACK_HOURS) + 1) * HOUR, RESALE_HORIZON
        )
    )
    examples = reliable_checkpoint(_build_labelled_examples(quotes, sales, buy_factor))
    probability = _fit_resale_model(examples.filter(is_training))
    return examples.filter(is_scoring).select(
        "poll_id", "item_url", "min_price", "resold", probability.alias("chance")
    )


@handle_key_skew("item_url")
def _build_labelled_examples(
    quotes: DataFrame, sales: DataFrame, buy_factor: float, *, hot: bool
) -> DataFrame:
    """Add the ``resold`` label and the ``features`` array to each quote."""
    is_resold = coalesce(col("best_price") * buy_factor > col("min_price"), lit(False))
    labelled = with_best_resale_price(quotes, sales, hot=hot).withColumn(
        "hour", period_number("fetched_at", HOUR)
    )
    lookback_stats = _compute_lookback_stats(quotes, sales, hot)
    enriched = salted_join(
        labelled,
        lookback_stats,
        ["item_url", "hour"],
        "inner",
        spread_by=["poll_id"],
        hot=hot,
    )
    features = _build_features(log("min_price") - math.log(buy_factor))
    return enriched.select(
        *quotes.columns, is_resold.alias("resold"), features.alias("features")
    )


def _compute_lookback_stats(
    quotes: DataFrame, sales: DataFrame, hot: bool
) -> DataFrame:
    """Compute each lookback window's log-price count, sum and sum of squares, per item and hour with quotes."""
    log_price = col("log_price")
    sale_prices = sales.select(
        "item_url", period_number("deal_ts", HOUR), log("unit_price")
    )
    sale_prices = sale_prices.toDF("item_url", "hour", "log_price")
    quote_hours = quotes.select(
        "item_url", period_number("fetched_at", HOUR).alias("hour")
    )
    aggregates = {
        "deals": count(log_price),
        "total": F.sum(log_price),
        "squares": F.sum(log_price * log_price),
    }
    hourly_stats = (
        colocate_by_key(
            sale_prices.unionByName(quote_hours, allowMissingColumns=True),
            "item_url",
            hot,
        )
        .groupBy("item_url", "hour")
        .agg(
            bool_or(log_price.isNull()).alias("quoted"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )

    # Spark recomputes a sliding frame for every row; subtracting two running sums takes a single pass.
    def running_sum(name: str, hours_back: int) -> Column:
        window = (
            Window.partitionBy("item_url")
            .orderBy("hour")
            .rangeBetween(Window.unboundedPreceding, -hours_back)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    lookback_columns = {
        f"{name}_{hours}": running_sum(name, 1) - running_sum(name, hours + 1)
        for name in aggregates
        for hours in LOOKBACK_HOURS
    }
    return (
        hourly_stats.withColumns(lookback_columns)
        .filter("quoted")
        .select("item_url", "hour", *lookback_columns)
    )


def _build_features(target_log_price: Column) -> Column:
    """Build features comparing ``target_log_price`` with recent log prices. ``tanh`` limits the effect of outliers."""
    features = []
    for hours in LOOKBACK_HOURS:
        deal_count = col(f"deals_{hours}")
        mean = try_divide(f"total_{hours}", deal_count)
        stddev = sqrt(
            greatest(
                try_divide(f"squares_{hours}", deal_count) - mean * mean,
                lit(_MIN_SPREAD**2),
            )
        )
        features += [
            tanh((mean - target_log_price) / (3 * stddev)),
            log(stddev),
            log1p(deal_count),
            signum(deal_count),
        ]
    return array(*(coalesce(feature, lit(0.0)) for feature in features))


def _fit_resale_model(training_data: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over ``features``.

    Falls back to a smoothed base rate if the training data has fewer than two classes.
    """
    example_count, positive_count = training_data.agg(
        count("*"), count_if("resold")
    ).first()
    if positive_count in (0, example_count):
        return lit((positive_count + 1) / (example_count + 2))
    labelled = training_data.withColumns(
        {"features": array_to_vector("features"), "label": col("resold").cast("double")}
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
