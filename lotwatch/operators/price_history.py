"""Time series of deal prices and quoted prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lotwatch.distributed.hot_keys import colocate_by_key, handle_key_skew
from lotwatch.distributed.ordered import RunningAggregate, with_running_aggregates
from lotwatch.distributed.quantiles import nearest_rank, values_at_ranks
from lotwatch.distributed.sliding import sliding_percentiles
from lotwatch.functions.times import (
    HOUR,
    hour_start,
    period_number,
    period_start,
    utc_date,
)
from lotwatch.operators.deals import (
    LOOKBACK,
    deduplicate_sales,
    genuine_deals,
    with_unit_prices,
)
from lotwatch.sources.tables import SALE_KEY

# Deal columns required to compute volume metrics.
VOLUME_COLUMNS = ["deal_id", *SALE_KEY, "quantity"]


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for the trading volume of a group of deals."""
    return [
        count("*").alias("deal_count"),
        F.sum("quantity").alias("pieces"),
        F.sum("price").alias("turnover"),
    ]


def volume_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated volume metrics."""
    return [
        F.sum(metric).alias(metric) for metric in ("deal_count", "pieces", "turnover")
    ]


@handle_key_skew("item_url", summarises=True)
def daily_price_bars(deals: DataFrame, *, hot: bool) -> DataFrame:
    """Compute OHLC unit prices and volume per item and UTC date from deduplicated sales."""
    sort_key = struct("deal_ts", "deal_id")
    return (
        genuine_deals(
            deduplicate_sales(
                colocate_by_key(deals.select(*VOLUME_COLUMNS), "item_url", hot)
            )
        )
        .groupBy("item_url", utc_date("deal_ts").alias("deal_date"))
        .agg(
            min_by("unit_price", sort_key).alias("open_price"),
            F.max("unit_price").alias("high_price"),
            F.min("unit_price").alias("low_price"),
            max_by("unit_price", sort_key).alias("close_price"),
            *volume_aggregates(),
        )
        .withColumn("mean_price", col("turnover") / col("pieces"))
    )


def merge_hourly_volume(hourly_totals: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Merge sales not yet counted in ``hourly_totals`` into the volume and price range per item and UTC hour."""
    increments = genuine_deals(new_sales).select(
        "item_url",
        hour_start("deal_ts").alias("hour_start"),
        lit(1).alias("deal_count"),
        col("quantity").alias("pieces"),
        col("price").alias("turnover"),
        col("unit_price").alias("low_price"),
        col("unit_price").alias("high_price"),
    )
    return (
        hourly_totals.unionByName(increments)
        .groupBy("item_url", "hour_start")
        .agg(
            *volume_rollup_aggregates(),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
    )


@handle_key_skew("item_url")
def day_prices(deals: DataFrame, percentile: float, *, hot: bool) -> DataFrame:
    """Compute the exact percentile ``day_price`` and deal count per item and date. Requires ``unit_price``."""
    dated_deals = deals.withColumn("deal_date", utc_date("deal_ts"))
    ranks = {"day_price": nearest_rank(percentile)}
    return values_at_ranks(
        dated_deals,
        ["item_url", "deal_date"],
        "unit_price",
        ranks,
        size_as="deal_count",
        hot=hot,
    )


def trailing_percentiles(
    deals: DataFrame, percentile: float, windows: DataFrame | None = None, *, hot: bool
) -> DataFrame:
    """Compute ``deal_count`` and ``percentile_price`` for each non-empty 24-hour window.

    A window is identified by ``item_url`` and the index of its last ``hour``. If ``windows`` is
    omitted, a window ends at every hour that has deals.
    """
    rows = with_unit_prices(deals).select(
        "item_url",
        period_number("deal_ts", HOUR).alias("period"),
        col("unit_price").alias("value"),
        lit(windows is None).alias("wanted"),
    )
    if windows is not None:
        requested_windows = windows.select(
            "item_url", col("hour").alias("period"), lit(True).alias("wanted")
        )
        rows = rows.unionByName(requested_windows, allowMissingColumns=True)
    window_stats = sliding_percentiles(
        rows, "item_url", LOOKBACK // HOUR, percentile, hot=hot
    )
    return window_stats.withColumnsRenamed(
        {"period": "hour", "size": "deal_count", "value": "percentile_price"}
    )


@handle_key_skew("item_url")
def rolling_percentile_prices(
    deals: DataFrame, percentile: float = 0.9, *, hot: bool
) -> DataFrame:
    """Compute the trailing 24-hour percentile price at the end of every hour in which an item was sold."""
    window_end = period_start(col("hour") + 1, HOUR).alias("window_end")
    prices = trailing_percentiles(deals, percentile, hot=hot)
    return prices.select("item_url", window_end, "deal_count", "percentile_price")


@handle_key_skew("name")
def price_log_intervals(price_log: DataFrame, *, hot: bool) -> DataFrame:
    """Build price validity intervals (SCD Type 2) per name. Timestamp ties resolve to the highest ``obs_id``."""
    observations = (
        colocate_by_key(price_log.filter(isnotnull("observed_at")), "name", hot)
        .groupBy("name", "observed_at")
        .agg(max_by("price", "obs_id").alias("price"))
    )
    previous_agg = {"previous": RunningAggregate(F.max, struct("observed_at", "price"))}
    with_previous = with_running_aggregates(
        observations, ["name"], ["observed_at"], previous_agg, hot=hot
    )

    # Observations in an interval share the same next price change, so its timestamp serves as the grouping key.
    is_change = ~col("price").eqNullSafe(col("previous.price"))
    next_change_agg = {
        "valid_to": RunningAggregate(F.min, when(is_change, col("observed_at")))
    }
    return (
        with_running_aggregates(
            with_previous, ["name"], [desc("observed_at")], next_change_agg, hot=hot
        )
        .groupBy("name", "valid_to", "price")
        .agg(
            F.min("observed_at").alias("valid_from"),
            min_by("previous.price", "observed_at").alias("previous_price"),
            count("*").alias("observations"),
        )
        .select(
            "name", "valid_from", "valid_to", "price", "previous_price", "observations"
        )
    )
