"""Match quotes to earlier and later deals without building their Cartesian product."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from lotwatch.distributed.hot_keys import colocate_by_key, handle_key_skew
from lotwatch.distributed.keyed import salted_join
from lotwatch.distributed.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_aggregates_as_of,
)
from lotwatch.functions.prices import unit_price
from lotwatch.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    elapsed,
    period_number,
    shift_timestamp,
    utc_date,
)
from lotwatch.operators.cleaning import POLL_ORDER
from lotwatch.operators.deals import LOOKBACK, with_unit_prices
from lotwatch.operators.price_history import trailing_percentiles
from lotwatch.operators.signals import BuyRule
from lotwatch.session import reliable_checkpoint

QUOTE_LIFETIME = timedelta(minutes=60)
RESALE_HORIZON = DAY
FILL_TOLERANCE = 0.01


@handle_key_skew("item_url")
def deals_with_prevailing_quote(
    deals: DataFrame,
    quotes: DataFrame,
    lifetime: timedelta = QUOTE_LIFETIME,
    *,
    hot: bool,
) -> DataFrame:
    """As-of join each deal to its item's latest quote, if less than ``lifetime`` old, and add ``paid_ratio``."""
    priced_deals = deals.select(
        "deal_id", "item_url", "deal_ts", unit_price().alias("unit_price")
    )
    events = quotes.withColumn("deal_ts", col("fetched_at"))
    last_quote_agg = {
        "quote": RunningAggregate(F.max, struct("fetched_at", "poll_id", "min_price"))
    }
    quote = when(
        col("quote.fetched_at") > shift_timestamp("deal_ts", -lifetime), col("quote")
    )
    return (
        with_aggregates_as_of(
            priced_deals, events, ["item_url"], "deal_ts", last_quote_agg, hot=hot
        )
        .withColumns(
            {
                "poll_id": quote.poll_id,
                "quoted_at": quote.fetched_at,
                "quote_price": quote.min_price,
            }
        )
        .withColumn("paid_ratio", try_divide("unit_price", "quote_price"))
        .drop("quote")
    )


def filter_deals_to_quote_range(
    quotes: DataFrame, deals: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Filter deals to the quote time range padded by ``before`` and ``after``, allowing predicate pushdown."""
    first, last = quotes.agg(
        unix_micros(F.min("fetched_at")), unix_micros(F.max("fetched_at"))
    ).first()
    start, end = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in (first, last)
    )
    return deals.filter(
        col("deal_ts").between(
            shift_timestamp(start, -before), shift_timestamp(end, after)
        )
    )


def backtest_buy_signals(
    quotes: DataFrame, deals: DataFrame, rule: BuyRule = BuyRule()
) -> DataFrame:
    """Apply the buy rule to each distinct quote, using deals from the preceding 24 full hours.

    For a buy signal, ``resold_at`` is the time of the first deal at or above the percentile price within a day.
    """
    return _backtest(
        quotes,
        filter_deals_to_quote_range(quotes, deals, LOOKBACK + HOUR, RESALE_HORIZON),
        rule,
    )


@handle_key_skew("item_url")
def _backtest(
    quotes: DataFrame, deals: DataFrame, rule: BuyRule, *, hot: bool
) -> DataFrame:
    hourly = quotes.withColumn("hour", period_number("fetched_at", HOUR) - 1)
    prices = trailing_percentiles(deals, rule.percentile, hourly, hot=hot)
    signals = salted_join(
        hourly.distinct(),
        prices,
        ["item_url", "hour"],
        "left",
        spread_by=["poll_id"],
        hot=hot,
    )
    signals = reliable_checkpoint(
        signals.fillna(0, "deal_count").withColumn("signal", rule.signal())
    )

    is_buy = col("signal") == "BUY"
    resales = _find_resale_candidates(signals.filter(is_buy), deals, hot)
    resale_agg = {"resold_at": RunningAggregate(F.min, col("deal_ts"))}
    is_within_horizon = col("resold_at") <= shift_timestamp(
        "fetched_at", RESALE_HORIZON
    )
    return (
        with_aggregates_as_of(
            signals,
            resales,
            ["item_url", "hour"],
            "fetched_at",
            resale_agg,
            hot=hot,
            backwards=True,
        )
        .withColumn("resold_at", when(is_buy & is_within_horizon, col("resold_at")))
        .select(
            *quotes.columns, "deal_count", "percentile_price", "signal", "resold_at"
        )
    )


def _find_resale_candidates(buys: DataFrame, deals: DataFrame, hot: bool) -> DataFrame:
    """Find deals that meet the target price per item and buy hour, with the latest quote time each can match.

    Within the quote's own hour, every qualifying deal timestamp is needed. After that hour only the
    earliest is needed, and that deal always sets a new running maximum within its hour. Only those
    few deals are therefore joined to the targets of the preceding 24 hours.
    """
    keys = ["item_url", "deal_hour"]
    quote_hour = col("hour") + 1
    price = col("unit_price")
    targets = buys.select("item_url", "hour", "percentile_price").distinct()
    later_hours = explode(sequence(quote_hour + 1, quote_hour + RESALE_HORIZON // HOUR))
    sales = with_unit_prices(deals).select(
        "item_url", "deal_ts", price, period_number("deal_ts", HOUR).alias(keys[1])
    )
    highs = with_running_aggregates(
        sales,
        keys,
        ["deal_ts", desc(price)],
        {"high": RunningAggregate(F.max, price)},
        hot=hot,
    )
    highs = highs.filter(isnull("high") | (price > col("high"))).drop("high")
    return (
        salted_join(
            sales,
            targets.withColumn("deal_hour", quote_hour),
            keys,
            "inner",
            spread_by=["deal_ts"],
            hot=hot,
        )
        .unionByName(highs.join(targets.withColumn("deal_hour", later_hours), keys))
        .filter(price >= col("percentile_price"))
        .groupBy(
            "item_url",
            "hour",
            when(col("deal_hour") == quote_hour, col("deal_ts")).alias("_own_time"),
        )
        .agg(F.min("deal_ts").alias("deal_ts"))
        .withColumn("fetched_at", shift_timestamp("deal_ts", -MICROSECOND))
    )


@handle_key_skew("item_url")
def bargain_changes(
    quotes: DataFrame,
    prices: DataFrame,
    on_bargain: DataFrame,
    rule: BuyRule = BuyRule(),
    *,
    hot: bool,
) -> DataFrame:
    """Return the quotes at which an item's ``bargain`` state changes, using the previous UTC day's threshold.

    ``prices`` holds the ``percentile_price`` per item and ``deal_date``. ``on_bargain`` is the initial
    state: the items that were bargains before their first quote in ``quotes``.
    """
    dated = colocate_by_key(quotes, "item_url", hot).withColumn(
        "deal_date", date_sub(utc_date("fetched_at"), 1)
    )
    joined = salted_join(
        dated, prices, ["item_url", "deal_date"], "left", spread_by=["poll_id"], hot=hot
    )
    flagged = joined.distinct().withColumns(
        {"buy_below": rule.buy_below(), "bargain": rule.signal() == "BUY"}
    )

    previous_agg = {"previous": RunningAggregate(F.max, struct(*POLL_ORDER, "bargain"))}
    with_previous = with_running_aggregates(
        flagged, ["item_url"], POLL_ORDER, previous_agg, hot=hot
    )
    initial_state = on_bargain.withColumn("carried", lit(True))
    return (
        salted_join(
            with_previous,
            initial_state,
            ["item_url"],
            "left",
            spread_by=["poll_id"],
            hot=hot,
        )
        .filter(col("bargain") != coalesce("previous.bargain", "carried", lit(False)))
        .select(*quotes.columns, "buy_below", "bargain")
    )


@handle_key_skew("item_url")
def with_best_resale_price(
    quotes: DataFrame,
    deals: DataFrame,
    horizon: timedelta = RESALE_HORIZON,
    *,
    hot: bool,
) -> DataFrame:
    """Add ``best_price``, the highest ``unit_price`` of the item's deals within ``horizon`` after each quote.

    Time is bucketed into blocks of length ``horizon``. Each window then covers the end of one block
    and the start of the next, so both parts can be computed as running maximums.
    """
    keys = ["item_url", "block"]
    max_agg = RunningAggregate(F.max, col("unit_price"))
    sales = deals.withColumns(
        {"time": col("deal_ts"), "block": period_number("deal_ts", horizon)}
    )

    window_start = shift_timestamp("fetched_at", MICROSECOND)
    starts = quotes.withColumns(
        {"time": window_start, "block": period_number(window_start, horizon)}
    )
    with_first_part = with_aggregates_as_of(
        starts, sales, keys, "time", {"first_part": max_agg}, hot=hot, backwards=True
    )

    ends = with_first_part.withColumns(
        {"time": shift_timestamp("fetched_at", horizon), "block": col("block") + 1}
    )
    with_both_parts = with_aggregates_as_of(
        ends, sales, keys, "time", {"second_part": max_agg}, hot=hot
    )
    return with_both_parts.select(
        *quotes.columns, greatest("first_part", "second_part").alias("best_price")
    )


def match_quote_fills(
    quotes: DataFrame,
    deals: DataFrame,
    lifetime: timedelta = QUOTE_LIFETIME,
    tolerance: float = FILL_TOLERANCE,
    *,
    hot: bool | None = None,
) -> DataFrame:
    """Match each distinct quote to the first deal at its price within ``lifetime``, dropping unfilled quotes.

    Deals must have a ``unit_price``. They are first joined to the distinct quoted prices by time and
    price bucket. Finding the fill is then an as-of join on item and quoted price. Skew handling
    applies only to the as-of join, so the deals are scanned once.
    """

    def price_bucket(price: Column) -> Column:
        return floor(price / (2 * tolerance))

    offer_keys = ["item_url", "min_price"]
    ask = col("min_price")
    block = period_number("fetched_at", lifetime)
    offers = (
        quotes.select(*offer_keys, explode(array(block, block + 1)).alias("block"))
        .distinct()
        .withColumn(
            "cell",
            explode(
                sequence(price_bucket(ask - tolerance), price_bucket(ask + tolerance))
            ),
        )
    )
    fill_candidates = (
        filter_deals_to_quote_range(quotes, deals, timedelta(0), lifetime)
        .withColumns(
            {
                "block": period_number("deal_ts", lifetime),
                "cell": price_bucket(col("unit_price")),
            }
        )
        .join(offers, ["item_url", "block", "cell"])
        .filter(F.abs(col("unit_price") - ask) < tolerance)
        .select(*offer_keys, "deal_ts", "deal_id")
    )
    return _find_first_fills(
        quotes, reliable_checkpoint(fill_candidates), lifetime, hot=hot
    )


@handle_key_skew("item_url")
def _find_first_fills(
    quotes: DataFrame, paying: DataFrame, lifetime: timedelta, *, hot: bool
) -> DataFrame:
    offer_keys = ["item_url", "min_price"]
    events = paying.withColumn("fetched_at", col("deal_ts"))
    fill_agg = {"fill": RunningAggregate(F.min, struct("deal_ts", "deal_id"))}
    return (
        with_aggregates_as_of(
            quotes.distinct(),
            events,
            offer_keys,
            "fetched_at",
            fill_agg,
            hot=hot,
            backwards=True,
        )
        .filter(col("fill.deal_ts") <= shift_timestamp("fetched_at", lifetime))
        .select(
            *quotes.columns,
            "fill.deal_id",
            elapsed("fetched_at", "fill.deal_ts", SECOND).alias("wait_seconds"),
        )
    )
