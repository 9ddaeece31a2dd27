"""Buy signals for items whose lowest listed price is well below their deal prices over the last 24 hours."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from lotwatch.distributed.hot_keys import handle_key_skew
from lotwatch.distributed.quantiles import (
    nearest_rank,
    values_at_ranks,
    with_values_at_ranks,
)
from lotwatch.functions.prices import format_price
from lotwatch.operators.deals import recent_unit_prices


@dataclass(frozen=True)
class BuyRule:
    """Buy below ``buy_factor`` times the ``percentile`` of recent unit prices.

    Deals less than ``tolerance`` away from the percentile price determine the item's typical lot size.
    """

    percentile: float = 0.9
    buy_factor: float = 0.9
    tolerance: float = 0.01

    def buy_below(self) -> Column:
        """Compute the buy threshold from the ``percentile_price`` column."""
        return col("percentile_price") * self.buy_factor

    def signal(self) -> Column:
        """Derive the signal from the ``percentile_price`` and ``min_price`` columns."""
        return (
            when(isnull("percentile_price"), "NO_DATA")
            .when(isnull("min_price"), "NO_QUOTE")
            .when(col("min_price") < self.buy_below(), "BUY")
            .otherwise("WAIT")
        )


@dataclass(frozen=True)
class ReportTemplates:
    """Message templates for the report, localized for the traders (Russian by default)."""

    no_data: str = "Нет данных за последние сутки для {name}."
    line: str = (
        "Аук {min_price}, покупали {percentile_price} х {typical_quantity} штук. |{name}| "
        "Покупай ниже {buy_below}. {advice}"
    )
    buy: str = "Есть варианты"
    wait: str = "Жди рынка"
    no_quote: str = "—"


@handle_key_skew("item_url", store_input=True)
def percentile_prices(
    recent: DataFrame, shares: Mapping[str, float], *, hot: bool
) -> DataFrame:
    """Compute each item's ``deal_count`` and one exact nearest-rank unit price percentile per ``shares`` entry."""
    ranks = {name: nearest_rank(quantile) for name, quantile in shares.items()}
    return values_at_ranks(
        recent, ["item_url"], "unit_price", ranks, size_as="deal_count", hot=hot
    )


def deal_time_span(recent: DataFrame) -> DataFrame:
    """Return the earliest and latest deal timestamps for each item."""
    return recent.groupBy("item_url").agg(
        F.min("deal_ts").alias("oldest_deal"), F.max("deal_ts").alias("newest_deal")
    )


def _with_percentile_price(recent: DataFrame, rule: BuyRule, hot: bool) -> DataFrame:
    """Add the item's ``deal_count`` and ``percentile_price`` to each deal, and flag deals ``near`` that price."""
    ranks = {"percentile_price": nearest_rank(rule.percentile)}
    with_stats = with_values_at_ranks(
        recent,
        ["item_url"],
        "unit_price",
        ranks,
        size_as="deal_count",
        row_id="deal_id",
        hot=hot,
    )
    return with_stats.withColumn(
        "near", F.abs(col("unit_price") - col("percentile_price")) < rule.tolerance
    )


@handle_key_skew("item_url", store_input=True)
def deals_near_percentile(
    recent: DataFrame, rule: BuyRule = BuyRule(), *, hot: bool
) -> DataFrame:
    """Return the deals within tolerance of their item's percentile price, which determine its typical lot size."""
    return (
        _with_percentile_price(recent, rule, hot)
        .filter("near")
        .drop("near", "deal_count")
    )


def _aggregate_lot_sizes(recent: DataFrame, rule: BuyRule, hot: bool) -> DataFrame:
    return (
        _with_percentile_price(recent, rule, hot)
        .groupBy("item_url", "deal_count", "percentile_price", "quantity")
        .agg(
            count("*").alias("deals"),
            F.min("unit_price").alias("lowest"),
            count_if("near").alias("near_count"),
            F.min(when(col("near"), col("unit_price"))).alias("lowest_near"),
        )
    )


@handle_key_skew("item_url", store_input=True)
def lot_size_histogram(
    recent: DataFrame, rule: BuyRule = BuyRule(), *, hot: bool
) -> DataFrame:
    """Count deals per item and lot size, both in total and near the percentile price (``near_count``)."""
    lot_sizes = _aggregate_lot_sizes(recent, rule, hot)
    return lot_sizes.select(
        "item_url", "quantity", col("deals").alias("deal_count"), "near_count"
    )


@handle_key_skew("item_url", store_input=True)
def typical_lot_size(
    recent: DataFrame, rule: BuyRule = BuyRule(), *, hot: bool
) -> DataFrame:
    """Compute each item's ``deal_count``, ``percentile_price`` and most frequent lot size at that price.

    Ties are broken by lowest unit price, then smallest lot size. If no deal is within the tolerance,
    the same ranking is applied to all of the item's deals.
    """

    def build_sort_key(count_col: str, min_price_col: str) -> Column:
        return struct(
            (-col(count_col)).alias("rarity"),
            col(min_price_col).alias("lowest"),
            "quantity",
        )

    near_sort_key = when(
        col("near_count") > 0, build_sort_key("near_count", "lowest_near")
    )
    typical_size = coalesce(
        F.min(near_sort_key), F.min(build_sort_key("deals", "lowest"))
    )["quantity"]
    lot_sizes = _aggregate_lot_sizes(recent, rule, hot)
    return lot_sizes.groupBy("item_url", "deal_count", "percentile_price").agg(
        typical_size.alias("typical_quantity")
    )


def _select_recent_lots(deals: DataFrame, as_of: datetime) -> DataFrame:
    return recent_unit_prices(deals, as_of).select(
        "deal_id", "item_url", "quantity", "unit_price"
    )


def compute_buy_signals(
    items: DataFrame, deals: DataFrame, as_of: datetime, rule: BuyRule = BuyRule()
) -> DataFrame:
    """Add trailing 24-hour statistics, the ``buy_below`` threshold and the ``signal`` to each item."""

    @handle_key_skew("item_url", store_input=True)
    def compute_item_stats(recent: DataFrame, *, hot: bool) -> DataFrame:
        # For non-skewed keys, the semi join drops other items' deals before the shuffle if items can be broadcast.
        relevant_deals = recent if hot else recent.join(items, "item_url", "left_semi")
        return typical_lot_size(relevant_deals, rule, hot=hot)

    return (
        items.join(
            compute_item_stats(_select_recent_lots(deals, as_of)), "item_url", "left"
        )
        .fillna(0, "deal_count")
        .withColumns({"buy_below": rule.buy_below(), "signal": rule.signal()})
    )


def render_report(
    signals: DataFrame, templates: ReportTemplates = ReportTemplates()
) -> DataFrame:
    """Render one human-readable recommendation ``line`` per item."""
    fields = {
        "name": col("name"),
        "min_price": coalesce(format_price(col("min_price")), lit(templates.no_quote)),
        "percentile_price": format_price(col("percentile_price")),
        "buy_below": format_price(col("buy_below")),
        "typical_quantity": col("typical_quantity").cast("string"),
        "advice": when(col("signal") == "BUY", templates.buy).otherwise(templates.wait),
    }

    def render(template: str) -> Column:
        parts = []
        for text, field, _, _ in Formatter().parse(template):
            parts += [lit(text), fields[field]] if field else [lit(text)]
        return concat(*parts)

    line = when(col("signal") == "NO_DATA", render(templates.no_data)).otherwise(
        render(templates.line)
    )
    return signals.select("item_url", line.alias("line"))


def top_bargains(
    items: DataFrame,
    deals: DataFrame,
    as_of: datetime,
    limit: int = 100,
    rule: BuyRule = BuyRule(),
) -> DataFrame:
    """Return the top ``limit`` buy signals by ``lot_gain``, the profit from reselling one typical lot."""
    lots = typical_lot_size(_select_recent_lots(deals, as_of), rule)
    gain = (col("percentile_price") - col("min_price")) * col("typical_quantity")
    order = [desc("lot_gain"), "item_url"]
    return (
        items.filter(col("min_price") > 0)
        .join(lots, "item_url")
        .filter(col("min_price") < rule.buy_below())
        .select(
            "item_url",
            "name",
            "min_price",
            "liquidity",
            "percentile_price",
            "typical_quantity",
        )
        .withColumn("lot_gain", gain)
        .orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def signal_parameter_sweep(
    items: DataFrame,
    deals: DataFrame,
    as_of: datetime,
    percentiles: Sequence[int] = (50, 55, 80, 90, 95),
    factor_percents: Sequence[int] = (80, 90, 95),
) -> DataFrame:
    """Count items per signal for every combination of percentile and buy factor, both given in percent."""
    quantiles = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    prices = percentile_prices(_select_recent_lots(deals, as_of), quantiles)
    has_deals = isnotnull("deal_count")
    quote = col("min_price")

    def count_signals(percentile: int, factor_percent: int) -> Column:
        threshold = col(f"p{percentile}") * (factor_percent / 100)
        return struct(
            lit(percentile).alias("percentile"),
            lit(factor_percent).alias("factor_percent"),
            count_if(quote < threshold).alias("buy_items"),
            count_if(quote >= threshold).alias("wait_items"),
            count_if(has_deals & quote.isNull()).alias("no_quote_items"),
            count_if(~has_deals).alias("no_data_items"),
        )

    grid = array(
        *(
            count_signals(percentile, factor)
            for percentile in percentiles
            for factor in factor_percents
        )
    )
    return (
        items.join(prices, "item_url", "left")
        .agg(grid.alias("grid"))
        .select(inline("grid"))
    )
