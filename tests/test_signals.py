"""Test the buy rule and catalog reports against manually calculated results."""

import pytest

from lotwatch.operators import items as item_rules
from lotwatch.operators import reports, signals
from lotwatch.operators.signals import BuyRule
from lotwatch.sources.tables import DEALS, ITEMS
from tests.market import NOW, ago, make_dataframe, values

STATS_COLUMNS = (
    "item_url",
    "deal_count",
    "percentile_price",
    "typical_quantity",
    "buy_below",
    "signal",
)


@pytest.fixture
def market(spark):
    lots = {
        "a": [
            (600, 1),
            (700, 1),
            (800, 1),
            (900, 1),
            (1900, 2),
            (1000, 1),
            (5000, 5),
            (5000, 5),
            (5000, 1),
            (9, 0),
        ],
        "b": [(10000, 10), (1000, 1)],
        "d": [(2000, 1)],
    }
    deals = [
        {"item_url": key, "price": price, "quantity": quantity}
        for key in lots
        for price, quantity in lots[key]
    ]
    deals += [
        {"price": 500, "deal_ts": ago(hours=24)},
        {"price": 99999, "deal_ts": ago(hours=24, microseconds=1)},
    ]
    quotes = {"a": 850, "b": 900, "c": 470, "d": None}
    items = [
        {"item_url": key, "name": key.upper(), "min_price": quote}
        for key, quote in quotes.items()
    ]
    return make_dataframe(spark, ITEMS, items), make_dataframe(spark, DEALS, deals)


def test_computes_all_signal_types(market):
    assert values(signals.compute_buy_signals(*market, NOW), *STATS_COLUMNS) == [
        ("a", 10, 1000, 5, 900, "BUY"),
        ("b", 2, 1000, 1, 900, "WAIT"),
        ("c", 0, None, None, None, "NO_DATA"),
        ("d", 1, 2000, 1, 1800, "NO_QUOTE"),
    ]


def test_percentile_and_buy_factor_are_separate_settings(market):
    signals_df = signals.compute_buy_signals(
        *market, NOW, BuyRule(percentile=0.5, buy_factor=0.5)
    )
    assert values(signals_df, *STATS_COLUMNS)[0] == ("a", 10, 900, 1, 450, "WAIT")


def test_typical_quantity_falls_back_to_overall_mode_without_deals_near_percentile(
    market,
):
    assert (
        values(
            signals.compute_buy_signals(*market, NOW, BuyRule(tolerance=0)),
            *STATS_COLUMNS
        )[0][3]
        == 1
    )


def test_naive_datetime_is_treated_as_utc(market):
    assert (
        values(
            signals.compute_buy_signals(*market, NOW.replace(tzinfo=None)),
            *STATS_COLUMNS
        )[0][1]
        == 10
    )


def test_report_lines(market):
    report_df = signals.render_report(signals.compute_buy_signals(*market, NOW))
    assert [line for _, line in values(report_df, "item_url", "line")] == [
        "Аук 850.00 ₽, покупали 1 000.00 ₽ х 5 штук. |A| Покупай ниже 900.00 ₽. Есть варианты",
        "Аук 900.00 ₽, покупали 1 000.00 ₽ х 1 штук. |B| Покупай ниже 900.00 ₽. Жди рынка",
        "Нет данных за последние сутки для C.",
        "Аук —, покупали 2 000.00 ₽ х 1 штук. |D| Покупай ниже 1 800.00 ₽. Жди рынка",
    ]


def test_watchlist_accepts_list_of_exact_names(spark):
    names = ["O'Hara", "o'hara"] * 2
    items_df = make_dataframe(
        spark,
        ITEMS,
        [{"item_url": str(key), "name": name} for key, name in enumerate(names)],
    )
    assert values(
        item_rules.select_watchlist(items_df, ["O'Hara", "O'Hara", "unknown"]),
        "item_url",
    ) == ["0", "2"]
    assert values(item_rules.select_watchlist(items_df, []), "item_url") == []


def test_sixty_minute_refresh_threshold_is_inclusive(spark):
    last_updated = {
        "almost": ago(hours=1, microseconds=-1),
        "exactly": ago(hours=1),
        "never": None,
        "ahead": ago(hours=-2),
    }
    items_df = make_dataframe(
        spark,
        ITEMS,
        [{"item_url": key, "last_updated": ts} for key, ts in last_updated.items()],
    )
    due_df = item_rules.items_due_for_refresh(items_df, NOW)
    assert values(due_df, "item_url", "age_minutes") == [
        ("exactly", 60),
        ("never", None),
    ]


@pytest.mark.parametrize(
    ("prices", "median", "cheapest"),
    [
        ([1, 2, 3, 4], 3, 1),
        ([None, None, 1, 2, 3], 1, 1),
        ([None, None, 7], None, 1),
        ([0, 0, 5], 0, 2),
        ([None], None, 0),
    ],
)
def test_median_includes_null_prices(spark, prices, median, cheapest):
    stats_df = reports.catalog_stats(
        make_dataframe(spark, ITEMS, [{"min_price": price} for price in prices])
    )
    assert values(stats_df, "median_price", "cheapest_count") == [(median, cheapest)]


def test_summaries_of_empty_tables(spark):
    items_df = ITEMS.empty(spark)
    deals_df = DEALS.empty(spark)
    assert [tuple(row) for row in reports.catalog_stats(items_df).collect()] == [
        (None,) * 6 + (0,)
    ]
    assert values(
        reports.null_profile(deals_df, "deals", ["name"]), "null_count", "total_rows"
    ) == [(None, 0)]
    assert (
        values(
            signals.signal_parameter_sweep(items_df, deals_df, NOW),
            "buy_items",
            "no_data_items",
        )
        == [(0, 0)] * 15
    )
