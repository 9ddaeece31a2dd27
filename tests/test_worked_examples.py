"""Query tests on small datasets with hand-computed results, covering ties and boundary conditions."""

import pytest

from lotwatch.queries.registry import QUERIES
from lotwatch.sources import tables
from tests.market import (
    GRAY,
    NOW,
    ago,
    make_card_html,
    make_history_row_html,
    make_item_html,
    make_item_snapshot,
    label,
    collect_records,
    url,
)
from tests.odd_market import write_tables

TABLES = {
    "deals": tables.DEALS,
    "items": tables.ITEMS,
    "links": tables.ITEM_LINKS,
    "history": tables.HISTORY_ROWS,
    "polls": tables.QUOTE_POLLS,
    "log": tables.PRICE_LOG,
    "pages": tables.SNAPSHOTS,
    "tiers": tables.COLOR_TIERS,
    "watchlist": tables.WATCHLIST,
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that writes the input tables, runs a query and returns its rows as tuples.

    Tables persist across calls within a test. Rows are sorted with nulls first unless ``ordered`` is set.
    """

    def run_query(query_name, ordered=False, **input_tables):
        data_dir = write_tables(
            tmp_path,
            [(TABLES[table], records) for table, records in input_tables.items()],
        )
        results = [
            tuple(row.values())
            for row in collect_records(QUERIES[query_name](spark, data_dir))
        ]
        return (
            results
            if ordered
            else sorted(
                results, key=lambda row: [(value is not None, value) for value in row]
            )
        )

    return run_query


def rows(columns, *values):
    return [
        dict(zip(columns.split(), row if " " in columns else [row], strict=True))
        for row in values
    ]


def hours_from_now(hours):
    return ago(hours=-hours)


def make_history_rows(item_url, fetch_hour, *sales):
    """Build the history rows for one page fetch from sales given as (hour offset, price) pairs."""
    values = (
        (item_url, hours_from_now(fetch_hour), label(hours_from_now(hour)), str(price))
        for hour, price in sales
    )
    return rows("item_url fetched_at label_text price_text", *values)


def test_duplicate_groups_and_color_counts(run):
    lots = [
        (7, 5, 1, "b"),
        (3, 5, 1, "b"),
        (9, 5, 2, "B"),
        (4, 0, 1, ""),
        (5, 0, 1, ""),
        (6, 6, 1, "a"),
    ]
    deals = rows("deal_id price quantity row_color", *lots)
    assert run("duplicate_groups", deals=deals) == [
        (3, "a", NOW, 5, 3, 2),
        (4, "a", NOW, 0, 2, 1),
    ]
    assert run("color_counts", ordered=True) == [("", 2), ("b", 2), ("B", 1), ("a", 1)]


def test_rare_items(run):
    lots = [
        ("a", "x", "red", 1),
        ("a", "x", "Red", 3),
        ("a", None, "red", 2),
        ("a", None, "", 0),
        ("b", "y", "red", 1),
    ]
    deals = rows("item_url name row_color enchant_level", *lots, lots[-1])
    assert run("multi_color_items", deals=deals) == [("a", None, 2), ("a", "x", 2)]
    assert run("enchanted_items") == [("a", None, 2), ("a", "x", 3)]
    assert run("rare_items", ordered=True) == [
        ("MultiColor", "a", None, 2),
        ("MultiColor", "a", "x", 2),
        ("HighEnchant", "a", "x", 3),
        ("HighEnchant", "a", None, 2),
    ]


def test_item_states(run):
    states = [
        ("a", "n", None, None, None),
        ("b", "n", 5, 24, NOW),
        ("B", "m", 0, 24, None),
        ("c", "n", 1, -1, NOW),
    ]
    items = rows("item_url name min_price liquidity last_updated", *states)
    ranked = run("rank_by_liquidity", ordered=True, items=items)
    assert ranked == [
        (1, *states[2]),
        (2, *states[1]),
        (3, *states[3]),
        (4, *states[0]),
    ]
    assert [row[::3] for row in run("mark_unmeasured_items")] == [
        ("B", False),
        ("a", True),
        ("b", False),
        ("c", False),
    ]

    links = rows(
        "item_id name item_url",
        ("1", "n", "a"),
        ("2", "n", "b"),
        ("3", "other", "b"),
        ("4", "n", "A"),
    )
    assert run("lookup_item_state", links=links) == [
        ("1", "a", None, None, True),
        ("2", "b", 5, NOW, True),
        ("3", "b", 5, NOW, True),
        ("4", "A", None, None, False),
    ]
    backfilled = run(
        "backfill_deal_names",
        deals=rows("item_url name", ("B", None), ("b", "old"), ("gone", "old")),
    )
    assert [(row[0], row[-1]) for row in backfilled] == [(1, "m"), (2, "n"), (3, None)]


def test_liquidity(run):
    items = rows("item_url", *"abcd")
    history = (
        make_history_rows("a", -9, (-10, 1))
        + make_history_rows("a", 0, (-5, 1), (-1.5, 1))
        + [{"label_text": "earlier"}]
    )
    history += make_history_rows("b", 0, (-30, 1)) + make_history_rows("c", -3, (0, 1))
    expected = [
        ("a", NOW, 2, 1.5),
        ("b", NOW, 1, 24),
        ("c", hours_from_now(-3), 1, -3),
        ("d", None, 0, 24),
    ]
    assert run("item_liquidity", items=items, history=history) == expected

    frequent_deals = [
        ("a", ago(minutes=3 * step), price)
        for step in range(1, 106)
        for price in (1, 2, 2)
    ]
    deals = rows(
        "item_url deal_ts price",
        *frequent_deals,
        ("b", NOW, 1),
        ("b", hours_from_now(-25), 1),
        ("c", hours_from_now(1), 1),
    )
    expected = [
        ("a", 210, hours_from_now(-5), 5),
        ("b", 2, hours_from_now(-25), 24),
        ("c", 0, None, 24),
        ("d", 0, None, 24),
    ]
    assert run("liquidity_from_deals", deals=deals) == expected


def test_recommendation_inputs_and_top_bargains(run):
    # Ten recent unit prices: six of 10, then 100, 100, 100 and 500. The ninth in ascending order is 100.
    lots = [(hours_from_now(-24), 1, 10)] * 6 + [
        (NOW, 5, 500),
        (NOW, 5, 500),
        (NOW, 1, 100),
        (hours_from_now(2), 2, 1000),
    ]
    lots += [(ago(hours=24, seconds=1), 1, 900), (hours_from_now(3), 0, 900)]
    deals = rows("deal_ts quantity price", *lots) + rows(
        "item_url price", ("b", 200), ("c", 200), ("d", 200)
    )
    assert run("deal_time_span", deals=deals)[:2] == [
        ("a", hours_from_now(-24), hours_from_now(2)),
        ("b", NOW, NOW),
    ]
    assert [row[0] for row in run("deals_near_percentile")] == [7, 8, 9, 13, 14, 15]
    assert run("lot_size_histogram")[:4] == [
        ("a", 1, 7, 1),
        ("a", 2, 1, 0),
        ("a", 5, 2, 2),
        ("b", 1, 1, 1),
    ]

    items = rows("item_url min_price", ("b", 100), ("a", 80), ("c", 180), ("d", 0))
    expected = [
        (1, "a", "watched", 80, None, 100, 5, 100),
        (2, "b", "watched", 100, None, 200, 1, 100),
    ]
    assert run("top_bargains", ordered=True, items=items) == expected


def test_compares_deals_to_watermarks(run):
    deals = rows(
        "item_url deal_ts",
        ("a", hours_from_now(-9)),
        ("a", hours_from_now(-5)),
        ("b", hours_from_now(-1)),
    )
    history = (
        make_history_rows("a", 0, (-6, 1), (-5, "x"), (-1, 1))
        + make_history_rows("c", 0, (-9, 1))
        + [{"label_text": "31.02.2025"}]
    )
    assert run("new_deals_since_mark", deals=deals, history=history) == [
        (
            1,
            "a",
            hours_from_now(-6),
            hours_from_now(-5),
            hours_from_now(-1),
            False,
            False,
        ),
        (
            2,
            "a",
            hours_from_now(-5),
            hours_from_now(-5),
            hours_from_now(-1),
            True,
            False,
        ),
        (
            3,
            "a",
            hours_from_now(-1),
            hours_from_now(-5),
            hours_from_now(-1),
            True,
            True,
        ),
        (4, "c", hours_from_now(-9), None, hours_from_now(-1), True, False),
    ]


def test_backtest_buy_signals(run):
    prior_deals = [(item_url, hours_from_now(-24), 100) for item_url in "abc"]
    later_deals = [
        ("a", hours_from_now(0.25), 900),
        ("a", hours_from_now(0.5), 99),
        ("a", hours_from_now(0.75), 100),
        ("a", hours_from_now(2), 300),
    ]
    later_deals += [
        ("b", hours_from_now(24), 50),
        ("b", hours_from_now(24.25), 100),
        ("c", hours_from_now(24.5), 100),
    ]
    quotes = [("a", 0.25, "89"), ("a", 0.75, "89"), ("a", 0.25, "90")]
    quotes += [("b", 0.25, "1"), ("c", 0.25, "1"), ("b", 1, "1")]
    polls = rows(
        "item_url fetched_at quote_text",
        *((item, hours_from_now(hour), text) for item, hour, text in quotes),
    )
    actual = run(
        "backtest_buy_signals",
        deals=rows("item_url deal_ts price", *prior_deals, *later_deals),
        polls=polls,
    )
    assert [row[4:] for row in actual] == [
        (1, 100, "BUY", hours_from_now(0.75)),
        (1, 100, "BUY", hours_from_now(2)),
        (1, 100, "WAIT", None),
        (1, 100, "BUY", hours_from_now(24.25)),
        (1, 100, "BUY", None),
        (0, None, "NO_DATA", None),
    ]


def test_prevailing_quotes(run):
    polls = rows(
        "fetched_at quote_text",
        (hours_from_now(0), "10"),
        (hours_from_now(0), "50"),
        (hours_from_now(0.25), "none"),
        (hours_from_now(2), "0"),
    )
    deals = rows(
        "deal_ts quantity",
        (hours_from_now(-0.5), 1),
        (hours_from_now(0), 1),
        (hours_from_now(0.5), 0),
        (hours_from_now(1), 1),
        (hours_from_now(2), 4),
    )
    assert [
        row[3:] for row in run("deals_with_prevailing_quote", polls=polls, deals=deals)
    ] == [
        (100, None, None, None, None),
        (100, 2, NOW, 50, 2),
        (None, 2, NOW, 50, None),
        (100, None, None, None, None),
        (25, 4, hours_from_now(2), 0, None),
    ]


def test_price_guides(run):
    tiers = rows("row_color sort_order", (GRAY, 1), ("red", 3), ("red", 2))
    lots = [
        ("a", GRAY, 1, 10),
        ("a", "#EEEEEE", 0, 30),
        ("a", "color: red;", 4, 50),
        ("a", "?", 1, 5),
    ]
    deals = rows(
        "item_url row_color enchant_level price",
        *lots,
        ("b", "?", 1, 5),
        ("a", GRAY, 1, 0),
    )
    assert run("variant_price_guide", tiers=tiers, deals=deals) == [
        ("a", 0, 1, 1, 5, 5, 0.5),
        ("a", 1, 1, 2, 10, 30, 1),
        ("a", 2, 4, 1, 50, 50, 5),
        ("b", 0, 1, 1, 5, 5, None),
    ]

    lots = [
        (hours_from_now(0), 1, 100),
        (hours_from_now(0), 5, 250),
        (hours_from_now(1), 5, 900),
        (hours_from_now(-1), 1, 10),
        (hours_from_now(-1), 5, 50),
        (hours_from_now(24), 5, 1),
    ]
    assert run("lot_size_discounts", deals=rows("deal_ts quantity price", *lots)) == [
        ("a", 5, 2, 3, 0.75)
    ]

    deals = rows("price", 19, 20, 100, 500, 501, 0) + rows(
        "item_url price", *[("b", 1)] * 3, ("b", 900)
    )
    assert run("price_outliers", deals=deals) == [
        (1, "a", NOW, 19, 100, 5, "low"),
        (5, "a", NOW, 501, 100, 5, "high"),
    ]


def test_price_log_intervals(run):
    observations = [
        (hours_from_now(0), 5),
        (hours_from_now(1), 9),
        (hours_from_now(1), 5),
        (hours_from_now(2), -1),
        (hours_from_now(3), 5),
        (None, 7),
    ]
    assert run(
        "price_log_intervals",
        log=rows(
            "name observed_at price",
            *(("n", *observation) for observation in observations),
        ),
    ) == [
        ("n", hours_from_now(0), hours_from_now(2), 5, None, 2),
        ("n", hours_from_now(2), hours_from_now(3), -1, 5, 1),
        ("n", hours_from_now(3), None, 5, -1, 1),
    ]


def test_history_audits(run):
    history = make_history_rows("a", 1, (-9, 1), (-7, 1)) + make_history_rows(
        "b", 1, (-8, 1), (-2, 1)
    )
    history += make_history_rows("a", 2, (-8, 1), (-7, 2), (-6, 1)) + make_history_rows(
        "a", 3, (-6, 1), (-5, 1)
    )
    history += make_history_rows("a", 4, (-2, 1), (-2, 1))
    assert run("audit_mark_losses", history=history) == [
        ("a", 7, 6, 3, 4),
        ("b", 2, 2, 1, 1),
    ]
    assert run("history_coverage_gaps") == [
        ("a", hours_from_now(-5), hours_from_now(-2), 10_800)
    ]

    deals = rows(
        "deal_ts price",
        (hours_from_now(-10), 1),
        (hours_from_now(-9), 3),
        (hours_from_now(-7), 1),
        (hours_from_now(-7), 1),
        (hours_from_now(-6), 4),
    )
    assert run("reconcile_history", deals=deals) == [
        ("a", 1, 3, 3, 2),
        ("b", 0, 0, 2, 0),
    ]


def test_catalog_pages(run):
    latest_html = (
        make_card_html("same", "Болт")
        + make_card_html("renamed", "гайка")
        + make_card_html("new", "first")
        + make_card_html("new", "last")
    )
    pages = rows(
        "fetched_at html",
        (hours_from_now(0), latest_html),
        (
            hours_from_now(-1),
            make_card_html("new", "early") + make_card_html("gone", None),
        ),
    )
    items = rows(
        "item_url name",
        (url("same"), "Болт"),
        (url("renamed"), "Гайка"),
        (url("gone"), "Винт"),
    )
    assert run("catalog_changes", pages=pages, items=items) == [
        (url("gone"), "missing", "Винт", None),
        (url("new"), "new", None, "last"),
        (url("renamed"), "renamed", "Гайка", "гайка"),
    ]
    assert run("stream_register_items") == [(url("new"), "first", 1, NOW)]


def test_scrape_health(run):
    # The malformed cells are synthetic test data.
    malformed_html = make_item_html(
        "1",
        [
            make_history_row_html("?", "?"),
            make_history_row_html(label(NOW), ""),
            make_history_row_html(label(NOW), "5"),
        ],
    )
    pages = [
        {"url": url("a"), "html": malformed_html},
        make_item_snapshot("a", hours_from_now(0.99), [(NOW, 5)]),
        make_item_snapshot("b", hours_from_now(0.5), [(NOW, "?")], dialog=""),
        make_item_snapshot("b", hours_from_now(1), []),
        make_item_snapshot("b", hours_from_now(1), [(NOW, 5)], quote=""),
        {"fetched_at": hours_from_now(2), "html": make_card_html("a", "a")},
    ]
    assert run("scrape_health", pages=pages) == [
        (hours_from_now(0), 2, 1, 0, 0, 1, 4, 1, 2),
        (hours_from_now(1), 0, 0, 1, 1, 0, 0, 0, 0),
    ]


def test_name_matching_and_item_identity_groups(run):
    items = rows(
        "item_url name", ("a", "Мой  болт"), ("b", "мой\xa0болт"), ("c", "Гайка")
    )
    name_variant = " МОИ\N{COMBINING BREVE} БОЛТ"
    actual = run(
        "unmatched_watchlist_names",
        items=items,
        watchlist=rows("name", "Гайка", name_variant, name_variant, "Винт"),
    )
    assert actual == [(name_variant, 2, 2, "Мой  болт"), ("Винт", 1, 0, None)]

    links = rows("item_id name item_url", ("1", "Гайка", "d"), ("2", "", "a"))
    deals = rows("item_url name", ("d", "мой\xa0болт"), ("e", ""), ("e", None))
    expected = [
        ("a", "a", 1, 1),
        ("b", "b", 3, 2),
        ("c", "b", 3, 2),
        ("d", "b", 3, 2),
        ("e", "e", 1, 0),
    ]
    assert run("item_identity_groups", links=links, deals=deals) == expected


def test_bargain_alerts(run):
    quotes = [
        (-1, "1"),
        (1, "89"),
        (2, "0"),
        (3, "50"),
        (4, "90"),
        (5, "80"),
        (24, "1"),
    ]
    polls = rows(
        "fetched_at quote_text",
        *((hours_from_now(hour), text) for hour, text in quotes),
    )
    alerts = run(
        "stream_bargain_alerts", polls=polls, deals=rows("deal_ts", hours_from_now(-24))
    )
    assert alerts == [
        (2, "a", hours_from_now(1), 89, 90),
        (6, "a", hours_from_now(5), 80, 90),
    ]


def test_hourly_volume(run):
    lots = [
        (hours_from_now(0), 2, 10),
        (hours_from_now(1), 1, 7),
        (hours_from_now(0.5), 0, 9),
        (hours_from_now(0), 5, 10),
        (hours_from_now(0.5), 3, 9),
        (hours_from_now(0.75), 1, 20),
    ]
    volume = run("stream_hourly_volume", deals=rows("deal_ts quantity price", *lots))
    assert volume == [
        ("a", hours_from_now(0), 2, 3, 30, 5, 20),
        ("a", hours_from_now(1), 1, 1, 7, 7, 7),
    ]


def test_out_of_order_polls(run):
    items = rows(
        "item_url name min_price last_updated",
        ("a", "A", None, None),
        ("b", "B", 3, hours_from_now(0)),
    )
    quotes = [
        ("a", 0, "5"),
        ("a", 0, "от 6"),
        ("a", -168, "7"),
        ("a", -169, "8"),
        ("b", 0, "9"),
        ("c", -1, "1"),
    ]
    polls = rows(
        "item_url fetched_at quote_text",
        *((item, hours_from_now(hour), text) for item, hour, text in quotes),
    )
    latest_quotes = run("stream_item_quotes", items=items, polls=polls)
    assert latest_quotes == [
        ("a", "A", 6, None, NOW, 2),
        ("b", "B", 3, None, NOW, None),
    ]

    assert run(
        "stream_price_log",
        log=rows(
            "name price observed_at", ("n", 1, None), ("n", 2, hours_from_now(-168.25))
        ),
    ) == [
        ("poll", 1, "A", 5, NOW),
        ("poll", 3, "A", 7, hours_from_now(-168)),
        ("poll", 5, "B", 9, NOW),
        ("stored", 1, "n", 1, None),
    ]
