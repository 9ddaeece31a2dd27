"""A small market dataset in which nearly every row is an edge case: a boundary value, a tie or malformed input.

All data, including the deliberately corrupted strings, is synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from lotwatch.sources import tables
from tests.market import (
    GRAY,
    BASE_URL,
    ago,
    make_arrow_table,
    make_card_html,
    make_history_row_html,
    make_item_html,
    label,
    url,
)

# The first item is a hot key with a third of all rows. The last two sort differently by code point and in UTF-16.
ITEM_IDS = ["busy"] * 6 + [
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "A",
    "",
    "x y",
    "\uff5e",
    "\U0001f600",
]
NAMES = [
    "Янтарный предохранитель",
    "Ёмкий фильтр",
    "Е\u0308мкий фильтр",
    "ёмкий\xa0 ФИЛЬТР ",
    "O'Hara & <Co>",
    "50% {sale}",
    "\uff5e",
    "\U0001f600",
    "",
]
UNIT_PRICES = [
    100,
    100,
    100,
    100,
    100.005,
    100.01,
    99.99,
    90,
    90,
    110,
    120.5,
    500,
    501,
    19,
    20,
    0,
    -5,
    1234567.891,
]
QUANTITIES = [1, 1, 1, 1, 1, 2, 5, 5, 3, 0, -2]
COLORS = [GRAY] * 14 + [
    "red",
    "red",
    "blue",
    "#EEEEEE",
    "",
    "color: red;",
    "color:red;",
    "COLOR: red;",
    " color: red;",
]
EDGE_CASE_STYLES = [
    None,
    "",
    "inherit",
    "color: red; top: 0;",
    "\xa0color:a:b\t",
    "background-color: x",
]
STYLES = [f"color: {GRAY};"] * 4 + EDGE_CASE_STYLES
VALID_PRICES = [
    "100 ₽",
    "100,00 ₽",
    "90",
    "90 ₽",
    "81",
    "100,005",
    "110",
    "120,5 ₽",
    "1 234,50 ₽",
    "20",
    "500",
]
WHITESPACE_PRICES = ["1\xa0000", "1&nbsp;000", "\t90\n"]
EDGE_CASE_PRICES = [
    None,
    "",
    "—",
    "0",
    "-5",
    "1e2",
    ",5",
    "5.",
    ".",
    "1.234,50",
    "470 руб.",
    *WHITESPACE_PRICES,
]
SUFFIXES = [""] * 8 + [
    " x5",
    "x2",
    "\xa0+7",
    " x0",
    " X5",
    " х5",
    " x5 +3",
    " x2147483648",
    " +99999999999",
    " ",
]
INVALID_LABELS = [
    None,
    "",
    "вчера",
    "31.02.2025, 10:00:00 x5",
    "30.03.2025, 24:00:00",
    "01.01.0000, 00:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(*fields, tzinfo=UTC)
    for fields in ((1970, 1, 1), (2025, 1, 1), (1969, 12, 31, 23, 59))
]
DIALOGS = ['style="display: none;"'] * 6 + [
    "hidden",
    'style="VISIBILITY: hidden"',
    'style="display: block"',
]
NOT_MEASURED_SENTINEL = "0001-01-01 00:00:00"
EXPORTED_NUMBERS = [
    "5",
    " 5 ",
    "24",
    "7.5",
    "-.5e+1",
    "5.",
    None,
    "",
    NOT_MEASURED_SENTINEL,
    "1e999",
    "NaN",
    "1,5",
    "5d",
]
EXPORTED_TIMESTAMPS = [
    "2025-03-30 23:00:00",
    "2025-03-30 23:00:00.0000009",
    "2025-03-30 23:00:00.5",
    "2025-03-30 23:59:59.9999999",
    NOT_MEASURED_SENTINEL,
    "2025-02-30 00:00:00",
    "2025-03-30 23:00:00.",
    "2025-03-30",
    None,
]


def generate_edge_case_tables(seed):
    """Generate edge-case data as a list of (table definition, rows) pairs."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(hours=(0, 0, 1, 1, 2, 3, 23, 24, 24, 25, 26, 48, 49, -1)):
        jitter = timedelta(seconds=choice([0, 0, 0, 0, 1, -1, 30, 60, 61, 120, 1800]))
        return ago(hours=choice(hours)) + jitter

    def random_timestamp_us(**kwargs):
        return random_timestamp(**kwargs) + timedelta(
            microseconds=choice([0, 0, 0, 0, 0, 1, -1])
        )

    def random_ids(count):
        return rng.sample(range(-5, 3 * count), count)

    def random_price_text():
        return choice(VALID_PRICES if rng.random() < 0.85 else EDGE_CASE_PRICES)

    def random_label_text():
        if rng.random() >= 0.9:
            return choice(INVALID_LABELS)
        return choice(["", "", "", "", "Продано "]) + label(
            random_timestamp(), choice(SUFFIXES)
        )

    def make_deal(deal_id):
        item_id = choice(ITEM_IDS[:-1])
        quantity = choice(QUANTITIES)
        deal_ts = (
            random_timestamp_us(hours=(24, 25, 26, 48))
            if item_id in "abc"
            else random_timestamp_us()
        )
        return {
            "deal_id": deal_id,
            "item_url": url(item_id),
            "deal_ts": deal_ts if rng.random() < 0.96 else choice(EDGE_CASE_TIMESTAMPS),
            "quantity": quantity,
            "price": choice(UNIT_PRICES) * choice([quantity, quantity, quantity, 1]),
            "enchant_level": choice([1] * 12 + [0, 2, 7]),
            "row_color": choice(COLORS),
            "name": choice([None, "", item_id]),
        }

    def make_snapshot(page_id):
        if rng.random() < 0.2:
            cards = [
                make_card_html(
                    choice([*ITEM_IDS[5:], "new", None]), choice([*NAMES, None])
                )
                for _ in range(rng.randrange(4))
            ]
            return {
                "page_id": page_id,
                "url": BASE_URL,
                "fetched_at": random_timestamp_us(),
                "html": "".join(cards),
            }
        rows = [
            make_history_row_html(
                random_label_text() or "", random_price_text() or "", choice(STYLES)
            )
            for _ in range(rng.randrange(6))
        ]
        rows += choice([[], ['<tr><td colspan="2">конец</td></tr>']])
        html = (
            make_item_html(random_price_text() or " ", rows, choice(DIALOGS))
            if rng.random() < 0.97
            else ""
        )
        return {
            "page_id": page_id,
            "url": url(choice(ITEM_IDS)),
            "fetched_at": random_timestamp_us(),
            "html": html,
        }

    def make_item(item_id):
        return {
            "item_url": url(item_id),
            "name": NAMES[0] if item_id in ("busy", "unsold") else choice(NAMES),
            "min_price": choice([None, 0, -1234.565, 81, 90, 450, 1.005]),
            "liquidity": choice([None, 24, 24, 0, -1.5]),
            "last_updated": choice(
                [None, random_timestamp_us(), ago(hours=1), ago(hours=25)]
            ),
        }

    def make_exported_item():
        return {
            "item_url": choice([None, " ", *map(url, ITEM_IDS)]),
            "name": choice([None, *NAMES]),
            "min_price": choice(EXPORTED_NUMBERS),
            "liquidity": choice(EXPORTED_NUMBERS),
            "last_updated": choice(EXPORTED_TIMESTAMPS),
        }

    def make_observation(obs_id):
        observed_at = choice(
            [
                None,
                random_timestamp_us(),
                random_timestamp_us(),
                random_timestamp_us(hours=(166, 167, 168, 169, 900)),
            ]
        )
        name = choice(NAMES[:1] * 4 + NAMES)
        return {
            "obs_id": obs_id,
            "name": name,
            "price": choice([5, 5, 0, -1]),
            "observed_at": observed_at,
        }

    def make_fetch():
        return {"item_url": url(choice(ITEM_IDS)), "fetched_at": random_timestamp_us()}

    polls = [
        {"poll_id": poll_id, **make_fetch(), "quote_text": random_price_text()}
        for poll_id in random_ids(300)
    ]
    fetches = [make_fetch() for _ in range(120)]
    history = [
        dict(
            choice(fetches),
            row_id=row_id,
            label_text=random_label_text(),
            price_text=random_price_text(),
            style=choice(STYLES),
        )
        for row_id in random_ids(300)
    ]
    watchlist_names = [*NAMES[:2], *NAMES[4:], NAMES[0], "ЁМКИЙ  фильтр", "нет", "нет"]
    tiers = [(GRAY, 2), ("red", 5), ("red", 3), ("blue", None), (None, 3), ("", -1)]
    return [
        (tables.DEALS, [make_deal(deal_id) for deal_id in random_ids(900)]),
        (tables.LEGACY_DEALS, [make_deal(deal_id) for deal_id in random_ids(200)]),
        (
            tables.ITEMS,
            [
                make_item(item_id)
                for item_id in sorted({*ITEM_IDS, "unsold"} - {"c", "g"})
            ],
        ),
        (tables.ITEM_EXPORT, [make_exported_item() for _ in range(150)]),
        (
            tables.ITEM_LINKS,
            [
                {
                    "item_id": item_id,
                    "name": choice("abd"),
                    "item_url": url(choice("agz")),
                }
                for item_id in "abz"
            ],
        ),
        (tables.WATCHLIST, [{"name": name} for name in watchlist_names]),
        (
            tables.COLOR_TIERS,
            [{"row_color": color, "sort_order": order} for color, order in tiers],
        ),
        (tables.PRICE_LOG, [make_observation(obs_id) for obs_id in random_ids(300)]),
        (tables.QUOTE_POLLS, polls + rng.choices(polls, k=60)),
        (tables.HISTORY_ROWS, history),
        (tables.SNAPSHOTS, [make_snapshot(page_id) for page_id in random_ids(200)]),
    ]


def write_tables(data_dir, table_data):
    """Write (table definition, rows) pairs as Parquet source tables and return the directory path."""
    for table, rows in table_data:
        excluded_columns = ["name"] if table is tables.LEGACY_DEALS else []
        pq.write_table(
            make_arrow_table(table, rows).drop_columns(excluded_columns),
            tables.table_path(str(data_dir), table),
        )
    return str(data_dir)
