"""End-to-end CLI tests, from store initialization to the buy report."""

import pytest

from lotwatch.cli import COMMANDS, main
from lotwatch.plans.refresh import BUY_REPORT, BUY_SIGNALS
from lotwatch.sources.tables import (
    COLOR_TIERS,
    DEALS,
    HISTORY_ROWS,
    ITEMS,
    QUOTE_POLLS,
    SNAPSHOTS,
    table_path,
)
from lotwatch.streaming.quotes import THROTTLED_QUOTES
from tests.market import (
    NOW,
    ago,
    make_card_html,
    append_rows,
    make_item_snapshot,
    label,
    url,
    values,
)
from tests.odd_market import write_tables


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"lotwatch {command}" in capsys.readouterr().out


def test_builds_buy_report_from_page_snapshots(spark, store, tmp_path, capsys):
    snapshots = [
        {"html": make_card_html("a", "Болт") + make_card_html("b", "Гайка")},
        make_item_snapshot("a", NOW, [(ago(hours=1), 200)], "150 ₽"),
    ]
    pages_path = table_path(write_tables(tmp_path, [(SNAPSHOTS, snapshots)]), SNAPSHOTS)
    (tmp_path / "watched.txt").write_text("Болт\n", encoding="utf-8")
    report_args = [
        "--store",
        store.root,
        "--watchlist",
        str(tmp_path / "watched.txt"),
        "--as-of",
        "2025-03-31T03:00+03:00",
    ]

    main(["init", "--store", store.root])
    main(["register-items", "--store", store.root, "--pages", pages_path])
    main(["refresh", "--pages", pages_path, *report_args])
    assert "BUY: 1" in capsys.readouterr().out
    assert "|Болт| Покупай ниже 180.00 ₽" in values(store.read(BUY_REPORT), "line")[0]

    main(["report", *report_args, "--buy-factor", "0.7"])
    assert values(store.read(BUY_SIGNALS), "signal") == ["WAIT"]

    output_path = str(tmp_path / "history")
    main(
        [
            "query",
            "--name",
            "item_deal_history",
            "--item",
            "Болт",
            "--data",
            store.root,
            "--out",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "price") == [200]


def test_stream_processes_available_data_and_stops(store, tmp_path_factory):
    feed_dir = write_tables(
        tmp_path_factory.mktemp("feed"),
        [(QUOTE_POLLS, [{"fetched_at": ago(minutes=5)}, {}])],
    )
    main(
        [
            "stream",
            "--store",
            store.root,
            "--job",
            "throttle_quotes",
            "--feeds",
            feed_dir,
            "--batch-bytes",
            "9999",
        ]
    )
    assert values(store.read(THROTTLED_QUOTES), "poll_id") == [1]


def test_deals_load_and_reconcile_in_same_time_zone(spark, store, tmp_path):
    pages_path = table_path(
        write_tables(
            tmp_path, [(SNAPSHOTS, [make_item_snapshot("a", NOW, [(NOW, 200)])])]
        ),
        SNAPSHOTS,
    )
    append_rows(
        store,
        HISTORY_ROWS,
        [{"item_url": url("a"), "label_text": label(NOW), "price_text": "200"}],
    )
    zone_args = ["--zone", "Europe/Moscow"]
    output_path = str(tmp_path / "reconciled")
    main(["load-deals", "--store", store.root, "--pages", pages_path, *zone_args])
    main(
        [
            "query",
            "--name",
            "reconcile_history",
            "--data",
            store.root,
            "--out",
            output_path,
            *zone_args,
        ]
    )
    assert values(store.read(DEALS), "deal_ts") == [ago(hours=3)]
    assert values(spark.read.parquet(output_path), "matched", "lost", "pending") == [
        (1, 0, 0)
    ]


def test_wait_option_controls_refresh_interval(store, tmp_path):
    append_rows(store, ITEMS, [{"item_url": url("a"), "last_updated": ago(minutes=10)}])
    pages_path = table_path(
        write_tables(
            tmp_path, [(SNAPSHOTS, [make_item_snapshot("a", NOW, [(NOW, 200)])])]
        ),
        SNAPSHOTS,
    )
    (tmp_path / "watched.txt").write_text("watched\n")
    refresh_args = [
        "--pages",
        pages_path,
        "--watchlist",
        str(tmp_path / "watched.txt"),
        "--as-of",
        NOW.isoformat(),
    ]
    for minutes, expected in (("11", None), ("10", 100)):
        main(["refresh", "--store", store.root, *refresh_args, "--wait", minutes])
        assert values(store.read(ITEMS), "min_price") == [expected]


@pytest.mark.parametrize("command", ["deduplicate", "upkeep"])
def test_deduplication_key_is_configurable(store, command):
    append_rows(store, DEALS, [{"quantity": 1}, {"quantity": 2}, {"quantity": 2}])
    main(
        [
            command,
            "--store",
            store.root,
            "--key",
            "item_url",
            "deal_ts",
            "price",
            "quantity",
        ]
    )
    assert values(store.read(DEALS), "deal_id") == [1, 2]


def test_rebuild_tiers_preserves_stored_tiers_and_leaves_old_directory_unused(
    store, capsys
):
    append_rows(
        store,
        COLOR_TIERS,
        [
            {"tier_name": "rare", "sort_order": 9},
            {"tier_name": "plain", "sort_order": 2},
        ],
    )
    old_dirs = store.current().locations(COLOR_TIERS)
    main(["rebuild-tiers", "--store", store.root])
    assert values(store.read(COLOR_TIERS), "tier_id", "tier_name") == [
        (1, "plain"),
        (2, "rare"),
    ]
    main(["unused", "--store", store.root])
    main(["unused", "--store", store.root, "--grace", "0"])
    assert capsys.readouterr().out.splitlines() == ["tiers: 2", *old_dirs]
