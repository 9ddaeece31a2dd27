"""Test batch job outputs, rejected records, idempotency and failure recovery."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from lotwatch.distributed import keyed
from lotwatch.plans import (
    catalog,
    imports,
    page_load,
    plain_refresh,
    quotes,
    refresh,
    setup,
    summaries,
    upkeep,
    validation,
)
from lotwatch.plans.rejects import REJECTS, WHOLE_PAGE_POSITION
from lotwatch.queries.context import create_scratch_store, source
from lotwatch.sources import tables
from lotwatch.sources.snapshots import read_snapshots
from lotwatch.sources.store import Commit, ConstraintError
from lotwatch.sources.tables import (
    DEALS,
    HISTORY_ROWS,
    ITEM_LINKS,
    ITEMS,
    PRICE_LOG,
    SNAPSHOTS,
    WATCHLIST,
)
from tests.market import (
    NOW,
    ago,
    make_card_html,
    append_rows,
    make_dataframe,
    make_history_row_html,
    make_item_html,
    make_item_snapshot,
    label,
    url,
    values,
)
from tests.odd_market import write_tables

# Maps each job name to a callable taking (store, source table reader) and the tables the job modifies.
JOBS = {
    "refresh_and_advise": (
        lambda store, read: refresh.refresh_and_advise(
            store, read(SNAPSHOTS), read(WATCHLIST), NOW
        ),
        [REJECTS, DEALS, ITEMS, refresh.BUY_REPORT],
    ),
    "load_page_deals": (
        lambda store, read: page_load.load_page_deals(store, read(SNAPSHOTS)),
        [REJECTS, DEALS],
    ),
    "register_catalog_items": (
        lambda store, read: catalog.register_catalog_items(store, read(SNAPSHOTS)),
        [ITEMS, REJECTS],
    ),
    "load_item_links": (
        lambda store, read: catalog.load_item_links(store, read(SNAPSHOTS)),
        [ITEM_LINKS],
    ),
    "log_quote_prices": (
        lambda store, read: quotes.log_quote_prices(store, read(SNAPSHOTS), NOW),
        [REJECTS, PRICE_LOG],
    ),
    "update_item_quotes": (
        lambda store, read: quotes.update_item_quotes(store, read(tables.QUOTE_POLLS)),
        [ITEMS],
    ),
    "migrate_legacy_deals": (
        lambda store, read: imports.migrate_legacy_deals(
            store, read(tables.LEGACY_DEALS)
        ),
        [DEALS],
    ),
    "merge_item_export": (
        lambda store, read: imports.merge_item_export(store, read(tables.ITEM_EXPORT)),
        [ITEMS],
    ),
    "quarantine_bad_deals": (
        lambda store, read: upkeep.quarantine_bad_deals(store),
        [upkeep.QUARANTINED_DEALS, DEALS],
    ),
    "deduplicate_deals": (lambda store, read: upkeep.deduplicate_deals(store), [DEALS]),
    "expire_price_log": (
        lambda store, read: upkeep.expire_price_log(store, NOW),
        [PRICE_LOG],
    ),
    "quarantine_unmeasured_items": (
        lambda store, read: upkeep.quarantine_unmeasured_items(store),
        [tables.QUARANTINED_ITEMS, ITEMS],
    ),
}
MAINTENANCE_JOB = (
    lambda store, read: upkeep.run_store_upkeep(store, NOW),
    [DEALS, tables.QUARANTINED_ITEMS, ITEMS, PRICE_LOG, upkeep.RARE_ITEMS],
)


def collect_tables(store, target_tables):
    return {
        table.name: values(store.read(table), *table.columns) for table in target_tables
    }


@pytest.fixture
def new_store(spark, odd_dir):
    return lambda: create_scratch_store(
        spark, odd_dir, DEALS, ITEMS, ITEM_LINKS, PRICE_LOG
    )


@pytest.fixture
def read(spark, odd_dir):
    return lambda table: source(spark, odd_dir, table)


@pytest.mark.parametrize(("job", "changed"), JOBS.values(), ids=JOBS)
def test_job_is_idempotent(new_store, read, job, changed):
    store = new_store()
    before = collect_tables(store, changed)
    job(store, read)
    after_first_run = collect_tables(store, changed)
    assert all(after_first_run[name] != before[name] for name in after_first_run)
    job(store, read)
    assert collect_tables(store, changed) == after_first_run
    for table in (tables.DEALS_WITH_LINEAGE, tables.POLLED_ITEMS):
        for file in store.read(table).inputFiles():
            assert set(pq.read_schema(file.removeprefix("file:")).names) <= set(
                table.columns
            )


@pytest.mark.parametrize(
    ("job", "changed"),
    [JOBS["refresh_and_advise"], MAINTENANCE_JOB],
    ids=["refresh", "upkeep"],
)
def test_job_recovers_from_interruption_between_writes(
    new_store, read, monkeypatch, job, changed
):
    baseline_store = new_store()
    interrupted_store = new_store()
    original_write = Commit._write
    before = collect_tables(interrupted_store, changed)
    job(baseline_store, read)

    def interrupt_items_write(commit, table, rows, instead_of):
        if table.name == ITEMS.name:
            raise KeyboardInterrupt
        return original_write(commit, table, rows, instead_of)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Commit, "_write", interrupt_items_write)
        job(interrupted_store, read)
    assert any("/deals/" in folder for folder in interrupted_store.unused_folders())
    assert collect_tables(interrupted_store, changed) == before

    job(interrupted_store, read)
    assert collect_tables(interrupted_store, changed) == collect_tables(
        baseline_store, changed
    )


def test_load_writes_same_deals_and_ids_after_task_retries(new_store, read):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    baseline_store = new_store()
    retried_store = new_store()
    snapshots_df = read(SNAPSHOTS)
    expected = page_load.load_page_deals(baseline_store, snapshots_df)
    flaky_df = snapshots_df.repartition(3).mapInArrow(
        fail_first_attempt, SNAPSHOTS.schema
    )
    assert (
        page_load.load_page_deals(retried_store, flaky_df).row_count
        == expected.row_count
    )
    assert collect_tables(retried_store, [DEALS, REJECTS]) == collect_tables(
        baseline_store, [DEALS, REJECTS]
    )


def test_watermarks_are_per_item_and_track_appends_and_overwrites(spark, store):
    def load(*pages):
        return values(
            page_load.load_page_deals(
                store, make_dataframe(spark, SNAPSHOTS, pages)
            ).rows,
            "price",
        )

    assert load(
        make_item_snapshot("a", NOW, [(ago(hours=1), 1)]),
        make_item_snapshot("b", NOW, [(ago(hours=5), 2)]),
    ) == [1, 2]
    next_snapshot = make_item_snapshot(
        "a", NOW, [(ago(hours=1), 1), (ago(hours=1), 3), (ago(hours=2), 4)]
    )
    assert load(
        next_snapshot,
        make_item_snapshot("b", NOW, [(ago(hours=4), 5), (ago(hours=6), 6)]),
    ) == [3, 5]

    with store.commit() as commit:
        commit.replace(DEALS, commit.read(DEALS).filter(f"item_url = '{url('b')}'"))
    assert load(next_snapshot) == [1, 3, 4]
    assert len(set(values(store.read(DEALS), "deal_id"))) == 5


def test_refresh_writes_invalid_rows_and_pages_to_rejects(spark, store):
    # The corrupted cells are synthetic test data.
    rows = [
        make_history_row_html(*cells)
        for cells in ((label(NOW), "5"), ("вчера", "6"), (label(NOW), "—"))
    ]
    snapshots = [
        {"url": url("a"), "html": make_item_html("7", rows)},
        make_item_snapshot("a", NOW, [(NOW, 8)], dialog=""),
        make_item_snapshot("a", NOW, [(NOW, 9)], quote="цена скрыта"),
    ]
    append_rows(store, ITEMS, [{"item_url": url("a")}])
    watchlist_df = make_dataframe(spark, WATCHLIST, [{"name": "watched"}])
    items_df = refresh.refresh_market(
        store, make_dataframe(spark, SNAPSHOTS, snapshots), watchlist_df, NOW
    )

    assert values(items_df, "min_price", "refreshed", "new_deals") == [(7, True, 1)]
    rejects = values(store.read(REJECTS), "page_id", "position", "reason", "content")
    assert [reject[:3] for reject in rejects] == [
        (1, 1, "no_match"),
        (1, 2, "bad_price"),
        (2, WHOLE_PAGE_POSITION, "rate_limited"),
        (3, WHOLE_PAGE_POSITION, "bad_quote"),
    ]
    assert json.loads(rejects[0][3])["label_text"] == "вчера"


def test_buy_report_overwrites_previous_text_files(spark, store):
    append_rows(
        store,
        ITEMS,
        [{"item_url": "a", "name": "Болт"}, {"item_url": "b", "name": "Гайка"}],
    )
    for name in ("Болт", "Гайка"):
        refresh.write_buy_report(
            store, make_dataframe(spark, WATCHLIST, [{"name": name}]), NOW
        )
    lines_df = spark.read.text(store.current().locations(refresh.BUY_REPORT))
    assert values(lines_df, "value") == ["Нет данных за последние сутки для Гайка."]


def test_plain_refresh_rejects_entire_page_with_one_inexact_price(spark, store):
    append_rows(store, ITEMS, [{"item_url": url("a"), "last_updated": ago(hours=-5)}])
    pages = [
        make_item_snapshot(
            "a",
            ago(hours=1),
            [(ago(hours=9), 5), (ago(hours=9), 5), (ago(minutes=150), -6)],
            quote="7",
        ),
        make_item_snapshot("a", NOW, [(NOW, 8), (NOW, "от 9")]),
    ]
    items_df = plain_refresh.refresh_with_liquidity(
        store, make_dataframe(spark, SNAPSHOTS, pages)
    )
    assert values(
        items_df, "min_price", "liquidity", "last_updated", "appended_deals"
    ) == [(7, 1.5, ago(hours=1), 3)]
    stored_deals = values(store.read(DEALS), "price", "enchant_level", "row_color")
    assert stored_deals == [(price, 0, "#EEEEEE") for price in (-6, 5, 5)]
    assert len(set(values(store.read(DEALS), "deal_id"))) == 3
    assert values(store.read(REJECTS), "page_id", "reason") == [(2, "inexact_price")]


def test_link_conflicts_are_recorded_with_page_and_card_position(spark, store):
    append_rows(
        store,
        ITEM_LINKS,
        [{"item_id": "old", "name": "stored", "item_url": "elsewhere"}],
    )
    html = (
        make_card_html("old", "x")
        + make_card_html("new", "first")
        + make_card_html("new", "first")
        + make_card_html(None, "y")
    )
    catalog.load_item_links(store, make_dataframe(spark, SNAPSHOTS, [{"html": html}]))
    assert values(store.read(ITEM_LINKS), "item_id", "name") == [
        ("new", "first"),
        ("old", "stored"),
    ]
    assert values(store.read(catalog.LINK_CONFLICTS), "page_id", "card_pos") == [
        (1, 0),
        (1, 2),
    ]


def test_missing_observed_at_defaults_to_run_timestamp(spark, store):
    observations = [
        {"name": "a", "price": 12000},
        {"name": "b", "price": 470, "observed_at": ago(days=386)},
    ]
    with store.commit() as commit:
        quotes.append_price_log(
            commit, make_dataframe(spark, PRICE_LOG, observations), NOW, ["name"]
        )
    result = upkeep.expire_price_log(store, NOW)
    assert (values(result.rows, "price", "observed_at"), result.removed_rows) == (
        [(12000, NOW)],
        1,
    )


def test_deduplication_reports_removed_row_count(store):
    append_rows(
        store,
        DEALS,
        [
            {"deal_id": 9, "quantity": 1},
            {"deal_id": 3, "quantity": 2},
            {"deal_id": 5},
            {"price": 1},
        ],
    )
    assert upkeep.deduplicate_deals(store).removed_rows == 2
    assert values(store.read(DEALS), "deal_id", "quantity") == [(3, 2), (4, 1)]


def test_deduplication_skips_partitions_before_start_date(store):
    append_rows(store, DEALS, [{"deal_ts": ago(days=1)}, {"deal_ts": NOW}] * 2)
    assert upkeep.deduplicate_deals(store, since=NOW.date()).removed_rows == 1
    assert values(store.read(DEALS), "deal_id") == [1, 2, 3]


def test_deduplication_supports_custom_key_with_null_safe_equality(store):
    append_rows(
        store,
        DEALS,
        [
            {"quantity": 1},
            {"quantity": 2},
            {"quantity": 2},
            {"quantity": 2, "name": "named"},
        ],
    )
    upkeep.deduplicate_deals(store, key=[*tables.SALE_KEY, "quantity", "name"])
    assert values(store.read(DEALS), "deal_id") == [1, 2, 4]


@pytest.mark.parametrize(
    "broadcast_bytes", [keyed.BROADCAST_BYTES, -1], ids=["few edits", "many edits"]
)
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            upkeep.repair_row_colors,
            [(2, "red", "watched"), (3, "red", "old"), (4, "red", "watched")],
        ),
        (
            upkeep.deduplicate_deals,
            [(2, "color: red;", "watched"), (4, "red", "watched")],
        ),
        (
            upkeep.backfill_deal_names,
            [
                (2, "color: red;", "watched"),
                (3, "red", "watched"),
                (4, "red", "watched"),
            ],
        ),
        (
            upkeep.quarantine_bad_deals,
            [(2, "color: red;", "watched"), (3, "red", "old")],
        ),
        (
            lambda store: upkeep.run_store_upkeep(store, NOW),
            [(2, "red", "watched"), (4, "red", "watched")],
        ),
    ],
)
def test_repair_rewrites_only_affected_partitions(
    store, monkeypatch, job, expected, broadcast_bytes
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", broadcast_bytes)
    append_rows(store, ITEMS, [{"item_url": "a", "liquidity": 1}])
    overrides = [
        {"deal_ts": ago(days=1)},
        {"row_color": "color: red;"},
        {"name": "old"},
        {"price": 0},
    ]
    append_rows(
        store,
        DEALS,
        [{"name": "watched", "row_color": "red"} | override for override in overrides],
    )
    clean_partition, dirty_partition = store.current().locations(DEALS)

    job(store)
    assert values(store.read(DEALS), "deal_id", "row_color", "name") == [
        (1, "red", "watched"),
        *expected,
    ]
    partitions_after_repair = store.current().locations(DEALS)
    assert (
        clean_partition in partitions_after_repair
        and dirty_partition not in partitions_after_repair
    )
    job(store)
    assert store.current().locations(DEALS) == partitions_after_repair


def test_load_writes_same_rows_with_broadcast_disabled(new_store, read, monkeypatch):
    for job, changed in (JOBS["refresh_and_advise"], JOBS["load_page_deals"]):
        broadcast_store = new_store()
        shuffle_store = new_store()
        job(broadcast_store, read)
        with monkeypatch.context() as patch:
            patch.setattr(keyed, "BROADCAST_BYTES", -1)
            patch.setattr(keyed, "FILTER_WORDS", 1)
            job(shuffle_store, read)
        assert collect_tables(shuffle_store, changed) == collect_tables(
            broadcast_store, changed
        )


def test_daily_bars_can_be_rebuilt_from_start_date(store):
    append_rows(store, DEALS, [{"deal_ts": ago(days=1)}, {"deal_ts": NOW}])
    summaries.build_daily_price_bars(store)
    append_rows(
        store,
        DEALS,
        [{"deal_id": 3, "deal_ts": ago(hours=1)}, {"deal_id": 4, "price": 5}],
    )
    bars_df = summaries.build_daily_price_bars(store, since=NOW.date()).rows
    assert values(bars_df, "deal_date", "deal_count") == [
        (ago(days=1).date(), 1),
        (NOW.date(), 2),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(store):
    for item_id in "abc":
        append_rows(store, DEALS, [{"item_url": item_id}])
    upkeep.compact_table(store, DEALS)
    assert values(store.read(DEALS), "item_url") == ["a", "b", "c"]
    assert len(store.read(DEALS).inputFiles()) == 1


def test_rows_failing_strict_validation_are_stored_with_raw_values(spark, store):
    history_rows = [
        {"label_text": label(NOW), "price_text": "от 5"},
        {"label_text": "x", "price_text": "5"},
    ]
    export_rows = [
        {"item_url": "a", "name": "b", "min_price": text} for text in ("1", " n/a")
    ]
    history_df = make_dataframe(spark, HISTORY_ROWS, history_rows)
    export_df = make_dataframe(spark, tables.ITEM_EXPORT, export_rows)
    validation.validate_prices(store, history_df)
    validation.validate_plain_labels(store, history_df)
    imports.import_item_export(store, export_df)
    assert values(store.read(validation.INEXACT_PRICE_ROWS), "price_text") == ["от 5"]
    assert values(store.read(validation.NON_PLAIN_ROWS), "label_text") == ["x"]
    assert values(store.read(imports.REJECTED_EXPORT_ROWS), "min_price", "status") == [
        (" n/a", "bad_price")
    ]
    assert values(store.read(imports.IMPORTED_ITEMS), "min_price") == [1]


def test_malformed_json_lines_are_quarantined(spark, store, tmp_path):
    page = {
        "page_id": 1,
        "url": "u",
        "fetched_at": "2025-03-30T23:59:59.999999",
        "html": 'я\r\n"\u2028\U0001f600',
    }
    valid_lines = [
        json.dumps(page, ensure_ascii=False),
        json.dumps(page | {"page_id": 2, "html": ""}),
    ]
    # The malformed lines are synthetic test data.
    malformed_lines = [
        valid_lines[0][:20],
        valid_lines[0][:-1],
        valid_lines[0] + valid_lines[1][:9],
        f"[{valid_lines[0]}]",
        json.dumps(page | {"html": None}),
        json.dumps(page | {"fetched_at": "soon"}),
        json.dumps(page | {"page_id": "one"}),
        "",
    ]
    (tmp_path / "pages.json").write_text(
        "\n".join(valid_lines + malformed_lines) + "\n", encoding="utf-8"
    )

    imported_df = imports.import_snapshot_files(
        store, str(tmp_path / "pages.json")
    ).rows
    expected = [(1, ago(microseconds=1), page["html"]), (2, ago(microseconds=1), "")]
    assert values(imported_df, "page_id", "fetched_at", "html") == expected
    assert values(store.read(imports.MALFORMED_LINES), "line") == sorted(
        malformed_lines
    )
    assert values(
        read_snapshots(spark, str(tmp_path / "pages.json"), "json"), "page_id"
    ) == [1, 2]
    assert (
        imports.import_snapshot_files(store, str(tmp_path / "pages.json")).row_count
        == 0
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([{"item_url": "a"}] * 2, "repeats the key"),
        ([{"item_url": "a", "name": None}], "requires a value"),
    ],
)
def test_setup_aborts_on_constraint_violation_and_can_be_retried(
    store, tmp_path, rows, complaint
):
    with pytest.raises(ConstraintError, match=complaint):
        setup.init_market_store(
            store, write_tables(tmp_path, [(DEALS, [{}]), (ITEMS, rows)])
        )
    assert store.current().folders == {}

    assert (
        len(
            setup.init_market_store(
                store, write_tables(tmp_path, [(ITEMS, [{"item_url": "a"}])])
            )
        )
        == 6
    )
    assert (
        setup.init_market_store(
            store, write_tables(tmp_path, [(ITEMS, [{"item_url": "b"}])])
        )
        == []
    )
    assert (store.read(DEALS).count(), values(store.read(ITEMS), "item_url")) == (
        1,
        ["a"],
    )


def test_empty_store_gets_default_color_tiers(store):
    upkeep.rebuild_color_tiers(store)
    names = [
        name
        for _, name in values(store.read(tables.COLOR_TIERS), "tier_id", "tier_name")
    ]
    assert names == ["gray", "green", "blue", "purple", "red", "gold"]
