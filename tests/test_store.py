"""Test the store's guarantees: atomic commits, snapshot isolation, column constraints and partition pruning."""

import os
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest

from lotwatch.plans import upkeep
from lotwatch.session import get_shared_folder
from lotwatch.sources.store import ConstraintError, MarketStore
from lotwatch.sources.tables import DEALS, ITEMS, LEGACY_DEALS, PRICE_LOG, table_path
from tests.market import NOW, ago, append_rows, make_dataframe, values
from tests.odd_market import write_tables


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert not store.current().exists(DEALS)
    assert dict(store.read(DEALS).dtypes) == DEALS.columns
    assert store.read(DEALS).isEmpty()


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    append_rows(store, DEALS, [{"price": 1}])
    with pytest.raises(
        ConstraintError, match="market_items requires a value in: name"
    ), store.commit() as commit:
        commit.replace(DEALS, make_dataframe(spark, DEALS, [{"price": 2}]))
        assert values(commit.read(DEALS), "price") == [2]
        assert values(store.read(DEALS), "price") == [1]
        commit.append(
            ITEMS, make_dataframe(spark, ITEMS, [{"item_url": "a", "name": None}])
        )
    assert values(store.read(DEALS), "price") == [1]
    assert not store.current().exists(ITEMS)
    assert len(store.unused_folders()) == 2


def test_reader_keeps_snapshot_when_table_is_replaced(store):
    append_rows(store, DEALS, [{"price": 1}])
    original_df = store.read(DEALS)
    with store.commit() as commit:
        commit.replace(DEALS, original_df.withColumn("price", original_df.price + 1))
    assert (values(original_df, "price"), values(store.read(DEALS), "price")) == (
        [1],
        [2],
    )


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.create(DEALS)
        with MarketStore(spark, store.root).commit() as concurrent_commit:
            concurrent_commit.create(ITEMS)
    assert list(store.current().folders) == [ITEMS.name]


def test_current_returns_latest_version(store):
    for version in range(1, 20):
        with store.commit() as commit:
            commit.notes["number"] = version
        assert store.current().number == store.current().notes["number"] == version


def test_read_days_prunes_partitions(store):
    min_timestamp = datetime(1, 1, 1, tzinfo=UTC)
    timestamps = [
        ago(days=3),
        ago(days=1, microseconds=1),
        ago(days=1),
        ago(microseconds=1),
        NOW,
        min_timestamp,
    ]
    append_rows(store, DEALS, [{"deal_ts": ts} for ts in timestamps])
    yesterday_df = store.current().read_days(
        DEALS, ago(days=1).date(), ago(days=1).date()
    )
    assert values(yesterday_df, "deal_ts") == timestamps[2:4]
    assert ["day=2025-03-30" in path for path in yesterday_df.inputFiles()] == [True]
    assert values(store.read(DEALS), "deal_ts") == sorted(timestamps)


def test_rewrite_preserves_files_in_other_partitions(store, tmp_path):
    append_rows(
        store,
        PRICE_LOG,
        [
            {"name": "a", "price": 1, "observed_at": ts}
            for ts in (ago(days=9), NOW, None)
        ],
    )
    (recent_file,) = (
        path for path in store.read(PRICE_LOG).inputFiles() if "day=2025-03-31" in path
    )
    with store.commit() as commit:
        commit.rewrite(
            PRICE_LOG,
            lambda df: df.filter("observed_at IS NULL"),
            lambda day: day < NOW.date(),
        )
    assert values(store.read(PRICE_LOG), "obs_id") == [2, 3]
    assert recent_file in store.read(PRICE_LOG).inputFiles()

    (tmp_path / "store" / "price_log" / "notes").mkdir()
    unused_partitions = [folder.rpartition("/")[2] for folder in store.unused_folders()]
    assert unused_partitions == ["day=2025-03-22", "day=__HIVE_DEFAULT_PARTITION__"]


def test_unused_folders_respects_grace_period_and_excludes_external_files(
    spark, store, tmp_path
):
    def expire_and_list_unused(days):
        upkeep.expire_price_log(store, NOW, days)
        return store.unused_folders(timedelta(hours=1))

    def backdate_files_one_day():
        for entry in (tmp_path / "store").rglob("*"):
            os.utime(entry, (0, entry.stat().st_mtime - 86_400))

    log_rows = [
        {"name": "a", "price": 1, "observed_at": ago(days=days)} for days in (9, 5, 0)
    ]
    with store.commit() as commit:
        commit.adopt(
            PRICE_LOG,
            [table_path(write_tables(tmp_path, [(PRICE_LOG, log_rows)]), PRICE_LOG)],
        )
    assert expire_and_list_unused(days=7) == []
    backdate_files_one_day()
    assert expire_and_list_unused(days=3) == []
    backdate_files_one_day()
    unused_folders = expire_and_list_unused(days=3)
    assert unused_folders and all(
        folder.startswith(f"{store.root}/price_log/") for folder in unused_folders
    )

    all_folders = {
        file.parent.as_posix() for file in (tmp_path / "store").rglob("*.parquet")
    }
    retained_folders = all_folders - {
        folder.removeprefix("file:") for folder in unused_folders
    }
    assert (
        values(spark.read.parquet(*retained_folders), "obs_id")
        == values(store.read(PRICE_LOG), "obs_id")
        == [3]
    )


def test_ids_are_not_reused_after_rows_are_deleted(store):
    append_rows(store, DEALS, [{"deal_id": 7}, {"deal_id": 90}])
    with store.commit() as commit:
        commit.replace(DEALS, commit.read(DEALS).filter("deal_id = 7"))
        assert commit.last_id(DEALS) == 90


def test_external_files_are_read_in_place_with_missing_columns_as_null(
    spark, store, tmp_path
):
    path = table_path(
        write_tables(tmp_path, [(LEGACY_DEALS, [{"deal_id": 50}])]), LEGACY_DEALS
    )
    with store.commit() as commit:
        commit.adopt(DEALS, [path])
        commit.append(
            DEALS, make_dataframe(spark, DEALS, [{"deal_id": 3, "name": "new"}])
        )
        assert commit.last_id(DEALS) == 50
    assert values(store.read(DEALS), "deal_id", "name") == [(3, "new"), (50, None)]


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
