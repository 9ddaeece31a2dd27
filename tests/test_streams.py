"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwatch.queries.context import create_scratch_store, source
from lotwatch.queries.sql import load_sql
from lotwatch.sources.store import Commit
from lotwatch.sources.tables import (
    DEALS,
    ITEMS,
    PRICE_LOG,
    QUOTE_POLLS,
    WATCHLIST,
    table_path,
)
from lotwatch.streaming.deals import BuyoutBursts, HourlyVolume
from lotwatch.streaming.fills import FILL_BACKLOG, QuoteFills
from lotwatch.streaming.pages import BuySignals, IngestDeals, RegisterItems
from lotwatch.streaming.quotes import (
    BargainAlerts,
    ItemQuotes,
    PriceLog,
    ThrottleQuotes,
)
from tests.comparison import assert_same_rows, connect
from tests.market import NOW, ago, make_arrow_table, append_rows, values

# Sort columns that define each feed's arrival order. Where any order is allowed, quote_text gives an arbitrary one.
ARRIVAL_ORDER_COLUMNS = {
    IngestDeals: [["fetched_at", "page_id"]],
    BuySignals: [["fetched_at", "page_id"]],
    RegisterItems: [["page_id"]],
    ThrottleQuotes: [["fetched_at", "poll_id"]],
    ItemQuotes: [["quote_text"]],
    PriceLog: [["quote_text"]],
    BargainAlerts: [["fetched_at", "poll_id"]],
    HourlyVolume: [["deal_id"]],
    BuyoutBursts: [["deal_ts", "deal_id"]],
    QuoteFills: [["fetched_at"], ["deal_ts"]],
}


class FeedDirectories:
    """Source directories where a test writes a streaming job's input batches."""

    def __init__(self, job, root: Path):
        self.job = job
        self.folders = [root / table.name for table in job.feed_tables]
        for folder in self.folders:
            folder.mkdir()

    def deliver(self, *batches):
        for folder, batch in zip(self.folders, batches, strict=True):
            pq.write_table(batch, folder / f"{len(list(folder.iterdir()))}.parquet")
        return self

    def run(self):
        self.job.start(*self.job.read_feeds(*map(str, self.folders))).awaitTermination()


def split_feed_with_redelivery(rows, table, sort_columns, split_fractions):
    """Sort a feed and split it into three batches at the given fractions. Poll batches overlap by one row."""
    rows = rows.sort_by([(column, "ascending") for column in sort_columns])
    first_end, second_end = (int(len(rows) * fraction) for fraction in split_fractions)
    overlap = 1 if table is QUOTE_POLLS else 0
    return (
        rows[:first_end],
        rows[first_end - overlap : second_end],
        rows[second_end - overlap :],
    )


@pytest.mark.parametrize(
    "job_type", ARRIVAL_ORDER_COLUMNS, ids=lambda job_type: job_type.name
)
def test_job_recovers_from_crashes_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, job_type
):
    store = create_scratch_store(spark, odd_dir, DEALS, ITEMS, PRICE_LOG)
    job = (
        BuySignals(store, source(spark, odd_dir, WATCHLIST))
        if job_type is BuySignals
        else job_type(store)
    )
    feed_batches = [
        split_feed_with_redelivery(
            pq.read_table(table_path(odd_dir, table)),
            table,
            sort_columns,
            split_fractions,
        )
        for table, sort_columns, split_fractions in zip(
            job.feed_tables,
            ARRIVAL_ORDER_COLUMNS[job_type],
            [(0.31, 0.83), (0.52, 0.6)],
            strict=False,
        )
    ]
    first_batch, second_batch, third_batch = zip(*feed_batches, strict=True)
    feeds = FeedDirectories(job, tmp_path)
    original_publish = Commit._publish

    def run_and_crash(after_commit):
        def simulate_crash(commit):
            if after_commit:
                original_publish(commit)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Commit, "_publish", simulate_crash)
            feeds.run()

    feeds.deliver(*first_batch)
    run_and_crash(after_commit=True)
    feeds.deliver(*second_batch)
    run_and_crash(after_commit=False)
    feeds.deliver(*third_batch).run()
    job.finish()

    expected = connect(odd_dir).sql(load_sql(f"stream_{job.name}")).to_arrow_table()
    assert_same_rows(job.result().select(*expected.column_names).toArrow(), expected)


def test_ingest_deals_sql_matches_sequential_page_loads(odd_dir):
    connection = connect(odd_dir)
    stored_keys = set(
        connection.sql("SELECT item_url, deal_ts, price FROM deals").fetchall()
    )
    page_deals = connection.sql(load_sql("readable_page_deals")).order(
        "fetched_at, page_id, row_pos"
    )
    expected = []
    for (page_id, url), rows in groupby(
        page_deals.select("page_id, item_url, deal_ts, price").fetchall(),
        itemgetter(0, 1),
    ):
        watermark = max(
            (deal_ts for item_url, deal_ts, _ in stored_keys if item_url == url),
            default=None,
        )
        for _, _, deal_ts, price in rows:
            if (watermark is None or deal_ts >= watermark) and (
                url,
                deal_ts,
                price,
            ) not in stored_keys:
                stored_keys.add((url, deal_ts, price))
                expected.append((page_id, url, deal_ts, price))
    actual = connection.sql(load_sql("stream_ingest_deals")).select(
        "page_id, item_url, deal_ts, price"
    )
    assert sorted(actual.fetchall()) == sorted(expected)


def test_burst_is_emitted_after_event_time_passes_its_end(store, tmp_path):
    def make_deals(item_url, minutes_ago):
        return [
            {"item_url": item_url, "deal_ts": ago(minutes=minutes)}
            for minutes in minutes_ago
        ]

    job = BuyoutBursts(store)
    feeds = FeedDirectories(job, tmp_path)
    feeds.deliver(
        make_arrow_table(
            DEALS,
            make_deals("ended", range(20, 15, -1))
            + make_deals("open", range(9, 3, -1)),
        )
    ).run()
    assert values(job.result(), "item_url", "deal_count") == [("ended", 5)]

    feeds.deliver(make_arrow_table(DEALS, make_deals("open", [4, 3]))).run()
    job.finish()
    job.finish()
    assert values(job.result(), "item_url", "deal_count") == [("ended", 5), ("open", 7)]


def test_batch_rewrites_only_buckets_with_changed_items(store, tmp_path):
    append_rows(
        store,
        ITEMS,
        [{"item_url": str(i), "last_updated": ago(hours=1)} for i in range(200)],
    )
    feeds = FeedDirectories(ItemQuotes(store), tmp_path)
    initial_files = set(store.read(ITEMS).inputFiles())
    feeds.deliver(
        make_arrow_table(QUOTE_POLLS, [{"item_url": "7", "fetched_at": ago(hours=2)}])
    ).run()
    assert set(store.read(ITEMS).inputFiles()) == initial_files

    feeds.deliver(make_arrow_table(QUOTE_POLLS, [{"item_url": "7"}])).run()
    assert (
        len(initial_files) == ITEMS.buckets
        and len(initial_files - set(store.read(ITEMS).inputFiles())) == 1
    )
    assert values(store.read(ITEMS), "min_price") == [None] * 199 + [100]


def test_fills_wait_for_lagging_feed_before_backlog_eviction(store, tmp_path):
    job = QuoteFills(store)
    feeds = FeedDirectories(job, tmp_path)
    polls = make_arrow_table(
        QUOTE_POLLS, [{"fetched_at": ago(hours=5)}, {"fetched_at": NOW}]
    )
    deals = make_arrow_table(
        DEALS, [{"deal_ts": ago(hours=4)}, {"deal_ts": ago(hours=2)}]
    )

    feeds.deliver(polls, deals[:0]).run()
    assert job.result().isEmpty()
    feeds.deliver(polls[:0], deals).run()
    assert values(job.result(), "poll_id", "deal_id", "wait_seconds") == [(1, 1, 3600)]
    assert values(store.read(FILL_BACKLOG), "time") == [ago(hours=2), NOW]
