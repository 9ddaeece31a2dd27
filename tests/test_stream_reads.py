"""Test that streaming jobs minimize scans per micro-batch and handle nulls and duplicates correctly."""

import pytest

from lotwatch.distributed.hot_keys import HOT_KEY_ROWS_CONF
from lotwatch.session import session_setting
from lotwatch.sources.tables import DEALS, QUOTE_POLLS
from lotwatch.streaming.fills import FILL_BACKLOG, QuoteFills
from tests.market import NOW, ago, make_arrow_table, values
from tests.test_streams import FeedDirectories

DEAL_COUNT = 3000


def run_with_stage_metrics(feeds):
    """Run the streaming job on the available input and return its stage metrics."""
    job = feeds.job
    sc = feeds.job.store.spark.sparkContext
    query = job.start(*job.read_feeds(*map(str, feeds.folders)))
    query.awaitTermination()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_deal_scans(stages):
    return round(sum(stage.inputRecords() for stage in stages) / DEAL_COUNT)


@pytest.mark.parametrize(
    "hot_rows", ["500000", "2", "0"], ids=["calm", "one hot item", "all hot"]
)
def test_fills_use_three_scans_and_do_not_shuffle_deals_older_than_quotes(
    spark, store, tmp_path, large_tables, hot_rows
):
    early_deals = [
        {"deal_ts": ago(hours=9), "price": price} for price in range(DEAL_COUNT)
    ]
    deals = make_arrow_table(
        DEALS, [{"deal_ts": ago(hours=4)}, {"deal_ts": NOW}, *early_deals]
    )
    polls = make_arrow_table(
        QUOTE_POLLS, [{"fetched_at": ago(hours=hours)} for hours in (5, 4, 3, 0)]
    )
    job = QuoteFills(store)
    with session_setting(spark, HOT_KEY_ROWS_CONF, hot_rows):
        stages = run_with_stage_metrics(
            FeedDirectories(job, tmp_path).deliver(polls, deals)
        )
    assert values(job.result(), "poll_id", "deal_id", "wait_seconds") == [
        (1, 1, 3600),
        (2, 1, 0),
    ]
    assert count_deal_scans(stages) == 3
    assert sum(stage.shuffleWriteRecords() for stage in stages) < DEAL_COUNT / 10


def test_fills_skip_nulls_and_deduplicate_rows(store, tmp_path):
    # These invalid and duplicate rows are synthetic.
    poll = {"poll_id": 9, "fetched_at": ago(hours=5)}
    deal = {"deal_id": 9, "deal_ts": ago(hours=4)}
    invalid_polls = [
        poll | {"poll_id": 1, column: None}
        for column in ("item_url", "fetched_at", "quote_text")
    ]
    invalid_deals = [
        deal | {"deal_id": 1, column: None}
        for column in ("item_url", "deal_ts", "price", "quantity")
    ]
    polls = make_arrow_table(QUOTE_POLLS, [*invalid_polls, poll, poll, {"poll_id": 10}])
    deals = make_arrow_table(DEALS, [*invalid_deals, deal, deal, {"deal_id": 10}])
    job = QuoteFills(store)
    feeds = FeedDirectories(job, tmp_path)
    feeds.deliver(polls, deals).run()
    feeds.deliver(polls[:0], deals[:0]).run()
    assert values(job.result(), "poll_id", "deal_id") == [(9, 9)]
    assert values(store.read(FILL_BACKLOG), "is_quote", "id") == [
        (False, 10),
        (True, 10),
    ]

    job.finish()
    job.finish()
    assert values(job.result(), "poll_id", "deal_id", "wait_seconds") == [
        (9, 9, 3600),
        (10, 10, 0),
    ]
