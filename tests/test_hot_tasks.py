"""Test that hot-item aggregations scale their task count with deal volume, regardless of shuffle partition count."""

import pytest

from lotwatch import session
from lotwatch.distributed import hot_keys
from lotwatch.operators.liquidity import liquidity_from_deals
from lotwatch.operators.price_history import daily_price_bars
from lotwatch.session import session_setting
from lotwatch.sources.tables import DEALS, ITEMS
from tests.market import NOW, ago, make_dataframe, values

SALE_COUNT = 2000
ROWS_PER_TASK = 100


@pytest.fixture(
    params=[hot_keys.MOST_LISTED_KEYS, 0], ids=["one item is hot", "all items are hot"]
)
def deals(spark, monkeypatch, request):
    """Yield a DataFrame with one sale per second for item a (the latest duplicated) and one sale for item b."""
    monkeypatch.setattr(hot_keys, "MOST_LISTED_KEYS", request.param)
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(session, "TASK_BYTES", 1)
    sales = [{"deal_ts": ago(seconds=i), "price": i} for i in range(1, SALE_COUNT + 1)]
    with (
        session_setting(spark, hot_keys.HOT_KEY_ROWS_CONF, "1000"),
        session_setting(spark, "spark.sql.shuffle.partitions", "2"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        ),
    ):
        yield make_dataframe(
            spark, DEALS, [*sales, sales[0], {"item_url": "b", "deal_ts": ago(hours=2)}]
        ).coalesce(2)


@pytest.fixture
def most_tasks(spark, request):
    """Yield a function that returns the highest completed task count of any stage the test has run so far."""
    sc = spark.sparkContext

    def get_max_task_count():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_hot_item_price_bars_are_built_across_many_tasks(deals, most_tasks):
    bars = values(
        daily_price_bars(deals),
        "item_url",
        "open_price",
        "close_price",
        "deal_count",
        "turnover",
    )
    assert bars == [
        ("a", SALE_COUNT, 1, SALE_COUNT, SALE_COUNT * (SALE_COUNT + 1) / 2),
        ("b", 100, 100, 1, 100),
    ]
    assert most_tasks() >= SALE_COUNT / ROWS_PER_TASK


def test_hot_item_sales_are_counted_across_many_tasks(spark, deals, most_tasks):
    items_df = make_dataframe(
        spark, ITEMS, [{"item_url": item} for item in "abc"]
    ).coalesce(1)
    actual = values(
        liquidity_from_deals(items_df, deals, NOW), "item_url", "sale_count", "reach_ts"
    )
    assert actual == [
        ("a", SALE_COUNT, ago(seconds=200)),
        ("b", 1, ago(hours=2)),
        ("c", 0, None),
    ]
    assert most_tasks() >= SALE_COUNT / ROWS_PER_TASK
