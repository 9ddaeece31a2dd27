"""Test that repairs of a large deals table minimize shuffle volume and keep tasks small."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from lotwatch.distributed import keyed
from lotwatch.plans import edits
from lotwatch.queries import upkeep
from lotwatch.sources.tables import DEALS, ITEMS
from tests.market import ago, append_rows, values

DEAL_COUNT = 2000


@pytest.fixture
def market(store, large_tables, monkeypatch):
    """Seed two days of deals with a few data quality issues of each kind, treating edits as too large to broadcast."""
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", -1)
    # These data quality issues are synthetic.
    overrides = {1: {"row_color": "color: red;"}, 2: {"name": "old"}, 3: {"price": 0}}
    overrides |= {5: {"name": "old"}, 6: {"price": 4}, 8: {"price": 0}}
    valid_deals = {
        n: {"price": n, "deal_ts": ago(days=n % 2), "name": "watched"}
        for n in range(1, DEAL_COUNT + 1)
    }
    append_rows(store, ITEMS, [{"item_url": "a"}])
    append_rows(
        store,
        DEALS,
        [deal | overrides.get(deal_id, {}) for deal_id, deal in valid_deals.items()],
    )
    return store.root


@pytest.fixture
def stages(spark, market, request):
    """Yield a function that returns metrics for the stages run since the store was seeded."""
    sc = spark.sparkContext

    def get_stage_metrics():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_stage_metrics
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("filter_words", [1, 4, keyed.FILTER_WORDS])
def test_sparse_left_join_matches_regular_left_join(
    spark, large_tables, monkeypatch, filter_words
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(keyed, "FILTER_WORDS", filter_words)
    facts_df = spark.range(2000).select(
        "id", nullif(col("id") % 900, lit(7)).alias("key")
    )
    lookup_df = spark.range(100).select(
        nullif(col("id") % 90 * 11, lit(0)).alias("key"), col("id").alias("note")
    )
    expected_df = facts_df.join(lookup_df, "key", "left")
    actual_df = keyed.sparse_left_join(facts_df, lookup_df, ["key"])
    assert actual_df.dtypes == expected_df.dtypes
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_color_repair_shuffles_only_repaired_deals(spark, market, stages):
    change_flags = values(upkeep.repair_row_colors(spark, market), "deal_id", "changed")
    assert change_flags == [
        (deal_id, deal_id == 1) for deal_id in range(1, DEAL_COUNT + 1)
    ]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages()) < DEAL_COUNT / 10


def test_counting_removed_duplicates_does_not_reshuffle_remaining_deals(
    spark, market, stages
):
    deduplicated_df = upkeep.deduplicate_deals(spark, market)
    rewrite_stage_ids = {stage.stageId() for stage in stages()}
    duplicate_counts = values(deduplicated_df, "deal_id", "removed_copies")
    assert duplicate_counts == [
        (deal_id, int(deal_id == 4))
        for deal_id in range(1, DEAL_COUNT + 1)
        if deal_id != 6
    ]
    assert (
        0
        < sum(
            stage.shuffleWriteRecords()
            for stage in stages()
            if stage.stageId() not in rewrite_stage_ids
        )
        < 100
    )


@pytest.mark.parametrize(
    "query", [upkeep.quarantine_bad_deals, upkeep.backfill_deal_names]
)
def test_large_partition_rewrite_is_split_into_small_tasks(
    spark, market, stages, monkeypatch, query
):
    monkeypatch.setattr(edits, "ROWS_PER_TASK", 100)
    query(spark, market)
    [rewrite_stage] = [
        stage for stage in stages() if stage.outputRecords() > DEAL_COUNT / 2
    ]
    assert rewrite_stage.numTasks() == DEAL_COUNT / 100
    tasks = (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .taskList(rewrite_stage.stageId(), 0, DEAL_COUNT)
    )
    records_written = [
        tasks.apply(i).taskMetrics().get().outputMetrics().recordsWritten()
        for i in range(tasks.size())
    ]
    assert 50 < min(records_written) and max(records_written) < 150
