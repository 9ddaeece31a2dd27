"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from lotwatch.distributed import keyed
from lotwatch.distributed.hot_keys import HOT_KEY_ROWS_CONF, salts_per_key
from lotwatch.plans.page_load import load_page_deals
from lotwatch.plans.upkeep import run_store_upkeep
from lotwatch.queries import advice, context, history, loading, parsing, reports, upkeep
from lotwatch.queries.registry import QUERIES
from lotwatch.session import session_setting
from lotwatch.sources.tables import DEALS, ITEMS, WATCHLIST
from tests.market import ago, append_rows, values


@pytest.fixture
def without_adaptation(spark, large_tables):
    """Disable adaptive query execution (AQE) so the executed plan matches the explained plan."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
    ):
        yield


@pytest.fixture
def large_lookups(monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", -1)


@pytest.fixture
def plan_of(spark, odd_dir, capsys, without_adaptation):
    def explain(query):
        query(spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


class JobPlans(list):
    """Physical plans captured for each step of a job."""

    def add(self, df):
        self.append(df._jdf.queryExecution().executedPlan())
        return df

    @property
    def plans(self):
        return "".join(map(str, self))

    def shuffles(self, column):
        """Return the plan subtree of each shuffle whose schema includes ``column``."""
        exchanges, nodes = [], list(self)
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
                exchanges.append(str(node))
        return exchanges


@pytest.fixture
def steps(spark, monkeypatch, without_adaptation):
    """Capture the physical plan of every DataFrame that jobs subsequently checkpoint or write."""
    job_plans = JobPlans()
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    observe = df_class.observe
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint(job_plans.add(df))
    )
    monkeypatch.setattr(
        df_class, "observe", lambda df, *args: observe(job_plans.add(df), *args)
    )
    return job_plans


def find_deal_scans(plan):
    return re.findall(r"FileScan.*/deals\.parquet.*", plan)


def test_buy_signals_scan_last_day_once_without_python_udfs(plan_of):
    plan = plan_of(advice.buy_signals)
    (scan,) = find_deal_scans(plan)
    assert "GreaterThanOrEqual(deal_ts" in scan
    assert "struct<item_url:string,deal_ts:timestamp,quantity:int,price:double>" in scan
    assert not re.search("Python|Arrow|Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        advice.lot_size_histogram,
        history.deals_with_prevailing_quote,
        history.lot_size_discounts,
        history.price_log_intervals,
        history.price_outliers,
        history.rolling_percentile_prices,
    ],
)
def test_non_skewed_keys_are_shuffled_once(plan_of, query):
    assert plan_of(query).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [advice.percentile_prices, history.deals_with_prevailing_quote]
)
def test_hot_keys_are_preaggregated_before_shuffle_by_item(spark, plan_of, query):
    with session_setting(spark, HOT_KEY_ROWS_CONF, "0"):
        plan = plan_of(query)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(item_url#\d+, \d+\).*\n.*?([A-Z]\w+)", plan
    )
    assert shuffle_inputs
    assert all(node_name.endswith("Aggregate") for node_name in shuffle_inputs)


def test_item_pages_are_parsed_once_and_catalog_pages_are_skipped(plan_of):
    plan = plan_of(parsing.extract_deal_rows)
    assert plan.count("MapInArrow") == 1
    assert "StringContains(url,?item=)" in plan


def test_deal_history_pushes_item_filter_down_to_single_scan(spark, odd_dir, steps):
    steps.add(reports.item_deal_history(spark, odd_dir))
    (scan,) = find_deal_scans(steps.plans)
    assert re.search(r"(In|EqualTo)\(item_url", scan)
    assert "BroadcastHashJoin" in steps.plans


def test_oversized_lookup_is_salted_and_only_its_filter_is_broadcast(
    spark, odd_dir, steps, large_lookups
):
    with session_setting(spark, HOT_KEY_ROWS_CONF, "70"):
        reports.item_deal_history(spark, odd_dir)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", steps.plans)) == {"_word"}
    assert "_salt" in steps.plans


def test_buy_signals_scan_deals_once_with_hot_key(spark, odd_dir, steps):
    with session_setting(spark, HOT_KEY_ROWS_CONF, "70"):
        steps.add(advice.buy_signals(spark, odd_dir))
    assert "_band" in steps.plans
    assert len(find_deal_scans(steps.plans)) == 1


@pytest.mark.parametrize("query", [loading.load_page_deals, loading.refresh_market])
def test_load_does_not_shuffle_html_or_rows_below_watermark(
    spark, odd_dir, steps, large_lookups, monkeypatch, query
):
    monkeypatch.setattr(context, "spread_over_cores", lambda snapshots: snapshots)
    query(spark, odd_dir)
    assert steps.plans.count("MapInArrow") == 1
    assert (
        steps.shuffles("page_id")
        and not steps.shuffles("html")
        and not steps.shuffles("label_text")
    )


@pytest.mark.parametrize(
    "query",
    [
        upkeep.deduplicate_deals,
        upkeep.backfill_deal_names,
        upkeep.quarantine_bad_deals,
        upkeep.run_store_upkeep,
    ],
)
def test_repair_shuffles_full_deals_table_once(
    spark, odd_dir, steps, large_lookups, query
):
    query(spark, odd_dir)
    assert (
        len(
            [
                shuffle
                for shuffle in steps.shuffles("legacy_id")
                if "_bits" not in shuffle
            ]
        )
        == 1
    )


def test_load_after_maintenance_does_not_scan_stored_deals(spark, odd_dir, steps):
    store = context.create_scratch_store(spark, odd_dir, DEALS, ITEMS)
    snapshots_df = context.read_source_snapshots(spark, odd_dir)
    load_page_deals(store, snapshots_df)
    assert run_store_upkeep(store, context.AS_OF)["deals_removed"]
    steps.clear()
    assert load_page_deals(store, snapshots_df).row_count == 0
    assert "/mark_sales/" in steps.plans and "/deals" not in steps.plans


def test_last_day_queries_prune_older_partitions(spark, store):
    append_rows(store, ITEMS, [{"item_url": "a"}])
    append_rows(store, WATCHLIST, [{"name": "watched"}])
    append_rows(store, DEALS, [{"deal_ts": ago(days=days)} for days in range(5)])
    for name, query in QUERIES.items():
        if query.__module__ == advice.__name__ and name not in (
            "select_watchlist",
            "write_buy_report",
        ):
            partition_dates = re.findall(
                r"day=([-\d]+)", " ".join(query(spark, store.root).inputFiles())
            )
            assert sorted(partition_dates) == ["2025-03-30", "2025-03-31"], name


def test_salted_join_distributes_hot_key_without_replicating_other_keys(
    spark, without_adaptation
):
    facts_df = spark.range(300_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(300_000).toDF("key")
    with session_setting(spark, "spark.sql.shuffle.partitions", "64"):
        salt_counts_df = lookup_df.select(
            "key", salts_per_key(facts_df, ["key"]).alias("salts")
        )
        assert values(salt_counts_df.filter("salts > 1"), "key", "salts") == [(0, 32)]
        joined_df = keyed.salted_join(
            facts_df, lookup_df, ["key"], "inner", spread_by=["id"]
        )
        hot_row_counts = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
            .collect()
        ]
    assert (
        sum(hot_row_counts) == 100_000
        and sum(map(bool, hot_row_counts)) > 16
        and max(hot_row_counts) < 15_000
    )


def test_aqe_splits_skewed_partitions_of_salted_join(spark, capsys):
    facts_df = spark.range(400_000).withColumn(
        "key", greatest(col("id") % 1000, lit(900))
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.shuffle.partitions", "64"),
        session_setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"
        ),
    ):
        with_mean_df = keyed.with_group_aggregates(
            facts_df, ["key"], {"mean": avg("id")}, spread_by=["id"], hot=True
        )
        above_mean_df = (
            with_mean_df.filter(col("id") > col("mean")).groupBy("key").count()
        )
        above_mean_df.collect()
    above_mean_df.explain()
    assert "skew=true" in capsys.readouterr().out
