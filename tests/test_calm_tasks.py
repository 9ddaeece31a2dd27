"""Test that per-item queries scale their partition count with row count, regardless of spark.sql.shuffle.partitions."""

import re

import pytest

from lotwatch.distributed import hot_keys
from lotwatch.queries.registry import QUERIES
from lotwatch.queries.sql import load_sql
from lotwatch.session import session_setting
from tests.comparison import assert_same_rows, connect

ITEM_QUERIES = [
    "reconcile_history",
    "daily_price_bars",
    "liquidity_from_deals",
]


@pytest.mark.parametrize("name", ITEM_QUERIES)
def test_non_hot_keys_are_repartitioned_once_based_on_row_count(
    spark, odd_dir, monkeypatch, capsys, name
):
    dataframe_cls = type(spark.range(0))
    original_observe = dataframe_cls.observe
    monkeypatch.setattr(
        dataframe_cls,
        "observe",
        lambda df, *args: df.explain() or original_observe(df, *args),
    )
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 40)
    # At this threshold, size estimation samples every row of these tiny tables and only the largest key can be hot.
    with (
        session_setting(spark, hot_keys.HOT_KEY_ROWS_CONF, "1600"),
        session_setting(spark, "spark.sql.shuffle.partitions", "2"),
    ):
        actual_df = QUERIES[name](spark, odd_dir)
        actual_df.explain()
        conn = connect(odd_dir)
        assert_same_rows(actual_df.toArrow(), conn.sql(load_sql(name)).to_arrow_table())

    [(num_partitions, shuffle_origin)] = re.findall(
        r"\(item_url#\d+, (\d+)\), (REPARTITION\w+)", capsys.readouterr().out
    )
    *non_hot_counts, _ = sorted(
        count
        for (count,) in conn.sql(
            "SELECT count(*) FROM deals GROUP BY item_url"
        ).fetchall()
    )
    # Adaptive query execution never coalesces a shuffle with an explicit partition count.
    assert shuffle_origin == "REPARTITION_BY_NUM"
    assert int(num_partitions) >= sum(non_hot_counts) / 40 > 2
