"""Test that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from lotwatch.plans import summaries
from lotwatch.queries import estimates
from lotwatch.queries.context import create_scratch_store
from lotwatch.queries.sql import load_sql
from lotwatch.sources.tables import DEALS, HISTORY_ROWS
from tests.comparison import connect
from tests.market import ago, label, collect_records, values
from tests.odd_market import write_tables

HOT_ITEM_DEAL_COUNT = 120_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a dataset with far more distinct prices and sales than any sketch retains."""
    rng = np.random.default_rng(3)
    deals = [
        {
            "item_url": str(max(item, 0)),
            "deal_ts": ago(seconds=seconds),
            "price": round(price, 2) + seconds // 10_000,
        }
        for item, seconds, price in zip(
            rng.integers(-4000, 1000, HOT_ITEM_DEAL_COUNT).tolist(),
            rng.integers(0, 9 * 86_400, HOT_ITEM_DEAL_COUNT).tolist(),
            rng.lognormal(7, 1, HOT_ITEM_DEAL_COUNT).tolist(),
            strict=True,
        )
    ]
    history = [
        {
            **deal,
            "label_text": label(deal["deal_ts"]),
            "price_text": repr(deal["price"] + i % 2),
        }
        for i, deal in enumerate(deals[:40_000])
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"), [(DEALS, deals), (HISTORY_ROWS, history)]
    )


@pytest.fixture(params=["odd_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_nearest_rank(percent, prices):
    return math.ceil(Fraction(percent, 100) * len(prices))


def test_percentiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    sql = f"SELECT item_url, list(unit_price ORDER BY unit_price) FROM ({load_sql('priced_deals')}) GROUP BY ALL"
    prices_by_item = dict(connect(data_dir).sql(sql).fetchall())
    actual = collect_records(estimates.approx_percentile_prices(spark, data_dir))
    assert {row["item_url"]: row["deal_count"] for row in actual} == {
        key: len(prices) for key, prices in prices_by_item.items()
    }
    for row in actual:
        prices = prices_by_item[row["item_url"]]
        assert row["p50_price"] <= row["p80_price"] <= row["p90_price"]
        for percent in (50, 80, 90):
            estimate = row[f"p{percent}_price"]
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - compute_nearest_rank(1, prices)
                <= compute_nearest_rank(percent, prices)
                <= max_rank + compute_nearest_rank(1, prices)
            )


def test_weekly_quantiles_are_within_two_percent_rank_error(spark, data_dir):
    sql = f"""
        WITH genuine AS ({load_sql("genuine_deals")})
        SELECT (item_url, last_date), list(unit_price ORDER BY unit_price)
        FROM (SELECT DISTINCT item_url, deal_date AS last_date FROM genuine) JOIN genuine USING (item_url)
        WHERE last_date - deal_date BETWEEN 0 AND 6
        GROUP BY ALL
    """
    prices_by_window = dict(connect(data_dir).sql(sql).fetchall())
    actual = collect_records(estimates.approx_weekly_price_quantiles(spark, data_dir))
    assert len(actual) == len(prices_by_window)
    for row in actual:
        prices = prices_by_window[row["item_url"], row["deal_date"]]
        assert row["deal_count"] == len(prices)
        assert row["p50_price"] <= row["p90_price"]
        for percent in (50, 90):
            rank = compute_nearest_rank(percent, prices)
            tolerance = compute_nearest_rank(2, prices)
            allowed_prices = prices[max(rank - tolerance, 1) - 1 : rank + tolerance]
            assert allowed_prices[0] <= row[f"p{percent}_price"] <= allowed_prices[-1]


def test_distinct_counts_are_within_two_percent(spark, data_dir):
    sql = """
        SELECT coalesce(deal_ts::DATE::VARCHAR, 'all'), count(*), count(DISTINCT (item_url, deal_ts, price)),
            count(DISTINCT item_url)
        FROM deals GROUP BY ROLLUP (deal_ts::DATE) ORDER BY 1
    """
    exact_counts = connect(data_dir).sql(sql).fetchall()
    result_df = estimates.approx_distinct_deals(spark, data_dir)
    for actual, expected in zip(
        values(result_df, *result_df.columns), exact_counts, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.02, abs=2)
        assert max(actual[2:]) <= actual[1]


def test_sale_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    sql = f"""
        SELECT row_id, (item_url, deal_ts, price) IN (SELECT (item_url, deal_ts, price) FROM deals)
        FROM ({load_sql("shown_deals")})
    """
    is_stored = dict(connect(data_dir).sql(sql).fetchall())
    actual = collect_records(estimates.approx_seen_deal_filter(spark, data_dir))
    assert sorted(row["row_id"] for row in actual) == sorted(is_stored)
    assert all(row["maybe_stored"] for row in actual if is_stored[row["row_id"]])
    new_rows = (row for row in actual if not is_stored[row["row_id"]])
    is_false_positive = {
        (row["item_url"], row["deal_ts"], row["price"]): row["maybe_stored"]
        for row in new_rows
    }
    assert sum(is_false_positive.values()) <= 0.01 * len(is_false_positive) + 5


def test_sale_bloom_filter_uses_about_two_bytes_per_deal(spark, busy_dir):
    files = summaries.build_sale_filter(
        create_scratch_store(spark, busy_dir, DEALS)
    ).rows.inputFiles()
    assert (
        sum(Path(file.removeprefix("file://")).stat().st_size for file in files)
        < 2.2 * HOT_ITEM_DEAL_COUNT
    )
