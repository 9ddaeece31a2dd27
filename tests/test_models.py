"""Test exact models against brute-force results and trained models by their accuracy on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from lotwatch.functions.times import timestamp_literal
from lotwatch.models import (
    clipping,
    fair_price,
    forecast,
    price_index,
    resale,
    segments,
)
from lotwatch.operators.cleaning import parse_poll_quotes
from lotwatch.queries import models
from lotwatch.queries.context import source
from lotwatch.queries.sql import load_sql
from lotwatch.sources.tables import COLOR_TIERS, DEALS, QUOTE_POLLS
from tests.comparison import connect
from tests.market import ago, make_dataframe, values


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def genuine_deals(data_dir):
    return connect(data_dir).sql(load_sql("genuine_deals")).df()


def to_indexed_pandas(df, index_col):
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def make_percentile_agg(percent):
    return lambda prices: np.sort(prices)[-(-len(prices) * percent // 100) - 1]


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def inflate_prices_from(deals_df, start_ts):
    return deals_df.withColumn(
        "price",
        col("price")
        * when(col("deal_ts") >= timestamp_literal(start_ts), 50).otherwise(1),
    )


def compute_clipped_stats(prices):
    inliers, iterations = np.array(prices), 0
    while (
        is_outlier := np.abs(np.log(inliers) - np.log(inliers).mean())
        > 3 * np.log(inliers).std() + 1e-9
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(prices),
        len(inliers),
        iterations,
        pytest.approx(np.exp(np.log(inliers).mean()), rel=1e-12),
        inliers.min(),
        inliers.max(),
    )


def test_clipping_matches_brute_force(spark, sample_dir):
    result_df = models.clipped_reference_prices(spark, sample_dir)
    expected = [
        (key, *compute_clipped_stats(prices))
        for key, prices in genuine_deals(sample_dir).groupby("item_url").unit_price
    ]
    assert values(result_df, *result_df.columns) == expected


def test_clipping_is_exact_when_thresholds_fall_inside_buckets(spark):
    rng = np.random.default_rng(5)
    prices = {
        "equal": [0.1] * 50,
        "extreme": [1e-300, 1e300, *[5.0] * 40],
        "heavy tails": np.exp(7 + 0.01 * rng.standard_t(4, 5000)).tolist(),
        "one band": [*rng.normal(1e6, 0.5, 300).tolist(), 1e6 + 9],
        "single": [3.0],
    }
    deals_df = make_dataframe(
        spark,
        DEALS,
        [{"item_url": key, "price": price} for key in prices for price in prices[key]],
    )
    result_df = clipping.clipped_reference_prices(deals_df)
    assert values(result_df, *result_df.columns) == [
        (key, *compute_clipped_stats(prices[key])) for key in prices
    ]


def test_price_index_matches_least_squares_fit(spark, sample_dir):
    daily_medians = (
        genuine_deals(sample_dir)
        .groupby(["item_url", "deal_date"])
        .unit_price.agg(make_percentile_agg(50))
        .reset_index()
    )
    day_dummies = pd.get_dummies(daily_medians.deal_date)
    item_dummies = pd.get_dummies(daily_medians.item_url)
    day_effects = np.linalg.lstsq(
        np.hstack([day_dummies, item_dummies]).astype(float),
        np.log(daily_medians.unit_price),
    )[0][: day_dummies.shape[1]]
    actual = to_indexed_pandas(
        models.market_price_index(spark, sample_dir), "deal_date"
    )
    assert actual.item_count.tolist() == day_dummies.sum().tolist()
    np.testing.assert_allclose(
        actual.price_index,
        100 * np.exp(day_effects - day_effects[day_dummies.sum().argmax()]),
        rtol=1e-9,
    )


def test_price_index_links_days_by_shared_items_and_is_null_for_disconnected_days(
    spark,
):
    sales = [
        ("a", 5, 10),
        ("a", 4, 20),
        ("b", 4, 500),
        ("b", 3, 750),
        ("c", 3, 7),
        ("d", 2, 1),
        ("d", 1, 2),
    ]
    rows = [
        {"item_url": key, "deal_ts": ago(days=days), "price": price}
        for key, days, price in sales
    ]
    deals_df = make_dataframe(spark, DEALS, rows)
    actual = values(
        price_index.market_price_index(deals_df), "deal_date", "price_index"
    )
    assert [index for _, index in actual] == pytest.approx([50, 100, 150, None, None])


def test_fair_prices_outperform_item_median_on_held_out_deals(spark, sample_dir):
    deals = genuine_deals(sample_dir)
    medians = deals[deals.deal_ts < ago(days=1)].groupby("item_url").unit_price.median()
    predictions = to_indexed_pandas(
        models.fair_price_model(spark, sample_dir), "deal_id"
    )
    assert predictions.index.tolist() == sorted(
        deals[deals.deal_ts >= ago(days=1)].deal_id
    )
    seen_item_predictions = predictions[predictions.item_url.isin(medians.index)]
    baseline_error = mean_absolute_log_error(
        seen_item_predictions.item_url.map(medians), seen_item_predictions.unit_price
    )
    assert (
        mean_absolute_log_error(
            seen_item_predictions.predicted_price, seen_item_predictions.unit_price
        )
        < 0.7 * baseline_error
    )


def test_fair_prices_are_finite_for_unseen_items_and_ignore_held_out_prices(
    spark, odd_dir
):
    deals_df = source(spark, odd_dir, DEALS).unionByName(
        make_dataframe(
            spark,
            DEALS,
            [
                {
                    "deal_id": -99,
                    "item_url": "unseen",
                    "row_color": "?",
                    "enchant_level": 2**31 - 1,
                }
            ],
        )
    )
    tiers_df = source(spark, odd_dir, COLOR_TIERS)
    baseline, perturbed = (
        to_indexed_pandas(
            fair_price.predict_fair_prices(df, tiers_df, ago(days=1)), "deal_id"
        ).predicted_price
        for df in (deals_df, inflate_prices_from(deals_df, ago(days=1)))
    )
    assert np.isfinite(np.log(baseline)).all()
    np.testing.assert_allclose(baseline, perturbed, rtol=1e-9)


def test_forecast_outperforms_last_price_without_target_leakage(spark, sample_dir):
    daily_prices = (
        genuine_deals(sample_dir)
        .groupby(["item_url", "deal_date"])
        .unit_price.agg(make_percentile_agg(90))
        .unstack()
    )
    last_prices = daily_prices.loc[:, :"2025-03-29"].ffill(axis=1).iloc[:, -1].dropna()
    predictions = to_indexed_pandas(
        models.next_day_price_forecast(spark, sample_dir), "item_url"
    )
    np.testing.assert_array_equal(predictions.last_price, last_prices)
    np.testing.assert_array_equal(
        predictions.actual_price, daily_prices["2025-03-30"][last_prices.index]
    )
    assert mean_absolute_log_error(
        predictions.forecast_price, predictions.actual_price
    ) < 0.95 * mean_absolute_log_error(predictions.last_price, predictions.actual_price)

    inflated_df = inflate_prices_from(source(spark, sample_dir, DEALS), ago(days=1))
    perturbed_df = forecast.next_day_price_forecast(inflated_df, date(2025, 3, 30))
    np.testing.assert_allclose(
        to_indexed_pandas(perturbed_df, "item_url").forecast_price,
        predictions.forecast_price,
        rtol=1e-9,
    )


def load_expected_resales(data_dir):
    sql = f"""
        SELECT poll_id, EXISTS (
            SELECT 1 FROM deals
            WHERE deals.item_url = quotes.item_url AND quantity > 0 AND price / quantity * 0.9::DOUBLE > min_price
                AND deal_ts > fetched_at AND deal_ts <= fetched_at + INTERVAL 24 HOUR
        )
        FROM ({load_sql("polled_quotes")}) AS quotes
        WHERE min_price > 0 AND fetched_at::DATE IN ('2025-03-28', '2025-03-29')
    """
    return dict(connect(data_dir).sql(sql).fetchall())


def test_resale_model_has_high_auc_on_held_out_quotes(spark, sample_dir):
    predictions = to_indexed_pandas(
        models.resale_chance_model(spark, sample_dir), "poll_id"
    )
    assert predictions.index.is_unique
    assert predictions.resold.to_dict() == load_expected_resales(sample_dir)
    num_resold = predictions.resold.sum()
    num_unsold = (~predictions.resold).sum()
    roc_auc = (
        predictions.chance.rank()[predictions.resold].sum()
        - num_resold * (num_resold + 1) / 2
    ) / (num_resold * num_unsold)
    assert roc_auc > 0.8


def test_resale_model_labels_edge_cases_without_usable_training_data(spark, odd_dir):
    predictions = to_indexed_pandas(
        models.resale_chance_model(spark, odd_dir), "poll_id"
    )
    assert predictions.resold.to_dict() == load_expected_resales(odd_dir)
    assert predictions.chance.between(0, 1).all()


def test_resale_probabilities_ignore_future_deals(spark, data_root):
    deals_df, polls_df = (
        source(spark, f"{data_root}/sf0.001", table) for table in (DEALS, QUOTE_POLLS)
    )
    end_ts = ago(days=2, minutes=30)
    baseline, perturbed = (
        to_indexed_pandas(
            resale.predict_resale_probabilities(
                parse_poll_quotes(polls_df), df, ago(days=4), ago(days=3), end_ts
            ),
            "poll_id",
        )
        for df in (deals_df, inflate_prices_from(deals_df, end_ts))
    )
    assert perturbed.resold.sum() > baseline.resold.sum()
    np.testing.assert_allclose(baseline.chance, perturbed.chance, rtol=1e-6)


def test_segments_have_expected_features_and_form_compact_clusters(spark, sample_dir):
    deals_by_item = genuine_deals(sample_dir).groupby("item_url")
    spread = deals_by_item.unit_price.agg(
        make_percentile_agg(90)
    ) / deals_by_item.unit_price.agg(make_percentile_agg(10))
    actual = to_indexed_pandas(
        models.item_market_segments(spark, sample_dir), "item_url"
    )
    expected = np.column_stack(
        [
            deals_by_item.size(),
            deals_by_item.unit_price.mean(),
            spread,
            deals_by_item.quantity.mean(),
        ]
    )
    np.testing.assert_allclose(actual[segments.FEATURES], expected, rtol=1e-9)

    points = (np.log(expected) - np.log(expected).mean(axis=0)) / np.log(expected).std(
        axis=0
    )
    assert set(actual.segment) == set(range(5))
    centers = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1) == actual.segment
    ).mean() >= 0.97
    assert ((points - centers[actual.segment]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    deals_df = make_dataframe(
        spark, DEALS, [{"item_url": str(i), "price": 1 + i % 2} for i in range(8)]
    )
    assert (
        len(
            set(
                values(segments.item_market_segments(deals_df), "mean_price", "segment")
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "rows", [[], [{"deal_ts": ago(days=2)}, {}]], ids=["no deals", "one item"]
)
def test_models_handle_empty_or_minimal_input(spark, rows):
    deals_df = make_dataframe(spark, DEALS, rows)
    item_count = min(len(rows), 1)
    assert len(clipping.clipped_reference_prices(deals_df).collect()) == item_count
    assert len(price_index.market_price_index(deals_df).collect()) == len(rows)
    assert len(
        fair_price.predict_fair_prices(
            deals_df, COLOR_TIERS.empty(spark), ago(days=9)
        ).collect()
    ) == len(rows)
    assert (
        len(forecast.next_day_price_forecast(deals_df, date(2025, 3, 30)).collect())
        == item_count
    )
    assert len(segments.item_market_segments(deals_df).collect()) == item_count
