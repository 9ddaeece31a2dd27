"""Per-item reference prices by sigma clipping, which iteratively removes outlier deals until none remain.

The retained deals always form a contiguous price interval, so Spark aggregates each item's deals into
moments per price band and clipping runs on those aggregates. The result is exact as long as every
clipping bound falls between bands. When a bound falls inside a band, the item's bands are recomputed
from the deals within the new bounds and clipping resumes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    log,
    struct,
    var_pop,
)

from lotwatch.distributed.keyed import selective_join
from lotwatch.distributed.quantiles import price_band
from lotwatch.operators.deals import genuine_deals
from lotwatch.session import reliable_checkpoint

# Tolerance that prevents floating-point error from clipping deals whose prices are all equal.
EPSILON = 1e-9

# Initial values of the per-item state carried between scans of the deals.
_INITIAL_STATE = {"deal_count": 0, "rounds": 0, "floor": 0.0, "ceiling": np.inf}

_RESULT_SCHEMA = """
    item_url string, deal_count bigint, kept_count bigint, rounds int,
    reference_price double, low_price double, high_price double,
    settled boolean, floor double, ceiling double
"""


def clipped_reference_prices(deals: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return the geometric mean and range of each item's unit prices after clipping at ``sigmas`` in log space."""
    prices_df = genuine_deals(deals).select("item_url", "deal_id", "unit_price")
    remaining_df = prices_df.withColumns(
        {name: lit(value) for name, value in _INITIAL_STATE.items()}
    )
    converged_dfs = []

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_sigma_clip_batch(batch, sigmas) for batch in batches)

    while True:
        result_df = reliable_checkpoint(
            _aggregate_price_bands(remaining_df).mapInArrow(
                clip_batches, _RESULT_SCHEMA
            )
        )
        converged_dfs.append(
            result_df.filter("settled").drop("settled", "floor", "ceiling")
        )
        unconverged_df = result_df.filter(~col("settled")).select(
            "item_url", *_INITIAL_STATE
        )
        if unconverged_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        joined_df = selective_join(
            prices_df, unconverged_df, ["item_url"], spread_by=["deal_id"]
        )
        remaining_df = joined_df.filter(
            col("unit_price").between(col("floor"), col("ceiling"))
        )


def _aggregate_price_bands(prices: DataFrame) -> DataFrame:
    """Return one row per item with the moments of each price band. The band count depends only on the price range."""
    group_cols = ["item_url", *_INITIAL_STATE]
    log_price = log("unit_price")
    return (
        prices.groupBy(*group_cols, price_band(col("unit_price")))
        .agg(
            count("*").alias("deals"),
            avg(log_price).alias("mean"),
            var_pop(log_price).alias("variance"),
            F.min("unit_price").alias("low"),
            F.max("unit_price").alias("high"),
        )
        .groupBy(*group_cols)
        .agg(
            collect_list(struct("deals", "mean", "variance", "low", "high")).alias(
                "bands"
            )
        )
    )


def _sigma_clip_batch(batch: pa.RecordBatch, sigmas: float) -> pa.RecordBatch:
    """Run vectorized sigma clipping until each item converges or a bound splits one of its bands."""
    item_idx = batch["bands"].value_parent_indices().to_numpy()
    band_counts, mean, variance, low, high = (
        field.to_numpy() for field in batch["bands"].flatten().flatten()
    )
    deal_count, rounds, floor, ceiling = (
        batch[name].to_numpy() for name in _INITIAL_STATE
    )

    def sum_by_item(values: np.ndarray) -> np.ndarray:
        return np.bincount(item_idx, values, len(batch))

    keep_mask = np.ones(len(item_idx), bool)
    needs_rescan = np.zeros(len(batch), bool)
    while True:
        kept_count = sum_by_item(band_counts * keep_mask)
        weights = band_counts * keep_mask / kept_count[item_idx]
        item_mean = sum_by_item(weights * mean)
        max_deviation = (
            sigmas
            * np.sqrt(
                sum_by_item(weights * (variance + (mean - item_mean[item_idx]) ** 2))
            )
            + EPSILON
        )
        with np.errstate(over="ignore"):
            floor = np.where(
                needs_rescan,
                floor,
                np.maximum(floor, np.exp(item_mean - max_deviation)),
            )
            ceiling = np.where(
                needs_rescan,
                ceiling,
                np.minimum(ceiling, np.exp(item_mean + max_deviation)),
            )
        has_outliers = (
            keep_mask
            & ~needs_rescan[item_idx]
            & ((low < floor[item_idx]) | (high > ceiling[item_idx]))
        )
        if not has_outliers.any():
            break
        fully_clipped = has_outliers & (
            (high < floor[item_idx]) | (low > ceiling[item_idx])
        )
        rounds = rounds + (sum_by_item(has_outliers) > 0)
        needs_rescan |= sum_by_item(has_outliers & ~fully_clipped) > 0
        keep_mask &= ~fully_clipped

    item_offsets = np.searchsorted(item_idx, np.arange(len(batch)))
    return pa.record_batch(
        {
            "item_url": batch["item_url"],
            "deal_count": np.maximum(deal_count, sum_by_item(band_counts)).astype(
                np.int64
            ),
            "kept_count": kept_count.astype(np.int64),
            "rounds": rounds.astype(np.int32),
            "reference_price": np.exp(item_mean),
            "low_price": np.minimum.reduceat(
                np.where(keep_mask, low, np.inf), item_offsets
            ),
            "high_price": np.maximum.reduceat(
                np.where(keep_mask, high, 0), item_offsets
            ),
            "settled": ~needs_rescan,
            "floor": floor,
            "ceiling": ceiling,
        }
    )
