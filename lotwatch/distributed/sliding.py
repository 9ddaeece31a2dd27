"""Exact percentiles over sliding windows of whole periods, without replicating each row per window.

Spark sorts each key's values by period, and a vectorised range quantile query evaluates all windows
in a batch at once. For a hot key, the query first runs on counts per price band, partitioned into
time blocks; only the prices in the selected band are then scanned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
)

from lotwatch.distributed.quantiles import exact_share, price_band


def sliding_percentiles(
    df: DataFrame, key: str, window_length: int, quantile: float, *, hot: bool
) -> DataFrame:
    """Return the ``size`` and percentile ``value`` of each requested non-empty window.

    ``df`` contains the key, an integer ``period``, a nullable ``value``, and a ``wanted`` flag
    that requests the window of ``window_length`` periods ending at the row's period.
    """
    df = df.select(key, "period", "value", "wanted")
    if not hot:
        weighted_df = df.withColumns(
            {"block": lit(0), "weight": isnotnull("value").cast("bigint")}
        )
        return _selected(weighted_df, key, window_length, quantile).drop("place")

    period, value = col("period"), col("value")

    def block_id(period_col: Column) -> Column:
        return floor(period_col / window_length)

    # Replicate periods into the next block when that block's windows look back to them.
    band_counts_df = (
        df.groupBy(
            key,
            "period",
            when(value.isNotNull(), price_band(value).cast("double")).alias("value"),
        )
        .agg(count(value).alias("weight"), F.max("wanted").alias("wanted"))
        .withColumn(
            "block",
            explode(sequence(block_id(period), block_id(period + (window_length - 1)))),
        )
        .withColumn("wanted", col("wanted") & (col("block") == block_id(period)))
    )
    first_period = period - (window_length - 1)
    targets_df = _selected(
        band_counts_df, key, window_length, quantile
    ).withColumnRenamed("value", "band")
    targets_df = targets_df.withColumn(
        "block", explode(sequence(block_id(first_period), block_id(period)))
    )

    # Join each value only to the windows that overlap its block and target its price band.
    value_counts_df = (
        df.filter(value.isNotNull())
        .groupBy(key, period.alias("own_period"), value)
        .agg(count("*").alias("weight"))
        .withColumns(
            {
                "block": block_id(col("own_period")),
                "band": price_band(value).cast("double"),
            }
        )
    )
    return (
        value_counts_df.join(targets_df, [key, "block", "band"])
        .filter(col("own_period").between(first_period, period))
        .withColumn(
            "reached",
            F.sum("weight").over(Window.partitionBy(key, "period").orderBy(value)),
        )
        .filter(col("reached") >= col("place"))
        .groupBy(key, "period", "size")
        .agg(F.min(value).alias("value"))
    )


def _selected(
    weighted_df: DataFrame, key: str, window_length: int, quantile: float
) -> DataFrame:
    """Return each requested window's ``size``, percentile ``value``, and rank among tied values (``place``)."""
    numerator, denominator = exact_share(quantile)

    def compute_percentiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, is_group_start in _rebatch_by_group(batches, key):
            period, weight, wanted = (
                table[name].to_numpy() for name in ("period", "weight", "wanted")
            )
            # Map all groups onto one monotonic timeline, with gaps so that no window spans two groups.
            timeline = np.cumsum(
                np.where(
                    is_group_start, window_length, np.diff(period, prepend=period[0])
                )
            )
            ends, request_indices = np.unique(timeline[wanted], return_index=True)
            low = np.searchsorted(timeline, ends - window_length, "right")
            high = np.searchsorted(timeline, ends, "right")
            cum_weight = np.concatenate([[0], np.cumsum(weight)])
            size = cum_weight[high] - cum_weight[low]
            non_empty = size > 0
            rank = np.maximum(
                (size[non_empty] * numerator + denominator - 1) // denominator, 1
            )
            values = table["value"].fill_null(0).to_numpy()
            value, tie_rank = _select_in_ranges(
                values, weight, low[non_empty], high[non_empty], rank
            )
            window_keys = table.select([key, "period"]).take(
                np.flatnonzero(wanted)[request_indices[non_empty]]
            )
            yield from pa.table(
                [*window_keys.columns, size[non_empty], value, tie_rank], output_cols
            ).to_batches()

    output_cols = [key, "period", "size", "value", "place"]
    schema = f"{key} {dict(weighted_df.dtypes)[key]}, period bigint, size bigint, value double, place bigint"
    return (
        weighted_df.repartition(key, "block")
        .sortWithinPartitions(key, "block", "period")
        .mapInArrow(compute_percentiles, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so that no (key, block) group is split, and flag the first row of each group."""
    carryover = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(carryover.to_batches() if carryover else []), batch]
        )
        change_masks = (
            pc.not_equal(table[name][1:], table[name][:-1]) for name in (key, "block")
        )
        is_group_start = np.concatenate([[True], pc.or_(*change_masks).to_numpy()])
        last_group_start = np.flatnonzero(is_group_start)[-1]
        if last_group_start:
            yield table[:last_group_start], is_group_start[:last_group_start]
        carryover = table[last_group_start:]
    if carryover:
        yield carryover, np.arange(len(carryover)) == 0


def _select_in_ranges(
    values: np.ndarray,
    weights: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rank: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value at each weighted ``rank`` within ``values[low:high]``, and its rank among ties.

    Implements range selection from "The wavelet matrix" (Information Systems 47, 2015). Each pass
    determines one bit of every result, then stably partitions the values on that bit, zeros first.
    """
    distinct_values, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros(len(rank), np.int64)
    for bit in reversed(range((len(distinct_values) - 1).bit_length())):
        is_zero = (codes >> bit) & 1 == 0
        cum_zeros, cum_zero_weight = (
            np.concatenate([[0], np.cumsum(arr)])
            for arr in (is_zero, weights * is_zero)
        )
        zero_weight = cum_zero_weight[high] - cum_zero_weight[low]
        is_one = rank > zero_weight
        result_codes |= is_one.astype(np.int64) << bit
        rank = rank - zero_weight * is_one
        low, high = (
            np.where(is_one, cum_zeros[-1] + bound - cum_zeros[bound], cum_zeros[bound])
            for bound in (low, high)
        )
        codes, weights = (
            np.concatenate([arr[is_zero], arr[~is_zero]]) for arr in (codes, weights)
        )
    return distinct_values[result_codes], rank
