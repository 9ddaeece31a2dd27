"""Exact order statistics per group.

Non-hot groups are simply sorted. For a hot group, a histogram of narrow, ordered bands is built first.
It identifies the band containing each target rank, and only that band's distinct values are sorted.
A task therefore processes either a single band or a group's histogram, whose size depends on the
value range rather than the row count.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    row_number,
    signum,
    when,
)

from lotwatch.distributed.hot_keys import colocate_by_key
from lotwatch.distributed.keyed import salted_join, drop_null_keys

# Maps a group's size to a 1-based rank in ascending order.
Rank = Callable[[Column], Column]

# Each band spans 0.1% of its price, so 28,000 bands cover prices from zero to a trillion.
BANDS_PER_LOG_UNIT = 1024


def price_band(price: Column) -> Column:
    """Return a log-scale band index that is non-decreasing in ``price``, for any sign and magnitude."""
    return _null_to_zero(
        floor(signum(price) * log1p(F.abs(price)) * BANDS_PER_LOG_UNIT)
    )


def exact_share(share: float) -> tuple[int, int]:
    """Convert a percentile to an exact integer ratio. In floating point, ``ceil(100 * 0.55)`` would be 56.

    Raises ``ValueError`` instead of rounding if ``share`` needs a denominator above one million.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a percentile is a share from 0 to 1, not {share}")
    fraction = Fraction(share).limit_denominator(1_000_000)
    if float(fraction) != float(share):
        raise ValueError(f"the percentile {share} has more than six decimals")
    return fraction.as_integer_ratio()


def nearest_rank(share: float) -> Rank:
    """Return a function that maps a group size ``n`` to the rank ``max(ceil(n * share), 1)``."""
    numerator, denominator = exact_share(share)
    return lambda n: greatest(
        call_function("div", n * numerator + (denominator - 1), lit(denominator)),
        lit(1),
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    *,
    size_as: str,
    hot: bool,
    band: Callable[[Column], Column] = price_band,
) -> DataFrame:
    """Return one row per group with its keys, its row count as ``size_as``, and the value at each named rank.

    Keys and values must not be null. ``band`` must be monotonically non-decreasing.
    """
    ranked_df = (
        _rank_by_bands(df, keys, value_col, ranks, band)
        if hot
        else _rank_by_sorting(df, keys, value_col)
    )
    value_exprs = (
        expr.alias(name) for name, expr in _rank_value_exprs(value_col, ranks).items()
    )
    return ranked_df.groupBy(*keys).agg(F.max("_size").alias(size_as), *value_exprs)


def with_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    *,
    size_as: str,
    row_id: str,
    hot: bool,
) -> DataFrame:
    """Add each group's ``values_at_ranks`` columns to its rows. Hot groups are salted by ``row_id``."""
    if hot:
        group_stats_df = values_at_ranks(
            df, keys, value_col, ranks, size_as=size_as, hot=True
        )
        result_df = salted_join(df, group_stats_df, keys, "inner", spread_by=[row_id])
    else:
        group_window = _unbounded_frame(Window.partitionBy(*keys).orderBy(value_col))
        value_exprs = {
            name: expr.over(group_window)
            for name, expr in _rank_value_exprs(value_col, ranks).items()
        }
        result_df = _rank_by_sorting(df, keys, value_col).withColumns(
            {size_as: col("_size"), **value_exprs}
        )
    return result_df.select(*df.columns, size_as, *ranks)


def _rank_value_exprs(value_col: str, ranks: Mapping[str, Rank]) -> dict[str, Column]:
    return {
        name: F.min(when(col("_place") >= rank(col("_size")), col(value_col)))
        for name, rank in ranks.items()
    }


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_to_zero(column: Column) -> Column:
    # Unlike a not-null filter on the band, this adds no cost per input row; see ``drop_null_keys``.
    return coalesce(column, lit(0))


def _rank_by_sorting(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's rank within its group (``_place``) and the group's row count (``_size``)."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    # Partition by the first key only, so later steps on coarser groups need no further shuffle.
    return colocate_by_key(df, keys[0], hot=False).withColumns(
        {
            "_place": row_number().over(window),
            "_size": count("*").over(_unbounded_frame(window)),
        }
    )


def _rank_by_bands(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    band: Callable[[Column], Column],
) -> DataFrame:
    """Return the distinct values in bands containing a target rank, each with its maximum rank as ``_place``."""
    counts_df = (
        drop_null_keys(df, keys)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    counts_df = counts_df.withColumn("_band", _null_to_zero(band(col(value_col))))

    window = Window.partitionBy(*keys).orderBy("_band")
    band_count = col("_in_band")
    offset = col("_below")
    target_bands_df = (
        counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_in_band"))
        .withColumns(
            {
                "_below": F.sum(band_count).over(window) - band_count,
                "_size": F.sum(band_count).over(_unbounded_frame(window)),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    rank(col("_size")).between(offset + 1, offset + band_count)
                    for rank in ranks.values()
                ),
            )
        )
    )
    max_rank = offset + F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return counts_df.join(target_bands_df, [*keys, "_band"]).withColumn(
        "_place", max_rank
    )
