"""Throttle rows to at most one per key within a minimum interval.

The rule is sequential: whether a row is kept depends on the previously kept row. A non-skewed key is
scanned in a single task. For a hot key, each distinct timestamp is first linked to its successor, the
earliest timestamp at least one interval later. This chain is then traversed by pointer doubling in
O(log n) passes for a chain of length n, so the key's rows are never collected into a single task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    isnotnull,
    sort_array,
    struct,
    unix_micros,
    when,
)

from lotwatch.distributed.keyed import first_per_key, salted_join, selective_join
from lotwatch.distributed.ordered import RunningAggregate, with_aggregates_as_of
from lotwatch.functions.times import MICROSECOND, shift_timestamp
from lotwatch.session import reliable_checkpoint


def throttle(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    min_interval: timedelta,
    *,
    hot: bool
) -> DataFrame:
    """Keep each key's first row, then each next row at least ``min_interval`` after the last kept row.

    ``order_by`` starts with the timestamp column; the remaining columns break ties. Dropped rows
    don't reset the interval, and duplicate rows count once.
    """
    if min_interval <= timedelta(0):
        raise ValueError("the waiting time must be positive")
    time_col, columns = order_by[0], df.columns
    if hot:
        kept_times_df = _select_throttled_times(
            reliable_checkpoint(df.select(key, time_col).distinct()),
            key,
            time_col,
            min_interval,
        )
        matched_df = selective_join(
            df, kept_times_df, [key, time_col], "left_semi", spread_by=order_by
        )
        return first_per_key(matched_df, [key, time_col], order_by).select(*columns)

    def append_if_due(acc: Column, row: Column) -> Column:
        is_due = (
            unix_micros(row[time_col]) - unix_micros(element_at(acc, -1)[time_col])
            >= min_interval // MICROSECOND
        )
        return when(is_due, concat(acc, array(row))).otherwise(acc)

    row_struct = struct(
        *order_by, *(column for column in columns if column not in (key, *order_by))
    )
    grouped_df = df.groupBy(key).agg(
        sort_array(collect_list(row_struct)).alias("_rows")
    )
    return grouped_df.select(
        key, inline(aggregate("_rows", F.slice("_rows", 1, 1), append_if_due))
    ).select(*columns)


def _select_throttled_times(
    times_df: DataFrame, key: str, time_col: str, min_interval: timedelta
) -> DataFrame:
    """Filter the distinct timestamps in ``times_df`` to those on their key's successor chain."""
    due_df = times_df.select(
        key, time_col, shift_timestamp(time_col, min_interval).alias("_at")
    )
    events_df = times_df.withColumn("_at", col(time_col))
    successor_agg = {"_next": RunningAggregate(F.min, col(time_col))}
    pointers_df = with_aggregates_as_of(
        due_df, events_df, [key], "_at", successor_agg, hot=True, backwards=True
    )
    pointers_df = reliable_checkpoint(
        pointers_df.select(key, time_col, "_next").filter(isnotnull("_next"))
    )
    visited_df = reliable_checkpoint(
        times_df.groupBy(key).agg(F.min(time_col).alias(time_col))
    )

    # Once the first n timestamps of each chain are visited, their n-step pointers give the next n.
    while True:
        frontier_df = reliable_checkpoint(
            pointers_df.join(visited_df, [key, time_col], "left_semi").select(
                key, "_next"
            )
        )
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.union(frontier_df)
        doubled_df = salted_join(
            pointers_df,
            pointers_df.toDF(key, "_next", "_further"),
            [key, "_next"],
            "inner",
            spread_by=[time_col],
        )
        pointers_df = reliable_checkpoint(
            doubled_df.select(key, time_col, col("_further").alias("_next"))
        )
