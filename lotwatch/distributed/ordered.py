"""Running aggregates, as-of joins and row numbering.

An ordered window processes each key in a single task, which is fine for non-hot keys. Hot keys
are instead range-partitioned into slices of roughly equal size. Each slice is aggregated, the
partial aggregates give each slice its starting offset, and the slices are then scanned in parallel.
Only the partial aggregates, one per slice, are ever combined in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from lotwatch.session import reliable_checkpoint

Order = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An input expression and a function that supports partial aggregation: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: Column


RunningAggregates = Mapping[str, RunningAggregate]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: RunningAggregates,
    *,
    hot: bool,
) -> DataFrame:
    """Add each named aggregate over the key's preceding rows in ``order``, or null if there are none.

    With no keys, the whole DataFrame is a single sequence, which should always be treated as hot.
    """
    if not hot:
        return _aggregate_preceding_rows(
            _with_aggregate_inputs(df, aggregates), keys, order, aggregates
        )

    # Range bounds come from random sampling, so checkpoint the slices before two branches depend on them.
    sliced_df = reliable_checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    inputs_df = _with_aggregate_inputs(sliced_df, aggregates)
    slice_keys = [*keys, "_slice"]

    # Seed each slice with an offset row that aggregates all earlier slices and sorts before its data rows.
    offsets_df = _aggregate_preceding_rows(
        _aggregate_by_key(inputs_df, slice_keys, aggregates),
        keys,
        ["_slice"],
        aggregates,
    )
    seeded_df = inputs_df.withColumn("_is_real", lit(True)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    running_df = _aggregate_preceding_rows(
        seeded_df, slice_keys, [asc_nulls_first("_is_real"), *order], aggregates
    )
    return running_df.filter("_is_real").drop("_is_real", "_slice")


def number_rows(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order`` must have no ties."""
    counted_df = with_running_aggregates(
        df, [], order, {output_col: RunningAggregate(F.sum, lit(1))}, hot=True
    )
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_aggregates_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: RunningAggregates,
    *,
    hot: bool,
    backwards: bool = False,
) -> DataFrame:
    """Add to each probe row the aggregates over its key's events at or before its ``time_col``.

    With ``backwards``, aggregate the events at or after that time. Taking the max of a struct whose
    first field is the event time selects the latest event, which gives an as-of join. Probe rows and
    events are unioned into one timeline, so no probe-event pairs are generated.
    """
    inputs_df = _with_aggregate_inputs(events_df, aggregates).select(
        *keys, time_col, *aggregates
    )
    if hot:
        inputs_df = _aggregate_by_key(inputs_df, [*keys, time_col], aggregates)

    # Events have a null tiebreaker, so they sort first on equal times. Hashing lets tied probe rows span slices.
    tiebreaker = xxhash64(*probes_df.columns) if hot else lit(0)
    timeline_df = probes_df.withColumn("_turn", tiebreaker).unionByName(
        inputs_df, allowMissingColumns=True
    )
    order = [desc(time_col) if backwards else time_col, asc_nulls_first("_turn")]
    running_aggs = {
        name: RunningAggregate(agg.combine, col(name))
        for name, agg in aggregates.items()
    }
    running_df = with_running_aggregates(
        timeline_df, keys, order, running_aggs, hot=hot
    )
    return running_df.filter(isnotnull("_turn")).select(*probes_df.columns, *aggregates)


def _with_aggregate_inputs(df: DataFrame, aggregates: RunningAggregates) -> DataFrame:
    return df.withColumns({name: agg.value for name, agg in aggregates.items()})


def _aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: RunningAggregates
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )


def _aggregate_preceding_rows(
    df: DataFrame, keys: Sequence[str], order: Order, aggregates: RunningAggregates
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.combine(name).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
