"""Detect and handle hot keys: the few keys with too many rows for a single task.

A non-hot key is cheapest to process in one partition, with one shuffle and ordinary window functions.
A hot key must be distributed across many tasks, which takes several shuffles. The primitives in this
package choose a plan based on their ``hot`` argument and return the same results either way.
``handle_key_skew`` routes each key to the appropriate plan.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, grouping, lit, when, xxhash64

from lotwatch.session import reliable_checkpoint, many_tasks

# Session config for the row count above which a key is hot. Set it to 0 to treat every key as hot.
HOT_KEY_ROWS_CONF = "spark.lotwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# A key with this fraction of all rows would cause a straggler task, so it is hot at 1/8 of the threshold.
DOMINANT_KEY_FRACTION = 0.1

# Maximum number of hot keys to list. Above this limit, all keys are treated as hot.
MOST_LISTED_KEYS = 5_000

# Expected number of sampled rows for the smallest hot key.
_TARGET_SAMPLE_HITS = 200

# Keys with fewer sampled rows than this are too rare to salt.
_MIN_SAMPLE_HITS = 8

# Maximum salts per key, and the salt count used when the config makes all keys hot.
MAX_SALTS = 2**16
_UNIFORM_SALTS = 8

# Target rows per sort or aggregation task. Spark sizes tasks by compressed bytes, a poor proxy for memory use.
ROWS_PER_TASK = 400_000

# Partition count for non-hot keys, set while ``handle_key_skew`` runs an operator on a large input.
_non_hot_partitions: ContextVar[int | None] = ContextVar("calm_tasks", default=None)

Operator = Callable[..., DataFrame]


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _estimate_heavy_hitters(
    keys_df: DataFrame, threshold: int, min_fraction: float
) -> tuple[float, dict]:
    """Estimate the total row count of the single-column ``keys_df`` and the counts of its most frequent values.

    A value is included if its count exceeds ``min_fraction`` of the minimum row count of a hot key.
    """
    min_hot_rows = threshold / 8
    sample_fraction = min(1.0, _TARGET_SAMPLE_HITS / min_hot_rows)
    sample_df = keys_df.toDF("key").sample(sample_fraction, seed=0)
    counts_df = sample_df.rollup("key").agg(
        grouping("key").alias("is_total"),
        (F.count("*") / sample_fraction).alias("size"),
    )
    top_keys_df = counts_df.filter(col("size") > min_hot_rows * min_fraction).orderBy(
        desc("is_total"), desc("size")
    )
    total_row, *candidates = top_keys_df.take(MOST_LISTED_KEYS + 2) or [{"size": 0}]
    return total_row["size"], {row["key"]: row["size"] for row in candidates}


def find_hot_keys(key: str, *dfs: DataFrame) -> list | None:
    """Return the hot values of ``key`` in the union of ``dfs``, or ``None`` if there are too many to list.

    Counts are estimated from a sample of the key column. They affect only the plan, never the result.
    """
    return _estimate_key_skew(key, *dfs)[-1]


def _estimate_key_skew(key: str, *dfs: DataFrame) -> tuple[float, float, list | None]:
    """Return the estimated non-hot and hot row counts, and the hot keys as described in ``find_hot_keys``."""
    threshold = _get_hot_key_threshold(dfs[0])
    if threshold <= 0:
        return 0, 0, None
    total_rows, key_counts = _estimate_heavy_hitters(
        reduce(DataFrame.union, (df.select(key) for df in dfs)), threshold, 1
    )
    hot_keys = [
        value
        for value, count in key_counts.items()
        if count > min(threshold, total_rows * DOMINANT_KEY_FRACTION)
    ]
    hot_rows = sum(map(key_counts.get, hot_keys))
    return (
        (total_rows - hot_rows, hot_rows, hot_keys)
        if len(hot_keys) <= MOST_LISTED_KEYS
        else (0, total_rows, None)
    )


def salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each join key's salt count, or ``None`` if no key needs salting.

    A key gets enough salts to keep each salt bucket within both the average shuffle partition size and the hot
    key threshold. Only the largest keys are listed; any other has less than ``1 / MOST_LISTED_KEYS`` of the rows.
    """
    threshold = _get_hot_key_threshold(rows)
    if threshold <= 0:
        return lit(_UNIFORM_SALTS)
    key_hash = xxhash64(*keys)
    total_rows, key_counts = _estimate_heavy_hitters(
        rows.select(key_hash), threshold, _MIN_SAMPLE_HITS / _TARGET_SAMPLE_HITS
    )
    rows_per_salt = min(
        threshold,
        total_rows / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    # Rounding up to powers of two leaves few distinct salt counts, and so few set lookups per row.
    keys_by_salt_count = defaultdict(list)
    for value, count in key_counts.items():
        if count > rows_per_salt:
            keys_by_salt_count[
                min(MAX_SALTS, 2 ** math.ceil(math.log2(count / rows_per_salt)))
            ].append(value)
    cases = [
        when(key_hash.isin(values), num_salts)
        for num_salts, values in keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def colocate_by_key(rows: DataFrame, key: str, hot: bool) -> DataFrame:
    """Repartition by ``key`` unless ``hot``, so that later per-key steps need no further shuffle.

    Under ``handle_key_skew``, the partition count scales with the input to keep partition sizes bounded.
    """
    if hot:
        return rows
    num_partitions = _non_hot_partitions.get()
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def _estimate_num_partitions(spark: SparkSession, rows: float) -> int | None:
    """Return the partition count for ``rows`` rows, or ``None`` to defer to Spark if they cannot fill every core."""
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > parallelism else None


@contextmanager
def _partition_sizing(spark: SparkSession, calm_rows: float) -> Iterator[None]:
    """Size ``colocate_by_key`` shuffles within this context from the non-hot row count, ``calm_rows``."""
    token = _non_hot_partitions.set(_estimate_num_partitions(spark, calm_rows))
    try:
        yield
    finally:
        _non_hot_partitions.reset(token)


def _materialize_summary(summary_df: DataFrame, input_rows: float) -> DataFrame:
    """Eagerly checkpoint the summary of a large input, with the partition count scaled to ``input_rows``."""
    num_partitions = _estimate_num_partitions(summary_df.sparkSession, input_rows)
    if not num_partitions:
        return summary_df
    # Unlike ``repartition``, session settings let Spark partially aggregate duplicates before the shuffle.
    with many_tasks(summary_df.sparkSession, num_partitions):
        return reliable_checkpoint(summary_df)


def handle_key_skew(
    key: str, *, store_input: bool = False, summarises: bool = False
) -> Callable[[Operator], Operator]:
    """Add skew handling to an operator that processes each ``key`` value independently and takes a ``hot`` keyword.

    If the caller omits ``hot``, the operator runs with ``hot=False`` on the non-hot keys of its
    DataFrame arguments and with ``hot=True`` on the hot keys, and the results are unioned. DataFrames
    without the key column are passed unfiltered. Hot key detection eagerly runs one small job.

    The two branches scan their input several times. With ``store_input``, which suits a narrow
    selection from a large table, the input is checkpointed first if there are hot keys.

    Set ``summarises`` for operators that return few rows per key. If the hot keys have many rows, their
    result is checkpointed eagerly, with the partition count scaled to keep partition sizes bounded.
    """

    def has_key_column(arg: object) -> bool:
        return isinstance(arg, DataFrame) and key in arg.columns

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(*args, hot: bool | None = None, **kwargs) -> DataFrame:
            if hot is not None:
                return operator(*args, hot=hot, **kwargs)
            keyed_dfs = list(filter(has_key_column, (*args, *kwargs.values())))
            non_hot_rows, hot_rows, hot_keys = _estimate_key_skew(key, *keyed_dfs)
            if store_input and hot_keys != []:
                args = [
                    reliable_checkpoint(arg) if has_key_column(arg) else arg
                    for arg in args
                ]

            def run_branch(predicate: Column, use_hot_plan: bool) -> DataFrame:
                def filter_arg(arg: object) -> object:
                    return arg.filter(predicate) if has_key_column(arg) else arg

                filtered_kwargs = {
                    name: filter_arg(value) for name, value in kwargs.items()
                }
                return operator(
                    *map(filter_arg, args), hot=use_hot_plan, **filtered_kwargs
                )

            def maybe_materialize(result_df: DataFrame) -> DataFrame:
                return (
                    _materialize_summary(result_df, hot_rows)
                    if summarises
                    else result_df
                )

            with _partition_sizing(keyed_dfs[0].sparkSession, non_hot_rows):
                if not hot_keys:
                    return maybe_materialize(
                        operator(*args, hot=hot_keys is None, **kwargs)
                    )
                is_hot = col(key).isin(hot_keys)
                return run_branch(~is_hot.eqNullSafe(True), False).unionByName(
                    maybe_materialize(run_branch(is_hot, True))
                )

        return wrapper

    return decorator
