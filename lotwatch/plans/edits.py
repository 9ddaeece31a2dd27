"""Row-level updates that rewrite only the affected partitions.

Per-row change flags are returned to the caller and never persisted, so a table's files have the
same schema regardless of which job wrote them last.
"""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    unix_date,
)

from lotwatch.distributed.hot_keys import ROWS_PER_TASK
from lotwatch.distributed.keyed import fits_broadcast
from lotwatch.functions.times import utc_date
from lotwatch.session import reliable_checkpoint, session_setting, limit_task_size
from lotwatch.sources.store import Commit
from lotwatch.sources.tables import ITEMS, POLLED_ITEMS, DEALS_WITH_LINEAGE


def store_items(
    commit: Commit,
    items: DataFrame,
    flag_column: str = "updated",
    unchanged: bool | str = False,
) -> DataFrame:
    """Upsert the ``items`` whose ``flag_column`` is not ``unchanged``. Returns the item table with that column."""
    changed = reliable_checkpoint(items.filter(col(flag_column) != unchanged))
    commit.upsert(POLLED_ITEMS, changed)
    return (
        commit.read(ITEMS)
        .join(changed.select("item_url", flag_column), "item_url", "left")
        .fillna(unchanged, flag_column)
    )


def rewrite_affected_partitions(
    commit: Commit, edits: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to each daily deal partition that covers a ``deal_ts`` in ``edits``, and overwrite it."""
    if days := {
        day for (day,) in edits.select(utc_date("deal_ts")).distinct().collect()
    }:
        with limit_task_size(commit.read(DEALS_WITH_LINEAGE, days.__contains__)):
            commit.rewrite(DEALS_WITH_LINEAGE, transform, days.__contains__)


def apply_deal_edits(
    commit: Commit, edits: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the partitions affected by ``edits``: materialized rows with a unique ``deal_id`` and its ``deal_ts``.

    ``transform`` receives those partitions' deals left-joined to the remaining edit columns. If the
    edits are too large to broadcast, the deals are shuffled once, by day and a hash of the id, and
    written without a further shuffle.
    """

    def join_and_transform(deals: DataFrame) -> DataFrame:
        if fits_broadcast(edits):
            return transform(
                deals.join(broadcast(edits.drop("deal_ts")), "deal_id", "left")
            )
        num_tasks, task_id = _plan_rewrite_tasks(deals)
        left, right = (
            df.withColumn("_task", task_id).repartitionById(num_tasks, "_task")
            for df in (deals, edits)
        )
        return transform(left.join(right.drop("deal_ts"), ["_task", "deal_id"], "left"))

    # Without this setting, Spark would reshuffle both sides on both join keys.
    with session_setting(
        commit.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        rewrite_affected_partitions(commit, edits, join_and_transform)


def _plan_rewrite_tasks(deals: DataFrame) -> tuple[int, Column]:
    """Return the task count and a task id expression for ``deals``, with at most about ``ROWS_PER_TASK`` rows per task.

    Each task covers a single day and therefore writes one file. Task ids are assigned explicitly,
    because hash partitioning would send several days to some tasks and leave others idle.
    """
    day = coalesce(unix_date(utc_date("deal_ts")), lit(0))
    row_counts = dict(sorted(deals.groupBy(day).count().collect()))
    tasks_per_day = [
        math.ceil(row_count / ROWS_PER_TASK) for row_count in row_counts.values()
    ]
    *offsets, num_tasks = accumulate(tasks_per_day, initial=0)
    offset, num_buckets = (
        map_from_arrays(lit(list(row_counts)), lit(values))[day]
        for values in (offsets, tasks_per_day)
    )
    return num_tasks, offset + pmod(F.hash("deal_id"), num_buckets)
