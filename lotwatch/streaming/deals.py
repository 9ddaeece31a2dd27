"""Streaming jobs on the deals feed, where a sale can be redelivered under a new id."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lag

from lotwatch.functions.times import (
    timestamp_literal,
    period_number,
    shift_timestamp,
    utc_date,
)
from lotwatch.operators.deals import (
    deduplicate_sales,
    genuine_deals,
    has_placeholder_time,
)
from lotwatch.operators.price_history import (
    VOLUME_COLUMNS,
    merge_hourly_volume,
    volume_rollup_aggregates,
    volume_aggregates,
)
from lotwatch.session import reliable_checkpoint
from lotwatch.sources.store import Commit, MarketStore
from lotwatch.sources.tables import DEALS, SALE_KEY, Table
from lotwatch.streaming.job import StreamJob

_SALE_COLUMNS = {column: DEALS.columns[column] for column in VOLUME_COLUMNS}
_MEASURE_COLUMNS = {"deal_count": "bigint", "pieces": "bigint", "turnover": "double"}

SEEN_SALES = Table(
    "seen_sales", _SALE_COLUMNS, key=tuple(SALE_KEY), day_column="deal_ts"
)
HOURLY_VOLUME = Table(
    "hourly_volume",
    {
        "item_url": "string",
        "hour_start": "timestamp",
        **_MEASURE_COLUMNS,
        "low_price": "double",
        "high_price": "double",
    },
    key=("item_url", "hour_start"),
    day_column="hour_start",
)

BUYOUT_BURSTS = Table(
    "buyout_bursts",
    {
        "item_url": "string",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        **_MEASURE_COLUMNS,
    },
    key=("item_url", "burst_start"),
)
OPEN_BURSTS = BUYOUT_BURSTS.like("open_bursts")
NEWEST_SALES = Table("newest_sales", _SALE_COLUMNS, key=tuple(SALE_KEY))


class HourlyVolume(StreamJob):
    """Maintains sales aggregates per item and hour, from deals that arrive in id order.

    Seen sales are retained indefinitely, so that arbitrarily late deals can be accepted and
    deduplicated. Each batch reads and rewrites only the affected date partitions.
    """

    name = "hourly_volume"
    feed_tables = (DEALS,)

    def prepare(self, deals: DataFrame) -> DataFrame:
        # Duplicates can differ in quantity, so quantity is validated only after deduplication.
        return deals.filter(~has_placeholder_time() & (col("price") > 0)).select(
            *VOLUME_COLUMNS
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        is_affected_day = set(
            batch.agg(collect_set(utc_date("deal_ts"))).first()[0]
        ).__contains__
        seen_sales = commit.read(SEEN_SALES, is_affected_day)
        new_sales = commit.append(
            SEEN_SALES, deduplicate_sales(batch).join(seen_sales, SALE_KEY, "left_anti")
        )

        def merge_new_sales(hourly_volume: DataFrame) -> DataFrame:
            return merge_hourly_volume(hourly_volume, new_sales.rows)

        if new_sales.row_count:
            commit.rewrite(
                HOURLY_VOLUME, merge_new_sales, is_affected_day, regroup=True
            )

    def result(self) -> DataFrame:
        return self.store.read(HOURLY_VOLUME)


class BuyoutBursts(StreamJob):
    """Detects bursts: sessions of at least ``min_deals`` sales of one item with no gap longer than ``max_pause``.

    Deals arrive in event-time order. A burst is emitted once the feed has advanced more than ``max_pause``
    past it. Sales at the latest timestamp are buffered for the next batch, since duplicates may still arrive.
    """

    name = "buyout_bursts"
    feed_tables = (DEALS,)

    def __init__(
        self, store: MarketStore, max_pause_seconds: int = 60, min_deals: int = 5
    ):
        super().__init__(store)
        self.max_pause = timedelta(seconds=max_pause_seconds)
        self.min_deals = min_deals

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        self.advance_clocks(commit, batch, clock=col("deal_ts"))
        max_event_time = self.clock(commit, "clock")
        if max_event_time is None:
            return
        sales = deduplicate_sales(
            batch.select(*VOLUME_COLUMNS).unionByName(commit.read(NEWEST_SALES))
        )
        is_final = col("deal_ts") < timestamp_literal(max_event_time)
        is_closed = col("burst_end") < timestamp_literal(
            max_event_time - self.max_pause
        )
        sessions = self._runs(sales.filter(is_final), commit.read(OPEN_BURSTS))
        burst_candidates = reliable_checkpoint(
            sessions.filter(self._is_burst() | ~is_closed)
        )
        commit.append(BUYOUT_BURSTS, burst_candidates.filter(is_closed))
        commit.replace(OPEN_BURSTS, burst_candidates.filter(~is_closed))
        commit.replace(NEWEST_SALES, sales.filter(~is_final))

    def flush(self, commit: Commit) -> None:
        sessions = self._runs(commit.read(NEWEST_SALES), commit.read(OPEN_BURSTS))
        commit.append(BUYOUT_BURSTS, sessions.filter(self._is_burst()))
        commit.clear(NEWEST_SALES)
        commit.clear(OPEN_BURSTS)

    def result(self) -> DataFrame:
        return self.store.read(BUYOUT_BURSTS)

    def _is_burst(self) -> Column:
        return col("deal_count") >= self.min_deals

    def _runs(self, sales: DataFrame, open_sessions: DataFrame) -> DataFrame:
        """Sessionize ``sales`` per item, merging them with the open sessions from earlier batches.

        Sales in the same period of length ``max_pause`` always share a session. They are pre-aggregated,
        so the window processes one row per period even for hot keys.
        """
        period_totals = (
            genuine_deals(sales)
            .groupBy(
                "item_url", period_number("deal_ts", self.max_pause).alias("period")
            )
            .agg(
                F.min("deal_ts").alias("burst_start"),
                F.max("deal_ts").alias("burst_end"),
                *volume_aggregates()
            )
            .drop("period")
        )
        item_window = Window.partitionBy("item_url").orderBy("burst_start")
        exceeds_max_pause = col("burst_start") > shift_timestamp(
            lag("burst_end").over(item_window), self.max_pause
        )
        return (
            period_totals.unionByName(open_sessions)
            .withColumn("follows_pause", exceeds_max_pause)
            .withColumn("run", count_if("follows_pause").over(item_window))
            .groupBy("item_url", "run")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                *volume_rollup_aggregates()
            )
        )
