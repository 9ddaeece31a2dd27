"""Base class for streaming jobs, providing file sources and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from lotwatch.functions.times import from_micros
from lotwatch.session import session_setting
from lotwatch.sources.store import Commit, MarketStore
from lotwatch.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that writes to a store. When restarted on the same store, it resumes from its checkpoint."""

    name: str
    feed_tables: tuple[Table, ...]

    def __init__(self, store: MarketStore):
        self.store = store

    def read_feeds(
        self, *folders: str, max_batch_bytes: int | None = None
    ) -> list[DataFrame]:
        """Read each feed's folder as a Parquet file stream, using its declared schema."""
        options = {"recursiveFileLookup": True} | (
            {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        )
        return [
            self.store.spark.readStream.load(folder, "parquet", table.schema, **options)
            for folder, table in zip(folders, self.feed_tables, strict=True)
        ]

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the stream to process in micro-batches. By default, return the job's only feed unchanged."""
        (feed,) = feeds
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, commit: Commit) -> None:
        """Process one micro-batch, writing its output and state to ``commit``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def flush(self, commit: Commit) -> None:
        """Emit any results that were buffered while awaiting more input. This is a no-op for most jobs."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. ``"1 minute"``. By default, process available data and stop."""
        writer = self.prepare(*feeds).writeStream.foreachBatch(self._apply_once)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # Disable no-data micro-batches, since no job produces output for them.
        with session_setting(
            self.store.spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            return writer.start(
                checkpointLocation=f"{self.store.root}/_checkpoints/{self.name}"
            )

    def finish(self) -> None:
        """Flush buffered state once the feeds have ended permanently. Call this only while the job is stopped."""
        with self.store.commit() as commit:
            self.flush(commit)

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Track progress per query id: a new checkpoint resets the batch ids and also gets a new query id.
        last_batch_key = f"{self.name}.{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.batch"
        # Spark disables adaptive query execution for stateful streams, but here the batch is a static DataFrame.
        with session_setting(
            spark, "spark.sql.adaptive.enabled", "true"
        ), self.store.commit() as commit:
            if batch_id > commit.notes.get(last_batch_key, -1):
                self.apply(batch, commit)
                commit.notes[last_batch_key] = batch_id
            else:
                # The batch is already committed, but Spark's stateful operators must still consume all of it.
                batch.count()

    def clock(self, commit: Commit, name: str) -> datetime | None:
        """Return the maximum event time recorded under ``name`` by ``advance_clocks``, or ``None`` before any rows."""
        micros = commit.notes.get(f"{self.name}.{name}")
        return None if micros is None else from_micros(micros)

    def advance_clocks(
        self, commit: Commit, batch: DataFrame, **event_times: Column
    ) -> None:
        """Advance each named event-time clock to its column's maximum in the batch, if that is later."""
        max_times = batch.agg(
            *(
                unix_micros(F.max(event_time)).alias(name)
                for name, event_time in event_times.items()
            )
        ).first()
        for name, micros in max_times.asDict().items():
            if micros is not None:
                clock_key = f"{self.name}.{name}"
                commit.notes[clock_key] = max(
                    micros, commit.notes.get(clock_key, micros)
                )
