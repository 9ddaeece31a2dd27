"""Replay recorded tables through a streaming job for backfills or backtesting."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from lotwatch.session import use_parquet_micros_timestamps, new_scratch_path
from lotwatch.sources.files import HadoopFolder
from lotwatch.streaming.job import StreamJob

# A batch has only a few files, so small row groups let multiple tasks read each file in parallel.
ROW_GROUP_BYTES = 4 * 2**20


class Recording(NamedTuple):
    """The rows of one feed, and the numeric or timestamp column that defines their arrival order."""

    rows: DataFrame
    arrival: str


def replay(job: StreamJob, *recordings: Recording, batches: int = 3) -> DataFrame:
    """Stream each recording through ``job`` in roughly equal batches and return the final result.

    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    spark = job.store.spark
    scratch_dir = HadoopFolder(spark, new_scratch_path(spark, "replay"))
    for feed_id, recording in enumerate(recordings):
        with use_parquet_micros_timestamps(spark):
            writer = _with_batch_number(recording, batches).write.option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
            writer.partitionBy("batch").parquet(f"{scratch_dir.uri}/waiting/{feed_id}")
        scratch_dir.make(f"delivered/{feed_id}")
    feeds = job.read_feeds(
        *(
            f"{scratch_dir.uri}/delivered/{feed_id}"
            for feed_id in range(len(recordings))
        )
    )

    for batch_id in range(batches):
        for feed_id in range(len(recordings)):
            if scratch_dir.exists(f"waiting/{feed_id}/batch={batch_id}"):
                scratch_dir.rename(
                    f"waiting/{feed_id}/batch={batch_id}",
                    f"delivered/{feed_id}/{batch_id}",
                )
        job.start(*feeds).awaitTermination()
    job.finish()
    return job.result()


def _with_batch_number(recording: Recording, batches: int) -> DataFrame:
    """Assign batch numbers using approximate quantiles of the arrival column, avoiding a sort or shuffle."""
    arrival = col(recording.arrival).cast("double")
    probabilities = [i / batches for i in range(1, batches)]
    bounds = recording.rows.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.05 / batches
    )
    return recording.rows.withColumn(
        "batch", size(F.filter(lit(bounds), lambda bound: bound < arrival))
    )
