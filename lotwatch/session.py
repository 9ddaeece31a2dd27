"""Spark session configuration and helpers for checkpointing and caching intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark closes a batch after the row that exceeds this limit, so the headroom keeps most within the 8 MiB task size.
ARROW_BATCH_BYTES = 7 * 2**20

# Target compressed input size per task. Sorting or grouping market rows can take up to 30x this much memory.
TASK_BYTES = 8 * 2**20

# Defaults for sessions created by this library. Results never depend on them.
DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("lotwatch").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows``. A join is estimated as the product of its input sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed = rows.checkpoint()
    # Checkpoints keep the size estimate. Reset it, or iterative joins would compound it until planning stalls.
    if estimate_size_bytes(checkpointed) >= 2**63:
        checkpointed = DataFrame(
            spark._jsparkSession.createDataFrame(
                checkpointed._jdf.rdd(), checkpointed._jdf.schema()
            ),
            spark,
        )
    # Assign fresh expression IDs. With the source's IDs, the result could not be joined back to a union.
    return checkpointed.toDF(*rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``rows`` for reuse across writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a runtime setting, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def use_parquet_micros_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as TIMESTAMP_MICROS to enable data skipping. Spark's default encoding lacks statistics."""
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def limit_task_size(scan: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale the task count with the size of ``scan``, so tasks stay small as the table grows."""
    # Shuffle data is about four times the size of the Parquet input.
    return many_tasks(scan.sparkSession, 4 * estimate_size_bytes(scan) // TASK_BYTES)


@contextmanager
def many_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least ``tasks`` initial shuffle partitions and cap split and AQE coalesce sizes at ``TASK_BYTES``."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_key)
        )
    )
    split_bytes = sql_conf.filesMaxPartitionBytes()
    num_partitions = max(sql_conf.numShufflePartitions(), tasks)
    with (
        session_setting(
            spark,
            "spark.sql.files.maxPartitionBytes",
            str(min(split_bytes, TASK_BYTES)),
        ),
        session_setting(spark, advisory_key, str(min(advisory_bytes, TASK_BYTES))),
        session_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(num_partitions),
        ),
    ):
        yield
