"""Read corpus tables and apply filtering results to documents.

Operators work on narrow rows without the text column. Their results join back to documents on ``doc_key``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

from lotwatch.distributed.keyed import selective_join
from lotwatch.session import limit_arrow_batches


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the default parallelism. Other inputs are not shuffled."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless already configured, and return ``docs``.

    By default, each task holds several 64 MiB text buffers off-heap.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs


def doc_key() -> Column:
    """Build a composite key of document ID and text hash, to distinguish rows with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Return ``doc_key, row`` for documents whose key is in ``doc_keys`` (or is not, for ``left_anti``).

    ``row`` wraps all columns of ``docs`` in a struct to avoid name collisions. Document text is
    shuffled only if the key set is too large to broadcast.
    """
    keyed_docs = docs.select(doc_key(), struct("*").alias("row"))
    return selective_join(
        keyed_docs, doc_keys.select("doc_key").distinct(), ["doc_key"], how
    )


def drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_key`` is in ``rejected``, preserving all columns."""
    return filter_by_doc_keys(docs, rejected, "left_anti").select("row.*")
