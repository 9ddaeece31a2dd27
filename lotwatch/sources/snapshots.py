"""Readers for page snapshots stored as Parquet or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline_outer,
    isnotnull,
    least,
    lit,
    size,
    when,
)

from lotwatch.sources.tables import SNAPSHOTS

FORMATS = ("parquet", "json")


def read_snapshots(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the snapshots under ``path``. Malformed JSON lines are skipped; ``plans.imports`` quarantines them."""
    if file_format not in FORMATS:
        raise ValueError(f"pages are saved as one of {FORMATS}, not {file_format!r}")
    reader = spark.read.option("recursiveFileLookup", True)
    if file_format == "json":
        return (
            parse_snapshot_lines(reader.text(path))
            .filter("intact")
            .select(*SNAPSHOTS.columns)
        )
    return spread_over_cores(reader.schema(SNAPSHOTS.schema).parquet(path))


def spread_over_cores(snapshots: DataFrame) -> DataFrame:
    """Repartition snapshots if the scan has fewer than two partitions per core. Larger inputs are never shuffled.

    Pages compress tenfold and are slow to parse, so one small row group can become a straggler task.
    """
    num_cores = snapshots.sparkSession.sparkContext.defaultParallelism
    return (
        snapshots.repartition(num_cores, "page_id")
        if snapshots.rdd.getNumPartitions() < 2 * num_cores
        else snapshots
    )


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into snapshot columns, keeping the raw ``line`` and flagging valid records as ``intact``."""
    # Spark ignores trailing content after a JSON object. Wrap each line in an array with a sentinel to detect it.
    options = {"timeZone": "UTC", "allowSingleQuotes": "false"}
    json_array = from_json(
        concat(lit("["), "value", lit(",{}]")),
        f"array<struct<{SNAPSHOTS.schema}>>",
        options,
    )
    parsed = lines.select(col("value").alias("line"), json_array.alias("pair"))
    flattened = parsed.select(
        "line", inline_outer(when(size("pair") == 2, F.slice("pair", 1, 1)))
    )
    return flattened.withColumn("intact", least(*map(isnotnull, SNAPSHOTS.required)))
