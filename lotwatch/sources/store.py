"""A versioned store of Parquet market tables with atomic commits.

Plain Parquet cannot be updated in place, so every write goes to a new folder. Once a job has
finished writing, it publishes a small versioned manifest that lists the folders of each table.
Readers use the latest manifest, so a job that fails before publishing has no visible effect and
can safely be retried. The store supports one writer at a time and never deletes files.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, pmod, xxhash64

from lotwatch.functions.times import timestamp_literal, utc_date
from lotwatch.session import use_parquet_micros_timestamps
from lotwatch.sources.files import HadoopFolder
from lotwatch.sources.tables import Table

DayFilter = Callable[[date], bool]
Transform = Callable[[DataFrame], DataFrame]

_LOG = logging.getLogger(__name__)
_VERSIONS_DIR = "_versions"
_DAY_COLUMN = "day"
_BUCKET_COLUMN = "bucket"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")


class ConstraintError(ValueError):
    """Raised when rows violate a declared table constraint."""


class WriteResult(NamedTuple):
    """The rows of one write, read back from storage, and their count."""

    rows: DataFrame
    row_count: int


def _matches_day_filter(folder: str, day_filter: DayFilter | None) -> bool:
    """Return whether a folder's partition date passes ``day_filter``. Folders without a date always match."""
    try:
        day = date.fromisoformat(folder.rpartition(f"/{_DAY_COLUMN}=")[2])
    except ValueError:
        return True
    return day_filter is None or day_filter(day)


def _partition_columns(table: Table) -> dict[str, Column]:
    """Return the table's partition expression keyed by column name, or an empty dict if it is unpartitioned."""
    if table.buckets:
        return {_BUCKET_COLUMN: pmod(xxhash64(*table.key), lit(table.buckets))}
    return {_DAY_COLUMN: utc_date(table.day_column)} if table.day_column else {}


def _list_partition_folders(root: HadoopFolder, write_dir: str) -> list[str]:
    """List the partition folders under ``write_dir``, or ``write_dir`` itself if it has none."""
    return [
        f"{write_dir}/{name}"
        for name in root.names(write_dir)
        if name.startswith((f"{_DAY_COLUMN}=", f"{_BUCKET_COLUMN}="))
    ] or [write_dir]


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:012d}.json"


class Version:
    """A view of the tables as of a given commit. Its reads are isolated from later commits.

    ``notes`` holds small metadata values that must be committed atomically with the tables, such as
    the last batch id that a stream has applied.
    """

    def __init__(self, spark: SparkSession, root: HadoopFolder, number: int):
        self.spark = spark
        self.number = number
        self._root = root
        manifest = json.loads(root.read_text(_version_file(number))) if number else {}
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.notes: dict[str, int] = manifest.get("notes", {})

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return table.name in self.folders

    def locations(self, table: Table) -> list[str]:
        """Return the URIs of the table's folders, for external readers."""
        return self._uris(self._selected(table, None))

    def read(self, table: Table, day_filter: DayFilter | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist.

        ``day_filter`` prunes date partitions. It is not a row filter: files registered with ``adopt``
        are unpartitioned and always read.
        """
        return self._scan(table, self._selected(table, day_filter))

    def read_days(
        self, table: Table, start_date: date | None, end_date: date | None = date.max
    ) -> DataFrame:
        """Read only the rows in an inclusive UTC date range. A null bound (min/max of empty input) matches no rows."""
        if start_date is None or end_date is None:
            return table.empty(self.spark)
        start_ts = timestamp_literal(datetime.combine(start_date, time.min))
        end_ts = timestamp_literal(datetime.combine(end_date, time.max))
        return self.read(table, lambda day: start_date <= day <= end_date).filter(
            col(table.day_column).between(start_ts, end_ts)
        )

    def appended_since(self, table: Table, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or ``None`` if the changes were not append-only."""
        previous_folders = set(
            Version(self.spark, self._root, version).folders.get(table.name, [])
        )
        folders = self._selected(table, None)
        return (
            self._scan(
                table, [folder for folder in folders if folder not in previous_folders]
            )
            if previous_folders <= set(folders)
            else None
        )

    def _selected(self, table: Table, day_filter: DayFilter | None) -> list[str]:
        return [
            folder
            for folder in self.folders.get(table.name, [])
            if _matches_day_filter(folder, day_filter)
        ]

    def _uris(self, folders: list[str]) -> list[str]:
        return [
            folder if ":" in folder else f"{self._root.uri}/{folder}"
            for folder in folders
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.load(
            self._uris(folders),
            table.file_format,
            table.schema,
            recursiveFileLookup=True,
        )


class Commit(Version):
    """An open transaction that builds the next version. Its reads include its own uncommitted writes."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            # Write one empty file so that external readers can infer the schema.
            write_dir = self._new_folder(table)
            table.empty(self.spark).write.save(
                f"{self._root.uri}/{write_dir}", table.file_format
            )
            self.folders[table.name] = [write_dir]

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self.folders[table.name] = []

    def adopt(self, table: Table, paths: list[str]) -> None:
        """Register existing files as the table's content without copying them. They are never modified."""
        self.folders[table.name] = [
            HadoopFolder(self.spark, path).uri for path in paths
        ]
        self.notes.pop(self._id_note(table), None)

    def append(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append rows, creating the table if it does not exist."""
        return self._write(table, _rebalance_for_write(table, rows), instead_of=[])

    def append_missing(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append the rows whose key is not already in the table."""
        if self.folders.get(table.name):
            rows = rows.join(self.read(table), list(table.key), "left_anti")
        return self.append(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the table with ``rows``, creating it if it does not exist."""
        return self._write(
            table,
            _rebalance_for_write(table, rows),
            instead_of=self._selected(table, None),
        )

    def rewrite(
        self,
        table: Table,
        transform: Transform,
        day_filter: DayFilter | None = None,
        *,
        regroup: bool = False,
    ) -> WriteResult:
        """Apply ``transform`` to ``read(table, day_filter)`` and overwrite only the partitions that were read.

        By default, rows are written without a shuffle. Set ``regroup`` to rebalance them if ``transform`` shuffles.
        """
        folders = self._selected(table, day_filter)
        transformed = transform(self._scan(table, folders))
        return self._write(
            table,
            (_rebalance_for_write if regroup else _to_storage_schema)(
                table, transformed
            ),
            instead_of=folders,
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` by key into a bucketed table, rewriting only the affected buckets."""
        affected_buckets = {
            str(bucket)
            for (bucket,) in rows.select(_partition_columns(table)[_BUCKET_COLUMN])
            .distinct()
            .collect()
        }
        if affected_buckets:
            path_parts = {
                folder: folder.rpartition(f"/{_BUCKET_COLUMN}=")
                for folder in self._selected(table, None)
            }
            folders = [
                folder
                for folder, (_, is_bucket, bucket) in path_parts.items()
                if bucket in affected_buckets or not is_bucket
            ]
            unchanged_rows = self._scan(table, folders).join(
                rows, list(table.key), "left_anti"
            )
            self._write(
                table,
                _rebalance_for_write(
                    table, unchanged_rows.unionByName(table.conform(rows))
                ),
                instead_of=folders,
            )

    def last_id(self, table: Table) -> int:
        """Return the table's maximum id. It is computed with one scan, then cached in ``notes``."""
        last_id_key = self._id_note(table)
        if last_id_key not in self.notes:
            max_id = (
                self.read(table).agg(F.max(table.id_column)).first()[0]
                if self.exists(table)
                else None
            )
            self.notes[last_id_key] = max_id or 0
        return self.notes[last_id_key]

    @staticmethod
    def _id_note(table: Table) -> str:
        return f"{table.name}.last_id"

    @staticmethod
    def _new_folder(table: Table) -> str:
        return f"{table.name}/{uuid.uuid4().hex}"

    def _write(
        self, table: Table, rows: DataFrame, instead_of: list[str]
    ) -> WriteResult:
        """Write to a new folder and add it to the table only if no required column contains nulls."""
        write_dir = self._new_folder(table)
        metrics = _write_with_metrics(table, rows, f"{self._root.uri}/{write_dir}")
        if null_columns := [
            column for column in table.required if metrics[f"null {column}"]
        ]:
            raise ConstraintError(
                f"{table.name} requires a value in: {', '.join(null_columns)}"
            )

        added_folders = (
            _list_partition_folders(self._root, write_dir) if metrics["rows"] else []
        )
        # The maximum id can be updated incrementally only if it is known for all existing rows.
        if (
            added_folders
            and table.id_column
            and (self._id_note(table) in self.notes or not self.exists(table))
        ):
            self.notes[self._id_note(table)] = max(
                self.last_id(table), metrics["highest id"]
            )
        replaced_folders = set(instead_of)
        self.folders[table.name] = [
            folder
            for folder in self._selected(table, None)
            if folder not in replaced_folders
        ] + added_folders
        _LOG.info("wrote %d rows of %s to %s", metrics["rows"], table.name, write_dir)
        return WriteResult(self._scan(table, added_folders), metrics["rows"])

    def _publish(self) -> None:
        temp_path = f"{_VERSIONS_DIR}/{uuid.uuid4().hex}.draft"
        self._root.write_text(
            temp_path, json.dumps({"folders": self.folders, "notes": self.notes})
        )
        self._root.rename(temp_path, _version_file(self.number + 1))
        _LOG.info("published version %d of %s", self.number + 1, self._root.uri)


def _to_storage_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the declared schema and add the partition column, if the table has one."""
    return table.conform(rows).withColumns(_partition_columns(table))


def _rebalance_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Apply the storage schema and rebalance, so small partitions get one file and large ones span many tasks."""
    conformed = _to_storage_schema(table, rows)
    partition_columns = _partition_columns(table)
    return (
        conformed.hint("rebalance", *partition_columns)
        if partition_columns
        else conformed
    )


def _write_with_metrics(table: Table, rows: DataFrame, path: str) -> dict[str, int]:
    """Write ``rows`` to a new folder and return the metrics observed in the same pass."""
    metric_exprs = [F.count("*").alias("rows")]
    metric_exprs += [
        count_if(isnull(column)).alias(f"null {column}") for column in table.required
    ]
    if table.id_column:
        metric_exprs.append(F.max(table.id_column).alias("highest id"))
    observation = Observation()
    with use_parquet_micros_timestamps(rows.sparkSession):
        rows.observe(observation, *metric_exprs).write.save(
            path, table.file_format, partitionBy=list(_partition_columns(table))
        )
    return observation.get


class MarketStore:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = HadoopFolder(spark, root)
        self.root = self._root.uri

    def _newest(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._root.exists(_version_file(version))

        upper_bound = next(
            version
            for version in (2**exponent for exponent in count())
            if is_missing(version)
        )
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def current(self) -> Version:
        """Return the latest published version, for consistent reads across tables."""
        return Version(self.spark, self._root, self._newest())

    def read(self, table: Table, day_filter: DayFilter | None = None) -> DataFrame:
        """Read one table from the latest published version."""
        return self.current().read(table, day_filter)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Publish the block's writes atomically if it exits without an error.

        Raises ``FileExistsError`` if a concurrent writer published first.
        """
        commit = Commit(self.spark, self._root, self._newest())
        initial_state = (dict(commit.folders), dict(commit.notes))
        yield commit
        if (commit.folders, commit.notes) != initial_state:
            commit._publish()

    def unused_folders(self, retention: timedelta | None = None) -> list[str]:
        """List folders that were replaced, or orphaned by a failed job. Files registered with ``adopt`` are excluded.

        They are safe to delete while no job is running. With a ``retention`` period, only folders that
        were neither written nor referenced during that period are listed. These are safe to delete at
        any time, provided no job or reader runs longer than the retention period.
        """
        cutoff = datetime.now(UTC) - (retention or timedelta(0))
        referenced = set()
        for version in range(self._newest(), 0, -1):
            referenced.update(
                *Version(self.spark, self._root, version).folders.values()
            )
            if not retention or self._root.modified(_version_file(version)) < cutoff:
                break
        unreferenced = []
        for table in self._root.names():
            for write_dir in (
                f"{table}/{name}"
                for name in self._root.names(table)
                if _WRITE_ID_PATTERN.fullmatch(name)
            ):
                if not retention or self._root.modified(write_dir) < cutoff:
                    unreferenced += [
                        folder
                        for folder in _list_partition_folders(self._root, write_dir)
                        if folder not in referenced
                    ]
        return [f"{self.root}/{folder}" for folder in unreferenced]
