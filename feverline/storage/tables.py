"""Versioned Parquet tables with atomic writes, so an interrupted job cannot corrupt them.

Spark's overwrite modes delete before they write, and cannot write to a table that the same job
reads. Here every write goes to a new version directory and is visible only once its commit marker
exists. The marker records the schema and the current location of each partition::

    totals/version=00000001/log_date=2008-01-04/...   superseded
    totals/version=00000001/log_date=2008-01-05/...   current
    totals/version=00000002/log_date=2008-01-04/...   current
    totals/version=00000003/log_date=2008-01-05/...   uncommitted, so ignored

Nothing is ever deleted; ``superseded`` lists the directories a retention policy may remove. Each
table supports only one writer at a time.
"""

import json
import logging
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, trunc, when, xxhash64
from pyspark.sql.types import StructType

from feverline.concurrency import run_concurrently
from feverline.storage.files import Files

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
WEEKS_SETTING = "spark.feverline.weeksPerPartition"
DEFAULT_BLOCK_WEEKS = 4
WEEKS_IN_LONGEST_YEAR = 53


class StoredTable:
    """A versioned table at ``path``, overwritten in full or, with ``partition_by``, per partition.

    Partition values must be non-null dates, numbers or simple strings. Set ``cluster_by`` when
    writing many partitions: rows are then rebalanced and sorted, so a small partition gets one file
    and a large one is split across tasks. Reading a table requires only its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._files = Files(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._marker())

    @property
    def progress_folder(self) -> str:
        """The checkpoint location of the streaming query that writes to this table."""
        return f"{self.path}/_progress"

    def is_streamed(self) -> bool:
        """Return whether the table has a streaming checkpoint."""
        return self._files.exists(self.progress_folder)

    def partitions(self) -> set[str]:
        """Return the committed partition values as strings, including empty partitions."""
        return set(self._marker().get("folders", ()))

    def partition_value(self) -> Column:
        """Return the expression for a row's partition value."""
        return col(self.partition_by)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        if not (marker := self._marker()):
            raise FileNotFoundError(f"no completely stored table at {self.path}")
        schema = StructType.fromJson(marker["schema"])
        folders = marker["folders"]
        selected = folders if partitions is None else set(map(str, partitions))
        paths = sorted(
            f"{self.path}/{folders[value]}" for value in selected if folders.get(value)
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(
            *("`" + name.replace("`", "``") + "`" for name in schema.names)
        )

    def write(
        self, df: DataFrame, replacing: Iterable = (), label: str | None = None
    ) -> None:
        """Atomically overwrite the table or, if partitioned, the partitions present in ``df``.

        Partitions listed in ``replacing`` are overwritten even if ``df`` has no rows for them.
        """
        previous = self._marker()
        if previous and previous["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {previous['partition_by']}"
            )
        latest_path = next(
            self._files.glob_descending(f"{self.path}/version=*"), "version=0"
        )
        version = f"version={int(parse_partition_value(latest_path)) + 1:08d}"
        if self.partition_by is None:
            df.write.parquet(f"{self.path}/{version}")
            folders = {"": version}
        else:
            cleared = dict.fromkeys(map(str, replacing))
            folders = (
                previous.get("folders", {})
                | cleared
                | self._write_partitions(df, version)
            )
        marker = {
            "schema": df.schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
            "last_label": label or previous.get("last_label"),
        }
        self._files.create(
            f"{self.path}/{version}/{COMPLETE_MARKER}", json.dumps(marker)
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read the table back."""
        self.write(df)
        return self.read()

    def start_with(self, build: Callable[[], DataFrame]) -> None:
        """Initialize the table from ``build()`` if it does not exist."""
        if not self.exists():
            self.write(build())

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> list:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        Other partitions are neither read nor written. Finding the affected ones takes an extra pass
        over ``updates``, so checkpoint it if it is expensive. A merge that repeats the last label
        is skipped, so even additive merges are safe to retry. Returns the affected partition
        values, or an empty list if the merge was skipped or the table is new or unpartitioned.
        """
        marker = self._marker()
        if label is not None and label == marker.get("last_label"):
            return []
        if marker and self.partition_by:
            if affected := updates.agg(collect_set(self.partition_value())).first()[0]:
                self.write(merge_fn(self.read(affected), updates), affected, label)
            return affected
        self.write(
            merge_fn(self.read() if marker else updates.limit(0), updates), label=label
        )
        return []

    def superseded(self) -> list[str]:
        """List data directories the latest commit does not reference. Not safe during a write."""
        if not (marker := self._marker()):
            return []
        active_folders = tuple(filter(None, marker.get("folders", {}).values()))
        pattern = "version=*/*=*" if marker.get("partition_by") else "version=*"
        folders = self._files.glob(f"{self.path}/{pattern}")
        return [folder for folder in folders if not folder.endswith(active_folders)]

    def _marker(self) -> dict:
        """Return the latest commit marker's metadata, or an empty dict if there is none."""
        for version_path in self._files.glob_descending(f"{self.path}/version=*"):
            if self._files.exists(marker_path := f"{version_path}/{COMPLETE_MARKER}"):
                return json.loads(self._files.read(marker_path))
        return {}

    def _write_partitions(self, df: DataFrame, version: str) -> dict[str, str]:
        df = df.withColumn(self.partition_by, self.partition_value())
        if self.cluster_by:
            df = df.hint("rebalance", self.partition_by)
            df = df.sortWithinPartitions(self.partition_by, *self.cluster_by)
        df.write.parquet(f"{self.path}/{version}", partitionBy=self.partition_by)
        paths = self._files.glob(f"{self.path}/{version}/{self.partition_by}=*")
        return {
            parse_partition_value(path): f"{version}/{posixpath.basename(path)}"
            for path in paths
        }


class WeeklyTable(StoredTable):
    """A table keyed by ``series`` and ``epiweek``, partitioned into blocks of weeks.

    A merge rewrites only the affected blocks. An existing table keeps its block size. A new table
    uses ``weeks``, falling back to ``spark.feverline.weeksPerPartition`` (default: four).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        series: str = "article",
        weeks: int | None = None,
    ):
        super().__init__(spark, path, cluster_by=[series])
        match = re.fullmatch(
            "first_of_([0-9]+)_weeks", self._marker().get("partition_by") or ""
        )
        configured_weeks = weeks or spark.conf.get(
            WEEKS_SETTING, str(DEFAULT_BLOCK_WEEKS)
        )
        self._weeks = int(match[1] if match else configured_weeks)
        self.partition_by = f"first_of_{self._weeks}_weeks"

    def partition_value(self) -> Column:
        """Return the first epiweek of the row's block. Out-of-range epiweeks go to partition 0."""
        epiweek = col("epiweek")
        week = epiweek % 100
        is_valid = epiweek.between(1000_01, 9999_53) & week.between(
            1, WEEKS_IN_LONGEST_YEAR
        )
        return when(is_valid, epiweek - (week - 1) % self._weeks).otherwise(0)

    def unclustered(self) -> Self:
        """Return a copy with clustering disabled, for data already partitioned and sorted."""
        table = copy(self)
        table.cluster_by = ()
        return table


class FileTable(StoredTable):
    """A table whose rows are loaded and replaced by source file."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="part")

    def replace_files(self, files: DataFrame, df: DataFrame, parts: int) -> DataFrame:
        """Replace the rows of each ``file_name`` in ``files`` with ``df``; return the full table.

        New rows are hash-partitioned by file name into ``parts`` new partitions. Existing
        partitions are rewritten only if they contain an earlier load of one of the files.
        """
        next_part = max(map(int, self.partitions()), default=-1) + 1
        df = df.withColumn("part", next_part + pmod(xxhash64("file_name"), lit(parts)))
        stale_parts = []
        if self.exists():
            reloaded = (
                self.read()
                .select("file_name", "part")
                .distinct()
                .join(files, "file_name")
            )
            stale_parts = reloaded.agg(collect_set("part")).first()[0]
            df = df.unionByName(
                self.read(stale_parts).join(files, "file_name", "left_anti")
            )
        self.write(df, replacing=stale_parts)
        return self.read().drop("part")


class DailyRejects(StoredTable):
    """Rejected rows, replaced per ``log_date`` but partitioned by month because volume is low."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="log_month", cluster_by=["log_date"])

    def partition_value(self) -> Column:
        """Return ``log_date`` truncated to the first day of the month."""
        return trunc("log_date", "month")

    def replace_days(self, days: Sequence[date], df: DataFrame) -> None:
        """Replace the rows for ``days`` with ``df``, however earlier writes were batched."""
        months = {day.replace(day=1) for day in days}
        if self.exists():
            df = df.unionByName(self.read(months).filter(~col("log_date").isin(*days)))
        self.write(df, replacing=months)


class Journal(StoredTable):
    """A table with one partition per named batch, such as a quarantine table.

    Recording a batch again overwrites it, so retrying a load or micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="delivery")

    def record(self, df: DataFrame, label: str) -> None:
        """Write a batch under ``label``, which must contain only letters, digits and hyphens."""
        self.write(df.withColumn("delivery", lit(label)), replacing=[label])


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of ``max_size``. An oversized item is batched alone."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def list_superseded(spark: SparkSession, table: str) -> DataFrame:
    """List each unreferenced data ``folder`` of a table, for a retention policy to remove."""
    folders = StoredTable(spark, table).superseded()
    return spark.createDataFrame([[folder] for folder in folders], "folder string")


def materialize(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and writing it first if it has no committed version."""
    table = StoredTable(spark, path)
    if table.exists():
        log.info("found %s", path)
        return table.read()
    log.info("building %s", path)
    return table.store(build())


def write_snapshot(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> list[DataFrame]:
    """Concurrently overwrite the named tables under ``folder`` and read them back."""
    jobs = (
        partial(StoredTable(spark, f"{folder}/{name}").store, tables[name])
        for name in tables
    )
    return run_concurrently(spark, *jobs)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def parse_partition_value(path: str) -> str:
    """Extract the value from a path ending in a ``column=value`` directory."""
    return posixpath.basename(path).partition("=")[2]
