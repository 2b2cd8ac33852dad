"""Append-only versioned tables stored as numbered, immutable directories.

Overwriting plain files is not atomic: a job that fails midway loses the old rows and leaves
partial output. Instead, every write goes to a new ``version=N`` directory, which becomes visible
only once Spark has written its ``_SUCCESS`` marker. Nothing is ever deleted, so writes never affect
concurrent readers and a job may read the table it writes to. Only one writer at a time is supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import INT, columns, combine
from skyledger.sources import filesystem

VERSION_COLUMN = "version"
# Partition column for published tables in which a version overwrites only some partitions.
PART_COLUMN = "part"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as empty."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


def _parse_version(path: str) -> int:
    return int(re.findall(rf"/{VERSION_COLUMN}=(\d+)", path)[-1])


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per version. Pass a schema to allow reads before the first write."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def versions(self) -> list[int]:
        """Return the fully written versions in ascending order."""
        markers = filesystem.glob(
            self.spark, f"{self.path}/{VERSION_COLUMN}=*/_SUCCESS"
        )
        return sorted(map(_parse_version, markers))

    def begun_versions(self) -> list[int]:
        """Return all versions that have a directory, including incomplete ones."""
        return sorted(
            map(
                _parse_version,
                filesystem.glob(self.spark, f"{self.path}/{VERSION_COLUMN}=*"),
            )
        )

    def next_version(self) -> int:
        """Return a version number higher than all existing ones, including failed writes."""
        return max(self.begun_versions(), default=0) + 1

    def mark_complete(self, version: int) -> None:
        """Write the ``_SUCCESS`` marker for a version whose files, if any, came from a multi-version write."""
        filesystem.create_text_file(self.spark, f"{self.folder(version)}/_SUCCESS", "")

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write the rows as a new version and return its number.

        For a partitioned table, repartition by the partition column first, or every task writes to every partition.
        """
        version = version or self.next_version()
        writer = (rows.selectExpr(*self.schema.names) if self.schema else rows).write
        writer = writer.options(**self.options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(self.folder(version), self.format, partitionBy=self.partition_by)
        return version

    def store(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write the rows as a new version and read them back from storage."""
        return self._scan(
            [self.folder(self.write(rows, version))], self.schema or rows.schema
        ).drop(VERSION_COLUMN)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions (all complete ones by default), including the ``version`` column."""
        versions = self.versions() if versions is None else versions
        return self._scan([self.folder(version) for version in versions], self.schema)

    def latest(self) -> DataFrame:
        """Read the latest version, for tables in which each version is a full overwrite."""
        return self.read(self.versions()[-1:]).drop(VERSION_COLUMN)

    def is_in_parts(self) -> bool:
        """Return whether the latest version has partition directories."""
        latest_dirs = map(self.folder, self.versions()[-1:])
        return any(
            filesystem.glob(self.spark, f"{version_dir}/{self.partition_by}=*")
            for version_dir in latest_dirs
        )

    def latest_per(self, key: str, versions: Iterable[int] | None = None) -> DataFrame:
        """For each ``key`` value, read the rows from the latest version that contains it.

        If the key is the partition column, superseded files are pruned without being opened.
        """
        versions = set(self.versions() if versions is None else versions)
        if len(versions) <= 1:
            return self.read(versions).drop(VERSION_COLUMN)
        if key == self.partition_by:
            paths = sorted(
                filesystem.glob(self.spark, f"{self.path}/{VERSION_COLUMN}=*/{key}=*"),
                key=_parse_version,
            )
            latest_by_key = {
                path.rsplit("/", 1)[1]: path
                for path in paths
                if _parse_version(path) in versions
            }
            return self._scan(list(latest_by_key.values()), self.schema).drop(
                VERSION_COLUMN
            )
        df = self.read(versions)
        latest_by_key = df.groupBy(key).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
        return (
            df.join(latest_by_key, [key, VERSION_COLUMN], "left_semi")
            .select(*df.columns)
            .drop(VERSION_COLUMN)
        )

    def _scan(self, paths: list[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read.format(self.format).options(
            basePath=self.path, **self.options
        )
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"Nothing has been written to {self.path}.")
            return reader.load(paths)
        schema = combine(schema, columns(**{VERSION_COLUMN: INT}))
        if not paths:
            return empty_dataframe(self.spark, schema)
        return reader.schema(schema).load(paths).selectExpr(*schema.names)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with a new version and read it back from storage."""
    return VersionedTable(rows.sparkSession, path).store(rows)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``publish``, or of each partition if it is partitioned."""
    table = VersionedTable(spark, path, partition_by=PART_COLUMN)
    return (
        table.latest_per(PART_COLUMN).drop(PART_COLUMN)
        if table.is_in_parts()
        else table.latest()
    )
