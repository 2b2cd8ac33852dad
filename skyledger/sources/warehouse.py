"""Warehouse storage: a fact table, a city dimension and a load audit table, updated atomically.

A load writes its facts to a pending directory, then its dimension, then its audit rows, all under
one version number. A version is committed only once its audit write completes, so a load that fails
earlier has no visible effect and is safe to retry. Committed facts are then moved into the fact
table, so its directory can be used as a streaming file source.

A compaction merges all loads up to a given version. Readers start from the latest compaction.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources import filesystem
from skyledger.sources.versioned import VERSION_COLUMN, VersionedTable, empty_dataframe

FACTS, CITIES, LOADS = WAREHOUSE_TABLES = (
    "weather_fact",
    "city_dimension",
    "load_history",
)

_SETTINGS_FILE = "_warehouse.json"
_COMPACTION_MARKER_PREFIX = "_covers_up_to_"
_STORED_FACT_SCHEMA = schemas.combine(
    schemas.WEATHER_FACT, schemas.SOURCE_METADATA, schemas.columns(date=schemas.DATE)
)
# Extra audit columns: the maximum fact id, which saves each load a fact table scan; the number of loads
# sharing the measured duration; and whether a failure was caused by the write rather than the batch's data.
_LOAD_METADATA_SCHEMA = schemas.columns(
    last_fact_id=schemas.BIGINT, loads_in_pass=schemas.BIGINT, retry=schemas.BOOLEAN
)
_STORED_LOAD_SCHEMA = schemas.combine(schemas.LOAD_HISTORY, _LOAD_METADATA_SCHEMA)


class LastIds(NamedTuple):
    """The maximum ids in the fact and audit tables, or 0 for an empty table."""

    fact: int
    load: int


class Compaction(NamedTuple):
    """A compaction's ``version`` and the last load version it ``covers``. Both are 0 if there is no compaction."""

    version: int = 0
    covers: int = 0


class WarehouseTables(NamedTuple):
    """The versioned tables backing the facts, the city dimension and the load audit."""

    facts: VersionedTable
    cities: VersionedTable
    loads: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> WarehouseTables:
        """Return the tables stored under ``base_dir``."""
        return cls(
            VersionedTable(
                spark, f"{base_dir}/{FACTS}", _STORED_FACT_SCHEMA, partition_by="date"
            ),
            VersionedTable(spark, f"{base_dir}/{CITIES}", schemas.CITY_DIMENSION),
            VersionedTable(spark, f"{base_dir}/{LOADS}", _STORED_LOAD_SCHEMA),
        )


class Snapshot(NamedTuple):
    """A point-in-time view of the warehouse: the latest ``compaction`` and the ``later`` committed versions."""

    compaction: Compaction
    later: list[int]


class Warehouse:
    """The three warehouse tables under one root directory. One loader and one compaction may run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fact_table, self.city_table, self.load_table = WarehouseTables.under(
            spark, root
        )
        self.pending_facts = WarehouseTables.under(spark, f"{root}/pending").facts
        self.compacted = WarehouseTables.under(spark, f"{root}/compacted")
        settings = json.loads(filesystem.read_text(spark, f"{root}/{_SETTINGS_FILE}"))
        self.history_paths: dict[str, str] = settings["history"]
        self._imported_ids = settings.get("imported_ids")

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a warehouse has been created at ``root``."""
        return filesystem.exists(spark, f"{root}/{_SETTINGS_FILE}")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        history: Mapping[str, str] | None = None,
        imported_ids: LastIds | None = None,
    ) -> Warehouse:
        """Open a warehouse, creating its tables if they do not exist.

        ``history`` maps table names to the Parquet tables that seed a new warehouse. They
        behave as copies, but are read in place and never modified. ``imported_ids`` gives the
        maximum ids of any rows imported into the tables beforehand.
        """
        if not cls.exists(spark, root):
            for name in WAREHOUSE_TABLES:
                filesystem.make_folder(spark, f"{root}/{name}")
            paths = {
                name: filesystem.qualify_path(spark, path)
                for name, path in (history or {}).items()
            }
            settings = {"history": paths, "imported_ids": imported_ids}
            filesystem.create_text_file(
                spark, f"{root}/{_SETTINGS_FILE}", json.dumps(settings)
            )
        return cls(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. Reads from one snapshot are consistent across tables despite concurrent loads."""
        markers = filesystem.glob(
            self.spark,
            f"{self.compacted.loads.path}/{VERSION_COLUMN}=*/{_COMPACTION_MARKER_PREFIX}*",
        )
        version_pairs = (re.findall(r"\d+", marker)[-2:] for marker in markers)
        compaction = max(
            (Compaction(*map(int, pair)) for pair in version_pairs),
            default=Compaction(),
        )
        return Snapshot(
            compaction,
            [
                version
                for version in self.load_table.versions()
                if version > compaction.covers
            ],
        )

    def commit_compaction(self, compaction: Compaction) -> None:
        """Write the marker that makes a compaction visible to readers. Its tables must be fully written."""
        version_dir = self.compacted.loads.folder(compaction.version)
        filesystem.create_text_file(
            self.spark,
            f"{version_dir}/{_COMPACTION_MARKER_PREFIX}{compaction.covers}",
            "",
        )

    def publish_facts(self) -> None:
        """Move the facts of committed loads from the pending directory into the fact table."""
        if pending_versions := set(self.pending_facts.versions()):
            for version in pending_versions.intersection(self.load_table.versions()):
                filesystem.move(
                    self.spark,
                    self.pending_facts.folder(version),
                    self.fact_table.folder(version),
                )

    def history(self, table_name: str) -> DataFrame:
        """Return the historical rows that a table was seeded with."""
        if table_name not in self.history_paths:
            return empty_dataframe(self.spark, schemas.TABLES[table_name])
        return self.spark.read.schema(schemas.TABLES[table_name]).parquet(
            self.history_paths[table_name]
        )

    def loaded_facts(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the facts loaded since the warehouse was created, with their source file, position and date."""
        compaction, uncompacted_versions = snapshot or self.snapshot()
        pending_versions = set(self.pending_facts.versions()).intersection(
            uncompacted_versions
        )
        published_versions = set(self.fact_table.versions()).intersection(
            uncompacted_versions
        )
        uncompacted_df = self.fact_table.read(published_versions)
        if pending_versions - published_versions:
            uncompacted_df = uncompacted_df.union(
                self.pending_facts.read(pending_versions - published_versions)
            )
        return _union_with_compacted(self.compacted.facts, compaction, uncompacted_df)

    def facts(self) -> DataFrame:
        """Return the full fact table. Filtering on ``date`` prunes partitions of the loaded facts."""
        history_df = self.history(FACTS).withColumn(
            "date", F.col("dt_datetime").cast("date")
        )
        return self.loaded_facts().unionByName(history_df, allowMissingColumns=True)

    def cities(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the city dimension as of the latest committed load."""
        compaction, uncompacted_versions = snapshot or self.snapshot()
        if versions := set(self.city_table.versions()).intersection(
            uncompacted_versions
        ):
            return self.city_table.read([max(versions)]).drop(VERSION_COLUMN)
        if compaction.version:
            return self.compacted.cities.read([compaction.version]).drop(VERSION_COLUMN)
        return self.history(CITIES)

    def own_loads(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the audit rows written since creation, including ``last_fact_id``, ``loads_in_pass`` and ``retry``."""
        compaction, uncompacted_versions = snapshot or self.snapshot()
        return _union_with_compacted(
            self.compacted.loads, compaction, self.load_table.read(uncompacted_versions)
        )

    def loads(self) -> DataFrame:
        """Return the full audit table."""
        return self.history(LOADS).unionByName(
            self.own_loads().drop(*_LOAD_METADATA_SCHEMA.names)
        )

    def table(self, table_name: str) -> DataFrame:
        """Return a warehouse table by name."""
        return {FACTS: self.facts, CITIES: self.cities, LOADS: self.loads}[table_name]()

    def next_version(self) -> int:
        """Return the next version number that is unused across all tables."""
        tables = (self.fact_table, self.pending_facts, self.city_table, self.load_table)
        return max(
            self.snapshot().compaction.covers + 1,
            *(table.next_version() for table in tables),
        )

    def last_ids(self) -> LastIds:
        """Return the maximum fact and load ids, from which the next load continues numbering."""
        compaction, uncompacted_versions = self.snapshot()
        if uncompacted_versions:
            ids_df = self.load_table.read(uncompacted_versions[-1:])
        elif compaction.version:
            ids_df = self.compacted.loads.read([compaction.version])
        else:
            fact_ids_df = self.history(FACTS).select(F.col("id").alias("last_fact_id"))
            ids_df = fact_ids_df.unionByName(
                self.history(LOADS).select("id"), allowMissingColumns=True
            )
        stored_ids = ids_df.agg(F.max("last_fact_id"), F.max("id")).first()
        candidates = zip(stored_ids, self._imported_ids or stored_ids)
        return LastIds(
            *(
                max((value for value in pair if value is not None), default=0)
                for pair in candidates
            )
        )


def _union_with_compacted(
    table: VersionedTable, compaction: Compaction, uncompacted_df: DataFrame
) -> DataFrame:
    return (
        table.read([compaction.version]).union(uncompacted_df)
        if compaction.version
        else uncompacted_df
    ).drop(VERSION_COLUMN)
