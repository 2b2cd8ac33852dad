"""Streaming source for warehouse facts, the intended input of the other streaming jobs.

Facts are moved into the fact table's directory only after their load commits, so Spark's built-in
file source can read it directly and split large files across tasks like any other Parquet scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import WEATHER_FACT
from skyledger.sources import filesystem
from skyledger.sources.versioned import VERSION_COLUMN
from skyledger.sources.warehouse import FACTS, Compaction, Warehouse


def _get_initial_compaction(warehouse: Warehouse, job_folder: str) -> Compaction:
    """Return the latest compaction as of the job's first start, persisting it for restarts."""
    path = f"{job_folder}/_starts_from.json"
    if not filesystem.exists(warehouse.spark, path):
        filesystem.create_text_file(
            warehouse.spark, path, json.dumps(warehouse.snapshot().compaction)
        )
    return Compaction(*json.loads(filesystem.read_text(warehouse.spark, path)))


def stream_facts(
    warehouse: Warehouse,
    column_names: Sequence[str] = WEATHER_FACT.names,
    job_folder: str | None = None,
) -> DataFrame:
    """Stream the given columns of every fact exactly once: existing facts first, then each load as it commits.

    If the consuming job's ``job_folder`` is given, a new stream starts from the latest compaction and
    does not depend on the loads it superseded. Later compactions don't affect the stream.
    """
    compaction = (
        _get_initial_compaction(warehouse, job_folder) if job_folder else Compaction()
    )

    def read_stream(path: str) -> DataFrame:
        reader = warehouse.spark.readStream.schema(
            StructType([WEATHER_FACT[name] for name in column_names])
        )
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            path
        )

    version = F.regexp_extract(
        "_metadata.file_path", rf".*/{VERSION_COLUMN}=(\d+)/", 1
    ).cast("int")
    uncommitted = set(warehouse.fact_table.begun_versions()) - set(
        warehouse.load_table.versions()
    )
    streams = [
        read_stream(warehouse.fact_table.path).filter(
            (version > compaction.covers) & ~version.isin(uncommitted)
        )
    ]
    if compaction.version:
        streams.append(
            read_stream(warehouse.compacted.facts.folder(compaction.version))
        )
    if history_path := warehouse.history_paths.get(FACTS):
        # Rewrite the path as a glob pattern so that the file source also accepts a single file.
        streams.append(read_stream(re.sub(r"(\w)(\W*)$", r"[\1]\2", history_path)))
    return reduce(DataFrame.union, streams)
