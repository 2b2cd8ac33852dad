"""Helpers for starting streaming queries, replaying stored tables as streams and upserting micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.operators.ordering import first_per_key
from skyledger.sources import filesystem
from skyledger.sources.scratch import materialize, scratch_path, scratch_scope
from skyledger.sources.versioned import PART_COLUMN, VersionedTable, publish

REPLAY_BATCHES = 3


def start(
    writer: DataStreamWriter, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a checkpointed query that triggers every ``interval`` (e.g. '30 minutes'), or uses ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def replay(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a DataFrame as a stream of roughly ``num_batches`` micro-batches, to backfill or test a job."""
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        replay_dir
    )
    num_files = len(filesystem.glob(spark, f"{replay_dir}/part-*"))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(replay_dir)
    )


def make_upsert_sink(
    path: str, keys: Sequence[str], partition_expr: Column
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` sink that upserts each micro-batch into the table by ``keys``.

    ``partition_expr`` maps a key to its partition number, such as its week or hash bucket. It should
    have low cardinality and must not change for the life of the table. A batch reads and rewrites only
    the affected partitions; use ``read_published`` to read the full table. An existing unpartitioned
    table is partitioned by the first non-empty batch.
    """
    partition_id = F.zeroifnull(partition_expr).cast("int")

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            updates_df = materialize(batch_df.withColumn(PART_COLUMN, partition_id))
            table = VersionedTable(
                batch_df.sparkSession, path, updates_df.schema, partition_by=PART_COLUMN
            )
            if affected_partitions := [
                row[PART_COLUMN]
                for row in updates_df.select(PART_COLUMN).distinct().collect()
            ]:
                if table.is_in_parts():
                    existing_df = table.latest_per(PART_COLUMN).filter(
                        F.col(PART_COLUMN).isin(affected_partitions)
                    )
                else:
                    existing_df = table.latest().withColumn(PART_COLUMN, partition_id)
                combined_df = updates_df.withColumn("age", F.lit(0)).unionByName(
                    existing_df.withColumn("age", F.lit(1))
                )
                table.write(
                    first_per_key(combined_df, keys, ["age"]).hint(
                        "rebalance", PART_COLUMN
                    )
                )
            elif not table.versions():
                # Write unpartitioned: an empty partitioned write leaves no file to infer the schema from.
                publish(updates_df.drop(PART_COLUMN), path)

    return upsert
