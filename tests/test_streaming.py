"""Test that streaming results match batch results across micro-batch splits and crash recovery."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.definitions import get_sql_definition
from skyledger.plans.load import append_facts
from skyledger.session import setting
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import VersionedTable, publish, read_published
from skyledger.streaming import aggregates, feeds
from skyledger.streaming.fact_stream import stream_facts
from skyledger.streaming.runner import replay, make_upsert_sink
from tests.support import (
    NOON,
    Crash,
    assert_same_rows,
    failing_writes,
    run_in_duckdb,
    make_staged_df,
    tuples,
    values,
)


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after the sink writes a micro-batch but before Spark commits it to the checkpoint."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def run_with_restart(spark, tmp_path, df, start_job) -> str:
    input_dir = f"{tmp_path}/inbox"
    job_dir = tmp_path / "job"
    in_first_batch = F.hash(df.columns[0]) > 0
    df.filter(in_first_batch).write.parquet(input_dir)
    start_job(
        spark.readStream.schema(df.schema).parquet(input_dir), str(job_dir)
    ).awaitTermination()
    delete_last_commit(job_dir)
    df.filter(~in_first_batch).write.mode("append").parquet(input_dir)
    start_job(
        spark.readStream.schema(df.schema).parquet(input_dir), str(job_dir)
    ).awaitTermination()
    return str(job_dir)


@pytest.mark.parametrize(
    "job, table, definition",
    [
        (aggregates.stream_kpis, "weather_fact", "kpi_summary"),
        (aggregates.stream_current_conditions, "weather_fact", "latest_city_readings"),
        (
            aggregates.stream_hourly_country_weather,
            "weather_fact",
            "hourly_country_weather",
        ),
        (aggregates.stream_run_health, "run_logs", "daily_run_health"),
    ],
)
def test_aggregates_do_not_double_count_after_restart(
    spark, tmp_path, awkward_dir, job, table, definition
):
    job_dir = run_with_restart(
        spark, tmp_path, read_table(spark, awkward_dir, table), job
    )
    assert_same_rows(
        read_published(spark, f"{job_dir}/table"),
        run_in_duckdb(get_sql_definition(definition), awkward_dir),
    )


def test_alerts_are_not_duplicated_after_restart(spark, tmp_path, awkward_dir):
    def start_alert_stream(facts_df, job_dir):
        return feeds.stream_severe_alerts(
            facts_df, read_table(spark, awkward_dir, "city_dimension"), job_dir
        )

    job_dir = run_with_restart(
        spark,
        tmp_path,
        read_table(spark, awkward_dir, "weather_fact"),
        start_alert_stream,
    )
    assert_same_rows(
        spark.read.parquet(f"{job_dir}/table"),
        run_in_duckdb(get_sql_definition("severe_alerts"), awkward_dir),
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_batch_df(*rows: tuple):
        return spark.createDataFrame(list(rows), "key int, value string").coalesce(1)

    upsert = make_upsert_sink(str(tmp_path), ["key"], F.floor(F.col("key") / 10))
    upsert(make_batch_df(), 0)
    assert read_published(spark, str(tmp_path)).columns == ["key", "value"]
    publish(make_batch_df((12, "old"), (25, "old")), str(tmp_path))
    upsert(make_batch_df((None, "old"), (-5, "old"), (11, "old")), 1)
    upsert(make_batch_df((None, "new"), (11, "new"), (13, "new")), 2)
    upsert(make_batch_df(), 3)
    rewritten_rows = [(None, "new"), (11, "new"), (12, "old"), (13, "new")]
    assert_same_rows(
        VersionedTable(spark, str(tmp_path)).latest().select("key", "value"),
        rewritten_rows,
    )
    assert_same_rows(
        read_published(spark, str(tmp_path)),
        [*rewritten_rows, (-5, "old"), (25, "old")],
    )


def test_alert_join_splits_skewed_partition(spark, tmp_path, like_a_cluster):
    city_exprs = ["string(id) AS city_name", "'XA' AS country_code"]
    severe_exprs = [
        "40D AS temp_celsius",
        "10D AS humidity_percent",
        "30D AS wind_speed_mps",
        "90D AS cloudiness_percent",
    ]
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id) AS city_id",
        "timestamp_ntz'2024-03-05' AS dt_datetime",
        *city_exprs,
        *severe_exprs,
    )
    facts_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(facts_df.schema).parquet(f"{tmp_path}/inbox")
    cities_df = spark.range(1000).selectExpr("id AS city_id", *city_exprs)
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        query = feeds.stream_severe_alerts(stream_df, cities_df, f"{tmp_path}/job")
        query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/job/table").count() == 60_000
    assert "skew=true" in query._jsq.explainInternal(False)


def assert_observations_emitted_once(emitted_df, facts_df) -> None:
    key_cols = ["city_id", "dt_datetime"]
    assert_same_rows(
        emitted_df.select(key_cols), facts_df.select(key_cols).dropna().distinct()
    )
    assert emitted_df.exceptAll(facts_df.select(emitted_df.columns)).isEmpty()


def test_new_observations_are_emitted_once(spark, data_dir):
    facts_df = read_table(spark, data_dir, "weather_fact")
    assert_observations_emitted_once(
        feeds.stream_new_observations_query(spark, data_dir), facts_df
    )


def test_observations_are_deduplicated_across_restart(spark, tmp_path, awkward_dir):
    facts_df = read_table(spark, awkward_dir, "weather_fact")
    job_dir = run_with_restart(spark, tmp_path, facts_df, feeds.stream_new_observations)
    assert_observations_emitted_once(
        feeds.read_new_observations(spark, job_dir), facts_df
    )


def test_kpis_are_published_after_each_micro_batch(spark, tmp_path, awkward_dir):
    aggregates.stream_kpis(
        replay(read_table(spark, awkward_dir, "weather_fact")), str(tmp_path)
    ).awaitTermination()
    published_df = VersionedTable(spark, f"{tmp_path}/table").read()
    assert tuples(published_df.select("version", "records_analyzed")) == [
        (1, 300),
        (2, 600),
        (3, 900),
    ]


def test_fact_stream_reads_only_committed_loads(spark, warehouse, tmp_path):
    def read_record_counts() -> list[int]:
        aggregates.stream_kpis(
            stream_facts(warehouse), f"{tmp_path}/kpis"
        ).awaitTermination()
        return values(
            read_published(spark, f"{tmp_path}/kpis/table"), "records_analyzed"
        )

    append_facts(warehouse, make_staged_df(spark, a=[{}, {"dt_datetime": None}]), NOON)
    with failing_writes("load_history", Crash()), pytest.raises(Crash):
        append_facts(warehouse, make_staged_df(spark, b=[{}]), NOON)
    assert read_record_counts() == [2]
    append_facts(warehouse, make_staged_df(spark, b=[{}]), NOON)
    assert read_record_counts() == [3]
    append_facts(warehouse, make_staged_df(spark, c=[{"city_id": None}]), NOON)
    assert read_record_counts() == [3]
