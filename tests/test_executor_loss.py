"""Tests that results stay correct when completed shuffle output is lost mid-job."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tests.test_definitions import run_and_check_query


@contextmanager
def losing_shuffle_output(spark, every_seconds: float, times: int) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle map output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


# These queries partition on sampled boundaries or assign ids, so recomputation must be deterministic.
@pytest.mark.parametrize(
    "name",
    [
        "temp_comparison",
        "append_facts",
        "city_attribute_history",
        "severest_cities_by_country",
        "city_clusters",
    ],
)
def test_stage_recomputation_does_not_change_results(
    spark, like_a_cluster, sample_dir, name
):
    with losing_shuffle_output(spark, every_seconds=0.6, times=12):
        run_and_check_query(spark, name, sample_dir)
