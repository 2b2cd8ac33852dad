"""Tests that sketches and samples stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.reports import estimates
from skyledger.reports.charts import sample_chart_points, sample_chart_points_query
from skyledger.sources.tables import read_table
from tests.support import assert_same_rows, tuples, values


@pytest.fixture
def facts(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/weather_fact.parquet").to_pylist()


def test_quartile_rank_error_is_within_one_percent(spark, data_dir, facts):
    groups = defaultdict(list)
    for fact in facts:
        for measure in estimates.MAIN_MEASURES:
            if fact[measure] is not None and not math.isnan(fact[measure]):
                groups[fact["country_code"], measure].append(fact[measure])
    rows = tuples(estimates.approx_column_quartiles_query(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for country, measure, n, *quartiles in rows:
        group = np.array(groups[country, measure])
        for fraction, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (group < estimate).sum() <= (fraction + 0.01) * n + 1
            assert (group > estimate).sum() <= (1 - fraction + 0.01) * n + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir, facts):
    keys_by_period = defaultdict(list)
    for fact in facts:
        if observed_at := fact["dt_datetime"]:
            for period in (
                ("day", observed_at.date()),
                ("month", observed_at.date().replace(day=1)),
                ("all", None),
            ):
                keys_by_period[period].append((fact["city_id"], observed_at))
    rows = tuples(estimates.approx_distinct_counts_query(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*period, len(keys)) for period, keys in keys_by_period.items()],
    )
    for level, start, _, city_count, observation_count in rows:
        keys = set(keys_by_period[level, start])
        assert city_count == pytest.approx(
            len({city for city, _ in keys}), rel=0.05, abs=2
        )
        assert observation_count == pytest.approx(len(keys), rel=0.05, abs=2)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    facts = spark.range(0, 60_000, 1, 1).selectExpr(
        "id AS city_id", "TIMESTAMP_NTZ '2024-03-05' AS dt_datetime"
    )
    baseline_estimates, estimates_with_duplicates = (
        estimates.estimate_periods(estimates.daily_sketches(df)).drop("readings")
        for df in (facts, facts.union(facts).repartition(7))
    )
    assert tuples(baseline_estimates) == tuples(estimates_with_duplicates)
    assert values(baseline_estimates, "cities") == pytest.approx([60_000] * 3, rel=0.05)


def test_daily_sketches_estimate_arbitrary_date_range(spark, sample_dir):
    facts = read_table(spark, sample_dir, "weather_fact")
    in_range_df = facts.filter(
        "date(dt_datetime) BETWEEN '2024-01-20' AND '2024-02-10'"
    ).select("city_id", "dt_datetime")
    exact_counts = (
        in_range_df.count(),
        in_range_df.select("city_id").distinct().count(),
        in_range_df.distinct().count(),
    )
    estimate = estimates.estimate_range(
        estimates.daily_sketches(facts), date(2024, 1, 20), date(2024, 2, 10)
    )
    assert tuples(estimate) == [pytest.approx(exact_counts, rel=0.05)]


def test_sample_is_uniform_within_each_country(spark, data_dir, facts):
    sample = sample_chart_points_query(spark, data_dir)
    points = sample.drop("group_rows")
    assert points.exceptAll(
        read_table(spark, data_dir, "weather_fact").select(points.columns)
    ).isEmpty()
    rows = tuples(sample.select("country_code", "id", "group_rows"))
    for country in {fact["country_code"] for fact in facts}:
        ids = sorted(fact["id"] for fact in facts if fact["country_code"] == country)
        sampled_ids = sorted(
            fact_id
            for row_country, fact_id, group_size in rows
            if row_country == country and group_size == len(ids)
        )
        assert len(set(sampled_ids)) == min(len(ids), 200)
        sample_cdf = np.searchsorted(sampled_ids, ids, side="right") / len(sampled_ids)
        assert np.abs(sample_cdf - np.arange(1, len(ids) + 1) / len(ids)).max() <= 0.2


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    facts = read_table(spark, sample_dir, "weather_fact")
    sampled_ids = set(values(sample_chart_points(facts), "id"))
    assert set(values(sample_chart_points(facts.repartition(13)), "id")) == sampled_ids
    assert set(values(sample_chart_points(facts, seed=1), "id")) != sampled_ids
