"""Analytics job: compute all-time KPIs and the tables for the dashboard and summary report."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.reports import charts, rankings, summaries
from skyledger.reports.kpis import combine_kpis, kpi_table, partial_kpis
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize, scratch_path, scratch_scope
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish

_REPORTS_FROM_TOTALS = {
    "country_statistics": summaries.country_statistics_of,
    "condition_share": summaries.condition_share_of,
    "temp_category_share": summaries.temp_category_share_of,
}


def run_analytics(facts_df: DataFrame, reports_dir: str) -> DataFrame:
    """Publish ``kpis``, ``kpi_table`` and every chart's table, replacing previous versions, and return the KPIs.

    One pre-aggregated totals table feeds the country statistics, both share reports, the distinct counts and
    the histogram range. Reports run concurrently, each scanning only the columns it needs.
    """
    spark = facts_df.sparkSession

    def publish_report(
        name: str, build_report: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        return publish(build_report(*inputs), f"{reports_dir}/{name}")

    def publish_kpis(partial_kpis_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        kpis_df = publish_report(
            "kpis", combine_kpis, partial_kpis_df.coalesce(1), totals_df
        )
        publish_report("kpi_table", kpi_table, kpis_df)
        return kpis_df

    def publish_histogram(totals_df: DataFrame) -> None:
        temp_range = totals_df.agg(
            F.zeroifnull(F.min("lowest")), F.zeroifnull(F.max("highest"))
        ).first()
        publish_report(
            "temp_histogram",
            partial(charts.temp_histogram, extremes=temp_range),
            facts_df,
        )

    def publish_summaries() -> DataFrame:
        aggregate_tasks = (
            partial(materialize, agg_fn(facts_df))
            for agg_fn in (partial_kpis, summaries.dashboard_totals)
        )
        partial_kpis_df, totals_df = run_concurrently(spark, *aggregate_tasks)
        overall_tasks = (
            partial(publish_kpis, partial_kpis_df, totals_df),
            partial(publish_histogram, totals_df),
        )
        grouped_tasks = (
            partial(publish_report, name, build_report, totals_df)
            for name, build_report in _REPORTS_FROM_TOTALS.items()
        )
        return run_concurrently(spark, *overall_tasks, *grouped_tasks)[0]

    def publish_rankings() -> None:
        # The comparison table is written in sorted order, so its top rows can be read without a full scan.
        publish_report(
            "hottest_readings",
            rankings.hottest_of,
            publish_report("temp_comparison", rankings.temp_comparison, facts_df),
        )

    chart_tasks = (
        partial(publish_report, f"{chart}_points", charts.points_of, facts_df, chart)
        for chart in charts.CHART_COLUMNS
    )
    with scratch_scope(spark):
        return run_concurrently(
            spark, publish_summaries, publish_rankings, *chart_tasks
        )[0]


def analytics_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports for the fact table and return the KPIs."""
    return run_analytics(
        read_table(spark, data_dir, "weather_fact"), scratch_path(spark, "reports")
    )
