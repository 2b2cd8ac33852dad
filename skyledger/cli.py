"""Collect, clean, store and analyse city weather readings with Apache Spark."""

from __future__ import annotations

import argparse
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import discover_queries
from skyledger.functions.times import utc_now
from skyledger.operators.flatten import flatten_and_validate_records
from skyledger.plans.analytics import run_analytics
from skyledger.plans.compact import compact, released_folders
from skyledger.plans.end_to_end import read_run_logs, run_end_to_end, run_outcomes
from skyledger.plans.extract import read_landing, run_extraction
from skyledger.plans.load import (
    get_batches,
    load_batches,
    load_csv_files,
    load_folder,
    resume_loads,
    exclude_loaded_batches,
)
from skyledger.plans.monitor import quarantine_logs, run_monitor
from skyledger.plans.recover import repair_files
from skyledger.plans.transform import run_transformation
from skyledger.reports.adhoc import STRONG_WIND_CITIES_SQL, adhoc_sql_query
from skyledger.reports.kpis import kpi_table
from skyledger.schemas import API_RESPONSE, FILE
from skyledger.session import get_session
from skyledger.sources import filesystem
from skyledger.sources.folders import select_file, read_folder
from skyledger.sources.processed import read_export
from skyledger.sources.raw_batches import inspect_batches
from skyledger.sources.service import LiveFetch, WeatherService, fetch_responses
from skyledger.sources.tables import read_table, table_path
from skyledger.sources.warehouse import FACTS, WAREHOUSE_TABLES, Warehouse
from skyledger.streaming import aggregates, feeds
from skyledger.streaming.fact_stream import stream_facts
from skyledger.streaming.ingest import DEFAULT_INTERVAL, stream_ingest

API_KEY_VARIABLE = "SKYLEDGER_API_KEY"

_FACT_STREAMS = {
    "kpis": (aggregates.stream_kpis, aggregates.KPI_COLUMNS),
    "conditions": (
        aggregates.stream_current_conditions,
        aggregates.CURRENT_CONDITION_COLUMNS,
    ),
    "hourly": (aggregates.stream_hourly_country_weather, aggregates.HOURLY_COLUMNS),
    "observations": (feeds.stream_new_observations, feeds.OBSERVATION_COLUMNS),
    "alerts": (feeds.stream_severe_alerts, feeds.ALERT_COLUMNS),
}


def _show_tables(args: Namespace, **tables: DataFrame) -> None:
    for name, df in tables.items():
        print(name.replace("_", " ").capitalize())
        df.show(args.rows, truncate=60)


def _get_response_source(spark: SparkSession, args: Namespace) -> DataFrame | LiveFetch:
    if args.responses:
        return spark.read.schema(API_RESPONSE).parquet(args.responses)
    if not args.service_url or not os.environ.get(API_KEY_VARIABLE):
        raise SystemExit(
            f"Fetching needs --service-url, and the API key in {API_KEY_VARIABLE}."
        )
    service = WeatherService(
        args.service_url,
        os.environ[API_KEY_VARIABLE],
        calls_per_second=args.calls_per_second,
    )
    cities_df = (
        spark.read.text(args.cities)
        .toDF("city_query")
        .filter(F.trim("city_query") != "")
    )
    return LiveFetch(cities_df, service, f"run_{utc_now():%Y%m%d_%H%M%S}")


def _is_parquet_input(args: Namespace) -> bool:
    return args.input.rstrip("/").endswith(".parquet")


def _read_input_files(spark: SparkSession, args: Namespace, pattern: str) -> DataFrame:
    if _is_parquet_input(args):
        return spark.read.schema(FILE).parquet(args.input)
    return read_folder(spark, args.input, pattern)


def _select_input_files(
    spark: SparkSession, args: Namespace, pattern: str
) -> DataFrame:
    files_df = _read_input_files(spark, args, pattern)
    return select_file(files_df, args.file) if args.file or args.newest else files_df


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, empty or on top of existing tables, and list its columns."""
    paths = (
        {name: table_path(args.history, name) for name in WAREHOUSE_TABLES}
        if args.history
        else {}
    )
    history_paths = {
        name: path for name, path in paths.items() if filesystem.exists(spark, path)
    }
    warehouse = Warehouse.create(spark, args.warehouse, history_paths)
    for name in WAREHOUSE_TABLES:
        print(f"{name}: {', '.join(warehouse.table(name).columns)}")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write raw readings to the landing zone from live or recorded API responses."""
    source = _get_response_source(spark, args)
    responses_df = fetch_responses(*source) if isinstance(source, LiveFetch) else source
    _show_tables(
        args,
        requests=run_extraction(responses_df, args.landing).counts.orderBy(
            F.desc("run_id")
        ),
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Turn raw JSON into clean, enriched readings as CSV and Parquet, with a quality report."""
    if args.extracted:
        validated_df = flatten_and_validate_records(
            read_landing(spark, args.input).records()
        )
    else:
        validated_df = inspect_batches(_select_input_files(spark, args, "*.json"))
    result = run_transformation(validated_df, args.output)
    _show_tables(args, batches=result.counts.orderBy(F.desc("source_file")))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load processed readings into the warehouse, creating it if it does not exist."""
    warehouse = Warehouse.create(spark, args.warehouse)
    if args.transformed:
        readings_df = read_export(spark, args.input)
        batches_df = exclude_loaded_batches(get_batches(readings_df), warehouse)
        _show_tables(
            args, audit=load_batches(warehouse, readings_df, batches_df, utc_now())
        )
    elif args.resume:
        _show_tables(
            args,
            outcomes=resume_loads(
                warehouse, _select_input_files(spark, args, "*.csv"), utc_now()
            ),
        )
    elif args.file or args.newest or _is_parquet_input(args):
        _show_tables(
            args,
            **load_csv_files(
                warehouse, _select_input_files(spark, args, "*.csv"), utc_now()
            )._asdict(),
        )
    else:
        _show_tables(args, audit=load_folder(warehouse, args.input, utc_now()))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a warehouse's loads into fewer files and list the directories it no longer needs."""
    warehouse = Warehouse(spark, args.warehouse)
    _show_tables(args, tables=compact(warehouse).orderBy("table", F.desc("moment")))
    print("Released", *released_folders(warehouse), sep="\n")


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Repair truncated raw files and write them to a directory that 'transform' can read."""
    recovery = repair_files(_read_input_files(spark, args, "*.json"), args.output)
    _show_tables(args, files=recovery.report.orderBy("file_name"))
    print(f"The repaired files are in {recovery.folder}")


def _analytics(spark: SparkSession, args: Namespace) -> None:
    """Write the KPIs and the data for every chart."""
    _show_tables(
        args,
        key_figures=kpi_table(
            run_analytics(read_table(spark, args.data, FACTS), args.output)
        ),
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the ETL and analytics stages and log each run. Exits with an error if the latest run failed."""
    logs_df = run_end_to_end(
        _get_response_source(spark, args),
        Warehouse.create(spark, args.warehouse),
        args.work,
        utc_now(),
    )
    outcomes_df = run_outcomes(logs_df).orderBy(F.desc("run_id"))
    _show_tables(args, runs=outcomes_df)
    if (latest_run := outcomes_df.first()) and latest_run.status != "success":
        raise SystemExit(f"{latest_run.run_id} failed at {latest_run.failed_stage}.")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Continuously ingest raw files as they arrive in a directory."""
    stream_ingest(
        Warehouse.create(spark, args.warehouse), args.input, args.every, "*.json"
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream committed warehouse facts into an incrementally updated table or feed."""
    warehouse = Warehouse(spark, args.warehouse)
    job, columns = _FACT_STREAMS[args.job]
    lookup_dfs = [warehouse.cities()] if job is feeds.stream_severe_alerts else []
    job(
        stream_facts(warehouse, columns, args.output),
        *lookup_dfs,
        args.output,
        args.every,
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Write and show the dashboard for the latest run logs."""
    logs_df = (
        read_run_logs(spark, args.input)
        if args.work_folder
        else _read_input_files(spark, args, "*.json")
    )
    _show_tables(args, **run_monitor(logs_df, args.output))


def _check_logs(spark: SparkSession, args: Namespace) -> None:
    """Copy the run logs that are not valid JSON into a quarantine table."""
    result = quarantine_logs(_read_input_files(spark, args, "*.json"), args.output)
    _show_tables(
        args, counts=result.counts, quarantine=result.quarantine.drop("content")
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over weather_fact, city_dimension and load_history."""
    _show_tables(args, result=adhoc_sql_query(spark, args.data, args.statement))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_tables(
            args,
            **{
                args.name: (
                    result_df.orderBy("place")
                    if result_df.columns[0] == "place"
                    else result_df
                )
            },
        )


def _add_response_source_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--cities", help="text file of city names to fetch now, one per line"
    )
    group.add_argument("--responses", help="Parquet table of recorded replies")
    parser.add_argument(
        "--service-url",
        help=f"the current-weather endpoint; the key comes from {API_KEY_VARIABLE}",
    )
    parser.add_argument(
        "--calls-per-second",
        type=float,
        default=1,
        help="over all executors (default: 1)",
    )


def _add_file_selection_args(
    parser: argparse.ArgumentParser, **extra_flags: str
) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--file", help="take only the file with this name")
    group.add_argument(
        "--newest", action="store_true", help="take only the file modified last"
    )
    for name, help_text in extra_flags.items():
        group.add_argument(f"--{name}", action="store_true", help=help_text)


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--every",
        default=DEFAULT_INTERVAL,
        help=f"the interval (default: {DEFAULT_INTERVAL})",
    )
    group.add_argument(
        "--drain",
        dest="every",
        action="store_const",
        const=None,
        help="stop once up to date",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand's ``action`` takes the session and the parsed arguments."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *dir_args: str, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **parser_kwargs
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print of each table"
        )
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        return subparser

    init_parser = add_command("init", _init, "warehouse")
    init_parser.add_argument(
        "--history",
        help="data folder whose warehouse tables are adopted where they lie",
    )

    _add_response_source_args(add_command("extract", _extract, "landing"))
    _add_file_selection_args(
        add_command("transform", _transform, "input", "output"),
        extracted="the input comes from 'extract'",
    )

    load_parser = add_command("load", _load, "input", "warehouse")
    _add_file_selection_args(
        load_parser,
        resume="skip the files that are loaded, also according to adopted history, and retry refused ones",
        transformed="read the Parquet copy that 'transform' wrote, and retry refused batches",
    )
    add_command("recover", _recover, "input", "output")
    add_command("compact", _compact, "warehouse")

    add_command("analytics", _analytics, "data", "output")
    _add_response_source_args(add_command("run", _run, "work", "warehouse"))

    _add_trigger_args(add_command("ingest", _ingest, "input", "warehouse"))
    follow_parser = add_command("follow", _follow, "warehouse", "output")
    follow_parser.add_argument(
        "--job",
        choices=_FACT_STREAMS,
        default="kpis",
        help="what to keep current (default: kpis)",
    )
    _add_trigger_args(follow_parser)

    monitor_parser = add_command("monitor", _monitor, "input", "output")
    monitor_parser.add_argument(
        "--work-folder",
        action="store_true",
        help="the input is the work folder of 'run'",
    )
    add_command("check-logs", _check_logs, "input", "output")

    sql_parser = add_command("sql", _sql, "data")
    sql_parser.add_argument(
        "statement",
        nargs="?",
        default=STRONG_WIND_CITIES_SQL,
        help="default: cities with strong wind",
    )

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in queries.items()
    )
    query_parser = add_command(
        "query",
        _report,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "data", help="a warehouse, or a folder with a <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.action(get_session(), args)
