"""Integration tests that chain CLI commands, feeding the output of one into the next."""

from __future__ import annotations

import json

import pytest

from skyledger.cli import API_KEY_VARIABLE, main
from tests.awkward import to_csv_text
from tests.support import reading, make_responses_df, tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout with spaces removed."""
    make_responses_df(
        spark, run_1=[reading(), 404, reading(id=2, name="Birch")]
    ).write.parquet(f"{tmp_path}/replies")

    def run_command(command_line: str, *extra_args: str) -> str:
        main([*command_line.replace("@", f"{tmp_path}/").split(), *extra_args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_runs_pipeline_stage_by_stage(spark, tmp_path, run):
    assert "|run_1|3|2|" in run("extract @landing --responses @replies")
    assert "|run_1|2|2|2|48|" in run("transform @landing @processed --extracted")
    assert "|2|run_1|success|" in run("load @processed @warehouse --transformed")
    assert "run_1" not in run("load @processed @warehouse --transformed")
    assert "|TotalCities|2|" in run("analytics @warehouse @reports")
    assert "|Warm|2|" in run(
        "sql @warehouse", "SELECT temp_category, count(*) FROM weather_fact GROUP BY 1"
    )
    run("query country_averages @warehouse --output @result")
    assert tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, "XA", 2, 20.0, 50.0)
    ]
    for job, expected_count in {
        "kpis": 1,
        "conditions": 2,
        "hourly": 1,
        "observations": 2,
        "alerts": 0,
    }.items():
        run(f"follow @warehouse @{job} --job {job} --drain")
        assert spark.read.parquet(f"{tmp_path}/{job}/table").count() == expected_count


def test_monitor_reports_successful_end_to_end_run(run):
    assert "|run_1|success|" in run("run @work @warehouse --responses @replies")
    assert "|run_1|[OK]SUCCESS|" in run("monitor @work @monitor --work-folder")


def test_failed_run_exits_with_error(spark, tmp_path, run):
    make_responses_df(spark, run_2=[429]).write.parquet(f"{tmp_path}/refusals")
    with pytest.raises(SystemExit, match="run_2 failed at extraction"):
        run("run @work @warehouse --responses @refusals")


def test_ingests_and_loads_collector_files(tmp_path, run, awkward_dir):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "raw.json").write_text(json.dumps([reading()]))
    (tmp_path / "in" / "clean.csv").write_text(
        to_csv_text([{"city_id": 2, "city_name": "Birch"}])
    )

    assert "city_dimension:city_id,city_name" in run(
        f"init @warehouse --history {awkward_dir}"
    )
    run("ingest @in @warehouse --drain")
    assert "|1|clean.csv|success|" in run("load @in @warehouse --newest")
    assert "|clean.csv|success|1|" in run("load @in @warehouse --resume")
    assert "|902|16|42|" in run("query warehouse_statistics @warehouse")
    assert "|1|0|" in run("check-logs @in @checked")
    assert "|run_0" in run(f"check-logs {awkward_dir}/run_logs.parquet @checked")


def test_extract_requires_api_key(run, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        run(
            "extract @landing --cities @cities.txt --service-url https://weather.invalid"
        )
