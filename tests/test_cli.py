"""End-to-end CLI tests, from an empty workspace to a forecast."""

from pathlib import Path

import pytest

from airshed.cli import main
from airshed.models.registry import ModelRegistry
from tests.support import values


@pytest.fixture
def run(spark, workspace, monkeypatch):
    monkeypatch.setattr("airshed.cli.build_session", lambda: spark)
    return lambda command: main([*command.split(), "--workspace", workspace.path])


def test_pipeline_runs_end_to_end(run, workspace, small_tables):
    assert run(f"ingest --data {small_tables}") == 0
    assert run(f"history --data {small_tables} --months 2") == 0
    assert run("merge") == 0
    for _ in range(2):
        assert run(f"train --learners ridge --csv {workspace.path}/absent.csv") == 0
    assert values(ModelRegistry(workspace).entries(), "model", "version") == ["ridge"]
    assert run("forecast --report-date 2025-03-01") == 0
    report, *_ = Path(workspace.output("forecast_20250301").path).glob("*/*.csv")
    assert report.read_text().startswith(
        "City,Date,Time,EPA AQI,Status,Health Advisory\n"
    )
    assert run("evaluate --model unknown") == 1


def test_validation_requires_series_longer_than_horizon(run, workspace, small_tables):
    assert run(f"ingest --data {small_tables}") == 0
    assert run("validate") == 1
    assert run(f"load --data {small_tables}") == 0
    assert run("validate") == 0
    assert (
        values(workspace.read_report("skill_ahead"), "method", "horizon", "method")
        == ["last_value", "model"] * 2
    )
    assert run("forecast-cities") == 1
    assert run("train-cities") == 0
    assert set(values(workspace.read_report("city_models"), "kind", "model")) == {
        "linear"
    }
    assert run("forecast-cities") == 0
    assert "model" in values(workspace.read_report("city_forecasts"), "method")


def test_query_result_is_published_under_query_name(run, workspace, small_tables):
    assert run(f"query dataset_summary --data {small_tables}") == 0
    assert not workspace.read_report("dataset_summary").isEmpty()


@pytest.mark.parametrize(
    "command",
    ["ingest --data /no/such/folder", "merge", "train", "dashboard", "show nothing"],
)
def test_failed_job_exits_with_status_one(run, command):
    assert run(command) == 1


def test_jobs_respect_table_and_time_range_options(
    run, workspace, small_tables, periods_read
):
    assert run(f"load --data {small_tables} --table archive --version 2") == 0
    assert run(f"backfill --data {small_tables} --table feeds") == 0
    backfill_count = workspace.existing_table("feeds").read().count()
    assert run(f"ingest --data {small_tables} --table feeds") == 0
    assert workspace.existing_table("feeds").read().count() > backfill_count > 0
    assert [
        run("show observations"),
        run("train --table archive"),
        run("show archive --version 2"),
    ] == [1, 1, 0]

    periods_read.clear()
    options = "--table archive --version 2 --start 2025-02-06 --end 2025-02-19T12:00"
    assert run(f"train --learners ridge --name february {options}") == 0
    assert periods_read["archive"] == {"2025-02-06", "2025-02-13"}
    assert ModelRegistry(workspace).fetch("february")["training_days"] == 13
    assert run("train --table archive --version 2 --start 2090-01-01") == 1
