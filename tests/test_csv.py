"""Tests for CSV reads and writes. All malformed lines are synthetic."""

from pathlib import Path

import pytest

from airshed.errors import NotFound
from airshed.session import create_small_df
from airshed.sources.folders import get_current_revision, publish
from tests.support import at, records, table, values

SCHEMA = "city string, timestamp timestamp, aqi double"


def lines(spark, *files):
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, content in enumerate(files)
        for line_no, line in enumerate(content, start=1)
        if line is not None
    ]
    return table(spark, "history_lines", rows)


def test_export_round_trips_losslessly_in_timestamp_order(spark, workspace):
    cities = [
        " outer ",
        'a "b", c',
        "back\\slash\\",
        "Цена 🟢",
        "two\nlines",
        "#hash",
        "null",
        "",
    ]
    aqi_values = [0.1 + 0.2, None, 1e-300, -0.0, 1 / 3, 1e22, 2.0, float("inf")]
    input_rows = [
        {"city": city, "timestamp": at(-hour).replace(microsecond=hour), "aqi": aqi}
        for hour, (city, aqi) in enumerate(zip(cities, aqi_values))
    ]
    round_trip_df = workspace.export_csv(
        "export", create_small_df(spark, input_rows, SCHEMA)
    )
    assert records(round_trip_df, "timestamp") == input_rows[::-1]
    files = sorted(
        Path(get_current_revision(workspace.output("export")).path).glob("*.csv")
    )
    assert all(file.read_text().startswith("city,timestamp,aqi\n") for file in files)
    assert (
        files[-1]
        .read_text()
        .endswith(" outer ,2025-01-06 00:00:00.000000+00:00,0.30000000000000004\n")
    )


def test_export_is_replaced_only_by_successful_rerun(spark, workspace):
    def fail_during_write(path):
        Path(path).mkdir()
        raise OSError("disk full")

    with pytest.raises(NotFound):
        workspace.read_export("export", SCHEMA)
    for aqi in (1.0, 2.0):
        workspace.export_csv(
            "export",
            create_small_df(
                spark, [{"city": "a", "timestamp": at(0), "aqi": aqi}], SCHEMA
            ),
        )
    with pytest.raises(OSError, match="disk full"):
        publish(workspace.output("export"), fail_during_write)
    assert values(workspace.read_export("export", SCHEMA), "aqi") == [2]
    assert [Path(path).name for path in workspace.superseded()] == ["revision-00000001"]
