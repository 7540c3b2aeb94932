"""Helpers for building small test inputs and comparing tables. All test locations and values are synthetic."""

from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.schema import INPUT_SCHEMAS, MEASURES
from airshed.session import create_small_df

START = datetime(2025, 1, 6, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START``, a Monday at midnight UTC."""
    return START + timedelta(hours=hours)


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return create_small_df(spark, rows, INPUT_SCHEMAS[name])


def build_readings(rows: list[dict], first_id: int = 1) -> list[dict]:
    """Build full reading records in ingestion order. Each row provides ``hour`` and any overrides of the defaults."""
    defaults = {"city": "Alpha", **dict.fromkeys(MEASURES, 2.0), "ingested_at": START}
    return [
        {**defaults, "reading_id": reading_id, "timestamp": at(row["hour"]), **row}
        for reading_id, row in enumerate(rows, start=first_id)
    ]


def readings(spark, rows: list[dict], first_id: int = 1) -> DataFrame:
    return table(spark, "readings", build_readings(rows, first_id))


def hourly(
    aqi_values: list[float | None], city: str = "Alpha", start: int = 0
) -> list[dict]:
    """Build one row per AQI value at hourly intervals."""
    return [
        {"city": city, "hour": hour, "aqi": value}
        for hour, value in enumerate(aqi_values, start)
    ]


def records(rows: DataFrame, *order_by: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the ``order_by`` columns."""
    return sorted(
        rows.toArrow().to_pylist(), key=lambda row: [row[column] for column in order_by]
    )


def values(rows: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns (``timestamp`` by default)."""
    return [row[column] for row in records(rows, *(order_by or ("timestamp",)))]


def to_pandas_frame(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame, normalizing timezone-aware timestamps to UTC with microsecond precision."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    pdf = rows.to_pandas() if isinstance(rows, pa.Table) else rows.copy()
    for column in pdf.select_dtypes("datetimetz"):
        pdf[column] = pdf[column].dt.tz_convert("UTC").dt.as_unit("us")
    return pdf


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Floats may differ by ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
        for name, column in zip(actual.column_names, actual.columns):
            assert not (
                pa.types.is_floating(column.type)
                and True in column.is_nan().to_pylist()
            ), f"NaN in {name}"
    actual, expected = to_pandas_frame(actual), to_pandas_frame(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = list(actual.select_dtypes("float"))
    sort_cols = [
        column for column in actual.columns if column not in float_cols
    ] + float_cols
    actual, expected = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns=float_cols),
        expected.drop(columns=float_cols),
        check_dtype=False,
    )
    for column in float_cols:
        np.testing.assert_allclose(
            actual[column],
            expected[column].astype(float),
            tolerance,
            tolerance,
            err_msg=column,
        )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def raise_plan(rows):
    """Stub a Spark action by raising an error that contains the DataFrame's optimized logical plan."""
    raise RuntimeError(rows._jdf.queryExecution().optimizedPlan().toString())
