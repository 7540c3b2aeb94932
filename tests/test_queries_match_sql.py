"""Tests that queries with a SQL equivalent match DuckDB's results on the same tables."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest
from airshed.plans.catalog import QUERIES
from airshed.schema import INPUT_SCHEMAS
from tests.support import assert_same_rows, run_sql, table


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "name",
    [
        "design_matrix",
        "serving_features",
        "time_order",
        "describe_measures",
        "measure_histograms",
        "outlier_readings",
        "corr_matrix",
    ],
)
def test_segmenting_long_series_preserves_results(
    spark, small_tables, long_series_from, name
):
    long_series_from(20)
    assert_same_rows(
        QUERIES[name](spark, small_tables),
        run_sql(get_reference_sql(name), small_tables),
    )


@pytest.mark.parametrize("name", ["promote_if_better", "model_registry"])
def test_segmenting_long_run_histories_preserves_results(
    spark, medium_tables, long_series_from, name
):
    long_series_from(2)
    assert_same_rows(
        QUERIES[name](spark, medium_tables),
        run_sql(get_reference_sql(name), medium_tables),
    )


@pytest.mark.parametrize(
    "name",
    [
        "exploration_report",
        "standard_scale",
        "hourly_ingest",
        "stream_trailing_kpis",
        "collection_outages",
    ],
)
def test_queries_handle_empty_tables(spark, tmp_path, name):
    for input_name in INPUT_SCHEMAS:
        pq.write_table(
            table(spark, input_name, []).toArrow(), tmp_path / f"{input_name}.parquet"
        )
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)),
        run_sql(get_reference_sql(name), str(tmp_path)),
    )
