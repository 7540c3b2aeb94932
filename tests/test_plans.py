"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from airshed.operators.features import (
    WindowFeatureSpec,
    forward_fill,
    add_window_features,
)
from airshed.plans.catalog import QUERIES
from airshed.plans.views import load_all_series
from airshed.session import materialize


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name):
        QUERIES[name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    """Return the operator names in a formatted plan, bottom-up from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "design_matrix",
        "serving_features",
        "hourly_resample",
        "measure_histograms",
        "box_stats",
    ],
)
def test_short_series_use_one_shuffle_and_no_python_udfs(plan_of, name):
    plan_nodes = operators(plan_of(name))
    assert plan_nodes.count("Exchange") == 1
    assert not any("Python" in node or "Arrow" in node for node in plan_nodes)


def test_duplicate_keys_are_dropped_before_shuffle(plan_of):
    plan_nodes = operators(plan_of("observation_features"))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_log_compaction_uses_one_scan_without_sort_or_join(plan_of):
    plan_nodes = operators(plan_of("upsert_keep_last"))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, 2)
    assert not any("Sort" in node or "Join" in node for node in plan_nodes)


@pytest.mark.parametrize("name", ["lag_features", "fill_chain"])
def test_long_series_are_partitioned_by_segment(plan_of, long_series_from, name):
    long_series_from(100)
    plan = plan_of(name)
    assert re.search(r"hashpartitioning\(city#\d+, _segment#\d+", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_segmented_design_matrix_scans_readings_once_each_for_short_and_long_series(
    spark, plan_of, long_series_from, monkeypatch
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    long_series_from(100)
    monkeypatch.setattr("airshed.operators.series.materialize", explain_and_materialize)
    assert (
        len(
            re.findall(r"^\(\d+\) Scan parquet", plan_of("design_matrix"), re.MULTILINE)
        )
        == 2
    )


def test_long_series_plan_does_not_grow_with_chained_transforms(
    spark, small_tables, long_series_from, capsys
):
    long_series_from(100)
    series = load_all_series(spark, small_tables)
    plan_sizes = []
    for lag in (1, 2, 3):
        series = forward_fill(
            add_window_features(series, WindowFeatureSpec(["aqi"], lags=[lag])), ["aqi"]
        )
        series.long.explain("formatted")
        plan_sizes.append(len(operators(capsys.readouterr().out)))
    assert max(plan_sizes) == plan_sizes[0]


@pytest.mark.parametrize("name", ["patch_latest_row", "measurement_filter"])
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, capsys, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    QUERIES[name](session, small_tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
