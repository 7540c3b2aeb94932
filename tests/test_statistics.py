"""Tests for correlations, distributions and scoring, using small exact cases and brute-force references."""

import math

import numpy as np
import pytest

from airshed.operators import correlation, distribution, scoring
from airshed.operators.observations import build_real_series
from airshed.plans import statistics
from airshed.plans.views_sql import REAL_ROWS
from airshed.schema import MEASURES, POLLUTANTS
from airshed.session import create_small_df
from tests.support import (
    at,
    to_pandas_frame,
    hourly,
    readings,
    records,
    run_sql,
    table,
    values,
)


def assert_within_rank_error(row, sample):
    for quantile, column in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        assert (sample < row[column]).sum() <= (quantile + 0.001) * len(sample) + 1
        assert (sample <= row[column]).sum() >= (quantile - 0.001) * len(sample) - 1
    assert row["n"] == len(sample)
    assert sample.min() <= row["q1"] <= row["median"] <= row["q3"] <= sample.max()


def test_approx_area_quartiles_are_within_rank_error(spark, medium_tables):
    sql = f"SELECT r.*, coalesce(country, 'unknown') AS area FROM ({REAL_ROWS}) r LEFT JOIN sites USING (city)"
    real_pdf = to_pandas_frame(run_sql(sql, medium_tables))
    areas = {"all": real_pdf, **dict(list(real_pdf.groupby("area")))}
    samples = {
        (area, m): pdf[m].dropna()
        for area, pdf in areas.items()
        for m in MEASURES
        if pdf[m].count()
    }
    result = records(statistics.approx_quartiles(spark, medium_tables))
    assert len(result) == len(samples)
    for row in result:
        sample = samples[row["area"], row["measure"]]
        assert_within_rank_error(row, sample)
        assert (row["min"], row["max"]) == (sample.min(), sample.max())


def test_approx_box_stats_are_exact_given_their_quartiles(spark, medium_tables):
    by_city = to_pandas_frame(run_sql(REAL_ROWS, medium_tables)).groupby("city")
    samples = {
        (city, p): pdf[p].dropna()
        for city, pdf in by_city
        for p in POLLUTANTS
        if pdf[p].count()
    }
    result = records(statistics.approx_box_stats(spark, medium_tables))
    assert len(result) == len(samples)
    for row in result:
        sample = samples[row["city"], row["pollutant"]]
        fence_offset = 1.5 * (row["q3"] - row["q1"])
        inliers = sample[
            sample.between(row["q1"] - fence_offset, row["q3"] + fence_offset)
        ]
        assert_within_rank_error(row, sample)
        assert (row["whisker_low"], row["whisker_high"]) == (
            inliers.min(),
            inliers.max(),
        )
        assert row["n_outliers"] == len(sample) - len(inliers)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    df = spark.range(0, 1_000, numPartitions=4).selectExpr(
        "1e9 + id AS rising",
        "-3D * id AS falling",
        "1015.1D AS stuck",
        "if(id < 500, 7.1D, id) AS late",
        "if(id < 500, double(id), NULL) AS early",
        "double(NULL) AS absent",
    )
    matrix = records(correlation.correlation_matrix(df, by=(), columns=df.columns))
    pairs = {
        (row["measure_a"], row["measure_b"]): (row["n_pairs"], row["correlation"])
        for row in matrix
    }
    assert len(matrix) == len(pairs) == 36
    assert pairs["rising", "rising"] == (1_000, 1)
    assert (
        pairs["rising", "falling"]
        == pairs["falling", "rising"]
        == (1_000, pytest.approx(-1, abs=1e-9))
    )
    assert pairs["stuck", "stuck"] == pairs["stuck", "rising"] == (1_000, None)
    assert pairs["late", "early"] == (500, None)
    assert pairs["absent", "rising"] == (0, None)


def test_pair_generation_uses_whole_stage_codegen(spark, capsys):
    df = spark.range(10).selectExpr(
        *(f"double(id % {2 + i}) AS {name}" for i, name in enumerate(MEASURES))
    )
    matrix_df = correlation.correlation_matrix(df, by=())
    assert len(matrix_df.collect()) == len(MEASURES) ** 2
    matrix_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    (generate_node,) = (
        line
        for line in final_plan.splitlines()
        if "Generate" in line and "place_a" in line
    )
    assert "*(" in generate_node


def test_histograms_include_max_in_last_bin_and_widen_constant_range(spark):
    bins_df = distribution.compute_histograms(
        build_real_series(readings(spark, hourly([1.0, 2.0, 5.0]))),
        ["aqi", "co"],
        bins=4,
    )
    assert values(bins_df.where("measure = 'aqi'"), "n", "bin") == [1, 1, 0, 1]
    constant_bins = records(bins_df.where("measure = 'co'"), "bin")
    assert [(row["bin_start"], row["n"]) for row in constant_bins] == [
        (1.5, 0),
        (1.75, 0),
        (2, 3),
        (2.25, 0),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    readings_df = readings(
        spark, hourly([0.25, 0.5, 2.0, 2.0, 2.5, 3.0, 3.0, 4.5, 5.0])
    )
    (stats,) = records(distribution.box_stats(build_real_series(readings_df), ["aqi"]))
    assert tuple(stats.values())[2:] == (9, 2, 2.5, 3, 0.5, 4.5, 1, 1)


def test_metrics_handle_zero_and_constant_labels(spark):
    scores_by_model = {
        "exact": [(3.1, 3.1), (3.1, 3.1)],
        "mixed": [(0.0, 1.0), (2.0, 2.0), (4.0, 2.0), (None, 1.0), (1.0, math.nan)],
        "off": [(2.0, 3.0)],
        "unusable": [(1.0, math.nan)],
    }
    rows = [
        {
            "run_id": 1,
            "model": model,
            "city": "a",
            "timestamp": at(hour),
            "actual": actual,
            "predicted": predicted,
        }
        for model, pairs in scores_by_model.items()
        for hour, (actual, predicted) in enumerate(pairs)
    ]
    metrics_df = scoring.compute_regression_metrics(
        scoring.filter_valid_scores(table(spark, "holdout_scores", rows * 2)), ["model"]
    )
    assert [tuple(row.values()) for row in records(metrics_df, "model")] == [
        ("exact", 2, 0, 0, 1, 0),
        ("mixed", 3, 1.291, 1, 0.375, 50),
        ("off", 1, 1, 1, 0, 50),
    ]


def test_promotion_requires_strict_improvement(spark):
    errors = [0.5, 0.5, 0.7, 0.4, 0.45]
    runs = [
        {"run_id": i, "name": "n", "model": "m", "trained_at": at(i // 2), "rmse": e}
        for i, e in enumerate(errors)
    ]
    schema = (
        "run_id bigint, name string, model string, trained_at timestamp, rmse double"
    )
    decisions = to_pandas_frame(
        scoring.compute_promotions(create_small_df(spark, runs, schema))
    ).sort_values("run_id")
    assert list(decisions["serving_run_id"]) == [0, 0, 0, 3, 3]
    np.testing.assert_array_equal(
        decisions["previous_best_rmse"], [np.nan, 0.5, 0.5, 0.5, 0.4]
    )
