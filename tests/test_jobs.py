"""Tests for batch job persistence, reporting and idempotency."""

import random

import pytest

from airshed.errors import NoDataError, NotFound
from airshed.jobs import dashboard
from airshed.jobs.features import refresh_features
from airshed.models import learners
from airshed.models.registry import WINNER_SCHEMA, ModelRegistry
from airshed.operators.features import serving_features
from airshed.operators.observations import deduplicate_readings, build_real_series
from airshed.plans.datasets_sql import HISTORY_BUILD, WEATHER_BACKFILL
from airshed.session import create_small_df
from airshed.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, at, readings, records, values


def stop(*_):
    raise OSError("stopped")


def test_feature_refresh_matches_full_rebuild_after_late_updated_and_invalidated_readings(
    spark, workspace, monkeypatch
):
    rng = random.Random(5)

    def build_reading(city, hour, **overrides):
        measures = {
            name: rng.choice([None, None, rng.uniform(1, 5)])
            for name in ("pm2_5", "co")
        }
        return {
            "city": city,
            "hour": hour,
            "aqi": rng.uniform(1, 5),
            "pm10": rng.uniform(1, 9),
            **measures,
            **overrides,
        }

    first_batch = [
        build_reading(city, hour)
        for city in ("late", "gone", "idle")
        for hour in range(0, 400, 10)
    ]
    first_batch += [
        build_reading(
            "outage", hour, **({} if hour < 8 else {"pm10": None, "so2": None})
        )
        for hour in range(40)
    ]
    second_batch = [
        build_reading("late", 205),
        build_reading("late", 300, aqi=None),
        build_reading("outage", 40, pm10=None, so2=None),
    ]
    second_batch += [
        build_reading("new", 1),
        *(build_reading("gone", hour, aqi=0.0) for hour in range(0, 400, 10)),
    ]
    incremental_df = readings(spark, second_batch, first_id=1_000).union(
        readings(spark, [build_reading("late", 390)], first_id=-1)
    )

    refresh_features(workspace, readings(spark, first_batch))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "overwrite_periods", stop)
        with pytest.raises(OSError, match="stopped"):
            refresh_features(workspace, incremental_df)
    table = refresh_features(workspace, incremental_df)
    assert_same_rows(
        table.read(),
        serving_features(
            build_real_series(readings(spark, first_batch).union(incremental_df))
        ).rows(),
    )


def test_refresh_does_not_rewrite_partitions_before_changed_rows(spark, workspace):
    table = refresh_features(
        workspace, readings(spark, [{"hour": hour} for hour in range(0, 1_000, 10)])
    )
    original_files = table.read(end=at(700)).inputFiles()
    refresh_features(
        workspace, readings(spark, [{"hour": 995, "aqi": 5.0}], first_id=1_000)
    )
    assert set(table.read(end=at(700)).inputFiles()) == set(original_files)
    assert values(table.read(start=at(990)), "aqi_rolling_mean_6") == [2, 2.5]


def test_registry_increments_versions_and_skips_registered_runs(spark, workspace):
    def build_best_models_df(*run_ids):
        defaults = {"name": "n", "model": "m", "duration_days": 9}
        return create_small_df(
            spark,
            [defaults | {"run_id": i, "trained_at": at(-i)} for i in run_ids],
            WINNER_SCHEMA,
        )

    registry = ModelRegistry(workspace)
    registry.register(build_best_models_df(1, 2))
    registry.register(build_best_models_df(2, 3))
    assert values(registry.entries(), "run_id", "version") == [2, 1, 3]
    assert (registry.fetch("n")["version"], registry.fetch("n", 2)["run_id"]) == (3, 1)
    for missing_key in [("n", 4), ("other",)]:
        with pytest.raises(NotFound):
            registry.fetch(*missing_key)


def test_dashboard_falls_back_to_daily_cycle_without_model(spark, workspace):
    readings_df = readings(spark, [{"hour": 5, "aqi": 3.0}])
    with pytest.raises(NoDataError):
        dashboard.refresh_dashboard(workspace, readings_df.filter("aqi = 0"), None)
    (summary,) = records(dashboard.refresh_dashboard(workspace, readings_df, None))
    assert (summary["model"], summary["aqi_in_24h"]) == (None, 3)
    assert values(workspace.read_report("dashboard_forecast"), "aqi")[:4] == [
        3,
        3.04,
        3.11,
        3.22,
    ]
    assert workspace.read_report("dashboard_histogram").count() == 50
    assert values(workspace.read_report("dashboard_recent"), "recency") == [1]
    assert values(workspace.read_report("dashboard_status"), "color") == ["#ff7e00"]
