"""Publish the dashboard's tables and CSV exports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from airshed.errors import NoDataError
from airshed.models import explain, forecast
from airshed.models.bundle import Model, SavedModels
from airshed.operators import correlation, distribution, profile
from airshed.operators.features import (
    SEED_COLUMNS,
    to_forecast_seeds,
    build_forecast_seeds,
    get_last_known_features,
)
from airshed.operators.joins import broadcast_or_salted_join
from airshed.operators.observations import real_rows
from airshed.operators.series import Series
from airshed.operators.status import (
    WEEK_ROWS,
    get_last_week,
    compute_status_from_week,
    add_health_advice,
)
from airshed.schema import KEY
from airshed.session import get_first_record, materialize, run_concurrently
from airshed.sources.folders import staged
from airshed.workspace import Workspace

HISTOGRAM_BINS = 50
RECENT_ROWS = 100
SUMMARY_STEPS = (24, 48, 72)


def export_forecast(
    workspace: Workspace, presented: DataFrame, report_date: date
) -> DataFrame:
    """Export a display-ready forecast as the CSV report ``forecast_<date>`` and read it back."""
    name = f"forecast_{report_date:%Y%m%d}"
    return workspace.export_csv(
        name, materialize(forecast.report(presented)), order=["City", "Date", "Time"]
    )


def refresh_dashboard(
    workspace: Workspace, observations_df: DataFrame, saved_models: SavedModels | None
) -> DataFrame:
    """Publish all dashboard tables and return one summary row per city.

    Forecasts use the best saved model, falling back to the diurnal baseline if there is none.
    """
    if "data_source" not in observations_df.columns:
        observations_df = observations_df.withColumn(
            "data_source", lit(None).cast("string")
        )
    with staged(real_rows(observations_df)) as df:
        return _refresh_tables(workspace, df, saved_models)


def _refresh_tables(
    workspace: Workspace, df: DataFrame, saved_models: SavedModels | None
) -> DataFrame:
    series = Series.of(df)
    # Most tables only need each city's last week, so materialize it once and reuse it.
    week_df = materialize(_get_last_week_rows(df, series))
    latest_df = week_df.filter("recency = 1")
    latest_timestamp = get_first_record(
        latest_df.agg(F.max("timestamp").alias("newest"))
    )["newest"]
    if latest_timestamp is None:
        raise NoDataError("there are no real observations to show")

    model = (
        None
        if saved_models is None or saved_models.bundles.isEmpty()
        else saved_models.load()
    )
    steps_df = (
        forecast.model_forecast(_build_seeds(df, week_df), [model])
        if model
        else forecast.baseline_forecast(latest_df)
    )
    status_df, forecast_df = run_concurrently(
        workspace.spark,
        [
            partial(materialize, compute_status_from_week(week_df)),
            partial(materialize, forecast.presented(steps_df)),
        ],
    )
    reports = {
        "dashboard_status": add_health_advice(status_df),
        "dashboard_recent": week_df.filter(col("recency") <= RECENT_ROWS).select(
            "recency", *df.columns
        ),
        "dashboard_forecast": forecast_df,
        "dashboard_timeline": forecast.timeline(Series(week_df), forecast_df),
        "dashboard_by_hour": profile.profile_by_hour(df),
        "dashboard_by_weekday": profile.profile_by_weekday(df),
        "dashboard_by_month": profile.profile_by_month(df),
        "dashboard_correlations": correlation.pollutant_ranking(df),
        "dashboard_histogram": distribution.compute_histograms(
            series, ["aqi"], HISTOGRAM_BINS
        ),
    }
    if model:
        reports["dashboard_top_features"] = _get_top_features(
            Series(week_df), saved_models, model
        )
    run_concurrently(
        workspace.spark,
        [
            partial(workspace.write_reports, reports),
            partial(export_forecast, workspace, forecast_df, latest_timestamp.date()),
            partial(workspace.export_csv, "dashboard_data", df),
        ],
    )
    return _build_city_summary(status_df, latest_df, forecast_df, model)


def _get_last_week_rows(df: DataFrame, series: Series) -> DataFrame:
    """Run :func:`get_last_week` on the keys first, so full rows are only shuffled for each city's last week."""
    week_bounds_df = materialize(
        get_last_week(series)
        .groupBy("city", "n_rows", "first_at")
        .agg(F.min("timestamp").alias("_since"))
    )
    joined_df = broadcast_or_salted_join(
        df, week_bounds_df, week_bounds_df.count(), ["city"], ["timestamp"]
    )
    recent_df = joined_df.filter("timestamp >= _since").select(
        *df.columns, "n_rows", "first_at"
    )
    return Series(recent_df).newest(WEEK_ROWS).rows()


def _build_seeds(df: DataFrame, week_df: DataFrame) -> DataFrame:
    """Like :func:`build_forecast_seeds`, but use a city's full history only if a feature is missing from its last week."""
    row_counts_df = week_df.filter("recency = 1").select("city", "n_rows")
    last_known_df = materialize(
        get_last_known_features(Series(week_df))
        .drop("n_rows")
        .join(row_counts_df, "city")
    )
    is_complete = f"n_rows <= {WEEK_ROWS} OR {' AND '.join(f'{column} IS NOT NULL' for column in SEED_COLUMNS)}"
    seeds_df = to_forecast_seeds(last_known_df.filter(is_complete))
    incomplete_df = last_known_df.filter(f"NOT ({is_complete})").select("city")
    if n_incomplete := incomplete_df.count():
        history_df = broadcast_or_salted_join(
            df, incomplete_df, n_incomplete, ["city"], ["timestamp"], "left_semi"
        )
        seeds_df = seeds_df.unionByName(build_forecast_seeds(Series.of(history_df)))
    return seeds_df


def _get_top_features(
    series: Series, saved_models: SavedModels, model: Model
) -> DataFrame:
    """Return each city's top features. Models without attributions use global importances, with a null city."""
    if not model.is_attributable:
        ranking_df = explain.get_top_importances(
            saved_models.named(model.name), explain.TOP_ATTRIBUTIONS
        )
        return ranking_df.selectExpr(
            "string(NULL) AS city", "feature", "importance", "rank", "'gain' AS basis"
        )
    ranking_df = explain.rank_attributions(explain.build_recent_features(series), model)
    return ranking_df.selectExpr(
        "city", "feature", "importance", "rank", "'attribution' AS basis"
    )


def _build_city_summary(
    status_df: DataFrame,
    latest_df: DataFrame,
    forecast_df: DataFrame,
    model: Model | None,
) -> DataFrame:
    horizons_df = forecast_df.groupBy("city").agg(
        *(
            expr(f"max(if(step = {step}, aqi, NULL)) AS aqi_in_{step}h")
            for step in SUMMARY_STEPS
        )
    )
    summary_df = status_df.join(latest_df.select("city", "data_source"), "city").join(
        horizons_df, "city"
    )
    return summary_df.select(
        *(
            *KEY,
            "aqi",
            "data_source",
            "epa_aqi",
            "category",
            "alert",
            "n_rows",
            "duration_days",
        ),
        lit(model.name if model else None).cast("string").alias("model"),
        *(f"aqi_in_{step}h" for step in SUMMARY_STEPS),
    )
