"""Prediction error metrics and model selection. Score inputs have ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from airshed.operators.distribution import HISTOGRAM_BINS, count_bins
from airshed.operators.joins import salted_join
from airshed.operators.keyed import top_n_per_group
from airshed.operators.series import Series, last_non_null, min_preceding
from airshed.schema import KEY

RUN_MODEL_KEY = ("run_id", "model")
METRICS = ("rmse", "mae", "r2", "mape")
METRIC_DECIMALS = 4


def residual() -> Column:
    """Return actual minus predicted, which is positive when the model underpredicts."""
    return col("actual") - col("predicted")


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg(error * error))


def filter_valid_scores(holdout_scores: DataFrame) -> DataFrame:
    """Drop holdout rows whose label or prediction is null or NaN, then deduplicate."""
    return holdout_scores.dropna(subset=["actual", "predicted"]).dropDuplicates(
        [*RUN_MODEL_KEY, *KEY]
    )


def compute_regression_metrics(
    scores: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute row count, RMSE, MAE, R-squared and MAPE per group, to 4 decimals, followed by ``extra_aggs``.

    MAPE is a percentage and uses a denominator of 1 where the label is 0. For a constant label, R-squared
    is 1 if every prediction is exact and 0 otherwise.
    """
    actual, error = col("actual"), residual()
    is_exact = (F.max(F.abs(error)) == 0).cast("double")
    r_squared = 1 - try_divide(avg(error * error), var_pop(actual))
    metrics = {
        "rmse": root_mean_square(error),
        "mae": avg(F.abs(error)),
        "r2": when(F.min(actual) == F.max(actual), is_exact).otherwise(r_squared),
        "mape": 100 * avg(F.abs(error / when(actual == 0, 1.0).otherwise(actual))),
    }
    rounded_metrics = (
        bround(value, METRIC_DECIMALS).alias(name) for name, value in metrics.items()
    )
    return scores.groupBy(*by).agg(count("*").alias("n"), *rounded_metrics, *extra_aggs)


def build_leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank each run's small set of candidate models by rounded RMSE, breaking ties by model name."""
    rank = row_number().over(Window.partitionBy("run_id").orderBy("rmse", "model"))
    return metrics.select(*RUN_MODEL_KEY, "rmse", rank.alias("rank")).withColumn(
        "is_best", col("rank") == 1
    )


def select_best_models(training_runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each scored run to the metrics of its lowest-RMSE model."""
    best_metrics_df = top_n_per_group(metrics, ["run_id"], ["rmse", "model"], 1).drop(
        "rank"
    )
    return training_runs.join(best_metrics_df, "run_id")


def compute_promotions(best_models: DataFrame) -> DataFrame:
    """Flag runs with a lower RMSE than all earlier runs of the same name, and track the serving run after each."""
    runs = Series.of(best_models, "name", ["trained_at", "run_id"])
    flagged_runs = runs.scan(
        {"previous_best_rmse": min_preceding("rmse")}
    ).with_columns(
        {"promoted": "previous_best_rmse IS NULL OR rmse < previous_best_rmse"}
    )
    promotions_df = flagged_runs.scan(
        {"serving_run_id": last_non_null("if(promoted, run_id, NULL)")}
    ).rows()
    return promotions_df.select(
        "run_id",
        "name",
        "model",
        "rmse",
        "previous_best_rmse",
        "promoted",
        "serving_run_id",
    )


def compute_residuals(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's residual and its group's label range, used as axis limits in a predicted vs. actual plot."""
    ranges_df = scores.groupBy(*by).agg(
        F.min("actual").alias("actual_min"), F.max("actual").alias("actual_max")
    )
    return salted_join(scores.withColumn("residual", residual()), ranges_df, by, KEY)


def compute_residual_histogram(
    scores: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each group's residuals."""
    residuals_df = scores.withColumn("value", residual())
    ranges_df = residuals_df.groupBy(*by).agg(
        F.min("value").alias("least"), F.max("value").alias("greatest")
    )
    return count_bins(salted_join(residuals_df, ranges_df, by, KEY), by, bins)
