"""Queries that score, rank, register and explain previously trained models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.jobs.evaluation import evaluate_models
from airshed.models import explain
from airshed.models.bundle import SavedModels
from airshed.models.predict import predict
from airshed.models.registry import ModelRegistry
from airshed.operators import scoring
from airshed.operators.scoring import RUN_MODEL_KEY
from airshed.plans.features import serving_features
from airshed.plans.views import load_all_series, load_real_series
from airshed.schema import KEY
from airshed.session import materialize
from airshed.sources.inputs import read_input
from airshed.workspace import Workspace


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R-squared and MAPE for each logged model in each run."""
    return scoring.compute_regression_metrics(
        _read_holdout_scores(spark, data_dir), RUN_MODEL_KEY
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's candidate models by holdout error."""
    return scoring.build_leaderboard(regression_metrics(spark, data_dir))


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each logged run's best model as a new version under its name and return the registry entries."""
    registry = ModelRegistry(Workspace.scratch(spark))
    registry.register(
        _load_best_models(spark, data_dir).withColumn("path", lit(None).cast("string"))
    )
    metric_cols = ("rmse", "mae", "r2_score", "mape")
    return registry.entries().select(
        "name",
        "version",
        "run_id",
        "model",
        *metric_cols,
        "training_days",
        "is_latest",
        "description"
    )


def promote_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's best model outperforms all earlier models of that name, and the resulting serving run."""
    return scoring.compute_promotions(materialize(_load_best_models(spark, data_dir)))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual of each logged prediction, with its model's label range."""
    return scoring.compute_residuals(
        _read_holdout_scores(spark, data_dir), RUN_MODEL_KEY
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each logged model's residuals."""
    return scoring.compute_residual_histogram(
        _read_holdout_scores(spark, data_dir), RUN_MODEL_KEY
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on all real readings with each saved model."""
    return SavedModels.read(spark, data_dir).in_groups(
        partial(predict, serving_features(spark, data_dir))
    )


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's metrics and residual range on the holdout set."""
    saved_models = SavedModels.read(spark, data_dir)
    return evaluate_models(
        Workspace.scratch(spark), load_all_series(spark, data_dir), saved_models
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of each saved tree model."""
    return explain.get_top_importances(SavedModels.read(spark, data_dir))


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for the best saved tree model on each city's latest 100 readings."""
    model = SavedModels.read(spark, data_dir).ensembles().load()
    attributions_df = explain.compute_attributions(
        explain.build_recent_features(load_real_series(spark, data_dir)), model
    )
    return explain.explode_attributions(attributions_df, model).select(
        *KEY, "feature", "shap_value", "expected_value"
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved linear model's SHAP values for all real readings, using their mean as the baseline."""
    features_df = materialize(serving_features(spark, data_dir))
    return (
        SavedModels.read(spark, data_dir)
        .linear()
        .in_groups(partial(explain.linear_attribution_table, features_df))
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top 15 features by mean absolute SHAP value over its latest 100 readings."""
    model = SavedModels.read(spark, data_dir).ensembles().load()
    return explain.rank_attributions(
        explain.build_recent_features(load_real_series(spark, data_dir)), model
    )


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.filter_valid_scores(read_input(spark, data_dir, "holdout_scores"))


def _load_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.select_best_models(
        read_input(spark, data_dir, "training_runs"),
        regression_metrics(spark, data_dir),
    )
