"""Evaluate saved models on the holdout set."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, xxhash64

from airshed.models import explain
from airshed.models.bundle import Model, SavedModels
from airshed.models.learners import split_train_test
from airshed.models.predict import as_scores, predict
from airshed.operators import scoring
from airshed.operators.features import design_matrix
from airshed.operators.series import Series
from airshed.schema import KEY
from airshed.session import materialize, create_small_df
from airshed.workspace import Workspace

# Sample size for attributions. Metrics always use the full holdout set.
SAMPLE_ROWS = 100

_RESIDUAL_AGGREGATES = {
    "mean_residual": avg,
    "min_residual": F.min,
    "max_residual": F.max,
}


def evaluate_models(
    workspace: Workspace, observations: Series, saved_models: SavedModels
) -> DataFrame:
    """Evaluate saved models on the holdout set and return one row of metrics per model.

    Publishes residuals, residual histograms, top feature importances, and attributions for a sample of rows.
    """
    test_df = materialize(split_train_test(design_matrix(observations))[1])
    scores_df = materialize(
        as_scores(saved_models.in_groups(partial(predict, test_df)))
    )
    sample = materialize(test_df.orderBy(xxhash64(*KEY), *KEY).limit(SAMPLE_ROWS))
    workspace.write_reports(
        {
            "evaluation_residuals": scores_df.withColumn(
                "residual", scoring.residual()
            ),
            "evaluation_histogram": scoring.compute_residual_histogram(
                scores_df, ["model"]
            ),
            "evaluation_importances": explain.get_top_importances(saved_models),
            "evaluation_attributions": saved_models.in_groups(
                partial(_compute_mean_attributions, sample)
            ),
        }
    )

    residual_aggs = (
        agg_func(scoring.residual()).alias(column)
        for column, agg_func in _RESIDUAL_AGGREGATES.items()
    )
    metrics_df = scoring.compute_regression_metrics(
        scores_df, ["model"], *residual_aggs
    )
    feature_counts_df = saved_models.bundles.selectExpr(
        "model", "bigint(size(feature_names)) AS n_features"
    )
    return metrics_df.join(feature_counts_df, "model").selectExpr(
        "model", "n_features", "n AS n_test", *scoring.METRICS, *_RESIDUAL_AGGREGATES
    )


def _compute_mean_attributions(sample: DataFrame, models: Sequence[Model]) -> DataFrame:
    mean_dfs = [
        create_small_df(
            sample.sparkSession,
            [],
            "model string, feature string, mean_abs_shap double",
        )
    ]
    for model in models:
        if model.is_attributable:
            attributions_df = explain.explode_attributions(
                explain.compute_attributions(sample, model), model
            )
            grouped = attributions_df.groupBy(lit(model.name).alias("model"), "feature")
            mean_dfs.append(
                grouped.agg(avg(F.abs("shap_value")).alias("mean_abs_shap"))
            )
    return reduce(DataFrame.unionByName, mean_dfs)
