"""Model explainability: split-based feature importances and SHAP attributions."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from airshed.models.batches import (
    columns_to_matrix,
    matrix_to_list_array,
    repartition_across_cores,
)
from airshed.models.bundle import Model, SavedModels
from airshed.models.scaler import require_finite
from airshed.models.shapley import expected_output, shapley_values
from airshed.operators.features import serving_features
from airshed.operators.keyed import top_n_per_group
from airshed.operators.series import Series
from airshed.schema import KEY, MODEL_FEATURES, columns_ddl
from airshed.session import create_small_df

EXPLAINED_ROWS = 100
TOP_ATTRIBUTIONS = 15
TOP_IMPORTANCES = 20

# SHAP values are additive across trees, so large ensembles are explained in blocks of about this many nodes.
BLOCK_NODES = 50_000


def compute_split_importances(saved_models: SavedModels) -> DataFrame:
    """Compute the split count, share of total gain and rank by that share for each tree model and feature."""
    nodes = saved_models.trees.selectExpr(
        "model", "inline(arrays_zip(split_feature, gain))"
    )
    splits = nodes.groupBy("model", "split_feature").agg(
        count("*").alias("n_splits"), F.sum("gain").alias("gain")
    )
    ensembles = saved_models.bundles.join(saved_models.trees, "model", "left_semi")
    features = ensembles.select(
        "model", posexplode("feature_names").alias("split_feature", "feature")
    )
    gains = features.join(splits, ["model", "split_feature"], "left").fillna(0)
    model_window = Window.partitionBy("model")
    normalized_gain = coalesce(
        try_divide("gain", F.sum("gain").over(model_window)), lit(0.0)
    )
    importances = gains.select(
        "model", "feature", "n_splits", normalized_gain.alias("importance")
    )
    return importances.withColumn(
        "rank", row_number().over(model_window.orderBy(desc("importance"), "feature"))
    )


def get_top_importances(
    saved_models: SavedModels, top_n: int = TOP_IMPORTANCES
) -> DataFrame:
    """Return the ``top_n`` most important features of each tree model."""
    return compute_split_importances(saved_models).filter(col("rank") <= top_n)


def build_recent_features(
    observations: Series, n_rows: int = EXPLAINED_ROWS
) -> DataFrame:
    """Build serving features from each city's latest rows. Earlier history is excluded, so the initial lags are 0."""
    return serving_features(observations.newest(n_rows)).rows()


def compute_attributions(features: DataFrame, model: Model) -> DataFrame:
    """Compute ``expected_value``, ``prediction`` and ``shap_values`` (in model feature order) for each row.

    The expected value and the attributions sum to the prediction. Tree models use their training data as
    the background distribution; linear models use the mean of ``features``.
    """
    return (
        _compute_linear_attributions(features, model)
        if model.is_linear
        else _compute_tree_attributions(features, model)
    )


def explode_attributions(attributions: DataFrame, model: Model) -> DataFrame:
    """Explode attributions to long format, with one ``feature`` and ``shap_value`` per row."""
    exploded_df = attributions.select(
        "*", posexplode("shap_values").alias("slot", "shap_value")
    )
    feature_name = get(lit(list(model.feature_names)), col("slot"))
    return exploded_df.withColumn("feature", feature_name).drop("slot", "shap_values")


def rank_attributions(
    features: DataFrame, model: Model, top_n: int = TOP_ATTRIBUTIONS
) -> DataFrame:
    """Return each city's ``top_n`` features by mean absolute SHAP value, breaking ties by name."""
    exploded_df = explode_attributions(compute_attributions(features, model), model)
    shap_stats = exploded_df.groupBy("city", "feature").agg(
        count("*").alias("n_rows"), avg(F.abs("shap_value")).alias("importance")
    )
    return top_n_per_group(
        shap_stats, ["city"], [F.round("importance", 9).desc(), "feature"], top_n
    )


def linear_attribution_table(features: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return linear model attributions as ``shap_<feature>`` columns, with 0 for features a model does not use."""
    shap_ddl = columns_ddl((f"shap_{name}" for name in MODEL_FEATURES), "double")
    schema = f"model string, city string, timestamp timestamp, expected_value double, {shap_ddl}"
    dfs = [create_small_df(features.sparkSession, [], schema)]
    for model in models:
        expr_by_feature = {
            name: f"shap_values[{index}]"
            for index, name in enumerate(model.feature_names)
        }
        shap_exprs = (
            f"{expr_by_feature.get(name, '0D')} AS shap_{name}"
            for name in MODEL_FEATURES
        )
        attributions = _compute_linear_attributions(features, model).withColumn(
            "model", lit(model.name)
        )
        dfs.append(
            attributions.selectExpr("model", *KEY, "expected_value", *shap_exprs)
        )
    return reduce(DataFrame.unionByName, dfs)


def summarize_explanations(
    features: DataFrame, saved_models: SavedModels, name: str
) -> DataFrame:
    """Return the split importance and the mean signed and absolute SHAP values for each feature of a tree model."""
    model = saved_models.load(name)
    exploded_df = explode_attributions(compute_attributions(features, model), model)
    shap_stats = exploded_df.groupBy("feature").agg(
        count("*").alias("n_rows"),
        avg(F.abs("shap_value")).alias("mean_abs_shap"),
        avg("shap_value").alias("mean_shap"),
        F.max("expected_value").alias("expected_value"),
        avg("prediction").alias("mean_prediction"),
    )
    joined_df = compute_split_importances(saved_models.named(name)).join(
        shap_stats, "feature"
    )
    return joined_df.select(
        "feature",
        "n_rows",
        "importance",
        "mean_abs_shap",
        "mean_shap",
        "expected_value",
        "mean_prediction",
    )


def _compute_tree_attributions(features: DataFrame, model: Model) -> DataFrame:
    """Compute partial SHAP values for each block of trees in parallel tasks, then sum them per row."""
    blocks = model.trees.blocks(BLOCK_NODES)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in pc.unique(batch["block"]):
                rows = batch.filter(pc.equal(batch["block"], block_id))
                trees = blocks[block_id.as_py()]
                scaled = model.scale(columns_to_matrix(rows, model.feature_names))
                predictions = rows.select(KEY).append_column(
                    "prediction", pa.array(trees.predict(scaled))
                )
                yield predictions.append_column(
                    "shap_values", matrix_to_list_array(shapley_values(trees, scaled))
                )

    schema = (
        "city string, timestamp timestamp, prediction double, shap_values array<double>"
    )
    pairs = features.selectExpr(
        *KEY, *model.feature_names, f"explode(sequence(0, {len(blocks) - 1})) AS block"
    )
    if len(blocks) == 1:
        shap_df = repartition_across_cores(pairs, *KEY).mapInArrow(
            explain_partition, schema
        )
    else:
        n_partitions = max(
            len(blocks), features.sparkSession.sparkContext.defaultParallelism
        )
        partial_df = pairs.repartitionByRange(
            n_partitions, "block", F.hash(*KEY)
        ).mapInArrow(explain_partition, schema)
        shap_sum = vector_to_array(Summarizer.sum(array_to_vector(col("shap_values"))))
        shap_df = partial_df.groupBy(*KEY).agg(
            F.sum("prediction").alias("prediction"), shap_sum.alias("shap_values")
        )
    expected_value = lit(model.base_value + expected_output(model.trees))
    return shap_df.withColumns(
        {
            "prediction": col("prediction") + model.base_value,
            "expected_value": expected_value,
        }
    )


def _compute_linear_attributions(features: DataFrame, model: Model) -> DataFrame:
    means = features.selectExpr(
        *(f"coalesce(avg({name}), 0D)" for name in model.feature_names)
    ).first()
    require_finite(model.feature_names, means)
    slopes = (model.coefficients / model.scaler_scale).tolist()
    expected_value = model.base_value + float(
        model.scale(list(means)) @ model.coefficients
    )
    terms = [
        f"{slope!r}D * ({name} - {mean!r}D)"
        for name, slope, mean in zip(model.feature_names, slopes, means)
    ]
    return features.selectExpr(
        *KEY,
        f"{expected_value!r}D + {' + '.join(terms)} AS prediction",
        f"array({', '.join(terms)}) AS shap_values",
        f"{expected_value!r}D AS expected_value",
    )
