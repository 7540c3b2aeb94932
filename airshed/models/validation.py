"""Forecast skill evaluation: per-horizon holdout tests and time series cross-validation.

The design matrix describes the current time step, so its change and rolling features leak the label. Holdout
errors on it measure how well a model reconstructs the AQI, not how well it forecasts.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from airshed.functions.scales import clamp_index
from airshed.models.learners import fit
from airshed.models.predict import as_scores
from airshed.operators.features import TEST_ROWS_SQL
from airshed.operators.scoring import (
    METRICS,
    compute_regression_metrics,
    root_mean_square,
)
from airshed.operators.series import LENGTH, POSITION, Series
from airshed.schema import KEY, columns_ddl
from airshed.session import materialize, run_concurrently, create_small_df

HORIZONS = (1, 24)
FOLDS = 5

_FOLD_SCHEMA = f"fold int, n_train bigint, n_test bigint, baseline_rmse double, {columns_ddl(METRICS, 'double')}"


def predict_ahead(
    features: Series, horizons: Sequence[int] = HORIZONS, learner: str = "ridge"
) -> DataFrame:
    """For each horizon h, fit a model of the AQI h rows ahead and predict on each city's latest 20%.

    A gap of h examples before each city's test set keeps training labels out of the test period.
    """
    labelled = features.reversed().look_back(
        ["aqi"],
        max(horizons),
        lambda over: {f"ahead_{h}": f"lag(aqi, {h}) {over.ordered}" for h in horizons},
    )
    df = materialize(
        labelled.reversed().scan({"position": POSITION, "length": LENGTH}).rows()
    )

    def predict_holdout(horizon: int) -> DataFrame:
        examples = df.withColumns(
            {"label": col(f"ahead_{horizon}"), "length": col("length") - horizon}
        )
        train_df = examples.filter(f"position < length - {TEST_ROWS_SQL} - {horizon}")
        test_df = examples.filter(
            f"position >= length - {TEST_ROWS_SQL} AND label IS NOT NULL"
        )
        predictions = fit(train_df, [learner], "label").predict(
            test_df, [*KEY, "label", "aqi"]
        )
        return predictions.select(
            lit(horizon).alias("horizon"),
            *KEY,
            "label",
            col("aqi").alias("last_value"),
            clamp_index(col("prediction")).alias("prediction"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            df.sparkSession, [partial(predict_holdout, h) for h in horizons]
        ),
    )


def skill_ahead(predictions: DataFrame) -> DataFrame:
    """Compute per-horizon metrics for the output of :func:`predict_ahead` and for a persistence baseline."""
    wide_df = predictions.selectExpr(
        "horizon", "label AS actual", "prediction AS model", "last_value"
    )
    long_df = wide_df.unpivot(["horizon", "actual"], None, "method", "predicted")
    return compute_regression_metrics(long_df, ["horizon", "method"])


def cross_validate(
    design_df: DataFrame, learner: str = "ridge", folds: int = FOLDS
) -> DataFrame:
    """Run expanding-window cross-validation, using each fold's training mean as the baseline prediction.

    Each city's series is split into ``folds + 1`` blocks, with remainder rows going to the earlier blocks.
    Fold k fits a new scaler and model on the blocks before k and is tested on block k.
    """
    block_size_sql = f"(length DIV {folds + 1})"
    remainder_sql = f"pmod(length, {folds + 1})"
    block_sql = f"greatest(position DIV ({block_size_sql} + 1), (position - {remainder_sql}) DIV nullif({block_size_sql}, 0))"
    df = materialize(design_df.withColumn("block", expr(block_sql)))
    block_stats = sorted(
        df.groupBy("block")
        .agg(count("*").alias("n"), F.sum("aqi").alias("total"))
        .collect()
    )

    def evaluate_fold(fold: int) -> dict[str, float]:
        n_train = sum(block.n for block in block_stats[:fold])
        train_mean = sum(block.total for block in block_stats[:fold]) / n_train
        predictions = fit(df.filter(f"block < {fold}"), [learner]).predict(
            df.filter(f"block = {fold}")
        )
        baseline_rmse = root_mean_square(col("actual") - train_mean).alias(
            "baseline_rmse"
        )
        metrics = (
            compute_regression_metrics(as_scores(predictions), [], baseline_rmse)
            .first()
            .asDict()
        )
        return {
            "fold": fold,
            "n_train": n_train,
            "n_test": block_stats[fold].n,
            **metrics,
        }

    spark = design_df.sparkSession
    return create_small_df(
        spark,
        run_concurrently(
            spark, [partial(evaluate_fold, k) for k in range(1, len(block_stats))]
        ),
        _FOLD_SCHEMA,
    )
