"""Supported learners and model training across all cities."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import (
    LinearRegression,
    RandomForestRegressor,
    RegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.errors import NotFound
from airshed.models.binned import binned
from airshed.models.ensembles import Boosting, EnsembleModel, Forest
from airshed.models.scaler import Scaler
from airshed.schema import KEY
from airshed.session import materialize, run_concurrently

SEED = 42

# Estimator and hyperparameters for each learner. Trees grow level-wise, so depth 5 approximates a limit of
# 31 leaves. "compact_forest" is for jobs that need a tree ensemble that trains quickly.
LEARNERS = {
    "random_forest": partial(
        Forest,
        numTrees=100,
        maxDepth=15,
        minInstancesPerNode=2,
        featureSubsetStrategy="all",
        seed=SEED,
    ),
    "boosted_deep": partial(
        Boosting,
        maxIter=100,
        maxDepth=6,
        stepSize=0.1,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        seed=SEED,
    ),
    "boosted_leaf_capped": partial(
        Boosting,
        maxIter=100,
        maxDepth=5,
        stepSize=0.1,
        featureSubsetStrategy="0.8",
        seed=SEED,
    ),
    "compact_forest": partial(
        RandomForestRegressor,
        numTrees=10,
        maxDepth=6,
        featureSubsetStrategy="0.5",
        seed=SEED,
    ),
    "linear": partial(LinearRegression),
    "ridge": partial(LinearRegression, regParam=0.01),
    "lasso": partial(LinearRegression, regParam=0.01, elasticNetParam=1.0),
}
ENSEMBLES = ("random_forest", "boosted_deep", "boosted_leaf_capped")
LINEAR_BASELINES = ("linear", "ridge", "lasso")
QUICK_CANDIDATES = ("compact_forest", "ridge")

# For tree learners, partition count and size scale with the square root of the row count, within these size limits.
_MIN_PARTITION_ROWS = 2_500
_MAX_PARTITION_ROWS = 1_000_000


@dataclass(frozen=True)
class Fitted:
    """Fitted models keyed by learner name, with their shared scaler."""

    scaler: Scaler
    models: dict[str, RegressionModel | EnsembleModel]

    def predict(
        self, df: DataFrame, passthrough_cols: Sequence[str] = (*KEY, "aqi")
    ) -> DataFrame:
        """Score unscaled features with every model.

        Returns one row per model and input row, with ``model``, the ``passthrough_cols`` and ``prediction``.
        """
        scored_df = df.select(*passthrough_cols, self.scaler.vector().alias("features"))
        for name, model in self.models.items():
            scored_df = model.transform(scored_df).withColumnRenamed("prediction", name)
        unpivoted_df = scored_df.unpivot(
            list(passthrough_cols), list(self.models), "model", "prediction"
        )
        return unpivoted_df.select("model", *passthrough_cols, "prediction")


def fit(train_df: DataFrame, learners: Sequence[str], label_col: str = "aqi") -> Fitted:
    """Fit a scaler on all rows of ``train_df``, then fit the named learners concurrently.

    ``train_df`` is scanned several times, so it should be materialized.
    """
    if unknown := set(learners) - LEARNERS.keys():
        raise NotFound(
            f"unknown learners {sorted(unknown)}; choose from {sorted(LEARNERS)}"
        )
    scaler = Scaler.fit(train_df)
    examples = train_df.select(
        *KEY, scaler.vector().alias("features"), col(label_col).alias("label")
    )
    estimators = [LEARNERS[name]() for name in learners]
    binning_flags = [isinstance(est, (Forest, Boosting)) for est in estimators]
    if any(
        not uses_bins and name not in LINEAR_BASELINES
        for name, uses_bins in zip(learners, binning_flags)
    ):
        examples = _repartition_for_trees(examples, scaler.n_rows)
    with (
        binned(train_df, scaler, label_col) if any(binning_flags) else nullcontext()
    ) as bins:
        jobs = [
            partial(est.fit, bins if uses_bins else examples)
            for est, uses_bins in zip(estimators, binning_flags)
        ]
        models = run_concurrently(train_df.sparkSession, jobs)
    return Fitted(scaler, dict(zip(learners, models)))


def serialize_settings(learners: Sequence[str]) -> str:
    """Serialize the selected learners and their hyperparameters to a deterministic string for change detection."""
    selected = {name: LEARNERS[name] for name in sorted(learners)}
    return repr(
        [
            (name, factory.func.__name__, sorted(factory.keywords.items()))
            for name, factory in selected.items()
        ]
    )


def split_train_test(design_matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test splits of a design matrix."""
    return design_matrix.filter("split = 'train'"), design_matrix.filter(
        "split = 'test'"
    )


def _repartition_for_trees(examples: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly and sort deterministically, for learners that make hundreds of passes over the data.

    Partitioning depends only on the data, so a given seed draws the same samples on any cluster. Sorting by label
    makes adjacent rows follow the same branches, which improves CPU cache locality.
    """
    n_partitions = max(
        math.isqrt(n_rows // _MIN_PARTITION_ROWS),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )
    return materialize(
        examples.repartition(n_partitions, *KEY)
        .sortWithinPartitions("label", *KEY)
        .drop(*KEY)
    )
