"""Feature standardisation using statistics computed on the training set."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from airshed.errors import InvalidDataError, NoDataError
from airshed.schema import MODEL_FEATURES
from airshed.session import create_small_df


@dataclass(frozen=True)
class Scaler:
    """Standard scaler. Each feature's divisor is its population standard deviation, or 1 if it is constant."""

    feature_names: Sequence[str]
    means: Sequence[float]
    divisors: Sequence[float]
    n_rows: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
    ) -> "Scaler":
        """Compute the scaling statistics in a single pass. The features must not contain nulls."""
        if train_df.isEmpty():
            raise NoDataError("there are no training rows")
        vector = array_to_vector(expr(f"array({', '.join(feature_names)})"))
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            vector
        )
        count, *statistics = train_df.select(summary).first()[0]
        mean, variance, minimum, maximum = (
            statistic.toArray() for statistic in statistics
        )
        require_finite(feature_names, mean + variance)
        # Detect constant features by min == max, as merging partial variances may not give exactly 0.
        is_constant = minimum == maximum
        divisors = np.where(is_constant, 1.0, np.sqrt(variance * (count - 1) / count))
        return cls(
            list(feature_names),
            np.where(is_constant, minimum, mean).tolist(),
            divisors.tolist(),
            count,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardised value."""
        return df.withColumns(
            dict(zip(self.feature_names, map(expr, self._expressions())))
        )

    def vector(self) -> Column:
        """Return the standardised features as an MLlib vector column, resolving input columns by name."""
        return array_to_vector(expr(f"array({', '.join(self._expressions())})"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling statistics as a DataFrame, in feature order."""
        records = [
            {"position": position, "feature": name, "mean": mean, "divisor": divisor}
            for position, (name, mean, divisor) in enumerate(
                zip(self.feature_names, self.means, self.divisors)
            )
        ]
        return create_small_df(
            spark, records, "position int, feature string, mean double, divisor double"
        )

    def _expressions(self) -> list[str]:
        statistics = zip(self.feature_names, self.means, self.divisors)
        return [
            f"({name} - {mean!r}D) / {divisor!r}D" for name, mean, divisor in statistics
        ]


def require_finite(feature_names: Sequence[str], statistics: Sequence[float]) -> None:
    """Raise if a feature's pooled statistic is not finite, since it would corrupt the results for every city."""
    if invalid_features := [
        name for name, value in zip(feature_names, statistics) if not np.isfinite(value)
    ]:
        raise InvalidDataError(
            f"infinite values in {', '.join(invalid_features)}; rewrite or withdraw those readings"
        )
