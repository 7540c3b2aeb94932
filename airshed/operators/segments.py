"""Skew handling: detect series that are too long for one task and split them into time segments."""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    unix_micros,
)

from airshed.operators.joins import broadcast_or_salted_join
from airshed.session import materialize

SEGMENT = "_segment"

# A series is long when it exceeds the average row count per core, clamped to these bounds. The config setting
# overrides this with a fixed row threshold.
LONG_SERIES_SETTING = "spark.airshed.longSeriesRows"
MIN_LONG_ROWS = 50_000
MAX_LONG_ROWS = 1_000_000
SEGMENTS_PER_SHARE = 4

# Segments grow with the input to stay within this many split points, which bounds the sample sent to the driver.
MAX_SPLIT_POINTS = 100_000

# These sample sizes estimate the row count of a long series to about 5%, and of a segment to about 30%.
SAMPLES_PER_LONG_SERIES = 400
SAMPLES_PER_SEGMENT = 10

# Each long series maps to its own range ("lane") of a shared axis, covering this many seconds centred on 1970.
_LANE_SECONDS = 2.0**34


@dataclass(frozen=True)
class Segments:
    """Split points for the long series in a dataset.

    Segment IDs are non-decreasing within a series for any input, so the split points affect only load
    balancing, never results. ``lanes`` holds the axis offset of each of the ``n_long`` keys, one row per key.
    """

    key: str
    time: str
    lanes: DataFrame
    n_long: int
    cuts: tuple[float, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, key: str, time_col: str) -> "Segments | None":
        """Estimate row counts per key and choose split points at time quantiles. Return None if no series is long.

        As in a range partitioner, sampling is used only to choose boundaries. Every row is still processed.
        """
        sample_weight = max(
            1, _get_long_series_threshold(df.sparkSession, 0) // SAMPLES_PER_LONG_SERIES
        )
        sizes_df = (
            df.select(key)
            .sample(1 / sample_weight, seed=0)
            .groupBy(key)
            .agg((F.count("*") * sample_weight).alias("size"))
        )
        total_rows, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
        threshold = _get_long_series_threshold(df.sparkSession, total_rows or 0)
        if (max_size or 0) <= threshold:
            return None

        # Each long series has enough rows to fill a task, so there are few enough keys to number in one partition.
        long_sizes_df = (
            sizes_df.filter(col("size") > threshold)
            .repartition(1)
            .sortWithinPartitions(key)
        )
        offsets_df = materialize(
            long_sizes_df.withColumn(
                "_lane", monotonically_increasing_id() * _LANE_SECONDS
            )
        )
        n_long, n_long_rows = offsets_df.agg(F.count("*"), F.sum("size")).first()
        segments = cls(key, time_col, offsets_df.drop("size"), n_long)
        rows_per_segment = max(
            threshold / SEGMENTS_PER_SHARE, (n_long_rows or 0) / MAX_SPLIT_POINTS
        )
        fraction = min(1.0, SAMPLES_PER_SEGMENT / rows_per_segment)
        sample_df = segments._with_place(
            df.select(key, time_col).sample(fraction, seed=0)
        )
        positions = np.unique(sample_df.select("_place").toArrow()["_place"].to_numpy())
        return replace(
            segments,
            cuts=tuple(
                positions[:: max(1, round(rows_per_segment * fraction))].tolist()
            ),
        )

    @property
    def count(self) -> int:
        """The number of segments: one per long series plus one per split point."""
        return self.n_long + len(self.cuts)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into short-series rows and long-series rows."""
        short_df, long_df = (
            self._join_lanes(df, how).select(df.columns)
            for how in ("left_anti", "left_semi")
        )
        return short_df, long_df

    def assign(self, long_df: DataFrame) -> DataFrame:
        """Add each row's segment ID using a binary search over the split points."""
        if SEGMENT in long_df.columns:
            return long_df
        splits = [-math.inf, *(self.cuts or [0.0]), math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol="_bucket")
        bucketed_df = bucketizer.transform(self._with_place(long_df))
        return bucketed_df.withColumn(SEGMENT, col("_bucket").cast("int")).drop(
            "_place", "_bucket"
        )

    def _with_place(self, long_df: DataFrame) -> DataFrame:
        epoch_seconds = unix_micros(self.time) / 1e6
        max_seconds = lit(_LANE_SECONDS / 2 - 1)
        position = col("_lane") + greatest(
            -max_seconds, least(epoch_seconds, max_seconds)
        )
        return (
            self._join_lanes(long_df, "inner")
            .withColumn("_place", position)
            .drop("_lane")
        )

    def _join_lanes(self, df: DataFrame, how: str) -> DataFrame:
        return broadcast_or_salted_join(
            df, self.lanes, self.n_long, [self.key], [self.time], how
        )


def _get_long_series_threshold(spark: SparkSession, total_rows: int) -> int:
    configured_threshold = spark.conf.get(LONG_SERIES_SETTING, None)
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    return (
        int(configured_threshold)
        if configured_threshold
        else min(max(rows_per_core, MIN_LONG_ROWS), MAX_LONG_ROWS)
    )
