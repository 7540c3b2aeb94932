"""Profile the full observation table with all cities pooled."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, weekday, when

from airshed.functions import clock
from airshed.functions.scales import has_pollution_data
from airshed.operators import correlation, distribution
from airshed.operators.observations import real_rows
from airshed.operators.series import Series
from airshed.schema import MEASURES
from airshed.session import materialize, run_concurrently
from airshed.workspace import Workspace

_INDEX_STATISTICS = ("mean", "median", "min", "max", "std")


def explore(workspace: Workspace, observations_df: DataFrame) -> DataFrame:
    """Publish descriptive statistics, histograms, the AQI box plot and the correlation matrix.

    Returns summary metrics as ``(section, item, value)`` rows. The ``rows`` and ``nulls`` sections cover
    all rows; ``aqi``, ``corr``, ``hour`` and ``weekday`` only cover rows with pollution data.
    """
    rows = materialize(observations_df.selectExpr("timestamp", *MEASURES))
    pooled = Series.pooled(rows)
    real_series = pooled.transform(real_rows)
    reports = {
        "exploration_statistics": distribution.describe_with_real_aqi(pooled).drop(
            pooled.key
        ),
        "exploration_correlations": correlation.correlation_matrix(
            real_series.rows(), by=()
        ),
        "exploration_histograms": distribution.compute_histograms(real_series).drop(
            pooled.key
        ),
        "exploration_box_plot": distribution.box_stats(real_series, ["aqi"]).drop(
            pooled.key
        ),
    }
    hour_of_week_df, _ = run_concurrently(
        workspace.spark,
        [
            partial(_aggregate_by_hour_of_week, rows),
            partial(workspace.write_reports, reports),
        ],
    )

    row_counts_df = hour_of_week_df.selectExpr(
        "coalesce(sum(n_rows), 0) AS total", "coalesce(sum(n_real), 0) AS real"
    )
    aqi_stats_df = workspace.read_report("exploration_statistics").filter(
        "scope = 'real'"
    )
    aqi_corr_df = workspace.read_report("exploration_correlations").filter(
        "measure_b = 'aqi'"
    )
    observed_df = hour_of_week_df.filter("n_real > 0")
    mean_aqi = F.sum("index_total") / F.sum("n_real")
    sections = {
        "rows": _unpivot_metrics(
            row_counts_df, "total", "real", "try_divide(100D * real, total) AS real_pct"
        ),
        "nulls": _unpivot_metrics(
            hour_of_week_df, *(f"sum({m}) AS {m}" for m in MEASURES)
        ).filter("value > 0"),
        "aqi": _unpivot_metrics(
            aqi_stats_df, *(f"max({stat}) AS {stat}" for stat in _INDEX_STATISTICS)
        ),
        "corr": _unpivot_metrics(
            aqi_corr_df,
            *(
                f"max(if(measure_a = '{m}', correlation, NULL)) AS {m}"
                for m in MEASURES
            ),
        ),
        "hour": observed_df.groupBy("hour").agg(mean_aqi),
        "weekday": observed_df.groupBy(clock.weekday_name(col("weekday"))).agg(
            mean_aqi
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (_build_section(name, metrics_df) for name, metrics_df in sections.items()),
    )


def _aggregate_by_hour_of_week(rows: DataFrame) -> DataFrame:
    """Pre-aggregate all counts and profiles by hour and weekday in one pass. Measure columns hold null counts."""
    group_cols = (
        clock.hour_of_day("timestamp").alias("hour"),
        weekday(clock.utc_date("timestamp")).alias("weekday"),
    )
    return materialize(
        rows.groupBy(*group_cols).agg(
            count("*").alias("n_rows"),
            count_if(has_pollution_data()).alias("n_real"),
            F.sum(when(has_pollution_data(), col("aqi"))).alias("index_total"),
            *(count_if(isnull(measure)).alias(measure) for measure in MEASURES),
        )
    )


def _unpivot_metrics(rows: DataFrame, *metric_exprs: str) -> DataFrame:
    """Evaluate named SQL expressions and unpivot the single-row result into one row per metric."""
    return rows.selectExpr(*metric_exprs).unpivot([], None, "item", "value")


def _build_section(name: str, metrics_df: DataFrame) -> DataFrame:
    renamed_df = metrics_df.toDF("item", "value")
    return renamed_df.selectExpr(
        f"'{name}' AS section", "string(item) AS item", "double(value) AS value"
    )
