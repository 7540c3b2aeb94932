"""Distributions of measures: descriptive statistics, histograms, box plots and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    least,
    map_from_entries,
    struct,
    when,
)

from airshed.operators.joins import salted_join
from airshed.operators.quartiles import (
    quartiles,
    approx_quantiles_sql,
    with_approximate_quartiles,
    with_quartiles,
)
from airshed.operators.series import Series
from airshed.schema import MEASURES, POLLUTION

HISTOGRAM_BINS = 30

# Box-plot fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Values this close to a fence are not reported as outliers, to allow for floating-point error in the fence.
FENCE_TOLERANCE = 1e-9

_QUARTILE_FIELDS = {
    "q1": "{c}_quartiles[0]",
    "median": "{c}_quartiles[1]",
    "q3": "{c}_quartiles[2]",
}


def describe(series: Series, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per series and column, ignoring nulls."""
    agg_functions = {
        "n": "count",
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    aggregates = {
        f"{c}_{name}": f"{function}({c})"
        for c in columns
        for name, function in agg_functions.items()
    }
    fields = {name: f"{{c}}_{name}" for name in agg_functions} | _QUARTILE_FIELDS
    stats_df = _unpivot_measures(
        quartiles(series, columns, aggregates), [series.key], columns, fields
    )
    stddev_sql = "if(n > 1 AND min = max, 0D, std) AS std"
    return stats_df.selectExpr(
        series.key, "measure", "n", "mean", stddev_sql, "min", *_QUARTILE_FIELDS, "max"
    )


def describe_with_real_aqi(series: Series) -> DataFrame:
    """Run :func:`describe` on every measure (``scope`` is ``all``) and on positive AQI values (``real``)."""
    stats_df = describe(
        series.with_columns({"real_aqi": "if(aqi > 0, aqi, NULL)"}),
        [*MEASURES, "real_aqi"],
    )
    scope_sql = "if(measure = 'real_aqi', 'real', 'all') AS scope"
    return stats_df.selectExpr(
        series.key,
        scope_sql,
        "replace(measure, 'real_') AS measure",
        *stats_df.columns[2:],
    )


def compute_area_quartiles(
    df: DataFrame, sites: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute exact count, min and max with approximate quartiles, per country and overall (area ``all``).

    Cities without a site are grouped under the country ``unknown``.
    """
    with_country = salted_join(
        df, sites.select("city", "country"), ["city"], ["timestamp"], "left"
    )
    with_area = with_country.withColumn(
        "area", expr("explode(array_distinct(array('all', nvl(country, 'unknown'))))")
    )
    exact_aggregates = (
        f"struct(count({c}) AS n, min({c}) AS min, max({c}) AS max) AS {c}_exact"
        for c in columns
    )
    approx_aggregates = (f"{approx_quantiles_sql(c)} AS {c}_quartiles" for c in columns)
    stats_df = with_area.groupBy("area").agg(
        *map(expr, (*exact_aggregates, *approx_aggregates))
    )
    fields = {
        "n": "{c}_exact.n",
        "min": "{c}_exact.min",
        **_QUARTILE_FIELDS,
        "max": "{c}_exact.max",
    }
    return _unpivot_measures(stats_df, ["area"], columns, fields).filter("n > 0")


def compute_histograms(
    series: Series, columns: Sequence[str] = POLLUTION, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram per series and column, each spanning its own min to max."""
    min_max_aggregates = {
        f"{column}_{function}": f"{function}({column})"
        for column in columns
        for function in ("min", "max")
    }
    fields = {"value": "{c}", "least": "{c}_min", "greatest": "{c}_max"}

    def bin_measures(df: DataFrame) -> DataFrame:
        return count_bins(
            _unpivot_measures(df, [series.key], columns, fields),
            [series.key, "measure"],
            bins,
        )

    return series.with_totals(min_max_aggregates).transform(bin_measures).rows()


def count_bins(
    df: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count ``value`` in equal-width bins between its group's ``least`` and ``greatest``, including empty bins.

    The last bin includes its upper edge. A constant group gets a range of width 1 centred on its value.
    """
    padding_sql = "if(least = greatest, 0.5D, 0D)"
    with_bounds = df.filter("value IS NOT NULL").selectExpr(
        *by, "value", f"least - {padding_sql} AS lo", f"greatest + {padding_sql} AS hi"
    )
    bin_number = expr(
        f"int(least(floor(try_divide({bins} * (value - lo), hi - lo)), {bins - 1})) + 1"
    )
    counts = with_bounds.groupBy(*by, "lo", "hi", bin_number.alias("bin")).count()
    counts_by_group = counts.groupBy(*by, "lo", "hi").agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    return counts_by_group.withColumn(
        "bin", expr(f"explode(sequence(1, {bins}))")
    ).selectExpr(
        *by,
        "bin",
        f"lo + (bin - 1) * (hi - lo) / {bins} AS bin_start",
        f"lo + bin * (hi - lo) / {bins} AS bin_end",
        "coalesce(try_element_at(counts, bin), 0L) AS n",
    )


def box_stats(series: Series, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Compute quartiles, whiskers and low and high outlier counts per series and column.

    A value exactly on a fence is not an outlier. ``exact=False`` uses approximate quartiles, which saves a
    pass over long series; the other statistics are exact given those quartiles.
    """
    value, (lower_fence, upper_fence) = col("value"), _iqr_fences()
    inlier_value = when(value.between(lower_fence, upper_fence), value)

    def summarise(df: DataFrame) -> DataFrame:
        long_df = _unpivot_measures(
            df, [series.key], columns, {"value": "{c}", **_QUARTILE_FIELDS}
        )
        return (
            long_df.filter(value.isNotNull())
            .groupBy(series.key, "measure")
            .agg(
                count("*").alias("n"),
                *(F.max(name).alias(name) for name in _QUARTILE_FIELDS),
                least(F.min(inlier_value), F.max("q1")).alias("whisker_low"),
                greatest(F.max(inlier_value), F.max("q3")).alias("whisker_high"),
                count_if(value < lower_fence).alias("n_low"),
                count_if(value > upper_fence).alias("n_high"),
            )
        )

    add_quartiles = with_quartiles if exact else with_approximate_quartiles
    return add_quartiles(series, columns).transform(summarise).rows()


def find_outliers(series: Series, columns: Sequence[str] = POLLUTION) -> DataFrame:
    """Return values outside their series' IQR fences, with the side and value of the fence they crossed."""
    id_columns = [series.key, *series.order]
    df = with_quartiles(series, columns).rows()
    long_df = _unpivot_measures(
        df, id_columns, columns, {"value": "{c}", **_QUARTILE_FIELDS}
    )
    value, (lower_fence, upper_fence) = col("value"), _iqr_fences()
    is_low = lower_fence - value > FENCE_TOLERANCE
    is_high = value - upper_fence > FENCE_TOLERANCE
    return long_df.filter(is_low | is_high).select(
        *id_columns,
        "measure",
        "value",
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, lower_fence).otherwise(upper_fence).alias("fence"),
    )


def _iqr_fences() -> tuple[Column, Column]:
    q1, q3 = col("q1"), col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def _unpivot_measures(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    fields: Mapping[str, str],
) -> DataFrame:
    """Unpivot ``columns`` into rows labelled by ``measure``. In ``fields``, ``{c}`` expands to the column name."""
    entries = (
        ", ".join([f"'{c}'", *(sql.format(c=c) for sql in fields.values())])
        for c in columns
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(columns)}, {', '.join(entries)}) AS (measure, {', '.join(fields)})",
    )
