"""Exact and approximate quartiles, as array columns named ``<column>_quartiles``.

The exact quantile p of n sorted values lies at position p * (n - 1), with linear interpolation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, expr, floor, when

from airshed.operators.series import Series

QUARTILES = (0.25, 0.5, 0.75)

# The quantile sketch has a rank error of at most n / accuracy. The bracket margin is three times that error.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY


def approx_quantiles_sql(
    column: str, levels: Sequence[float] = QUARTILES, accuracy: int = SKETCH_ACCURACY
) -> str:
    """Return a SQL aggregate for approximate quantiles, which uses bounded memory regardless of group size."""
    return f"percentile_approx({column}, {_array_sql(levels)}, {accuracy})"


def quartiles(
    series: Series, columns: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Return one row per series with the exact quartiles of each column, plus ``extra_aggs``."""
    short_df = replace(series, long=None).aggregate(
        {**_exact_quartile_exprs(columns), **extra_aggs}
    )
    if series.long is None:
        return short_df
    long_aggs_df = Series(series.long, key=series.key).aggregate(extra_aggs)
    return short_df.unionByName(
        long_aggs_df.join(
            _compute_bracketed_quartiles(series, columns), series.key, "left"
        )
    )


def with_quartiles(series: Series, columns: Sequence[str]) -> Series:
    """Add the exact per-series quartiles to every row."""
    short_df = (
        replace(series, long=None).with_totals(_exact_quartile_exprs(columns)).short
    )
    if series.long is None:
        return replace(series, short=short_df)
    return replace(
        series,
        short=short_df,
        long=series.long_rows_with(_compute_bracketed_quartiles(series, columns)),
    )


def with_approximate_quartiles(series: Series, columns: Sequence[str]) -> Series:
    """Add the approximate per-series quartiles to every row."""
    return series.with_totals(
        {f"{column}_quartiles": approx_quantiles_sql(column) for column in columns}
    )


def _exact_quartile_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Return exact ``percentile`` expressions. For short series only: one task holds a group's distinct values."""
    return {
        f"{column}_quartiles": f"percentile({column}, {_array_sql(QUARTILES)})"
        for column in columns
    }


def _compute_bracketed_quartiles(series: Series, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles of long series in two passes, each with partial aggregation before the shuffle.

    The first pass uses a quantile sketch to bracket each quartile. The second counts each distinct value inside
    the brackets (under 0.3% of all distinct values) and reduces each range outside them to its count, min and
    max. Every target rank falls in a bracket or, for a small series, next to one, so these counts determine
    its value.
    """
    key = series.key
    levels = [level + sign * _BRACKET_MARGIN for level in QUARTILES for sign in (-1, 1)]
    brackets_df = series.long.groupBy(key).agg(
        *(expr(f"{approx_quantiles_sql(c, levels)} AS {c}_edges") for c in columns)
    )
    stack_args = ", ".join(
        f"'{column}', {column}, {column}_edges" for column in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (measure, value, edges)"
    unpivoted_df = (
        series.long_rows_with(brackets_df)
        .selectExpr(key, stack_expr)
        .withColumn("zone", _bracket_zone())
    )
    in_bracket = col("zone").bitwiseAND(1) == 1
    buckets_df = (
        unpivoted_df.filter(col("value").isNotNull())
        .groupBy(key, "measure", "zone", when(in_bracket, col("value")).alias("exact"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    window = Window.partitionBy(key, "measure")
    start_rank = F.sum("size").over(window.orderBy("least")) - col("size")
    ranked_df = buckets_df.withColumns(
        {"start": start_rank, "n": F.sum("size").over(window)}
    )
    quartiles_df = ranked_df.groupBy(key, "measure").agg(
        array(*map(_interpolate_quantile, QUARTILES)).alias("quartiles")
    )
    return quartiles_df.groupBy(key).agg(
        *(
            expr(f"max(if(measure = '{c}', quartiles, NULL)) AS {c}_quartiles")
            for c in columns
        )
    )


def _bracket_zone() -> Column:
    """Return a zone index that increases with the value: odd inside a bracket, even outside."""
    n_edges = 2 * len(QUARTILES)
    cases = (
        f"WHEN value {'<=' if edge % 2 else '<'} edges[{edge}] THEN {edge}"
        for edge in range(n_edges)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {n_edges} END")


def _interpolate_quantile(level: float) -> Column:
    """Return an aggregate expression that interpolates one quantile from ranked value buckets."""
    position = level * (col("n") - 1)
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def _value_at_rank(rank: Column) -> Column:
    offset = rank - col("start")
    value = when(offset == 0, col("least")).when(
        offset.between(1, col("size") - 1), col("greatest")
    )
    return F.max(value)


def _array_sql(levels: Sequence[float]) -> str:
    return f"array({', '.join(f'{level!r}D' for level in levels)})"
