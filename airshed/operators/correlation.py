"""Pearson correlations over pairwise complete rows."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, row_number

from airshed.operators.profile import PER_CITY
from airshed.schema import MEASURES, POLLUTANTS


def compute_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = PER_CITY
) -> DataFrame:
    """Compute the correlation and number of complete rows for each group and column pair.

    The correlation is null if either column is constant over those rows. Constant columns are detected by
    comparing min and max, since their variance may not be exactly zero after merging partial aggregates.
    """
    complete_df = _explode_pairs(rows, pairs, by).selectExpr(
        *by, "pair", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b"
    )
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    stats_df = complete_df.groupBy(*by, "pair").agg(
        count("a").alias("n_pairs"),
        expr(
            f"if(min(a) < max(a) AND min(b) < max(b), nanvl({pearson_sql}, NULL), NULL)"
        ).alias("r"),
    )
    names_a, names_b = (
        ", ".join(f"'{name}'" for name in names) for names in zip(*pairs)
    )
    labelled_df = stats_df.selectExpr(
        "*",
        f"array({names_a})[pair] AS measure_a",
        f"array({names_b})[pair] AS measure_b",
    )
    clamped_sql = "CASE WHEN r > 1 OR (measure_a = measure_b AND r > 0) THEN 1D WHEN r < -1 THEN -1D ELSE r END"
    return labelled_df.selectExpr(
        *by, "measure_a", "measure_b", "n_pairs", f"{clamped_sql} AS correlation"
    )


def correlation_matrix(
    rows: DataFrame, by: Sequence[str] = PER_CITY, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the full correlation matrix in long format by computing the upper triangle and mirroring it."""
    upper_triangle = compute_correlations(
        rows, list(combinations_with_replacement(columns, 2)), by
    )
    mirrored_sql = "array(struct(measure_a, measure_b), struct(measure_b AS measure_a, measure_a AS measure_b))"
    return upper_triangle.selectExpr(
        *by, f"inline(array_distinct({mirrored_sql}))", "n_pairs", "correlation"
    )


def pollutant_ranking(rows: DataFrame) -> DataFrame:
    """Rank each city's six pollutants by ascending correlation with the AQI, nulls last."""
    correlations = compute_correlations(
        rows, [(pollutant, "aqi") for pollutant in POLLUTANTS]
    )
    rank_window = Window.partitionBy("city").orderBy(
        F.round("correlation", 9).asc_nulls_last(), "measure_a"
    )
    pollutant = col("measure_a").alias("pollutant")
    return correlations.select(
        "city", pollutant, "correlation", row_number().over(rank_window).alias("rank")
    )


def _explode_pairs(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per ``pair``, with the pair's values in ``a`` and ``b``.

    Array indexing compiles to one short loop, whereas ``stack`` falls back to interpreted mode above 50 rows.
    """
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    indices_sql = ", ".join(
        f"({pair_id}, {columns.index(a)}, {columns.index(b)})"
        for pair_id, (a, b) in enumerate(pairs)
    )
    packed_df = rows.select(*by, array(*columns).alias("measures"))
    exploded_df = packed_df.selectExpr(
        "*", f"inline(array({indices_sql})) AS (pair, place_a, place_b)"
    )
    return exploded_df.selectExpr(
        *by, "pair", "measures[place_a] AS a", "measures[place_b] AS b"
    )
