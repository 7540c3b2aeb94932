"""Incrementally update features as readings arrive, without recomputing or rewriting the full history."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from airshed.jobs.tables import CURRENT_READINGS, SERVING_FEATURES
from airshed.operators.features import (
    MODEL_COLUMNS,
    SERVING_FEATURE_SPEC,
    build_forward_filled_features,
    find_cities_with_full_lookback,
    serving_features,
)
from airshed.operators.joins import broadcast_or_salted_join
from airshed.operators.keyed import top_n_per_group
from airshed.operators.observations import nan_as_null, real_rows
from airshed.operators.series import Series
from airshed.schema import KEY, MEASURES
from airshed.session import materialize
from airshed.sources.folders import staged
from airshed.sources.keyed_table import KeyedTable
from airshed.workspace import Workspace


class CityFilter:
    """A materialized set of cities, one row per city, used to filter keyed tables."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.count = self.rows.count()

    def pick(self, table: KeyedTable, periods: Sequence[str]) -> DataFrame:
        """Read the given period partitions and inner join them to these cities. Reads nothing if there are no cities."""
        df = table.read_periods(periods if self.count else [])
        return broadcast_or_salted_join(
            df, self.rows, self.count, ["city"], ["timestamp"]
        )

    def unaffected(self, table: KeyedTable, periods: Collection[str]) -> DataFrame:
        """Return rows in the given partitions that belong to other cities or precede their city's ``changed_from``."""
        joined_df = broadcast_or_salted_join(
            table.read_periods(periods),
            self.rows,
            self.count,
            ["city"],
            ["timestamp"],
            "left",
        )
        return joined_df.filter("changed_from IS NULL OR timestamp < changed_from")


def refresh_features(workspace: Workspace, batch_df: DataFrame) -> KeyedTable:
    """Apply new, late-arriving and updated readings so the feature table matches a full rebuild.

    Only cities in the batch are recomputed, from their earliest changed timestamp until the change no longer
    affects their features. Only partitions with changed feature rows are rewritten. Applying a batch is
    idempotent; an interrupted batch must be rerun before the next one.
    """
    specs = (
        replace(spec, rebalance=False) for spec in (CURRENT_READINGS, SERVING_FEATURES)
    )
    readings_table, features_table = map(workspace.table, specs)
    updated_periods = readings_table.upsert(
        nan_as_null(batch_df), prefer=["reading_id"]
    )
    if not updated_periods:
        return features_table
    periods = readings_table.periods()
    if not features_table.periods():
        features_table.overwrite_periods(
            periods,
            serving_features(Series.of(real_rows(readings_table.read()))).rows(),
        )
        return features_table

    change_bounds = (
        F.min("timestamp").alias("changed_from"),
        F.max("timestamp").alias("changed_to"),
    )
    changed_cities = CityFilter(batch_df.groupBy("city").agg(*change_bounds))
    # One partition on each side of the changes is enough for nearly all cities. Scan further only for the rest.
    start = max(periods.index(updated_periods[0]) - 1, 0)
    stop = periods.index(updated_periods[-1]) + 2
    earlier_periods = periods[:start]
    nearby_periods = periods[start:stop]
    later_periods = periods[stop:]
    readings_df = real_rows(changed_cities.pick(readings_table, nearby_periods))
    existing_df = changed_cities.pick(features_table, nearby_periods)
    lookback_df = _get_lookback_rows(
        readings_df, changed_cities, readings_table, earlier_periods
    )
    if later_periods:
        converged_df = find_cities_with_full_lookback(
            readings_df.filter("timestamp > changed_to")
        )
        unconverged_cities = CityFilter(
            changed_cities.rows.join(converged_df, "city", "left_anti")
        )
        readings_df = readings_df.union(
            real_rows(unconverged_cities.pick(readings_table, later_periods))
        )
        existing_df = existing_df.union(
            unconverged_cities.pick(features_table, later_periods)
        )

    needs_recompute = "timestamp >= changed_from"
    input_df = lookback_df.unionByName(
        readings_df.filter(needs_recompute), allowMissingColumns=True
    ).select(*KEY, *MEASURES, "rows_back")
    with staged(input_df) as staged_df, staged(
        _recompute_features(staged_df, features_table)
    ) as recomputed_df:
        stale_periods = set(
            features_table.differing_periods(
                existing_df.filter(needs_recompute), recomputed_df
            )
        )
        unaffected_df = changed_cities.unaffected(
            features_table, stale_periods.intersection(nearby_periods)
        )
        if later_periods:
            unaffected_df = unaffected_df.union(
                unconverged_cities.unaffected(
                    features_table, stale_periods.intersection(later_periods)
                )
            )
        features_table.overwrite_periods(
            stale_periods,
            features_table.within_periods(recomputed_df, stale_periods).union(
                unaffected_df.select(recomputed_df.columns)
            ),
        )
    return features_table


def _get_lookback_rows(
    nearby_df: DataFrame,
    changed_cities: CityFilter,
    readings_table: KeyedTable,
    earlier_periods: Sequence[str],
) -> DataFrame:
    """Return the non-placeholder lookback readings before each city's change, ranked in ``rows_back`` (1 is latest)."""
    prior_df = nearby_df.filter("timestamp < changed_from")
    depth = SERVING_FEATURE_SPEC.depth
    if earlier_periods:
        full_lookback_df = (
            prior_df.groupBy("city").count().filter(col("count") >= depth)
        )
        short_lookback_cities = CityFilter(
            changed_cities.rows.join(full_lookback_df, "city", "left_anti")
        )
        prior_df = prior_df.union(
            real_rows(short_lookback_cities.pick(readings_table, earlier_periods))
        )
    return top_n_per_group(prior_df, ["city"], [desc("timestamp")], depth, "rows_back")


def _recompute_features(rows: DataFrame, features_table: KeyedTable) -> DataFrame:
    """Recompute features for the ``rows`` after each city's lookback window (see :func:`_get_lookback_rows`).

    These depend on unchanged history in only two ways: lags and rolling means read the lookback rows, and nulls
    that no later row fills take their value from the last stored feature row, which is joined to the latest lookback row.
    """
    last_lookback_df = rows.filter("rows_back = 1")
    stored_features_df = features_table.lookup(last_lookback_df.select(*KEY)).select(
        *KEY, array(*MODEL_COLUMNS).alias("settled")
    )
    remaining_df = rows.filter("rows_back IS DISTINCT FROM 1")
    seeded_df = remaining_df.unionByName(
        materialize(last_lookback_df.join(stored_features_df, list(KEY), "left")),
        allowMissingColumns=True,
    )
    forward_filled_df = build_forward_filled_features(
        Series.of(seeded_df), "settled", keep=["rows_back"]
    ).rows()
    zero_fill_exprs = (
        f"coalesce(double({column}), 0D) AS {column}" for column in MODEL_COLUMNS
    )
    return forward_filled_df.filter("rows_back IS NULL").selectExpr(
        *KEY, *zero_fill_exprs
    )
