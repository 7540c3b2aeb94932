"""Lag, rolling, change and fill features, and the feature tables for training and serving.

Lags and windows count rows, not hours. For time-based windows see :mod:`airshed.operators.hourly`.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from airshed.functions import derived
from airshed.operators.observations import (
    drop_placeholders_if_enough_rows,
    to_observations,
)
from airshed.operators.series import (
    LENGTH,
    POSITION,
    WindowClauses,
    Scan,
    Series,
    count_non_null,
    first_non_null,
    last_non_null,
)
from airshed.operators.sweeps import Sweep, TrailingWindow
from airshed.schema import (
    CALENDAR,
    KEY,
    MEASURES,
    MODEL_FEATURES,
    MODEL_HISTORY_MEASURES,
    MODEL_LAGS,
    MODEL_WINDOWS,
    OBSERVATION_COLUMNS,
    POLLUTION,
    WEATHER,
)

# The latest 20% of each series, rounded up, is held out as the test set.
TEST_ROWS_SQL = "(length + 4) DIV 5"

MODEL_COLUMNS = ("aqi", *MODEL_FEATURES)
_NULLABLE_MODEL_COLUMNS = tuple(
    column for column in MODEL_COLUMNS if column not in CALENDAR
)

_AQI_HISTORY_LAGS = range(1, max(MODEL_LAGS) + 1)
_AQI_HISTORY_COLUMNS = (
    *(f"aqi_lag_{lag}" for lag in reversed(_AQI_HISTORY_LAGS)),
    "aqi",
)
SEED_COLUMNS = tuple(dict.fromkeys((*MODEL_COLUMNS, *_AQI_HISTORY_COLUMNS)))


@dataclass(frozen=True)
class WindowFeatureSpec:
    """Specification of the lags and rolling statistics to compute for a set of measures.

    Rolling windows include the current row. By default they skip nulls and allow partial windows. With
    ``full_windows``, a statistic is null unless its window is complete and contains no nulls.
    """

    measures: Sequence[str]
    lags: Sequence[int] = ()
    windows: Sequence[int] = ()
    deviations: bool = False
    full_windows: bool = False

    @property
    def depth(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max([0, *self.lags, *(size - 1 for size in self.windows)])

    def expressions(self, over: WindowClauses) -> dict[str, str]:
        """Return the SQL window expressions, keyed by output column name."""
        columns = {
            f"{measure}_lag_{lag}": f"lag({measure}, {lag}) {over.ordered}"
            for measure in self.measures
            for lag in self.lags
        }
        statistics = (
            {"mean": "avg", "std": "stddev_samp"}
            if self.deviations
            else {"mean": "avg"}
        )
        for measure in self.measures:
            for size in self.windows:
                frame = over.trailing(size)
                for stat_name, function in statistics.items():
                    expr = f"{function}({measure}) {frame}"
                    if self.full_windows:
                        expr = f"if(count({measure}) {frame} = {size}, {expr}, NULL)"
                    columns[f"{measure}_rolling_{stat_name}_{size}"] = expr
        return columns

    def as_sweep(self) -> Sweep:
        """Return a :class:`Sweep` that computes the same features through :meth:`Series.sweep`."""
        return Sweep(
            self.measures,
            self.depth,
            list(self.expressions(WindowClauses(KEY[:1], KEY[1:]))),
            self._arrays,
        )

    def _arrays(self, rows: pa.Table) -> dict[str, pa.Array]:
        columns = {}
        for measure in self.measures:
            window = TrailingWindow(rows, measure, self.depth)
            columns |= {f"{measure}_lag_{lag}": window.lag(lag) for lag in self.lags}
            for size in self.windows:
                mean, stddev = window.moments(size, size if self.full_windows else 1)
                columns |= {
                    f"{measure}_rolling_mean_{size}": mean,
                    f"{measure}_rolling_std_{size}": stddev,
                }
        return columns


WIDE_FEATURE_SPEC = WindowFeatureSpec(
    (*POLLUTION, *WEATHER), (1, 3, 6, 12, 24), (3, 6, 12, 24), deviations=True
)
TRAINING_FEATURE_SPEC = WindowFeatureSpec(
    MODEL_HISTORY_MEASURES, MODEL_LAGS, MODEL_WINDOWS
)
SERVING_FEATURE_SPEC = WindowFeatureSpec(
    MODEL_HISTORY_MEASURES, MODEL_LAGS, MODEL_WINDOWS, full_windows=True
)


def add_window_features(series: Series, spec: WindowFeatureSpec) -> Series:
    """Add lags and rolling statistics without filling nulls.

    Spark recomputes a sliding frame for every row, which is slow for standard deviations. Specs that include
    them use :meth:`Series.sweep` instead when all measures are doubles.
    """
    dtypes = dict(series.short.dtypes)
    if (
        spec.deviations
        and spec.windows
        and {dtypes.get(measure) for measure in spec.measures} == {"double"}
    ):
        return series.sweep(spec.as_sweep())
    return series.look_back(spec.measures, spec.depth, spec.expressions)


def forward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Replace each null with the city's previous non-null value, with no lookback limit."""
    return series.scan({column: last_non_null(column) for column in columns})


def backward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Replace each null with the city's next non-null value."""
    return forward_fill(series.reversed(), columns).reversed()


def forward_backward_fill(
    series: Series, columns: Sequence[str], **extra_scans: Scan
) -> Series:
    """Forward-fill, then backward-fill, and compute ``extra_scans`` in the same pass.

    A forward fill leaves only leading nulls, which can be replaced with the first non-null value of the
    series. This avoids a second sort in reverse order.
    """
    first_scans = {f"_first_{column}": first_non_null(column) for column in columns}
    scanned = series.scan(
        {
            **{column: last_non_null(column) for column in columns},
            **first_scans,
            **extra_scans,
        }
    )
    filled = scanned.with_columns(
        {column: f"coalesce({column}, _first_{column})" for column in columns}
    )
    return filled.transform(lambda rows: rows.drop(*first_scans))


def compare_fills(series: Series, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return each column with the training fill (forward, backward, zero) and the serving fill (forward, zero)."""
    scans = {column: last_non_null(column) for column in columns}
    scans |= {f"_first_{column}": first_non_null(column) for column in columns}
    select_exprs = []
    for column in columns:
        select_exprs.append(
            f"coalesce({column}, _first_{column}, 0D) AS {column}_training"
        )
        select_exprs.append(f"coalesce({column}, 0D) AS {column}_serving")
    return series.scan(scans).rows().selectExpr(*KEY, *select_exprs)


def add_change_features(series: Series) -> Series:
    """Add the AQI change from the previous row. Requires the ``aqi_lag_1`` column.

    ``aqi_change_rate`` is the simple difference. ``aqi_change_rate_pct`` uses the forward-filled AQI and
    is null when the previous value is zero.
    """
    scanned = series.scan({"_known_before": last_non_null("aqi_lag_1")})
    return scanned.transform(
        lambda rows: _add_change_columns("_known_before", rows).drop("_known_before")
    )


def compute_aqi_changes(series: Series) -> DataFrame:
    """Return the AQI, its difference, its percent change and a guarded variant that is 0 if the previous AQI is 0."""
    changes_df = add_change_features(
        add_window_features(series, WindowFeatureSpec(["aqi"], lags=[1]))
    ).rows()
    guarded_pct = derived.safe_percent_change(col("aqi"), col("aqi_lag_1"))
    return changes_df.select(
        *KEY,
        "aqi",
        "aqi_change_rate",
        "aqi_change_rate_pct",
        guarded_pct.alias("aqi_change_pct_guarded"),
    )


def build_training_features(series: Series) -> DataFrame:
    """Build the wide feature table: observations with 55 lags, 88 rolling statistics and 2 change features.

    Placeholders are dropped for cities with enough real rows. Features are computed from unfilled values,
    then forward- and backward-filled. The wide columns are added last so that they are never shuffled.
    """
    base_features = _build_unfilled_training_features(
        series, WindowFeatureSpec(["aqi"], lags=[1])
    )
    sweep = WIDE_FEATURE_SPEC.as_sweep()
    columns = [
        *OBSERVATION_COLUMNS,
        *sweep.added,
        "aqi_change_rate",
        "aqi_change_rate_pct",
    ]
    nullable_columns = [column for column in columns if column not in (*KEY, *CALENDAR)]
    return (
        base_features.sweep(replace(sweep, fill=nullable_columns))
        .rows()
        .selectExpr(*columns)
    )


def design_matrix(series: Series) -> DataFrame:
    """Return the ``aqi`` label and the 34 model features, marking each city's latest 20% as ``split = 'test'``.

    The features match :func:`build_training_features`, with remaining nulls filled with 0. Cities whose AQI
    is always null are excluded. ``position`` and ``length`` locate each row in its city's series.
    """
    observations = drop_placeholders_if_enough_rows(series.stored()).transform(
        to_observations
    )
    filled_df = _build_filled_model_features(
        observations, position=POSITION, length=LENGTH
    ).rows()
    split_expr = f"if(position >= length - {TEST_ROWS_SQL}, 'test', 'train') AS split"
    return filled_df.filter("aqi IS NOT NULL").selectExpr(
        *KEY, split_expr, *_zero_fill_exprs(), "position", "length"
    )


def serving_features(real_series: Series) -> Series:
    """Return the AQI and the 34 model features for real (non-placeholder) rows, without lookahead.

    Rolling means require a full window. Nulls are forward-filled, then filled with 0.
    """
    return build_forward_filled_features(real_series).transform(
        lambda rows: rows.selectExpr(*KEY, *_zero_fill_exprs())
    )


def build_forward_filled_features(
    real_series: Series, state_col: str | None = None, keep: Sequence[str] = ()
) -> Series:
    """Build :func:`serving_features` without the final zero fill, so leading nulls remain.

    ``state_col`` names an array column of precomputed ``MODEL_COLUMNS`` values. Its non-null values override
    the computed ones and are forward-filled into later rows.
    """
    unfilled = _build_unfilled_serving_features(
        real_series, SERVING_FEATURE_SPEC, [*keep, state_col] if state_col else keep
    )
    if state_col:
        overrides = {
            column: f"coalesce({state_col}[{i}], {column})"
            for i, column in enumerate(MODEL_COLUMNS)
        }
        unfilled = unfilled.with_columns(overrides)
    return forward_fill(unfilled, _NULLABLE_MODEL_COLUMNS)


def build_forecast_seeds(real_series: Series) -> DataFrame:
    """Return each city's latest :func:`serving_features` row as the initial state for its forecast.

    Adds ``n_rows``, the city's row count, and ``history``, its recent AQI values from oldest to newest,
    zero-padded if there are too few. Only the last non-null value of each feature is needed, so an
    aggregation replaces the forward fill.
    """
    return to_forecast_seeds(get_last_known_features(real_series))


def get_last_known_features(real_series: Series) -> DataFrame:
    """Return each city's latest ``timestamp``, ``n_rows`` and last non-null value of each of ``SEED_COLUMNS``."""
    last_value_exprs = {
        c: f"max_by({c}, if({c} IS NULL, NULL, timestamp))" for c in SEED_COLUMNS
    }
    unfilled = _build_unfilled_serving_features(
        real_series, replace(SERVING_FEATURE_SPEC, lags=_AQI_HISTORY_LAGS)
    )
    return unfilled.aggregate(
        {"timestamp": "max(timestamp)", **last_value_exprs, "n_rows": "count(*)"}
    )


def to_forecast_seeds(last_known_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`get_last_known_features` to the :func:`build_forecast_seeds` schema."""
    history_sql = ", ".join(
        f"coalesce({column}, 0D)" for column in _AQI_HISTORY_COLUMNS
    )
    return last_known_df.selectExpr(
        *KEY, *_zero_fill_exprs(), "n_rows", f"array({history_sql}) AS history"
    )


def find_cities_with_full_lookback(recent_df: DataFrame) -> DataFrame:
    """Return cities with enough history in ``recent_df`` to compute features from their last real row onward.

    It is sufficient that one row has every measure and seven consecutive rows have both PM2.5 and PM10.
    The latter is checked with counts to avoid a sort: m gaps leave at most m + 1 runs, so more than
    6 * (m + 1) rows with both values guarantee a run of seven.
    """
    gap_count = "count_if(pm2_5 IS NULL OR pm10 IS NULL)"
    has_full_window = (
        f"count(*) - {gap_count} > {SERVING_FEATURE_SPEC.depth} * ({gap_count} + 1)"
    )
    checks_df = recent_df.groupBy("city").agg(
        F.expr(f"{has_full_window} AND count({', '.join(MEASURES)}) > 0 AS suffices")
    )
    return checks_df.filter("suffices").select("city")


def _add_change_columns(known_before: str, rows: DataFrame) -> DataFrame:
    aqi = col("aqi")
    previous_aqi = col(known_before)
    change_columns = {
        "aqi_change_rate": aqi - col("aqi_lag_1"),
        "aqi_change_rate_pct": derived.percent_change(
            coalesce(aqi, previous_aqi), previous_aqi
        ),
    }
    return rows.withColumns(change_columns)


def _build_filled_model_features(observations: Series, **extra_scans: Scan) -> Series:
    """Build the model columns, forward- and backward-filled.

    Lags and rolling means, half of the columns, need no separate fill. A forward-filled lag equals the lag of
    the forward-filled measure. The last mean before a gap and the first mean of a series each cover a single
    value, so a null mean can be replaced with the filled measure.
    """
    ffill_cols = {measure: f"_known_{measure}" for measure in MODEL_HISTORY_MEASURES}
    specs = (
        WindowFeatureSpec(["aqi"], [1]),
        WindowFeatureSpec(list(ffill_cols.values()), MODEL_LAGS),
        replace(TRAINING_FEATURE_SPEC, lags=()),
    )
    unfilled = observations.scan(
        {ffill_cols[measure]: last_non_null(measure) for measure in ffill_cols}
    ).look_back(
        [*ffill_cols, *ffill_cols.values()],
        TRAINING_FEATURE_SPEC.depth,
        lambda over: {
            name: sql for spec in specs for name, sql in spec.expressions(over).items()
        },
    )
    fill_exprs = {}
    for measure, ffill_col in ffill_cols.items():
        first_col = f"_first_{measure}"
        count_col = f"_n_{measure}"
        extra_scans |= {
            first_col: first_non_null(measure),
            count_col: count_non_null(ffill_col),
        }
        fill_exprs[measure] = f"coalesce({ffill_col}, {first_col})"
        for lag in MODEL_LAGS:
            fill_exprs[f"{measure}_lag_{lag}"] = (
                f"coalesce({ffill_col}_lag_{lag}, if({count_col} > {lag}, {first_col}, NULL))"
            )
        for mean_col in (f"{measure}_rolling_mean_{size}" for size in MODEL_WINDOWS):
            fill_exprs[mean_col] = f"coalesce({mean_col}, {ffill_col}, {first_col})"
    remaining_cols = [
        column for column in _NULLABLE_MODEL_COLUMNS if column not in fill_exprs
    ]
    with_changes = unfilled.transform(
        partial(_add_change_columns, f"{ffill_cols['aqi']}_lag_1")
    )
    return forward_backward_fill(
        with_changes, remaining_cols, **extra_scans
    ).with_columns(fill_exprs)


def _build_unfilled_training_features(
    series: Series, spec: WindowFeatureSpec
) -> Series:
    return add_change_features(
        add_window_features(
            drop_placeholders_if_enough_rows(series.stored()).transform(
                to_observations
            ),
            spec,
        )
    )


def _build_unfilled_serving_features(
    real_series: Series, spec: WindowFeatureSpec, keep: Sequence[str] = ()
) -> Series:
    return add_window_features(
        real_series.transform(lambda rows: to_observations(rows, keep=keep)), spec
    ).with_columns(
        {
            "aqi_change_rate": "aqi - aqi_lag_1",
            "aqi_change_rate_pct": "try_divide(100 * (aqi - aqi_lag_1), aqi_lag_1)",
        }
    )


def _zero_fill_exprs() -> list[str]:
    return [f"coalesce(double({column}), 0D) AS {column}" for column in MODEL_COLUMNS]
