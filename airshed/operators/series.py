"""Skew-aware time series operations per city.

A window partitioned by city sorts each city in one task. :class:`Series` therefore splits the data in two:

* Short series are known to fit in one task. They are shuffled by key once, and all later deduplication, windows
  and aggregates reuse that partitioning.
* Long series are split into time segments. Windows run per segment, and cross-segment state (preceding rows,
  the last non-null value, a row count) is supplied as a small summary. Each step reads its input twice, for the
  summary and for the window, so the input is materialized first to avoid recomputation.

Both paths give exactly the result of one window over the whole series. Expressions are SQL strings because
feature tables have hundreds of them and each string needs only one JVM call.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from airshed.operators.joins import broadcast_or_salted_join, can_broadcast
from airshed.operators.keyed import keep_last, top_n_per_group
from airshed.operators.segments import SEGMENT, Segments
from airshed.operators.sweeps import IS_LOOKBACK, PLACE, START, Sweep
from airshed.session import materialize


class WindowClauses:
    """SQL ``OVER`` clauses for a given partitioning and ordering."""

    def __init__(
        self,
        partition_cols: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ):
        ordering = ", ".join(
            f"{column} DESC" if descending else column for column in order
        )
        self._window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {ordering}"
        self.ordered = f"OVER ({self._window})"
        self.so_far = self._frame("UNBOUNDED PRECEDING", "CURRENT ROW")
        self.before = self._frame("UNBOUNDED PRECEDING", "1 PRECEDING")
        self.whole = self._frame("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")

    def trailing(self, size: int) -> str:
        """Return the clause for a frame of ``size`` rows ending at the current row."""
        return self._frame(f"{size - 1} PRECEDING", "CURRENT ROW")

    def preceding(self, size: int) -> str:
        """Return the clause for a frame of the ``size`` rows before the current row."""
        return self._frame(f"{size} PRECEDING", "1 PRECEDING")

    def _frame(self, start: str, end: str) -> str:
        return f"OVER ({self._window} ROWS BETWEEN {start} AND {end})"


class Scan(NamedTuple):
    """An unbounded window computation, defined by four SQL templates.

    ``within`` computes the value within one segment, which is sufficient for a short series. ``summary``
    aggregates a segment to one value, ``across`` is a window over those summaries, and ``merge`` combines
    ``within`` and ``across``.
    """

    within: str
    summary: str
    across: str
    merge: str


def last_non_null(column: str) -> Scan:
    """Build a scan for the last non-null value up to and including the current row."""
    return Scan(
        f"last({column}, true) {{over.so_far}}",
        f"{{last_by}}({column}, if({column} IS NULL, NULL, {{order}}))",
        "last({summary}, true) {over.before}",
        "coalesce({within}, {across})",
    )


def first_non_null(column: str) -> Scan:
    """Build a scan for the first non-null value in the whole series."""
    return Scan(
        f"first({column}, true) {{over.whole}}",
        f"{{first_by}}({column}, if({column} IS NULL, NULL, {{order}}))",
        "first({summary}, true) {over.whole}",
        "coalesce({across}, {within})",
    )


def count_non_null(column: str) -> Scan:
    """Build a scan for the number of non-null values in the whole series."""
    return Scan(
        f"count({column}) {{over.whole}}",
        f"count({column})",
        "sum({summary}) {over.whole}",
        "{across}",
    )


def min_preceding(column: str) -> Scan:
    """Build a scan for the minimum over all rows before the current row."""
    return Scan(
        f"min({column}) {{over.before}}",
        f"min({column})",
        "min({summary}) {over.before}",
        "least({within}, {across})",
    )


# Scans for the zero-based row index within a series and for the series' row count.
POSITION = Scan(
    "row_number() {over.ordered} - 1L",
    "count(*)",
    "sum({summary}) {over.before}",
    "{within} + coalesce({across}, 0)",
)
LENGTH = Scan(
    "count(*) {over.whole}", "count(*)", "sum({summary}) {over.whole}", "{across}"
)


@dataclass(frozen=True)
class Series:
    """Rows grouped by a key and ordered by time. Create with :meth:`of`; convert to a DataFrame with :meth:`rows`.

    Use the constructor directly if all series are known to be short. Key and order columns must be non-null.
    All methods except :meth:`deduplicate` expect them to uniquely identify a row.
    """

    short: DataFrame
    long: DataFrame | None = None
    segments: Segments | None = None
    key: str = "city"
    order: tuple[str, ...] = ("timestamp",)
    descending: bool = False
    long_is_stored: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: str = "city", order: Sequence[str] = ("timestamp",)
    ) -> "Series":
        """Group ``df`` by a string key. ``order`` is a timestamp column followed by any tie-breakers.

        Long series are detected eagerly, so pass a table scan or a materialized DataFrame.
        """
        segments = Segments.find(df, key, order[0])
        if segments is None:
            return cls(df.repartition(key), key=key, order=tuple(order))
        short_df, long_df = segments.split(df)
        return cls(short_df.repartition(key), long_df, segments, key, tuple(order))

    @classmethod
    def pooled(cls, df: DataFrame, key: str = "area") -> "Series":
        """Pool all rows into one unordered long series with the key ``all``, for totals and quartiles."""
        labelled_df = df.withColumn(key, lit("all"))
        return cls(labelled_df.filter(lit(False)), labelled_df, key=key)

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self.short.columns

    def rows(self) -> DataFrame:
        """Return the union of the short and long series as one DataFrame."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(SEGMENT))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that never combines rows across keys, such as a filter or a projection."""
        return replace(
            self,
            short=func(self.short),
            long=None if self.long is None else func(self.long),
        )

    def with_columns(self, expressions: Mapping[str, str]) -> "Series":
        """Add or replace columns using row-level SQL expressions."""
        return self.transform(lambda df: _add_sql_columns(df, expressions))

    def stored(self) -> "Series":
        """Segment and materialize the long series for steps that read them twice."""
        if self.segments is None or self.long is None or self.long_is_stored:
            return self
        return replace(
            self, long=materialize(self.segments.assign(self.long)), long_is_stored=True
        )

    def reversed(self) -> "Series":
        """Reverse the sort order, turning lookback operations into lookahead operations."""
        return replace(self, descending=not self.descending)

    def deduplicate(self, version_col: str) -> "Series":
        """Deduplicate on the key and order columns, keeping the row with the highest ``version_col``."""
        over = WindowClauses([self.key], [*self.order, version_col])
        is_superseded = " AND ".join(
            f"lead({column}) {over.ordered} <=> {column}" for column in self.order
        )
        short_df = _add_sql_columns(self.short, {"_superseded": is_superseded}).filter(
            "NOT _superseded"
        )
        long_df = (
            None
            if self.long is None
            else keep_last(self.long, [self.key, *self.order], [version_col])
        )
        return replace(
            self, short=short_df.drop("_superseded"), long=long_df, long_is_stored=False
        )

    def newest(self, n: int, rank_col: str = "recency") -> "Series":
        """Keep the latest ``n`` rows of each series, ranked from 1. All resulting series are short."""
        order = [desc(column) for column in self.order]
        latest = self.transform(
            lambda df: top_n_per_group(df, [self.key], order, n, rank_col)
        )
        return replace(self, short=latest.rows(), long=None, segments=None)

    def aggregate(self, aggregates: Mapping[str, str]) -> DataFrame:
        """Aggregate each series to one row."""
        return self.transform(
            lambda df: _aggregate_sql(df, [self.key], aggregates)
        ).rows()

    def with_totals(self, aggregates: Mapping[str, str]) -> "Series":
        """Add aggregates of the whole series to each of its rows."""
        full_window = self._over().whole
        short_df = _add_sql_columns(
            self.short,
            {name: f"{sql} {full_window}" for name, sql in aggregates.items()},
        )
        if self.long is None:
            return replace(self, short=short_df)
        totals_df = materialize(_aggregate_sql(self.long, [self.key], aggregates))
        return replace(self, short=short_df, long=self.long_rows_with(totals_df))

    def long_rows_with(self, lookup_df: DataFrame) -> DataFrame:
        """Left join the long series to ``lookup_df``, which has one row per key."""
        n_series = self.segments.n_long if self.segments else 1
        return broadcast_or_salted_join(
            self.long, lookup_df, n_series, [self.key], self.order, "left"
        )

    def look_back(
        self,
        input_cols: Sequence[str],
        depth: int,
        build_exprs: Callable[[WindowClauses], Mapping[str, str]],
    ) -> "Series":
        """Add window columns computed from ``input_cols`` with a lookback of at most ``depth`` rows."""
        short_df = _add_sql_columns(self.short, build_exprs(self._over()))
        if self.long is None:
            return replace(self, short=short_df)
        extended_df = self._with_borrowed_rows(input_cols, depth)
        long_df = (
            _add_sql_columns(extended_df, build_exprs(self._over(SEGMENT)))
            .filter(f"{IS_LOOKBACK} IS NULL")
            .drop(IS_LOOKBACK)
        )
        return replace(self, short=short_df, long=long_df, long_is_stored=False)

    def sweep(self, sweep: Sweep) -> "Series":
        """Add columns computed on ordered Arrow batches. A subsequent window triggers another shuffle."""
        short_df = sweep.apply(self._numbered(self.short))
        if self.long is None:
            return replace(self, short=short_df)
        extended_df = self._with_borrowed_rows(sweep.inputs, sweep.depth)
        if sweep.fill:
            boundaries_df = sweep.known_ends(
                self._numbered(extended_df, SEGMENT), [self.key, SEGMENT]
            )
            extended_df = extended_df.unionByName(
                self._start_values(boundaries_df), allowMissingColumns=True
            )
        return replace(
            self,
            short=short_df,
            long=sweep.apply(self._numbered(extended_df, SEGMENT)),
            long_is_stored=False,
        )

    def scan(self, scans: Mapping[str, Scan]) -> "Series":
        """Add or replace columns computed over unbounded windows."""
        over = self._over()
        short_df = _add_sql_columns(
            self.short,
            {name: scan.within.format(over=over) for name, scan in scans.items()},
        )
        if self.long is None:
            return replace(self, short=short_df)
        segmented_df, over = self.segments.assign(self.stored().long), self._over(
            SEGMENT
        )
        across_cols = {name: f"_across_{name}" for name in scans}
        across_df = self._across_segments(
            segmented_df, {across_cols[name]: scan for name, scan in scans.items()}
        )
        merge_exprs = {
            name: scan.merge.format(
                within=scan.within.format(over=over), across=across_cols[name]
            )
            for name, scan in scans.items()
        }
        if can_broadcast(across_df, self.segments.count):
            across_df = broadcast(across_df)
        long_df = _add_sql_columns(
            segmented_df.join(across_df, [self.key, SEGMENT], "left"), merge_exprs
        )
        return replace(
            self,
            short=short_df,
            long=long_df.drop(*across_cols.values()),
            long_is_stored=False,
        )

    def _over(self, *extra_keys: str) -> WindowClauses:
        return WindowClauses([self.key, *extra_keys], self.order, self.descending)

    def _numbered(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return _add_sql_columns(
            df, {PLACE: f"row_number() {self._over(*extra_keys).ordered}"}
        )

    def _with_borrowed_rows(self, input_cols: Sequence[str], depth: int) -> DataFrame:
        segmented_df = self.segments.assign(self.stored().long)
        lookback_df = self._rows_before_segments(
            segmented_df, input_cols, max(depth, 1)
        ).withColumn(IS_LOOKBACK, lit(True))
        return segmented_df.unionByName(lookback_df, allowMissingColumns=True)

    def _start_values(self, boundaries_df: DataFrame) -> DataFrame:
        """Build one lookback row per segment with the fill values for its leading nulls."""
        over = WindowClauses([self.key, "slot"], [SEGMENT], self.descending)
        fill_values_df = _add_sql_columns(
            boundaries_df,
            {
                START: f"coalesce(last(last, true) {over.before}, first(first, true) {over.whole})"
            },
        )
        values_by_slot = f"sort_array(collect_list((slot, {START}))).{START}"
        return _aggregate_sql(
            fill_values_df, [self.key, SEGMENT], {START: values_by_slot}
        ).withColumn(IS_LOOKBACK, lit(True))

    def _rows_before_segments(
        self, df: DataFrame, input_cols: Sequence[str], depth: int
    ) -> DataFrame:
        """Return the ``depth`` rows preceding each segment, labelled with that segment.

        Only non-empty segments appear, so the previous ``depth`` segments always cover the lookback.
        """
        segment_keys = [self.key, SEGMENT]
        reverse_order = [
            asc(column) if self.descending else desc(column) for column in self.order
        ]
        tails_df = top_n_per_group(
            df, segment_keys, reverse_order, depth, "_from_end"
        ).groupBy(*segment_keys)
        tails_df = tails_df.agg(
            collect_list(struct(*self.order, *input_cols)).alias("_tail")
        )
        over = WindowClauses([self.key], [SEGMENT], self.descending)
        candidates = expr(f"flatten(collect_list(_tail) {over.preceding(depth)})")
        nearest_rows = F.slice(sort_array(candidates, asc=self.descending), 1, depth)
        return tails_df.withColumn("_nearest", nearest_rows).select(
            *segment_keys, inline("_nearest")
        )

    def _across_segments(self, df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Return one row per segment with the cross-segment value of each scan."""
        first_by, last_by = (
            ("max_by", "min_by") if self.descending else ("min_by", "max_by")
        )
        template_args = {
            "first_by": first_by,
            "last_by": last_by,
            "order": f"({', '.join(self.order)})",
        }
        summary_exprs = {
            name: scan.summary.format(**template_args) for name, scan in scans.items()
        }
        over = WindowClauses([self.key], [SEGMENT], self.descending)
        across_exprs = {
            name: scan.across.format(summary=name, over=over)
            for name, scan in scans.items()
        }
        return _add_sql_columns(
            _aggregate_sql(df, [self.key, SEGMENT], summary_exprs), across_exprs
        )


def _add_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            columns | {name: f"{sql} AS `{name}`" for name, sql in expressions.items()}
        ).values()
    )


def _aggregate_sql(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in aggregates.items())
    )
