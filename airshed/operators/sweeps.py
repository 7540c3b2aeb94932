"""Compute many window columns in one ordered pass over Arrow batches, for :meth:`airshed.operators.series.Series.sweep`.

Spark partitions and sorts the rows and stores the row number in ``PLACE``. A run is a sequence of rows numbered from
1: either a short series or one segment of a long series, so it fits in one task. The wide output is held in memory
only one block at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.schema import columns_ddl

PLACE = "_place"
IS_LOOKBACK = "_borrowed"
START = "_start"

BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class Sweep:
    """A window computation in which ``derive`` builds the double columns ``added`` from ``inputs``.

    The lookback is at most ``depth`` rows. The double columns in ``fill``, existing or added, are then
    forward-filled and backward-filled.
    """

    inputs: Sequence[str]
    depth: int
    added: Sequence[str]
    derive: Callable[[pa.Table], Mapping[str, pa.Array]]
    fill: Sequence[str] = ()

    def apply(self, numbered_df: DataFrame) -> DataFrame:
        """Add the derived columns, fill nulls and drop the lookback rows."""
        passthrough_schema = numbered_df.drop(
            PLACE, IS_LOOKBACK, START, *self.added
        ).schema.toNullable()
        output_cols = [*passthrough_schema.names, *self.added]

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for runs in _rebatch_by_run(batches):
                for block in self._filled_blocks(runs):
                    yield from block.select(output_cols).to_batches()

        return numbered_df.mapInArrow(
            process_batches,
            f"{passthrough_schema.toDDL()}, {columns_ddl(self.added, 'double')}",
        )

    def known_ends(
        self, numbered_df: DataFrame, segment_keys: Sequence[str]
    ) -> DataFrame:
        """Return the ``first`` and ``last`` non-null values per segment and ``slot`` (an index into ``fill``)."""

        def summarize_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in _rebatch_by_run(batches):
                first_values = last_values = [None] * len(self.fill)
                for block in self._blocks(run):
                    first_values = _coalesce(first_values, self._known(block, 0))
                    last_values = _coalesce(self._known(block, -1), last_values)
                boundaries = {"firsts": [first_values], "lasts": [last_values]}
                boundaries = {
                    name: pa.array(values, pa.list_(pa.float64()))
                    for name, values in boundaries.items()
                }
                yield from pa.table(
                    {name: run[name][:1] for name in segment_keys} | boundaries
                ).to_batches()

        schema = f"{numbered_df.select(*segment_keys).schema.toNullable().toDDL()}, firsts array<double>, lasts array<double>"
        exploded_df = numbered_df.mapInArrow(summarize_segments, schema).selectExpr(
            "*", "posexplode(firsts) AS (slot, first)"
        )
        return exploded_df.selectExpr(
            *segment_keys, "slot", "first", "lasts[slot] AS last"
        )

    def _blocks(self, runs: pa.Table) -> Iterator[pa.Table]:
        for start in range(0, len(runs), BLOCK_ROWS):
            overlap = min(start, self.depth)
            rows = runs.slice(start - overlap, overlap + BLOCK_ROWS).combine_chunks()
            block = pa.table(
                {**dict(zip(rows.column_names, rows.columns)), **self.derive(rows)}
            ).slice(overlap)
            yield (
                block.filter(block[IS_LOOKBACK].is_null())
                if IS_LOOKBACK in rows.column_names
                else block
            )

    def _filled_blocks(self, runs: pa.Table) -> Iterator[pa.Table]:
        """Yield blocks with nulls filled.

        A segment takes its initial fill values from ``START``. A multi-block series reads ahead for its first
        non-null values.
        """
        fill_values = [None] * len(self.fill)
        if START in runs.column_names:
            (fill_values,) = runs[START].drop_null().to_pylist()
        elif self.fill and len(runs) > BLOCK_ROWS:
            for block in self._blocks(runs):
                fill_values = _coalesce(fill_values, self._known(block, 0))
                if None not in fill_values:
                    break
        for block in self._blocks(runs):
            columns, run_ids = dict(zip(block.column_names, block.columns)), np.cumsum(
                block[PLACE].to_numpy() == 1
            )
            yield pa.table(
                columns
                | {
                    c: _fill_nulls(columns[c], run_ids, value)
                    for c, value in zip(self.fill, fill_values)
                }
            )
            if len(runs) > BLOCK_ROWS:
                fill_values = _coalesce(self._known(block, -1), fill_values)

    def _known(self, block: pa.Table, index: int) -> list[float | None]:
        non_null_columns = (block[name].drop_null() for name in self.fill)
        return [
            values[index].as_py() if len(values) else None
            for values in non_null_columns
        ]


class TrailingWindow:
    """The values of one column at lags 0 to ``depth``. Lags before the start of a run are treated as null."""

    def __init__(self, rows: pa.Table, column: str, depth: int):
        values = np.pad(
            pc.fill_null(rows[column].cast(pa.float64()), 0.0).to_numpy(), (depth, 0)
        )
        is_valid = np.pad(rows[column].is_valid().to_numpy(), (depth, 0))
        row_numbers = rows[PLACE].to_numpy()
        shifts = [
            slice(depth - offset, len(values) - offset) for offset in range(depth + 1)
        ]
        masks = [
            is_valid[shift] & (row_numbers > offset)
            for offset, shift in enumerate(shifts)
        ]
        self._values = [
            np.where(mask, values[shift], 0.0) for mask, shift in zip(masks, shifts)
        ]
        self._known = [mask.astype(float) for mask in masks]

    def lag(self, offset: int) -> pa.Array:
        """Return the column lagged by ``offset`` rows."""
        return _to_nullable_array(self._values[offset], self._known[offset] > 0)

    def moments(self, size: int, min_periods: int) -> tuple[pa.Array, pa.Array]:
        """Return the rolling mean and sample standard deviation over ``size`` rows.

        Both are null with fewer than ``min_periods`` non-null values. Welford's algorithm gives a standard deviation
        of exactly 0 for constant input and avoids precision loss when the mean is large relative to the spread.
        """
        count, total, mean, m2, delta, step = np.zeros((6, len(self._values[0])))
        with np.errstate(all="ignore"):
            for valid_mask, values in zip(
                self._known[size - 1 :: -1], self._values[size - 1 :: -1]
            ):
                count += valid_mask
                total += values
                np.subtract(values, mean, out=delta)
                delta *= valid_mask
                mean += np.divide(delta, np.maximum(count, 1.0, out=step), out=step)
                delta *= np.subtract(delta, step, out=step)
                m2 += delta
            means = total / count
            stddevs = np.sqrt(m2 / (count - 1))
        return _to_nullable_array(means, count >= min_periods), _to_nullable_array(
            stddevs, count >= max(min_periods, 2)
        )


def _to_nullable_array(values: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    buffers = [
        pa.py_buffer(np.packbits(is_valid, bitorder="little")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.float64(), len(values), buffers)


def _rebatch_by_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables that each hold one run, or all complete short series that lie within one block."""
    pending = []
    for batch in (
        input_batch.slice(offset, BLOCK_ROWS)
        for input_batch in batches
        for offset in range(0, len(input_batch), BLOCK_ROWS)
    ):
        run_starts = np.flatnonzero(batch[PLACE].to_numpy() == 1).tolist()
        n_consumed = 0
        for start in (
            run_starts
            if IS_LOOKBACK in batch.schema.names
            else run_starts[:1] + run_starts[-1:]
        ):
            if len(runs := pa.Table.from_batches([*pending, batch[n_consumed:start]])):
                yield runs
            pending, n_consumed = [], start
        pending.append(batch[n_consumed:])
    if pending:
        yield pa.Table.from_batches(pending)


def _fill_nulls(
    column: pa.ChunkedArray, run_ids: np.ndarray, fill_value: float | None
) -> pa.ChunkedArray:
    """Forward-fill nulls within each run. Leading nulls take ``fill_value``, or are backward-filled if it is None."""
    if not column.null_count:
        return column
    is_valid = column.is_valid().to_numpy()
    row_idx = np.arange(len(column))
    source_idx = np.maximum.accumulate(np.where(is_valid, row_idx, 0))
    if fill_value is None:
        next_valid_idx = np.minimum.accumulate(
            np.where(is_valid, row_idx, row_idx[-1])[::-1]
        )[::-1]
        source_idx = np.where(
            is_valid[source_idx] & (run_ids[source_idx] == run_ids),
            source_idx,
            next_valid_idx,
        )
    filled = column.take(pa.array(source_idx, mask=run_ids[source_idx] != run_ids))
    return filled if fill_value is None else filled.fill_null(fill_value)


def _coalesce(
    values: Sequence[float | None], fallbacks: Sequence[float | None]
) -> list[float | None]:
    return [
        fallback if value is None else value
        for value, fallback in zip(values, fallbacks)
    ]
