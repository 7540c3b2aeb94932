"""Named, versioned Parquet tables with upsert support.

Plain Parquet has no ``MERGE``, and overwriting a partition in place loses data if the job fails during the
commit. Tables are therefore partitioned into event-time periods, and each write puts the affected periods in
a new folder. A small JSON manifest, written last, maps each period to its folder. As a result, writes
rewrite only the affected periods, are atomic, and are safe to retry.

Tables are single-writer. Replaced folders are retained for active readers; see :meth:`KeyedTable.superseded`.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    expr,
    lit,
    pmod,
    rand,
    rank,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airshed.errors import AirshedError, NotFound
from airshed.functions import clock
from airshed.operators.keyed import IS_NEW, keep_last, union_stored_and_new
from airshed.session import create_small_df
from airshed.sources.csv_files import CSV_OPTIONS
from airshed.sources.folders import Location, staged

_PERIOD_COLUMN = "period"
_DEFAULT_PERIOD = "all"

# A key with about this many rows in one batch triggers an extra deduplication shuffle. Hot keys are found by sampling.
HOT_KEY_ROWS = 10_000
_SAMPLES_PER_HOT_KEY = 20


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``event_time``, if set, is a key column that determines a row's period.

    ``provenance`` declares metadata columns that writers use to rank and delete rows. They are hidden from readers.
    Disabling ``rebalance`` saves a shuffle when writing new periods, but produces one file per task and period.
    """

    name: str
    description: str
    schema: str
    key: Sequence[str]
    event_time: str | None = None
    version: int = 1
    period_days: int = 7
    provenance: str = ""
    rebalance: bool = True


class KeyedTable:
    """A table with one row per key, stored at ``<root>/<name>/v<version>``."""

    def __init__(self, root: Location, name: str, version: int = 1):
        """Open an existing table."""
        self.spark = root.spark
        self._folder = root / name / f"v{version}"
        if not (self._folder / "table.json").exists():
            versions = ", ".join((root / name).names()) or "none"
            raise NotFound(
                f"no table {name!r} of version {version} in {root.path} (versions: {versions})"
            )
        self.spec = TableSpec(**json.loads((self._folder / "table.json").read_text()))
        self._columns = StructType.fromDDL(self.spec.schema).names
        self._stored_ddl = ", ".join(
            filter(None, [self.spec.schema, self.spec.provenance])
        )
        self._schema = StructType.fromDDL(self._stored_ddl)

    @classmethod
    def create_if_absent(cls, root: Location, spec: TableSpec) -> "KeyedTable":
        """Open the table, creating an empty one if needed. An existing table must have the same schema and key."""
        spec_file = root / spec.name / f"v{spec.version}" / "table.json"
        if not spec_file.exists():
            spec_file.create_text(json.dumps(asdict(spec), indent=2))
        table = cls(root, spec.name, spec.version)
        stored = table.spec
        if (stored.schema, stored.provenance, list(stored.key)) != (
            spec.schema,
            spec.provenance,
            list(spec.key),
        ):
            raise AirshedError(
                f"table {spec.name!r} exists with other columns or key; use a new version"
            )
        return table

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows whose event time is within the inclusive bounds. Naive datetimes are treated as UTC."""
        if (start or end) and self.spec.event_time is None:
            raise AirshedError(
                f"table {self.spec.name!r} has no event time to read a range of"
            )
        start, end = _as_utc(start), _as_utc(end)
        folders = self._state()["periods"]
        df = self._read(
            [
                folders[period]
                for period in folders
                if self._overlaps(period, start, end)
            ]
        )
        return self._visible(within(df, self.spec.event_time, start, end))

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the given periods, such as those returned by an upsert."""
        return self._visible(self._read_periods(self._state(), periods))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all its columns, which must include the event time."""
        periods = self._periods_of(keys_df) if self.periods() else []
        return self.read_periods(periods).join(keys_df, keys_df.columns, "left_semi")

    def upsert(
        self,
        batch_df: DataFrame,
        prefer: Sequence[Column | str] = (),
        deletes_df: DataFrame | None = None,
        skip_unchanged: bool = False,
    ) -> list[str]:
        """Insert rows, fully replacing stored rows with the same key, and return the affected periods.

        For each key, the stored or new row that ranks highest by ``prefer`` is kept, with ties going to the new row.
        Stored rows that match ``deletes_df`` on all its columns, which must include the event time, are deleted first.
        With ``skip_unchanged`` and no ``deletes_df``, replaying a batch does not rewrite any event-time period.
        """
        manifest = self._state()
        key = self.spec.key
        batch_df = self._as_stored(batch_df)
        if not manifest["periods"]:
            return self._commit(
                manifest, [], self._by_period(keep_last(batch_df, key, prefer or key))
            )
        with staged(batch_df) as staged_df:
            return self._merge(manifest, staged_df, prefer, deletes_df, skip_unchanged)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows that match ``keys_df`` on all its columns, and insert ``df``.

        ``keys_df`` has some or all key columns, including the event time. Every row of ``df`` must match it.
        """
        periods = self._periods_of(keys_df)
        retained_df = self._read_periods(self._state(), periods).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self.overwrite_periods(periods, retained_df.unionByName(self._as_stored(df)))

    def overwrite_periods(self, periods: Collection[str], df: DataFrame) -> None:
        """Overwrite ``periods`` with ``df``, which must have unique keys."""
        if periods:
            self._commit(self._state(), periods, self._by_period(self._as_stored(df)))

    def differing_periods(self, old_df: DataFrame, new_df: DataFrame) -> list[str]:
        """Return the periods in which two DataFrames differ, using 64-bit row hashes. Each must have unique keys."""
        union_df = self._as_stored(old_df).union(self._as_stored(new_df))
        checksums_df = union_df.groupBy(self._period().alias(_PERIOD_COLUMN)).agg(
            bit_xor(self._digest()).alias("unmatched")
        )
        return [
            period
            for (period,) in checksums_df.filter("unmatched != 0")
            .select(col(_PERIOD_COLUMN).cast("string"))
            .collect()
        ]

    def within_periods(self, df: DataFrame, periods: Collection[str]) -> DataFrame:
        """Filter ``df`` to the given periods."""
        return df.filter(
            coalesce(self._period().cast("string").isin(*periods), lit(None in periods))
        )

    def periods(self, start: datetime | None = None) -> list[str]:
        """List the start dates of non-empty periods, oldest first, excluding periods that end before ``start``."""
        return sorted(
            period
            for period in self._state()["periods"]
            if self._overlaps(period, _as_utc(start), None)
        )

    def refresh_csv_copy(self) -> list[str]:
        """Export periods changed since the last call to CSV with headers, and return all folders of the CSV copy."""
        manifest = self._state()
        stale_periods = [
            period for period in manifest["periods"] if period not in manifest["csv"]
        ]
        if stale_periods:
            csv_folders = self._write(
                self._visible(self._read_periods(manifest, stale_periods)),
                "csv",
                CSV_OPTIONS,
            )
            manifest = self._save(
                manifest, manifest["periods"], manifest["csv"] | csv_folders
            )
        return [
            (self._folder / manifest["csv"][period]).path
            for period in sorted(manifest["csv"])
        ]

    def superseded(self) -> list[str]:
        """List the folders the table no longer references. A retention job may delete them while no job is running."""
        manifest = self._state()
        in_use = {*manifest["periods"].values(), *manifest["csv"].values()}
        write_folders = (
            f"{fmt}/{name}"
            for fmt in ("parquet", "csv")
            for name in (self._folder / fmt).names()
        )
        folders = (
            folder
            for write_folder in write_folders
            for folder in self._period_folders(write_folder).values()
        )
        return [
            (self._folder / folder).path for folder in folders if folder not in in_use
        ]

    def _merge(
        self,
        manifest: dict[str, Any],
        batch_df: DataFrame,
        prefer: Sequence[Column | str],
        deletes_df: DataFrame | None,
        skip_unchanged: bool,
    ) -> list[str]:
        key, (probe_hashes, has_hot_key) = self.spec.key, self._inspect(batch_df)
        if has_hot_key:
            batch_df = keep_last(batch_df, key, prefer or key)
        periods = set(probe_hashes)
        unchanged_periods = set()
        if deletes_df is not None:
            periods.update(self._periods_of(deletes_df))
        elif skip_unchanged and (
            unchanged_periods := self._periods_holding(
                manifest, batch_df, probe_hashes, prefer
            )
        ):
            periods -= unchanged_periods
            batch_df = self.within_periods(batch_df, periods)
        if not periods:
            return sorted(unchanged_periods)
        stored_df = self._read_periods(manifest, periods)
        if deletes_df is not None:
            stored_df = stored_df.join(deletes_df, deletes_df.columns, "left_anti")
        # A single range shuffle both co-locates rows with the same key and clusters the output files by time.
        union_df = union_stored_and_new(stored_df, batch_df).repartitionByRange(
            *self._file_order()
        )
        written_periods = self._commit(
            manifest, periods, keep_last(union_df, key, [*prefer, IS_NEW]).drop(IS_NEW)
        )
        return sorted([*written_periods, *unchanged_periods])

    def _state(self) -> dict[str, Any]:
        """Load the latest manifest. Commit IDs are contiguous, so an exponential search avoids listing every commit."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        latest_id = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda commit_id: not self._commit_file(commit_id).exists(),
        )
        return (
            json.loads(self._commit_file(latest_id).read_text())
            if latest_id
            else {"commit": 0, "periods": {}, "csv": {}}
        )

    def _commit_file(self, commit_id: int) -> Location:
        return self._folder / "commits" / f"{commit_id:010d}.json"

    def _save(
        self,
        previous_manifest: dict[str, Any],
        periods: dict[str, str],
        csv: dict[str, str],
    ) -> dict[str, Any]:
        manifest = {
            "commit": previous_manifest["commit"] + 1,
            "periods": periods,
            "csv": csv,
        }
        self._commit_file(manifest["commit"]).create_text(
            json.dumps(manifest, indent=2)
        )
        return manifest

    def _commit(
        self, manifest: dict[str, Any], replaced_periods: Collection[str], df: DataFrame
    ) -> list[str]:
        written = self._write(df, "parquet", {})
        retained = {
            period: folder
            for period, folder in manifest["periods"].items()
            if period not in replaced_periods
        }
        if retained.keys() & written.keys():
            raise AirshedError(
                f"rows for table {self.spec.name!r} lie outside the periods being replaced"
            )
        self._save(
            manifest,
            retained | written,
            {p: folder for p, folder in manifest["csv"].items() if p in retained},
        )
        return sorted(written)

    def _write(
        self, df: DataFrame, file_format: str, options: dict[str, str]
    ) -> dict[str, str]:
        write_folder = f"{file_format}/{uuid.uuid4().hex}"
        sorted_df = df.withColumn(_PERIOD_COLUMN, self._period()).sortWithinPartitions(
            _PERIOD_COLUMN, *self._file_order()
        )
        sorted_df.write.partitionBy(_PERIOD_COLUMN).save(
            (self._folder / write_folder).path, file_format, **options
        )
        return self._period_folders(write_folder)

    def _period_folders(self, write_folder: str) -> dict[str, str]:
        names = (
            name
            for name in (self._folder / write_folder).names()
            if name.startswith(f"{_PERIOD_COLUMN}=")
        )
        return {
            name.removeprefix(f"{_PERIOD_COLUMN}="): f"{write_folder}/{name}"
            for name in names
        }

    def _read_periods(
        self, manifest: dict[str, Any], periods: Collection[str]
    ) -> DataFrame:
        return self._read(
            [
                folder
                for period, folder in manifest["periods"].items()
                if period in periods
            ]
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self._stored_ddl)
        return self.spark.read.schema(self._schema).parquet(
            *((self._folder / name).path for name in folders)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return (
            df.drop(*self._schema.names[len(self._columns) :])
            if self.spec.provenance
            else df
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        missing_columns = set(self._schema.names[len(self._columns) :]) - set(
            df.columns
        )
        return df.withColumns(dict.fromkeys(missing_columns, lit(None))).to(
            self._schema
        )

    def _period(self) -> Column:
        if self.spec.event_time is None:
            return lit(_DEFAULT_PERIOD)
        day = clock.epoch_day(self.spec.event_time)
        return date_from_unix_date(day - pmod(day, self.spec.period_days))

    def _periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in ``df``. The date range bounds their number, so collecting them is safe."""
        if self.spec.event_time is None:
            return [_DEFAULT_PERIOD]
        periods_df = df.select(self._period().alias(_PERIOD_COLUMN)).distinct()
        return [
            period
            for (period,) in periods_df.select(
                col(_PERIOD_COLUMN).cast("string")
            ).collect()
        ]

    def _digest(self) -> Column:
        """Return a hash of the whole row. Spark's hash skips nulls, so a null flag per column is hashed too."""
        return expr(
            f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in self._schema.names)})"
        )

    def _inspect(self, batch_df: DataFrame) -> tuple[dict[str, int], bool]:
        """Return the hash of one probe key per period in the batch, and whether sampling detected a hot key."""
        key_hash = xxhash64(*self.spec.key)
        sampled_hash = when(rand(0) < _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, key_hash)
        hashes_df = batch_df.select(
            self._period().alias(_PERIOD_COLUMN),
            key_hash.alias("probe"),
            sampled_hash.alias("sampled"),
        )
        counts_df = hashes_df.groupBy(_PERIOD_COLUMN, "sampled").agg(
            F.min("probe").alias("probe"), count("sampled").alias("n")
        )
        stats = (
            counts_df.groupBy(col(_PERIOD_COLUMN).cast("string"))
            .agg(F.min("probe"), F.max("n"))
            .collect()
        )
        return {period: probe for period, probe, _ in stats}, any(
            n >= _SAMPLES_PER_HOT_KEY for *_, n in stats
        )

    def _periods_holding(
        self,
        manifest: dict[str, Any],
        batch_df: DataFrame,
        probe_hashes: dict[str, int],
        prefer: Sequence[Column | str],
    ) -> set[str]:
        """Return the unchanged periods, where every batch row is already stored or ranks below the stored row.

        A period missing its probe key is certain to change, so only the others are compared by key and row hash.
        """
        periods = probe_hashes.keys() & manifest["periods"].keys()
        if self.spec.event_time is None or not periods:
            return set()
        is_probe = xxhash64(*self.spec.key).isin(
            *(probe_hashes[period] for period in periods)
        )
        if not (
            periods := self._periods_of(
                self._read_periods(manifest, periods).filter(is_probe)
            )
        ):
            return set()
        union_df = union_stored_and_new(
            self._read_periods(manifest, periods),
            self.within_periods(batch_df, periods),
        )
        key_window = Window.partitionBy(*self._file_order())
        row_hash = col("_digest")
        ranked_df = union_df.withColumn("_digest", self._digest()).select(
            self.spec.event_time,
            rank()
            .over(key_window.orderBy(*map(desc, [*prefer, IS_NEW])))
            .alias("_rank"),
            row_hash.eqNullSafe(
                F.max(when(~col(IS_NEW), row_hash)).over(key_window)
            ).alias("_is_stored"),
        )
        return set(periods) - set(
            self._periods_of(ranked_df.filter("_rank = 1 AND NOT _is_stored"))
        )

    def _by_period(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by period into evenly sized partitions, splitting large periods across tasks."""
        if self.spec.event_time is None or not self.spec.rebalance:
            return df
        return df.withColumn(_PERIOD_COLUMN, self._period()).hint(
            "rebalance", _PERIOD_COLUMN
        )

    def _file_order(self) -> list[str]:
        return sorted(self.spec.key, key=lambda column: column != self.spec.event_time)

    def _overlaps(
        self, period: str, start: datetime | None, end: datetime | None
    ) -> bool:
        ends_before_range = (
            start
            and (start.date() - date.fromisoformat(period)).days
            >= self.spec.period_days
        )
        starts_after_range = end and end.date() < date.fromisoformat(period)
        return not (ends_before_range or starts_after_range)


def within(
    df: DataFrame, time_column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter ``df`` on ``time_column`` using optional inclusive bounds. Naive datetimes are treated as UTC."""
    if start is not None:
        df = df.filter(col(time_column) >= _as_utc(start))
    if end is not None:
        df = df.filter(col(time_column) <= _as_utc(end))
    return df


def _as_utc(timestamp: datetime | None) -> datetime | None:
    if timestamp is None:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
