"""Track the latest readings per city in the Structured Streaming state store."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each state group adds milliseconds of overhead regardless of its size, so cities are hashed into this many groups.
# A million cities gives about a thousand per group. Do not change this value while a checkpoint is in use.
STATE_GROUPS = 1_024


def track_latest_readings(
    readings: DataFrame, count: int, groups: int = STATE_GROUPS
) -> DataFrame:
    """Emit the latest ``count`` readings seen so far for each city in a batch, ranked from 1 in ``recency``.

    Readings are deduplicated by city and timestamp, keeping the highest ``reading_id``. The state holds up to
    ``count`` readings per city. Rows are pruned map-side before the shuffle, so a hot city does not cause skew.
    """
    df = readings.selectExpr(
        "city", "unix_micros(timestamp) AS micros", "reading_id", "aqi"
    )
    pruned_df = df.mapInPandas(partial(thin_out, count), df.schema)
    grouped = pruned_df.withColumn("group", pmod(xxhash64("city"), groups)).groupBy(
        "group"
    )
    latest_df = grouped.applyInPandasWithState(
        partial(_update_state, count),
        outputStructType=f"{df.schema.toDDL()}, recency int",
        stateStructType="readings binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return latest_df.selectExpr(
        "city", "timestamp_micros(micros) AS timestamp", "aqi", "recency"
    )


def thin_out(count: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield candidates for each city's latest rows. A city is buffered while it has ``count`` or more rows per batch."""
    buffered_pdf = None
    for batch_pdf in batches:
        latest_pdf = _keep_latest_per_city(count, buffered_pdf, batch_pdf)
        city_counts = batch_pdf["city"].value_counts()
        is_hot_key = latest_pdf["city"].isin(city_counts.index[city_counts >= count])
        buffered_pdf = latest_pdf[is_hot_key]
        yield latest_pdf[~is_hot_key]
    if buffered_pdf is not None:
        yield buffered_pdf


def _update_state(
    count: int, _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a group's new readings into its Arrow-serialized state and yield the rows of the affected cities."""
    latest_pdf = (
        pa.ipc.open_stream(state.get[0]).read_pandas(use_threads=False)
        if state.exists
        else None
    )
    affected_cities = set()
    for batch_pdf in batches:
        latest_pdf = _keep_latest_per_city(
            count, latest_pdf, batch_pdf.drop(columns="group")
        )
        affected_cities.update(batch_pdf["city"].unique())
    table = pa.Table.from_pandas(latest_pdf, preserve_index=False, nthreads=1)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    updated_pdf = latest_pdf[latest_pdf["city"].isin(affected_cities)]
    yield updated_pdf.assign(recency=updated_pdf.groupby("city").cumcount() + 1)


def _keep_latest_per_city(count: int, *pdfs: pd.DataFrame | None) -> pd.DataFrame:
    sorted_pdf = pd.concat(pdfs).sort_values(["micros", "reading_id"], ascending=False)
    return sorted_pdf.drop_duplicates(["city", "micros"]).groupby("city").head(count)
