"""Find the few hashed keys that repeat in a corpus without creating a Spark row for every occurrence.

Occurrences are shuffled as packed columns, one row per bucket and text slice, with keys truncated to 32 bits within
their bucket. Collisions can only add false positives, so the result is a safe prefilter for an exact step.

Buckets have a fixed size, so their number grows with the corpus. If there are too many for a slice to fill a row
for each, occurrences are partitioned into groups of buckets and then into narrower groups, as in a radix sort.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
    iter_text_slices,
    to_binary_array,
    to_bytes,
)
from airshed.schema import columns_ddl

SLICE_BYTES = 2 << 20
KEYS_PER_BUCKET = 1_000_000
FAN_OUT = 16_384

Extractor = Callable[[pa.RecordBatch], tuple[np.ndarray, Mapping[str, np.ndarray]]]


def find_repeated_occurrences(
    texts: DataFrame, extract: Extractor, schema: str, bytes_per_key: float
) -> DataFrame:
    """Return every occurrence of a key that repeats in the corpus, with a false positive rate of about 1 in 4,000.

    ``extract`` takes a batch of ``texts`` and returns its unsigned 64-bit keys and, for each, the integer columns
    of ``schema``. ``bytes_per_key`` estimates the amount of text per key and is only used to size the buckets. The
    columns of ``texts`` other than ``text`` must identify a row: they are the sort key that makes a retried task
    produce the same slices.
    """
    output_schema = to_arrow_schema(StructType.fromDDL(schema))
    dtypes = {"bucket": np.int32, "key": np.int32} | {
        field.name: field.type.to_pandas_dtype() for field in output_schema
    }
    packed_schema = f"group int, lane int, {columns_ddl(dtypes, 'binary')}"
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(8 * parallelism, int(n_bytes / bytes_per_key / KEYS_PER_BUCKET))
    group_widths = [1]
    while group_widths[0] * FAN_OUT < n_buckets:
        group_widths.insert(0, min(group_widths[0] * FAN_OUT, -(-n_buckets // FAN_OUT)))

    def unpack_columns(table: pa.Table) -> dict[str, np.ndarray]:
        return {
            name: np.frombuffer(b"".join(to_bytes(table[name])), dtype)
            for name, dtype in dtypes.items()
        }

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            keys, values = extract(batch)
            salt = int(keys.sum())
            columns = {
                **values,
                "bucket": _assign_buckets(keys, n_buckets, salt),
                "key": keys,
            }
            downcast_columns = {
                name: columns[name].astype(dtype, copy=False)
                for name, dtype in dtypes.items()
            }
            yield from _pack_buckets(
                downcast_columns, group_widths[0], salt
            ).to_batches()

    def split_groups(df: DataFrame, group_width: int) -> DataFrame:
        def repack_lane(lane: pa.Table) -> pa.Table:
            return _pack_buckets(
                unpack_columns(lane), group_width, lane["lane"][0].as_py()
            )

        return df.groupBy("group", "lane").applyInArrow(repack_lane, packed_schema)

    def filter_repeated_keys(bucket: pa.Table) -> pa.Table:
        columns = unpack_columns(bucket)
        order = stable_argsort(columns["key"])
        starts, sizes = find_runs(columns["key"][order])
        repeated_indices = np.sort(
            order[concat_ranges(starts[sizes > 1], sizes[sizes > 1])]
        )
        return pa.table(
            {name: columns[name][repeated_indices] for name in output_schema.names}
        )

    sorted_texts = texts.sortWithinPartitions(
        *(name for name in texts.columns if name != "text")
    )
    bucketed = reduce(
        split_groups,
        group_widths[1:],
        sorted_texts.mapInArrow(extract_and_pack, packed_schema),
    )
    return bucketed.groupBy("group").applyInArrow(filter_repeated_keys, schema)


def _pack_buckets(
    columns: Mapping[str, np.ndarray], group_width: int, salt: int
) -> pa.Table:
    """Pack the columns into one row per group of ``group_width`` buckets.

    Each group is salted into ``group_width`` lanes, so a lane holds about as much data as one bucket.
    """
    groups = columns["bucket"] // group_width
    order = stable_argsort(groups)
    starts, sizes = find_runs(groups[order])
    blobs = {
        name: to_binary_array(column[order], sizes_to_offsets(sizes))
        for name, column in columns.items()
    }
    if group_width == 1:
        blobs["bucket"] = pa.nulls(len(starts), pa.binary())
    return pa.table(
        {
            "group": groups[order[starts]],
            "lane": np.full(len(starts), salt % group_width, np.int32),
            **blobs,
        }
    )


def _assign_buckets(keys: np.ndarray, n_buckets: int, salt: int) -> np.ndarray:
    """Return the bucket of each occurrence, salting frequent keys to avoid skew.

    Two occurrences of a frequent key stay in its own bucket, and the rest are offset by the slice's salt. At least
    two are moved, so they are still detected as repeats in whichever bucket receives them.
    """
    buckets = (keys >> 32).astype(np.int64)
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    is_frequent = sizes >= 4
    buckets[order[concat_ranges(starts[is_frequent] + 2, sizes[is_frequent] - 2)]] += (
        salt % n_buckets
    )
    return buckets % n_buckets
