"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from airshed.llm.tables import lasting_table

# Cost per sequence for each allowed length: fixed overhead + linear token cost + quadratic attention cost.
SEQUENCE_COSTS = MappingProxyType(
    {size: 128 + size + size**2 / 32_768 for size in (512, 1024, 2048, 4096, 8192)}
)

CHUNKS_PER_GROUP = 4096
_NUMBERS_PER_ARRAY = 65_536

_CHUNK_COLUMNS = ["doc_id", "doc_tokens", "copy", "token_start", "n_tokens"]
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long"
    for name in [*_CHUNK_COLUMNS, "bin_id", "bin_offset", "bin_tokens", "capacity"]
)


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Pack all tokens of the ``(doc_id, n_tokens)`` rows into bins whose capacities are keys of ``costs``.

    Only documents that exceed the maximum capacity are split, into full chunks and a remainder. Chunks are
    hash-partitioned into groups of about ``pieces_per_group``, and each group is packed by :func:`pack_best_fit`.

    Returns one row per chunk: ``doc_id``, the document length ``doc_tokens``, ``copy``, the chunk's ``token_start``
    and ``n_tokens``, then ``bin_id``, ``bin_offset``, and the bin's ``bin_tokens`` and ``capacity``.

    Rows with a null or non-positive length are dropped. A null id is packed like any other. Duplicate rows are all
    packed and numbered by ``copy``. Ties are broken by id, so the result does not depend on input order.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one positive sequence length is needed")
    costs, max_capacity = dict(costs), max(costs)
    non_empty_docs = lengths.select(
        "doc_id", col("n_tokens").cast("long").alias("doc_tokens")
    ).filter("doc_tokens > 0")
    doc_counts = lasting_table(non_empty_docs.groupBy("doc_id", "doc_tokens").count())
    n_chunks = ceil(col("doc_tokens") / max_capacity)
    total_chunks = doc_counts.agg(F.sum(n_chunks * col("count"))).first()[0] or 1

    chunks = (
        _replicate_rows(doc_counts, col("count"))
        .withColumn(
            "token_start",
            explode(sequence(lit(0), col("doc_tokens") - 1, lit(max_capacity))),
        )
        .withColumn(
            "n_tokens", least(col("doc_tokens") - col("token_start"), lit(max_capacity))
        )
        .select(
            *_CHUNK_COLUMNS,
            pmod(xxhash64(*_CHUNK_COLUMNS), -(-total_chunks // pieces_per_group)).alias(
                "group"
            ),
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _CHUNK_COLUMNS[:-1]),
            ]
        )
        bin_ids, offsets, loads, capacities = map(
            np.array, pack_best_fit(group["n_tokens"].to_pylist(), costs)
        )
        placement_columns = {
            "bin_id": group["group"].to_numpy() << 32 | bin_ids,
            "bin_offset": offsets,
            "bin_tokens": loads[bin_ids],
            "capacity": capacities[bin_ids],
        }
        return pa.table(
            {name: group[name] for name in _CHUNK_COLUMNS} | placement_columns
        )

    return chunks.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack items in the given order. Returns each item's bin and offset, and each bin's load and capacity.

    Each item is assigned to the open bin that leaves the least free space. If it fits in none, a new bin is opened
    with the capacity that has the lowest cost per token, counting at most the tokens left to pack. Finally, each
    bin is resized to the cheapest capacity that fits its load.
    """
    capacities = sorted(costs)
    bin_ids, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining = sum(sizes)

    def get_valid_capacities(size: int) -> list[int]:
        return capacities[bisect_left(capacities, size) :]

    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            _, free_space = min(
                (costs[cap] / min(cap, remaining), cap)
                for cap in get_valid_capacities(size)
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        loads,
        [min(get_valid_capacities(load), key=costs.get) for load in loads],
    )


def assemble_sequences(
    placements: DataFrame, tokens: DataFrame, padding: int
) -> DataFrame:
    """Build the training sequences: ``bin_id``, ``tokens`` padded to capacity, ``doc_ids`` and their ``starts``.

    ``placements`` comes from :func:`pack_documents` and ``tokens`` from ``Tokenizer.encode``. They are joined on id
    and length. If several texts share a join key, the lexicographically smallest token array is used for all of them.
    """
    join_key = struct("doc_id", "doc_tokens").alias("doc")
    with_lengths = tokens.select(
        "doc_id", F.size("tokens").cast("long").alias("doc_tokens"), "tokens"
    )
    unique_docs = with_lengths.groupBy(join_key).agg(F.min("tokens").alias("tokens"))
    chunk_tokens = F.slice(
        "tokens", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    chunk = struct("bin_offset", "doc_id", chunk_tokens.alias("tokens"))
    joined = placements.select("*", join_key).join(unique_docs, "doc")
    bins = joined.groupBy("bin_id", "capacity", "bin_tokens").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    pad_tokens = array_repeat(
        lit(padding), (col("capacity") - col("bin_tokens")).cast("int")
    )
    return bins.select(
        "bin_id",
        concat(flatten("pieces.tokens"), pad_tokens).alias("tokens"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.bin_offset").alias("starts"),
    )


def _replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, numbered by ``copy``. Exploding in two steps keeps arrays small for any count."""
    batch_starts = sequence(lit(0), count - 1, lit(_NUMBERS_PER_ARRAY))
    copy_numbers = sequence(
        "first_copy", least(col("first_copy") + _NUMBERS_PER_ARRAY, count) - 1
    )
    return df.withColumn("first_copy", explode(batch_starts)).withColumn(
        "copy", explode(copy_numbers)
    )
