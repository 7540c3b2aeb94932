"""Exact byte-level substring deduplication: remove every passage that occurred earlier in the corpus.

A suffix array of the whole corpus does not fit on one machine. Suffixes are partitioned by anchor instead, so that
equal windows are colocated in one bounded block, and each block gets its own suffix array and transform:

1. Split texts into chunks of windows that share an anchor. A chunk whose anchor occurs once cannot repeat.
2. Deduplicate identical chunks before the shuffle, keeping the earliest.
3. Subdivide anchors with too many distinct chunks, using more of their context.
4. In each block, find equal windows with the Burrows-Wheeler transform and mark the first occurrence.
5. Treat all other windows of the candidate chunks from step 1 as repeats.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from airshed.llm.anchors import anchor_length, split_anchored_chunks
from airshed.llm.arrays import (
    iter_bounded_ranges,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    iter_text_slices,
    to_bytes,
)
from airshed.llm.burrows_wheeler import substring_classes
from airshed.llm.repeats import SLICE_BYTES, find_repeated_occurrences
from airshed.llm.tables import (
    Store,
    lasting_table,
    lookup_join,
    text_version,
    working_tables,
)

MIN_LENGTH = 100
MAX_LENGTH = 4096

# Long texts are processed in sections of this many windows, which keeps every intermediate row small.
SECTION_WINDOWS = 16_384
MAX_CORE_BYTES = 256 << 10
BLOCK_BYTES = 128 << 10
GROUP_BYTES = 2 << 20

_DOC = ["doc_id", "version"]
_SECTION = [*_DOC, "base"]
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row of ``docs``.

    A byte is removed if it lies in a window of ``min_length`` UTF-8 bytes that also occurs earlier: in a document
    with a smaller id, or at a smaller offset in the same one. Windows may overlap, never cross documents, and are
    matched against the original input. Spans are maximal ``[start, stop)`` ranges and may begin or end inside a
    character; use Spark's ``make_valid_utf8`` to convert the kept bytes to text.

    Null text is treated as empty. Rows with a null id are left intact and do not affect other rows. Duplicate rows
    count as one document and each get its result. Different texts with the same id are ordered by their hash.
    """

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            texts = to_bytes(batch["text"])
            spans = [
                _edges_to_byte_spans(edges or [], min_length)
                for edges in batch["edges"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [len(text) for text in texts],
                    "spans": pa.array(spans, _SPANS),
                    "kept": pa.array(
                        list(map(_remove_spans, texts, spans)), pa.binary()
                    ),
                }
            )

    texts = docs.select(
        "doc_id", text_version(), col("text").cast("binary").alias("text")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return lookup_join(
        texts, _find_repeated_windows(texts, min_length), _DOC, "left"
    ).mapInArrow(remove_repeats, schema)


def _find_repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return sorted ``edges`` per document with repeats: alternating starts and stops of runs of repeated windows."""
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"the minimum length must be from 1 to {MAX_LENGTH}")
    with working_tables(texts.sparkSession) as materialize:
        sections = _split_sections(texts, length)
        candidates = materialize(_find_candidate_chunks(sections, length))
        chunks = sections.join(candidates, _SECTION).select(
            *_SECTION, "text", inline("pieces")
        )
        chunks = chunks.select(
            struct(*_DOC, (col("base") + col("start")).alias("start")).alias("place"),
            col("lead").cast("int"),
            substring("text", col("start") + 1, col("n_windows") + (length - 1)).alias(
                "text"
            ),
        )
        # Adjacent chunks overlap, so they compress well in order. Materializing them frees the texts' shuffle files.
        first_occurrence_edges = _find_first_occurrence_edges(
            _assign_core_keys(materialize(chunks), length, materialize), length
        )

        # First occurrences are disjoint subranges of the candidates, so the edges of the repeats are the symmetric
        # difference of the two edge sets.
        starts = transform("pieces", lambda chunk: col("base") + chunk["start"])
        stops = transform(
            "pieces", lambda chunk: col("base") + chunk["start"] + chunk["n_windows"]
        )
        bounds = candidates.select(*_DOC, starts.alias("starts"), stops.alias("stops"))
        outer_edges = concat(
            array_except("starts", "stops"), array_except("stops", "starts")
        )
        edges = bounds.select(*_DOC, explode(outer_edges).alias("edge")).union(
            first_occurrence_edges
        )
        unpaired = edges.groupBy(*_DOC, "edge").count().filter("count % 2 = 1")
        return lasting_table(
            unpaired.groupBy(*_DOC).agg(sort_array(collect_list("edge")).alias("edges"))
        )


def _split_sections(texts: DataFrame, length: int) -> DataFrame:
    eligible_texts = texts.filter(
        isnotnull("doc_id") & (octet_length("text") >= length)
    )
    base_offsets = sequence(lit(0), octet_length("text") - length, lit(SECTION_WINDOWS))
    section = substring("text", col("base") + 1, SECTION_WINDOWS + length - 1)
    return eligible_texts.withColumn("base", explode(base_offsets)).select(
        *_SECTION, section.alias("text")
    )


def _find_candidate_chunks(sections: DataFrame, length: int) -> DataFrame:
    """Collect each section's chunks whose anchor occurs more than once in the corpus into a ``pieces`` column."""

    def extract_occurrences(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        chunks = split_anchored_chunks(to_bytes(batch["text"]), length)
        return chunks.anchor, chunks._asdict() | {
            name: batch[name].to_numpy()[chunks.text] for name in _SECTION
        }

    schema = (
        "doc_id long, version long, base int, start short, n_windows short, lead short"
    )
    repeats = find_repeated_occurrences(
        sections, extract_occurrences, schema, (length - anchor_length(length)) / 2 + 1
    )
    chunks = sort_array(collect_set(struct("start", "n_windows", "lead")))
    return repeats.groupBy(*_SECTION).agg(chunks.alias("pieces"))


def _assign_core_keys(chunks: DataFrame, length: int, materialize: Store) -> DataFrame:
    """Deduplicate chunks and add a partition key ``core`` that equal windows share, with bounded bytes per key.

    Windows whose anchor offsets lie in one band all cover the same substring around the anchor, called the core.
    The first band spans all offsets, so its core is the anchor itself. Oversized cores are split into narrower
    bands until, at width one, the core is the whole window and has a single distinct chunk.
    """
    resolved = []
    band_width = length - anchor_length(length) + 1
    while True:
        banded = _split_into_bands(chunks, band_width, length)
        chunks = materialize(
            banded.groupBy("core", "lead", "text").agg(F.min("place").alias("place"))
        )
        counts = chunks.groupBy("core").count()
        oversized_cores = materialize(
            counts.filter(col("count") * (length + band_width) > MAX_CORE_BYTES)
        )
        if band_width == 1 or oversized_cores.isEmpty():
            return reduce(DataFrame.union, [*resolved, chunks])
        joined = lookup_join(
            chunks, oversized_cores, ["core"], "left", spread_by="place"
        )
        resolved.append(joined.filter(isnull("count")).select(chunks.columns))
        chunks = joined.filter(isnotnull("count"))
        band_width = max(band_width // 4, 1)


def _split_into_bands(chunks: DataFrame, band_width: int, length: int) -> DataFrame:
    anchor_offset = col("lead")
    last_anchor_offset = anchor_offset - (octet_length("text") - length)
    band_starts = sequence(
        last_anchor_offset - last_anchor_offset % band_width,
        anchor_offset,
        lit(band_width),
    )
    low = col("low")
    high = least(low + (band_width - 1), lit(length - anchor_length(length)))
    first_offset = least(anchor_offset, high)
    last_offset = greatest(last_anchor_offset, low)

    def slice_around_anchor(bytes_before: Column, size: Column) -> Column:
        return substring("text", anchor_offset - bytes_before + 1, size)

    return chunks.withColumn("low", explode(band_starts)).select(
        xxhash64(
            lit(band_width), low, slice_around_anchor(low, length - (high - low))
        ).alias("core"),
        first_offset.alias("lead"),
        slice_around_anchor(first_offset, length + first_offset - last_offset).alias(
            "text"
        ),
        col("place")
        .withField("start", col("place.start") + anchor_offset - first_offset)
        .alias("place"),
    )


def _find_first_occurrence_edges(chunks: DataFrame, length: int) -> DataFrame:
    """Return each ``edge`` where a run of first-occurrence windows starts or stops, with its document key."""

    def find_group_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("core", *_DOC, "start")]
        )
        n_windows = pc.binary_length(group["text"]).to_numpy() - (length - 1)
        # One flag per window, plus a False sentinel before each chunk and after the last.
        mask_offsets = sizes_to_offsets(n_windows + 1) + 1
        is_first = np.ones(mask_offsets[-1], bool)
        is_first[mask_offsets - 1] = False

        starts, sizes = find_runs(group["core"].to_numpy())
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        texts = to_bytes(group["text"])
        bounds = sizes_to_offsets(n_windows + (length - 1))
        for low, high in iter_bounded_ranges(
            bounds[starts + sizes] - bounds[starts], BLOCK_BYTES
        ):
            rows = concat_ranges(starts[low:high], sizes[low:high])
            is_first[concat_ranges(mask_offsets[rows], n_windows[rows])] = (
                _first_occurrence_mask([texts[row] for row in rows], length)
            )

        edges = np.flatnonzero(is_first[1:] != is_first[:-1]) + 1
        rows = np.searchsorted(mask_offsets, edges, side="right") - 1
        doc_offsets = (
            group["start"].to_numpy()[rows] + edges - mask_offsets[rows]
        ).astype(np.int32)
        return (
            group.select(_DOC).take(rows).append_column("edge", pa.array(doc_offsets))
        )

    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    n_groups = max(16 * parallelism, chunks.count() * 2 * length // GROUP_BYTES)
    grouped = chunks.select(
        pmod("core", n_groups).alias("group"), "core", "place.*", "text"
    ).groupBy("group")
    return grouped.applyInArrow(find_group_edges, "doc_id long, version long, edge int")


def _first_occurrence_mask(texts: list[bytes], length: int) -> np.ndarray:
    """Return a mask over the chunks' windows, in order, that is true where no earlier window is equal."""
    sizes = np.array([len(text) for text in texts])
    classes = substring_classes(np.frombuffer(b"".join(texts), np.uint8), length)
    window_classes = classes[
        concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - (length - 1))
    ]
    indices = np.arange(len(window_classes))
    first_indices = np.full(len(classes) + 1, len(window_classes))
    np.minimum.at(first_indices, window_classes, indices)
    return first_indices[window_classes] == indices


def _edges_to_byte_spans(edges: list[int], length: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, stop in zip(edges[::2], edges[1::2]):
        should_merge = spans and start <= spans[-1][1]
        spans.append((spans.pop()[0] if should_merge else start, stop + length - 1))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
