"""Deduplicate blocks of lines by aligning each document with earlier documents."""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airshed.llm.arrays import sizes_to_offsets
from airshed.llm.patience import find_copied_blocks
from airshed.llm.tables import (
    lasting_table,
    lookup_join,
    skew_join,
    text_version,
    working_tables,
)

MIN_BLOCK_BYTES = 20

# Align long documents section by section, so the cost stays linear in document length even with many partners.
SECTION_LINES = 256


def remove_repeated_blocks(
    docs: DataFrame, min_block_bytes: int = MIN_BLOCK_BYTES
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines` from the ``text`` column.

    All rows and other columns are preserved. A text with every line removed becomes empty; null stays null.
    """
    keyed_docs = docs.select("doc_id", text_version(), struct("*").alias("row"))
    joined = lookup_join(
        keyed_docs,
        find_repeated_lines(docs, min_block_bytes),
        ["doc_id", "version"],
        "left",
    )
    text = when(isnull("removed"), col("row.text")).otherwise(
        _remove_lines(col("row.text"), col("removed"))
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_repeated_lines(
    docs: DataFrame, min_block_bytes: int = MIN_BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``version`` and the sorted line numbers ``removed`` for each document with lines to remove.

    Each line that also occurs in an earlier document (one with a smaller id) selects the earliest such document as
    an alignment ``partner``, so a line in n documents yields n - 1 candidate pairs. The first pass aligns a document
    with the partner of its rarest shared line, which resolves a full copy in one step. The second pass aligns it
    with the partners of all remaining shared lines. Aligned blocks of at least ``min_block_bytes`` are removed;
    shorter ones, such as a lone closing brace, are kept. Moved blocks are aligned too, so no remaining line of that
    size occurs in an earlier document.

    Lines are trimmed, then compared by 64-bit hash and length. Blank lines generate no candidates but are removed
    with their enclosing block. The first document containing a line keeps all its occurrences. Rows with a null id
    or text are ignored. Rows with the same id are not compared, and duplicate rows have the same lines removed.
    """
    with working_tables(docs.sparkSession) as materialise:
        sections = materialise(_split_sections(docs))
        postings = sections.select(
            "section", posexplode("lines").alias("position", "line")
        )
        postings = postings.select("section", "position", "line.*").filter("size > 0")
        line_stats = postings.groupBy("hash", "size").agg(
            count("*").alias("count"),
            F.min("section").alias("partner"),
            F.max("section.doc_id").alias("last"),
        )
        shared_lines = materialise(
            line_stats.filter("partner.doc_id < last").drop("last")
        )
        candidates = materialise(
            lookup_join(postings, shared_lines, ["hash", "size"], spread_by="section")
            .filter("partner.doc_id < section.doc_id")
            .groupBy("section", "partner")
            .agg(
                F.min("count").alias("rarity"), collect_list("position").alias("seeds")
            )
        )

        rarest_pairs = candidates.groupBy("section").agg(
            F.min(struct("rarity", "partner"))["partner"].alias("partner")
        )
        first_pass = materialise(
            _align_sections(materialise(rarest_pairs), sections, min_block_bytes)
        )
        remaining_pairs = candidates.join(
            first_pass.withColumnRenamed("partner", "tried"), "section"
        ).filter(
            (col("partner") != col("tried"))
            & (size(array_except("seeds", "removed")) > 0)
        )
        second_pass = _align_sections(
            materialise(remaining_pairs.select("section", "partner")),
            sections,
            min_block_bytes,
        )

        positions = first_pass.union(second_pass).select(
            "section.*", explode("removed").alias("position")
        )
        line_numbers = sort_array(collect_set(col("first_line") + col("position")))
        return lasting_table(
            positions.groupBy("doc_id", "version").agg(line_numbers.alias("removed"))
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines using a boolean mask. Under a filter, lookups by index would re-split the text for every line."""

    def build_mask_segment(line_number: Column, index: Column) -> Column:
        previous = coalesce(get(line_numbers, index - 1), lit(-1))
        return array_append(array_repeat(lit(False), line_number - previous - 1), True)

    mask = flatten(transform(line_numbers, build_mask_segment))
    lines = zip_with(
        split(text, "\n"),
        mask,
        lambda line, is_removed: when(is_removed, None).otherwise(line),
    )
    return array_join(lines, "\n")


def _split_sections(docs: DataFrame) -> DataFrame:
    """Return one row per section: a ``section`` key that sorts in document order, and ``lines`` as (hash, size)."""

    def fingerprint_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("hash"), octet_length(line).alias("size"))

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line.cast("binary"), lit(b" \t\r"))
    )
    valid_docs = docs.select("doc_id", "text").dropna()
    lines = valid_docs.select(
        "doc_id", text_version(), transform(trimmed, fingerprint_line).alias("lines")
    ).distinct()
    starts = sequence(lit(0), size("lines") - 1, lit(SECTION_LINES))
    return lines.withColumn("first_line", explode(starts)).select(
        struct("doc_id", "version", "first_line").alias("section"),
        F.slice("lines", col("first_line") + 1, SECTION_LINES).alias("lines"),
    )


def _align_sections(
    pairs: DataFrame, sections: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Align each ``(section, partner)`` pair.

    Adds ``removed``: the section's line positions in common blocks of at least ``min_block_bytes``.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for old, new in zip(
                _iter_section_lines(batch["partner_lines"]),
                _iter_section_lines(batch["lines"]),
            ):
                blocks = find_copied_blocks(
                    old, new, wanted={line for line in old if line[1] > 0}
                )
                large_blocks = (
                    block
                    for block in blocks
                    if sum(new[i][1] for i in block) >= min_block_bytes
                )
                removed.append(
                    [position for block in large_blocks for position in block]
                )
            yield batch.select(["section", "partner"]).append_column(
                "removed", pa.array(removed, pa.list_(pa.int32()))
            )

    partners = sections.toDF("partner", "partner_lines")
    partner_counts = pairs.groupBy("partner").count()
    joined = skew_join(
        pairs.join(sections, "section"),
        partners,
        ["partner"],
        "section",
        partner_counts,
    )
    section_type = sections.schema["section"].dataType.simpleString()
    return joined.mapInArrow(
        align_partition,
        f"section {section_type}, partner {section_type}, removed array<int>",
    )


def _iter_section_lines(sections: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    hashes, sizes = (field.to_numpy() for field in sections.flatten().flatten())
    for start, stop in pairwise(
        sizes_to_offsets(sections.value_lengths().to_numpy()).tolist()
    ):
        yield list(zip(hashes[start:stop].tolist(), sizes[start:stop].tolist()))
