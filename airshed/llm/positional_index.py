"""A positional inverted index stored as a Parquet table, with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of text and has its own posting list per
term, so even the most frequent term's postings are distributed across segments, and each segment can be searched
independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
)

from airshed.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    stable_argsort,
    iter_text_slices,
    to_binary_array,
    to_bytes,
)
from airshed.llm.postings import Phrases, PostingLists
from airshed.llm.tables import text_version, write_table
from airshed.llm.words import LETTERS_AND_DIGITS, split_words
from airshed.session import create_small_df

SEGMENT_BYTES = 8 << 20

# Phrases are broadcast to the executors in blocks. A block of ten-word phrases takes under 50 MB.
PHRASES_PER_BLOCK = 200_000

# A row is either a term with its positions, encoded as 32-bit deltas, or a document with its first word's position.
_INDEX_SCHEMA = "segment long, term string, gaps binary, start long, doc_id long, version long, n_words long"
_MATCH_SCHEMA = "segment long, start long, doc_id long, item_id long, exact boolean, first_word long, last_word long"


def tokenize(text: Column) -> Column:
    """Split text into terms: runs of digits, letters and non-ASCII characters, with ASCII letters lowercased."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A stored positional index. ``(segment, start)`` uniquely identifies an indexed row, regardless of ``doc_id``."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word in ``docs`` and write to a new directory, without a shuffle. Null text is treated as empty."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                iter_text_slices(batches, segment_bytes), first_segment_id
            ):
                yield from _build_segment_index(segment_id, batch).to_batches()

        return cls(
            write_table(
                docs.select("doc_id", text_version(), "text").mapInArrow(
                    index_partition, _INDEX_SCHEMA
                ),
                path,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Open an existing index at ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``start``, ``doc_id``, ``version`` and ``n_words`` for every indexed row."""
        return self.rows.filter(isnotnull("start")).drop("term", "gaps")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Find in-order matches of the ``(item_id, terms)`` phrases, allowing up to ``slop`` intervening words.

        Returns spans with zero-based word offsets in the document: ``segment``, ``start``, ``doc_id``, ``item_id``,
        ``exact`` (no intervening words), ``first_word`` and ``last_word``. Overlapping matches with the same item,
        ``exact`` flag and phrase block are merged into one span. An empty phrase matches nothing.
        """
        hashed = phrases.filter(size("terms") > 0).select(
            "item_id", transform("terms", lambda t: xxhash64(t))
        )
        phrase_iter = hashed.distinct().toLocalIterator()
        results = [create_small_df(phrases.sparkSession, [], _MATCH_SCHEMA)]
        while block := list(islice(phrase_iter, phrases_per_block)):
            results.append(self._search_block(block, slop))
        return reduce(DataFrame.union, results)

    def _search_block(self, block: list[Row], slop: int) -> DataFrame:
        spark = self.rows.sparkSession
        items = pa.array(
            [item_id for item_id, _ in block], pa.int64()
        ).dictionary_encode("encode")
        vocabulary, codes = np.unique(
            np.concatenate([terms for _, terms in block]), return_inverse=True
        )
        phrases = Phrases.of(
            codes,
            np.array([len(terms) for _, terms in block]),
            items.indices.to_numpy(),
        )
        query_broadcast = spark.sparkContext.broadcast(
            (vocabulary, tuple(phrases), items.dictionary)
        )

        def search_group(segment: pa.Table) -> pa.Table:
            terms, fields, item_ids = query_broadcast.value
            return _search_segment(segment, terms, Phrases(*fields), item_ids, slop)

        query_terms = broadcast(spark.createDataFrame(pa.table({"term": vocabulary})))
        term_rows = self.rows.filter(isnotnull("term")).select(
            "segment", xxhash64("term").alias("term"), "gaps"
        )
        rows = term_rows.join(query_terms, "term", "semi").unionByName(
            self.documents(), allowMissingColumns=True
        )
        return rows.groupBy("segment").applyInArrow(search_group, _MATCH_SCHEMA)


def _build_segment_index(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    words = split_words(to_bytes(docs["text"]), LETTERS_AND_DIGITS)
    n_words = np.diff(words.bounds)
    starts = sizes_to_offsets(n_words + 1)[:-1]
    positions = concat_ranges(starts, n_words)[stable_argsort(words.codes)]
    offsets = sizes_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    term_rows = pa.table(
        {
            "term": words.vocabulary.view(pa.string()),
            "gaps": to_binary_array(gaps.astype("<u4"), offsets),
        }
    )
    doc_rows = pa.table(
        {
            "start": starts,
            "doc_id": docs["doc_id"],
            "version": docs["version"],
            "n_words": n_words,
        }
    )
    rows = pa.concat_tables([term_rows, doc_rows], promote_options="default")
    return rows.add_column(0, "segment", pa.array(np.full(len(rows), segment_id)))


def _search_segment(
    rows: pa.Table,
    vocabulary: np.ndarray,
    phrases: Phrases,
    item_ids: pa.Array,
    slop: int,
) -> pa.Table:
    term_rows = rows.filter(pc.is_valid(rows["term"])).sort_by("term")
    doc_rows = rows.filter(pc.is_valid(rows["start"])).sort_by("start")
    starts = doc_rows["start"].to_numpy()
    codes = np.searchsorted(vocabulary, term_rows["term"].to_numpy())
    postings = PostingLists.decode(codes, to_bytes(term_rows["gaps"]), len(vocabulary))

    spans = postings.find(
        phrases, slop, barriers=starts + doc_rows["n_words"].to_numpy()
    )
    doc_idx = np.searchsorted(starts, spans.first, side="right") - 1
    match_columns = {
        "item_id": item_ids.take(spans.item),
        "exact": spans.exact,
        "first_word": spans.first - starts[doc_idx],
        "last_word": spans.last - starts[doc_idx],
    }
    return pa.table(
        {name: doc_rows[name].take(doc_idx) for name in ("segment", "start", "doc_id")}
        | match_columns
    )
