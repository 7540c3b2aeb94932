"""Build sets of hashed word shingles, keeping them only for near-duplicate candidates."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from airshed.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
    to_bytes,
)
from airshed.llm.repeats import SLICE_BYTES, find_repeated_occurrences
from airshed.llm.tables import Store, lookup_join, text_version
from airshed.llm.words import ALL_BUT_WHITESPACE, split_words

_BYTES_PER_WORD = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words = split_words(to_bytes(texts), ALL_BUT_WHITESPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes(words.vocabulary)), np.uint64
    )
    n_words = np.diff(words.bounds)
    starts = sizes_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[words.codes]

    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32

    shingle_sets = []
    for start, size in zip(
        starts.tolist(), np.maximum(n_words - shingle_words + 1, n_words > 0).tolist()
    ):
        shingles = np.sort(hashes[start : start + size].view(np.int64))
        is_duplicate = shingles[1:] == shingles[:-1]
        shingle_sets.append(
            np.delete(shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else shingles
        )
    return shingle_sets


def build_shingle_table(
    docs: DataFrame, shingle_words: int, threshold: Fraction, materialize: Store
) -> DataFrame:
    """Return ``doc_id``, ``version``, the set ``size``, ``digest`` and ``shingles`` for rows with a non-null id.

    A document can reach the similarity threshold only if at least that fraction of its shingles occurs elsewhere.
    A first pass computes an upper bound on this count. Most documents fall short and get null digest and shingles.
    """

    def extract_occurrences(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
        doc_columns = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
            "size": np.repeat(sizes, sizes),
        }
        return np.concatenate(shingle_sets).view(np.uint64), doc_columns

    def build_shingle_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            candidate_sets = [
                shingles if keep else None
                for shingles, keep in zip(shingle_sets, batch["linkable"].to_pylist())
            ]
            digests = [
                None if shingles is None else xxhash.xxh3_128_digest(shingles)
                for shingles in candidate_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
                }
            )

    texts = docs.select("doc_id", text_version(), "text").filter(isnotnull("doc_id"))
    repeats = find_repeated_occurrences(
        texts, extract_occurrences, "doc_id long, size int", _BYTES_PER_WORD
    )
    meets_threshold = (
        count("*") * threshold.denominator
        >= F.min("size").cast("long") * threshold.numerator
    )
    candidates = materialize(
        repeats.groupBy("doc_id")
        .agg(meets_threshold.alias("linkable"))
        .filter("linkable")
    )
    schema = "doc_id long, version long, size long, digest binary, shingles array<long>"
    return materialize(
        lookup_join(texts, candidates, ["doc_id"], "left").mapInArrow(
            build_shingle_batches, schema
        )
    )
