"""Byte-level BPE tokenization using a public vocabulary file."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from airshed.errors import AirshedError
from airshed.llm.arrays import (
    sizes_to_offsets,
    iter_text_slices,
    to_binary_array,
    to_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 << 20
SLICE_BYTES = 4 << 20
FRAGMENT_CACHE_SIZE = 400_000

# Pre-tokenization regex that byte-level vocabularies apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer backed by a broadcast vocabulary.

    One end-of-text token is appended to every document; null text yields only that token.
    """

    ranks: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load and broadcast a ``.tiktoken`` ranks file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise AirshedError("name a vocabulary file or set TOKENIZER_DIR")
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise AirshedError(f"{path} is too large to be a vocabulary")
        with open(path, "rb") as vocab_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocab_file)
            }
        return cls(spark.sparkContext.broadcast(ranks))

    def lengths(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the exact ``n_tokens`` of each document, caching counts for repeated fragments."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = self._encoder()
            cached_length = lru_cache(FRAGMENT_CACHE_SIZE)(
                lambda fragment: len(encode(fragment))
            )
            for batch in iter_text_slices(batches, SLICE_BYTES):
                fragments, doc_offsets = _split_fragments(to_bytes(batch["text"]))
                token_counts = np.fromiter(
                    map(cached_length, to_bytes(fragments.dictionary)), np.int64
                )
                token_offsets = sizes_to_offsets(
                    token_counts[fragments.indices.to_numpy()]
                )[doc_offsets]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_tokens": np.diff(token_offsets) + 1}
                )

        return docs.select("doc_id", "text").mapInArrow(
            count_tokens, "doc_id long, n_tokens long"
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning ``doc_id`` and ``tokens``."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = self._encoder()
            end_of_text = max(self.ranks.value.values()) + 1
            for batch in iter_text_slices(batches, SLICE_BYTES):
                tokens = [
                    [*encode(text), end_of_text] for text in to_bytes(batch["text"])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "tokens": pa.array(tokens, pa.list_(pa.int32())),
                    }
                )

        return docs.select("doc_id", "text").mapInArrow(
            tokenize, "doc_id long, tokens array<int>"
        )

    def _encoder(self) -> Callable[[bytes], list[int]]:
        bpe = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )
        return lambda text: bpe.encode_ordinary(text.decode(errors="replace"))


def _split_fragments(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries, so the fragments tokenize the same as the full text.

    No match continues from an ASCII letter into an ASCII non-letter, or from a visible ASCII character into a space.
    Returns the dictionary-encoded fragments and each text's offset into them.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_alpha = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_ascii = data < 0x80
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_alpha[:-1] & is_ascii[1:] & ~is_alpha[1:]) | (
        is_ascii[:-1] & (data[:-1] > 0x20) & (data[1:] == 0x20)
    )
    is_boundary[text_offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, fragment_offsets).dictionary_encode(), np.searchsorted(
        fragment_offsets, text_offsets
    )
