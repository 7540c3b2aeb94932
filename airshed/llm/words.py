"""Vectorized word tokenization of UTF-8 text. Only ASCII letters are lowercased."""

from collections.abc import Sequence
from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airshed.llm.arrays import sizes_to_offsets, to_binary_array

SPACE = ord(" ")


def _build_translation_table(word_characters: str) -> bytes:
    table = bytes(
        byte if byte > 0x7F or chr(byte) in word_characters else SPACE
        for byte in range(256)
    )
    return table.lower()


# ``bytes.translate`` tables that map every delimiter to a space. Non-ASCII characters are never delimiters.
LETTERS = _build_translation_table(ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(ascii_letters + digits)
ALL_BUT_WHITESPACE = _build_translation_table(
    "".join(chr(byte) for byte in range(0x80) if chr(byte) not in whitespace)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split ``texts`` into words using one of this module's translation tables."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, stops = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(joined.translate(None, b" "), np.uint8)
    encoded = to_binary_array(
        word_bytes, sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    text_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def normalise_words(text: bytes, translation_table: bytes) -> bytes:
    """Return the words of ``text`` joined by single spaces, with one leading and one trailing space."""
    return b" ".join([b"", *text.translate(translation_table).split(), b""])
