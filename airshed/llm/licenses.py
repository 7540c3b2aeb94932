"""Scan documents for licence notices and SPDX tags in a single Aho-Corasick pass over the normalised text."""

import re
from collections.abc import Iterator, Mapping
from types import MappingProxyType

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_union,
    coalesce,
    flatten,
    lit,
    map_from_arrays,
    sort_array,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.arrays import iter_text_slices, to_bytes
from airshed.llm.license_expressions import RESTRICTIONS, evaluate, to_postfix
from airshed.llm.words import LETTERS_AND_DIGITS, normalise_words

# The most common notice phrases, mapped to their licence family.
BASE_NOTICES = MappingProxyType(
    {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
)

# The base notices, plus other licence names and the opening words of well-known licence texts.
NOTICES = MappingProxyType(
    {
        **BASE_NOTICES,
        "all rights reserved": "proprietary",
        "bsd license": "bsd",
        "cc by nc": "cc-by-nc",
        "cc by nc nd": "cc-by-nc-nd",
        "cc by nc sa": "cc-by-nc-sa",
        "cc by nd": "cc-by-nd",
        "cc by sa": "cc-by-sa",
        "cc0 1 0": "cc0",
        "creative commons attribution": "cc-by",
        "creative commons attribution noncommercial": "cc-by-nc",
        "creative commons attribution sharealike": "cc-by-sa",
        "eclipse public license": "epl",
        "gnu affero general public license": "agpl",
        "gnu free documentation license": "gfdl",
        "gnu lesser general public license": "lgpl",
        "mozilla public license": "mpl",
        "permission is hereby granted free of charge": "mit",
        "redistribution and use in source and binary forms": "bsd",
        "this is free and unencumbered software": "unlicense",
    }
)

MALFORMED = "malformed-tag"
SLICE_BYTES = 4 << 20

_TAG_PHRASE = "spdx license identifier"
_TAG = re.compile(rb"(?<![a-z0-9\x80-\xff])spdx-license-identifier[ \t]*:")
_SCAN_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "tags array<struct<postfix: string, labels: array<string>, restriction: double>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTIONS,
) -> DataFrame:
    """Scan the full text of each document for licence declarations, without a shuffle.

    Returns one row per input row, with ``doc_id``, ``n_words`` and:

    * ``notices``: every phrase match, including overlapping ones, as its zero-based ``word`` offset, ``phrase``
      and ``label``. Case and punctuation are ignored.
    * ``tags``: every ``SPDX-License-Identifier:`` expression, as its ``postfix`` form, ``labels`` and
      ``restriction``. An expression that fails to parse gets the label ``malformed-tag`` and a restriction of 1.
    * ``labels``: the sorted, distinct labels of all notices and tags.
    * ``score``: the highest restriction among the tags, which take precedence because they are explicit. Falls
      back to the notices if there are no tags.

    A text with no notices or tags, including a null or empty one, gets empty arrays and a score of 0. Null and
    duplicate ids are passed through.
    """
    phrases, restrictions = dict(notices), dict(restrictions)
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton({**phrases, _TAG_PHRASE: None})
        for batch in iter_text_slices(batches, SLICE_BYTES):
            columns = zip(
                *(
                    _scan_text(text, automaton, restrictions)
                    for text in to_bytes(batch["text"])
                )
            )
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, columns, schema.types[1:])],
                schema=schema,
            )

    def get_restriction(label: Column) -> Column:
        lookup = map_from_arrays(
            lit(list(restrictions)), lit(list(restrictions.values()))
        )
        return coalesce(
            try_element_at(lookup.cast("map<string, double>"), label), lit(1.0)
        )

    notice_score = array_max(transform("notices.label", get_restriction))
    return (
        docs.select("doc_id", "text")
        .mapInArrow(scan_partition, _SCAN_SCHEMA)
        .withColumns(
            {
                "labels": sort_array(
                    array_union("notices.label", flatten("tags.labels"))
                ),
                "score": coalesce(
                    array_max("tags.restriction"), notice_score, lit(0.0)
                ),
            }
        )
    )


def _build_automaton(phrase_labels: Mapping[str, str | None]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in phrase_labels.items():
        pattern = _normalise_text(phrase.encode())
        automaton.add_word(pattern, (pattern.count(" "), phrase, label))
    automaton.make_automaton()
    return automaton


def _normalise_text(text: bytes) -> str:
    return normalise_words(text, LETTERS_AND_DIGITS).decode("latin-1")


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, restrictions: Mapping[str, float]
) -> tuple[int, list[tuple], list[tuple]]:
    words = _normalise_text(text)
    notices = []
    has_tag = False
    n_spaces = 0
    cursor = 0
    for end, (pattern_spaces, phrase, label) in automaton.iter(words):
        n_spaces = n_spaces + words.count(" ", cursor, end + 1)
        cursor = end + 1
        if phrase == _TAG_PHRASE:
            has_tag = True
        else:
            notices.append((n_spaces - pattern_spaces, phrase, label))
    lines = (
        [rest.partition(b"\n")[0] for rest in _TAG.split(text.lower())[1:]]
        if has_tag
        else []
    )
    return (
        words.count(" ") - 1,
        sorted(notices),
        [_parse_spdx_tag(line.decode("latin-1"), restrictions) for line in lines],
    )


def _parse_spdx_tag(
    line: str, restrictions: Mapping[str, float]
) -> tuple[str | None, list[str], float]:
    try:
        postfix = to_postfix(line)
        restriction, labels = evaluate(postfix, restrictions)
    except ValueError:
        return None, [MALFORMED], 1.0
    return " ".join(postfix), sorted(labels), restriction
