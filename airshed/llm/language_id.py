"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in each language's reference text. The phrase count,
times the bits needed to index into that reference, estimates the cross entropy. The language with the lowest
estimate is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from airshed.errors import ModelTooLargeError
from airshed.llm.arrays import iter_text_slices, to_bytes
from airshed.llm.suffix_automaton import build_automaton, count_phrases
from airshed.llm.tables import lookup_join, working_tables
from airshed.llm.words import LETTERS, normalise_words

UNDETERMINED = "und"
SAMPLE_ROWS = 256
PASSAGE_CHARS = 512
SHORTLIST_FACTOR = 4
MIN_SCORE = 0.6
MIN_MARGIN = 0.05
MAX_MODEL_BYTES = 512 << 20
SLICE_BYTES = 4 << 20

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)


def fit_automata(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """Fit a suffix automaton per ``lang``, returning one row each with ``specimen_bytes`` and the packed ``automaton``.

    Each reference text is bounded: one passage of ``passage_chars`` from each of ``sample_rows`` rows, both sampled
    by hash. Rows are counted per language first, so only a small multiple of ``sample_rows`` is shuffled for each,
    regardless of its size. Rows with no label or no letters are ignored, and passages are deduplicated.
    """
    hashed = labelled.select(
        "lang", "text", shiftrightunsigned(xxhash64("doc_id", "text"), 1).alias("draw")
    )
    is_candidate = (
        col("draw") / 2.0**63 * col("count") <= SHORTLIST_FACTOR * sample_rows
    )
    with_counts = lookup_join(hashed, labelled.groupBy("lang").count(), ["lang"])
    candidates = with_counts.filter(is_candidate & _has_letter(col("text")))
    start = (
        pmod("draw", greatest(length("text") - passage_chars + 1, lit(1))).cast("int")
        + 1
    )
    passages = candidates.withColumn("text", substring("text", start, passage_chars))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = passages.withColumn("rank", rank).filter(col("rank") <= sample_rows)

    def fit_language(group: pa.Table) -> pa.Table:
        reference_text = _normalise_text(
            b" ".join(sorted(set(to_bytes(group["text"]))))
        )
        automaton = pa.array([build_automaton(reference_text).tobytes()], pa.binary())
        return pa.table(
            {
                "lang": group["lang"][:1],
                "specimen_bytes": [len(reference_text)],
                "automaton": automaton,
            }
        )

    return sample.groupBy("lang").applyInArrow(
        fit_language, "lang string, specimen_bytes long, automaton binary"
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier backed by per-language suffix automata broadcast to the executors."""

    languages: list[str]
    bits_per_phrase: np.ndarray
    automata: Broadcast

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        passage_chars: int = PASSAGE_CHARS,
    ) -> "LanguageIdentifier":
        """Fit on documents labelled with a ``lang`` column; see :func:`fit_automata`."""
        with working_tables(labelled.sparkSession) as store:
            return cls.load(store(fit_automata(labelled, sample_rows, passage_chars)))

    @classmethod
    def load(cls, automata: DataFrame) -> "LanguageIdentifier":
        """Load and broadcast a stored result of :func:`fit_automata`. By default each language takes about 3 MB."""
        if (
            automata.agg(F.sum(octet_length("automaton"))).first()[0] or 0
        ) > MAX_MODEL_BYTES:
            raise ModelTooLargeError(
                "the automata are too large for the executors; fit them on fewer sample rows"
            )
        rows = automata.toArrow().sort_by("lang")
        tables = [
            np.frombuffer(packed, np.int64) for packed in to_bytes(rows["automaton"])
        ]
        bits_per_phrase = np.log2(rows["specimen_bytes"].to_numpy() + 1)
        return cls(
            rows["lang"].to_pylist(),
            bits_per_phrase,
            automata.sparkSession.sparkContext.broadcast(tables),
        )

    def identify(self, text: Column) -> Column:
        """Predict a struct of ``lang``, ``score`` and ``margin`` from each full text, without a shuffle.

        ``score`` is the fraction of bytes that extend a match in the predicted language: about 0.85 for its prose,
        0.5 for random letters and 0 for another script. ``margin`` is the gap between the two lowest entropies as a
        fraction of the second, or 1 if there is only one language. Ties go to the first label in sort order. The
        result is ``und`` with zero score and margin if the text is null or has no letters, or if the model is empty.
        """

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                slices = iter_text_slices(
                    [pa.record_batch({"text": texts})], SLICE_BYTES
                )
                yield pa.concat_arrays(
                    [
                        pa.array([], _PREDICTION_TYPE),
                        *(self._judge(chunk["text"]) for chunk in slices),
                    ]
                )

        valid_text = when(_has_letter(text), text)
        return arrow_udf(predict, "lang string, score double, margin double")(
            valid_text
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        min_margin: float = MIN_MARGIN,
    ) -> DataFrame:
        """Keep the rows whose language is identified with at least ``min_score`` and ``min_margin``.

        If the model has no languages, keep every row whose text contains a letter.
        """
        if not self.languages:
            return docs.filter(_has_letter(col("text")))
        prediction = self.identify(col("text"))
        is_confident = (prediction["score"] >= min_score) & (
            prediction["margin"] >= min_margin
        )
        return docs.filter((prediction["lang"] != UNDETERMINED) & is_confident)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, margins = np.zeros((2, len(texts)))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if self.languages and is_valid.any():
            normalised = [_normalise_text(text) for text in to_bytes(texts.drop_null())]
            phrase_counts = count_phrases(normalised, self.automata.value)
            entropy = phrase_counts * self.bits_per_phrase[:, None]
            best = entropy.argmin(axis=0)
            lowest_two = np.sort(entropy, axis=0)[:2]
            labels[is_valid] = np.array(self.languages, object)[best]
            scores[is_valid] = 1 - phrase_counts[best, np.arange(len(best))] / [
                len(text) for text in normalised
            ]
            margins[is_valid] = (
                1 - lowest_two[0] / lowest_two[1] if len(lowest_two) > 1 else 1
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores, margins],
            fields=list(_PREDICTION_TYPE),
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise_text(text: bytes) -> bytes:
    """Lower-case and collapse whitespace, dropping ASCII digits and punctuation, which carry little language signal."""
    return normalise_words(
        text if text.isascii() else text.decode(errors="replace").lower().encode(),
        LETTERS,
    )
