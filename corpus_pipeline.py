"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns, regardless of their names,
and all stages accept an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from airshed.llm.decontamination import drop_contaminated
from airshed.llm.jaccard_join import drop_near_duplicates
from airshed.llm.language_id import LanguageIdentifier
from airshed.llm.line_dedup import remove_repeated_blocks
from airshed.llm.packing import pack_documents
from airshed.llm.queries import read_corpus
from airshed.llm.tables import lasting_table, working_tables
from airshed.llm.tokens import Tokenizer
from airshed.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled rows and drop documents it cannot classify confidently.

    Also drops null texts and texts with no letters. Rows are classified by text alone, even if the label or id is null.
    """
    return LanguageIdentifier.fit(docs).keep_recognised(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and recompute ``n_chars``.

    Rows left with null or blank text are dropped. Rows with a null id keep their text, and duplicate rows get the
    same result.
    """
    deduplicated_df = remove_repeated_blocks(docs)
    return deduplicated_df.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, even if the id is null. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null or empty text counts as one end-of-text token."""
    return pack_documents(Tokenizer.load(spark).lengths(docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return lasting_table(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write where every kept token lies in the training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
