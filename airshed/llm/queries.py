"""Queries that run each corpus operator on its full input table in a data directory, with standard parameters."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from airshed.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    page_archive,
    radix_dedup,
    sharding,
    substring_dedup,
    warc,
)
from airshed.llm.language_id import LanguageIdentifier
from airshed.llm.tables import lasting_table
from airshed.llm.tokens import Tokenizer
from airshed.sources.folders import create_scratch_folder

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens and return the placements."""
    return packing.pack_documents(
        Tokenizer.load(spark).lengths(read_corpus(spark, data_dir))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document to keep."""
    text = radix_dedup.ascii_lower(coalesce("text", lit("")))
    return radix_dedup.find_duplicate_groups(
        read_corpus(spark, data_dir), text, [sha2(text, 256).alias("text_sha256")]
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document and report the bytes removed per document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", n_bytes.alias("n_bytes")
    )
    return line_dedup.remove_repeated_blocks(docs).withColumn(
        "n_removed", col("n_bytes") - n_bytes
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    report = decontamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        _array_size("near_item_ids").alias("n_near_items"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisit records, and read them back."""
    chunks = page_archive.pages_to_chunks(
        read_corpus(spark, data_dir, "pages"), captured_at=datetime.now(UTC)
    )
    manifest = warc.write_archives(chunks, create_scratch_folder(spark, "warc").path)
    return page_archive.chunks_to_pages(warc.read_chunks(manifest)).drop("url")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join.find_similarity_components(read_corpus(spark, data_dir))


def hash_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards, and report its shard after adding one more."""
    text = coalesce("text", lit("")).cast("binary")
    docs = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        lasting_table(docs),
        "doc_id",
        sharding.build_balanced_tree(N_SHARDS),
        ["size", "text_crc32"],
    )
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key(
            col("doc_id"), sharding.build_balanced_tree(N_SHARDS + 1)
        ),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    prediction = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(col("text"))
    scored = docs.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        prediction.alias("verdict"),
    )
    return scored.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bytes covered by previously seen 100-byte substrings and summarise the result for each document."""
    return substring_dedup.remove_repeated_passages(
        read_corpus(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and restriction score, with match positions for the four most common notices."""
    scanned = licenses.scan_licenses(read_corpus(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("labels")).alias("labels"),
        "score",
    )


def _array_size(column_name: str) -> Column:
    return size(column_name).cast("long")


def _join_sorted_distinct(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
