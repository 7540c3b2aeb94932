"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airshed.session import create_small_df

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "row version count salt key node parent size digest lines removed section rest digit start base place lead "
    "rank draw group copy n_tokens term segment score labels stratum identity payload kept spans dotted.name"
).split()

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "é", "sha", "ob", "ül", "pe", "din", "a"]


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["the", f"edit{seed}"])
    return " ".join(words)


def documents(
    spark, rows: Iterable[Doc], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    column_names = [field.split()[0] for field in schema.split(",")]
    df = create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_COLUMN_NAMES
            if name not in column_names
        ),
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def stored(
    data_dir: str, sql: str = "SELECT doc_id, text FROM documents"
) -> list[tuple]:
    return [tuple(row.values()) for row in run_corpus_sql(sql, data_dir).to_pylist()]


def simulate_executor_loss(spark) -> None:
    """Simulate losing every executor by dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
