"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import pytest

import corpus_pipeline
from airshed.llm.queries import CORPUS_SCHEMAS
from airshed.llm.tables import lasting_table
from airshed.llm.tokens import Tokenizer
from tests.llm.corpora import (
    count_rows,
    documents,
    replace_random_words,
    simulate_executor_loss,
    generate_text,
)
from tests.support import records

LEAK = generate_text(1, 20)
FOOTER = generate_text(2, 12)
STORY = generate_text(3, 200)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 130)} | {
    130: generate_text(130, 20_000)
}
DIRTY_DOCS = {
    1: f"{STORY}\n{FOOTER}",
    2: f"{generate_text(4, 50)}\n{FOOTER}",
    3: STORY,
    4: replace_random_words(STORY, 1, 2),
    5: f"{generate_text(5, 50)} {LEAK}",
    6: "0123 4567 !!",
    7: None,
    8: "",
}


def corpus(spark, docs):
    rows = [
        (doc_id, text, "aa" if doc_id != 100 else None, None, len(text or ""))
        for doc_id, text in docs
    ]
    return documents(spark, rows, CORPUS_SCHEMAS["documents"])


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, LEAK)], CORPUS_SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, folder):
    null_id_doc = (None, generate_text(6, 40))
    docs_df = corpus(
        spark,
        [
            *(CLEAN_DOCS | DIRTY_DOCS).items(),
            (101, CLEAN_DOCS[101]),
            null_id_doc,
            null_id_doc,
        ],
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [(6, 7, 8), (3,), (4, 101, None), (5,)], strict=True
    ):
        filtered_df = lasting_table(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert count_rows(docs_df, "doc_id") - count_rows(filtered_df, "doc_id") == {
            (doc_id,): 1 for doc_id in dropped_ids
        }
        docs_df = filtered_df

    expected_texts = CLEAN_DOCS | dict(
        [(1, DIRTY_DOCS[1]), (2, generate_text(4, 50)), null_id_doc]
    )
    assert count_rows(docs_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected_texts.items()
    }
    token_counts_df = (
        packing_stage(spark, docs_df, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert count_rows(token_counts_df, "*") == count_rows(
        Tokenizer.load(spark).encode(docs_df).selectExpr("doc_id", "size(tokens)"), "*"
    )


def test_run_packs_documents_that_pass_all_filters(spark, folder):
    corpus(spark, (CLEAN_DOCS | DIRTY_DOCS).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, folder)
    simulate_executor_loss(spark)
    assert {placement["doc_id"] for placement in records(packed_df)} == {
        1,
        2,
        *CLEAN_DOCS,
    }


def test_cli_handles_empty_input(spark, folder, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/packed"])
    assert spark.read.parquet(f"{folder}/packed").isEmpty()
