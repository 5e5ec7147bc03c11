"""Tests for the corpus pipeline on injected bad documents and edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    make_document_rows,
    generate_text,
    make_documents_df,
)

QUESTION = generate_text(1000, 20)
PASSAGE = generate_text(1001, 51)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, data_dir):
    clean_texts = [generate_text(seed, 400) for seed in range(40)]
    injected_texts = {
        100: generate_text(100, 20),
        101: "again and " * 100,
        102: generate_text(102, 300).replace(" ", " | | "),
        103: clean_texts[0],
        104: replace_random_words(clean_texts[1], 0, 2),
        105: f"{generate_text(105, 200)}\n{PASSAGE}",
        106: f"{PASSAGE}\t{generate_text(106, 200)}",
        107: f"{generate_text(107, 200)} {QUESTION}",
    }
    rows = [
        *make_document_rows(clean_texts),
        *((doc_id, text, "en") for doc_id, text in injected_texts.items()),
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    schema = documents_df.dtypes
    remaining_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, data_dir).write.parquet(f"{data_dir}/{name}")
        documents_df = spark.read.parquet(f"{data_dir}/{name}")
        texts = dict(
            documents_df.filter(F.length("text") == F.col("n_chars"))
            .select("doc_id", "text")
            .collect()
        )
        assert (
            documents_df.dtypes == schema
            and [texts.pop(doc_id) for doc_id in range(40)] == clean_texts
        )
        remaining_ids_by_stage.append(sorted(texts))
    assert remaining_ids_by_stage == [
        [103, 104, 105, 106, 107],
        [105, 106, 107],
        [105, 106, 107],
        [105, 106],
    ]
    assert texts == {
        doc_id: injected_texts[doc_id].replace(PASSAGE, "") for doc_id in (105, 106)
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, documents_df, data_dir).collect()
    } == {*range(40), 105, 106}


def test_deduplicate_keeps_one_document_per_large_duplicate_group(spark, data_dir):
    clean_texts = [generate_text(seed, 200) for seed in range(60)]
    duplicates = [clean_texts[0]] * 1000 + [
        replace_random_words(clean_texts[seed % 2], seed, 1) for seed in range(2000)
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark,
        make_documents_df(spark, make_document_rows(clean_texts + duplicates)),
        data_dir,
    ).checkpoint()
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.deduplicate(spark, filtered_df, data_dir).collect()
    ) == [*range(60)]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_columns_of_edge_case_rows(
    spark, odd_documents, data_dir, stage
):
    result_df = stage(spark, odd_documents, data_dir)
    assert result_df.dtypes == odd_documents.dtypes
    assert (
        result_df.filter("doc_id = 1").collect()
        == odd_documents.filter("doc_id = 1").collect()
    )


def test_end_to_end_run_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, data_dir
):
    no_documents.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
    odd_documents.select(no_documents.columns).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        None,
        1,
        5,
        2**40,
    }
