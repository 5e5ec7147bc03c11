"""Tests for the corpus jobs, covering edge-case and empty inputs, the CLI, and task retries."""

from hashlib import sha256

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from funnelrank import cli
from funnelrank.llm import jobs
from funnelrank.llm.__main__ import main
from funnelrank.llm.minhash import near_duplicate_groups
from funnelrank.llm.packing import pack_documents
from funnelrank.llm.repeats import cut_repeats
from funnelrank.llm.shuffle import shuffle_into_shards
from tests.comparing import run_selected_cases
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

PER_ROW = """suffix_array_dedup context_mixing_scores deobfuscated_toxicity minhash_near_dedup shuffled_shards
perplexity_quality url_verdicts benchmark_contamination""".split()


@pytest.fixture(scope="module")
def row_counts(request, spark, odd_documents, tmp_path_factory):
    # Append synthetic bytes that are not valid UTF-8.
    invalid_utf8 = F.concat("text", F.unhex(F.lit("FF20C328FE")).cast("string"))
    documents_df = odd_documents.withColumn(
        "text", F.when(F.col("doc_id") == 1, invalid_utf8).otherwise(F.col("text"))
    )
    extra_columns = {
        "toxic": F.col("doc_id").try_cast("int") % 2,
        "held_out": F.lit("extra"),
        "url": F.col("text"),
    }
    input_df = documents_df.withColumns(
        extra_columns | dict.fromkeys(["item_id", "page_id"], F.col("doc_id"))
    )
    tables = dict.fromkeys(["documents", "labels", "pages"], input_df)
    tables["benchmark"] = input_df.filter("length(text) < 10000 OR text IS NULL")
    data_dirs = {
        "odd": tmp_path_factory.mktemp("odd"),
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dirs['odd']}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dirs['empty']}/{name}.parquet")

    def count_output_rows(job: str, data: str) -> int:
        return len(getattr(jobs, job)(spark, str(data_dirs[data])).collect())

    yield from run_selected_cases(request, count_output_rows)


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("job", [*PER_ROW, "packed_pieces", "training_order_index"])
def test_job_returns_expected_row_count(row_counts, job, data):
    output_count = row_counts(job=job, data=data)
    input_count = len(make_edge_case_rows()) if data == "odd" else 0
    assert (
        output_count == input_count
        if job in PER_ROW or not input_count
        else output_count > input_count
    )


def test_counts_duplicate_passages_over_fifty_words_even_below_removal_threshold(
    spark, tmp_path
):
    shared_passages = [generate_text(1, 51, "abc"), generate_text(2, 50, "abc")]
    texts = [
        f"{generate_text(10 + seed, 30)} {shared_passages[seed // 2]} {generate_text(20 + seed, 30)}"
        for seed in range(4)
    ]
    make_documents_df(spark, make_document_rows(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.suffix_array_dedup(spark, str(tmp_path))
    assert result_df.columns[5:] == ["n_repeated_words", "n_repeated_passages"]
    assert sort_rows(result_df.collect()) == [
        (doc_id, len(text), 0, 0, sha256(text).hexdigest(), *repeat_counts)
        for doc_id, (text, repeat_counts) in enumerate(
            zip(map(str.encode, texts), [(51, 1), (51, 1), (0, 0), (0, 0)])
        )
    ]


def test_cli_lists_jobs_and_writes_shards(
    spark, sample_data, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(PER_ROW) <= set(capsys.readouterr().out.split())
    assert (
        main(
            [
                "shuffled_shards",
                "--data",
                sample_data,
                "--output",
                f"{tmp_path}/shards",
                "--set",
                "seed=3",
            ]
        )
        == 0
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 16


@pytest.mark.parametrize(
    "operator",
    [shuffle_into_shards, pack_documents, near_duplicate_groups, cut_repeats],
)
def test_results_are_deterministic_when_task_retries_reorder_rows(spark, operator):
    def fail_once_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("the executor is gone")
            yield batch[::-1]

    documents_df = make_documents_df(
        spark,
        make_document_rows(
            replace_random_words(generate_text(seed % 20, 200), seed, 1)
            for seed in range(30)
        ),
    )
    retried_df = documents_df.mapInArrow(fail_once_then_reverse, documents_df.schema)
    assert sort_rows(operator(retried_df).collect()) == sort_rows(
        operator(documents_df).collect()
    )
