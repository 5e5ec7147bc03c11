"""Parity tests for corpus jobs that have a reference SQL query."""

import pytest

from funnelrank.llm import jobs
from funnelrank.llm.quality import QUALITY_METRICS
from funnelrank.plain_sql import load_statement
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.benchmark_contamination, jobs.minhash_near_dedup]
)
def test_job_matches_reference_sql(spark, sample_data, job):
    assert (
        assert_matches_sql(
            job(spark, sample_data), load_statement(job.__name__), sample_data
        )
        > 0
    )


def test_quality_metrics_match_reference_sql_and_filter_agrees_with_labels(
    spark, sample_data
):
    quality_df = jobs.perplexity_quality(spark, sample_data)
    metrics_df = quality_df.select("doc_id", *QUALITY_METRICS, "base_failed")
    assert_matches_sql(metrics_df, load_statement("text_measures"), sample_data)
    labelled_df = quality_df.filter("NOT base_failed").join(
        jobs.read_corpus_table(spark, sample_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.6
