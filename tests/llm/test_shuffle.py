"""Tests for the two-pass shuffle."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from funnelrank.llm import shuffle
from funnelrank.llm.shuffle import (
    fisher_yates,
    assign_random_buckets,
    shuffle_into_shards,
)
from tests.llm.corpora import sort_rows, make_edge_case_rows


def make_identical_documents(spark, count: int):
    return spark.range(count).select(
        F.col("id").alias("doc_id"), F.lit("the same text").alias("text")
    )


def collect_ordered_doc_ids(shuffled_df) -> list[int]:
    rows = sorted(
        shuffled_df.select("shard", "slot", "doc_id").collect(), key=lambda row: row[:2]
    )
    shard_sizes = Counter(row.shard for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    return [row.doc_id for row in rows]


def test_fisher_yates_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(fisher_yates(4, 7, bucket)) for bucket in range(12_000)
    )
    assert (
        len(permutation_counts) == 24
        and sum((count - 500) ** 2 / 500 for count in permutation_counts.values()) < 50
    )


def test_order_is_random_and_depends_only_on_rows_and_seed(many_slices, monkeypatch):
    monkeypatch.setattr(shuffle, "BUCKETS_PER_SUM", 8)
    documents_df = make_identical_documents(many_slices, 25_003)
    baseline, repartitioned, reseeded = (
        collect_ordered_doc_ids(shuffle_into_shards(df, seed=seed, bucket_bytes=50_000))
        for df, seed in (
            (documents_df, 1),
            (documents_df.repartition(3), 1),
            (documents_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded and sorted(baseline) == list(
        range(25_003)
    )
    for other_order in (range(len(baseline)), np.roll(baseline, 1), reseeded):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.03


def test_bucket_spanning_multiple_batches_yields_a_single_permutation(spark):
    assert sorted(
        collect_ordered_doc_ids(
            shuffle_into_shards(make_identical_documents(spark, 25_000), shards=3)
        )
    ) == list(range(25_000))


def test_duplicate_rows_do_not_cause_bucket_skew(spark):
    documents_df = make_identical_documents(spark, 6000).withColumn(
        "doc_id", F.when(F.col("doc_id") < 3000, F.col("doc_id"))
    )
    bucketed_df, n_buckets, n_rows = assign_random_buckets(
        documents_df, bucket_bytes=50_000
    )
    bucket_sizes = [size for _, size in bucketed_df.groupBy("bucket").count().collect()]
    assert (
        sum(bucket_sizes) == n_rows == 6000
        and max(bucket_sizes) < 1.2 * n_rows / n_buckets < 1000
    )


def test_handles_edge_case_rows_and_empty_input_and_rejects_existing_path(
    odd_documents, no_documents, tmp_path
):
    shuffled_df = shuffle_into_shards(odd_documents, str(tmp_path / "shards"))
    assert sort_rows(
        shuffled_df.select("doc_id", "text", "lang").collect()
    ) == sort_rows(make_edge_case_rows())
    assert len(collect_ordered_doc_ids(shuffled_df)) == len(
        make_edge_case_rows()
    ) and set(shuffled_df.columns) == set(odd_documents.columns)
    assert shuffle_into_shards(no_documents).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        shuffle_into_shards(no_documents, str(tmp_path / "shards"))
