"""Tests for the context-mixing language model and its unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelrank.llm import context_mixing
from funnelrank.llm.arrays import xxhash64
from funnelrank.llm.blocks import TextBlock
from funnelrank.llm.context_mixing import (
    PredictorSettings,
    score_documents,
    train_mixer,
)
from funnelrank.llm.jobs import context_mixing_scores
from funnelrank.llm.unigram import unigram_scores
from funnelrank.session import session_setting
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

SMALL_PREDICTORS = PredictorSettings(table_bits=18)
TRAINING_ROWS = make_document_rows(generate_text(seed, 200) for seed in range(100))


@pytest.fixture(scope="module")
def model(spark):
    return train_mixer(make_documents_df(spark, TRAINING_ROWS), SMALL_PREDICTORS)


def compute_bits(model, *texts: str | bytes) -> np.ndarray:
    return model.bits(
        TextBlock.of(
            [text if isinstance(text, bytes) else text.encode() for text in texts]
        )
    )


def test_numpy_xxhash64_matches_spark(spark):
    rows = (
        spark.range(-50, 50)
        .select("id", F.xxhash64("id"), F.xxhash64(F.xxhash64("id"), "id"))
        .collect()
    )
    ids, hashes, chained_hashes = np.array(rows).T
    assert (xxhash64(ids) == hashes).all() and (
        xxhash64(hashes, ids) == chained_hashes
    ).all()


def test_held_out_code_length_is_close_to_source_entropy(model):
    text = generate_text(1000, 3000)
    entropy = 3000 * (2 + 2.5 * math.log2(14))
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    original_bits, shuffled_bits = compute_bits(model, text, shuffled_text)
    assert 0.98 * entropy < original_bits < 1.15 * entropy < shuffled_bits / 1.5


def test_probabilities_of_distinct_texts_sum_to_at_most_one(spark):
    texts = [b"", b"a", b"b", b"ab", b"ba", b"aa", b"bb"]
    overfit_model = train_mixer(
        make_documents_df(
            spark, make_document_rows([text.decode() for text in texts] * 200)
        ),
        SMALL_PREDICTORS,
    )
    assert 0.8 < (2 ** -compute_bits(overfit_model, *texts)).sum() <= 1


def test_online_learning_reduces_code_length_of_out_of_domain_text(model, monkeypatch):
    out_of_domain_text = generate_text(1, 2000, ("ak", "im", "ner", "los", "uts"))
    (adaptive_bits,) = compute_bits(model, out_of_domain_text)
    monkeypatch.setattr(context_mixing, "MIXER_RATE", 0.0)
    (map_only_bits,) = compute_bits(model, out_of_domain_text)
    monkeypatch.setattr(context_mixing, "MAP_RATE", 0.0)
    (frozen_bits,) = compute_bits(model, out_of_domain_text)
    assert adaptive_bits < map_only_bits < frozen_bits


def test_model_and_scores_are_independent_of_partitioning(spark, model):
    assert (
        train_mixer(
            make_documents_df(spark, TRAINING_ROWS).repartition(5), SMALL_PREDICTORS
        ).log_odds
        == model.log_odds
    ).all()
    texts = [
        generate_text(seed, 10**power) for seed in (200, 201) for power in range(4)
    ]
    assert compute_bits(model, *texts) == pytest.approx(
        [compute_bits(model, text)[0] for text in texts], rel=1e-9
    )


def test_scores_are_independent_of_broadcast_table_size(spark):
    train_df = make_documents_df(spark, TRAINING_ROWS)
    documents_df = make_documents_df(
        spark,
        [
            *TRAINING_ROWS[:5],
            TRAINING_ROWS[0],
            (None, generate_text(500, 300), "en"),
            (500, None, "en"),
        ],
    )
    join_model, broadcast_model = (
        train_mixer(train_df, PredictorSettings(table_bits=bits)) for bits in (10, 23)
    )
    assert_same_rows(
        *(
            score_documents(documents_df, model).collect()
            for model in (join_model, broadcast_model)
        )
    )
    assert (
        len(join_model.firsts.keys) + join_model.rare.count()
        == len(broadcast_model.firsts.keys)
        and broadcast_model.rare is None
    )


def test_counts_are_shuffled_as_lists_and_aggregated_across_batches(spark, model):
    text_batch = pa.record_batch(
        {"text": [text.encode() for _, text, _ in TRAINING_ROWS]}
    )
    (counts_batch,) = context_mixing._count_cells(
        iter([text_batch]), SMALL_PREDICTORS, model.code
    )
    assert len(counts_batch) < len(counts_batch["cells"].flatten())
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        retrained_model = train_mixer(
            make_documents_df(spark, TRAINING_ROWS).repartition(5), SMALL_PREDICTORS
        )
    assert np.array_equal(
        retrained_model.firsts.keys, model.firsts.keys
    ) and np.array_equal(retrained_model.log_odds, model.log_odds)


@pytest.mark.parametrize("orders", [(1, 3, 5), (8, 2), (0,)])
def test_longest_context_lookup_finds_all_non_broadcast_contexts(spark, orders):
    model = train_mixer(
        make_documents_df(spark, TRAINING_ROWS),
        PredictorSettings(orders, table_bits=14),
    )
    texts = [generate_text(600, 300).encode(), b"", b"a" * 40, b"unseen words"]
    for text, missing_contexts in zip(
        texts, model.missed(TextBlock.of(texts)).to_pylist(), strict=True
    ):
        digits = context_mixing.Digits.of(
            model.code.spell(TextBlock.of([text])), model.code
        )
        assert (
            missing_contexts
            == np.setdiff1d(
                list(model.predictors.contexts(digits)), model.firsts.keys
            ).tolist()
        )


@pytest.mark.parametrize("entries", [2**21, 50])
def test_unigram_scores_match_formula_regardless_of_broadcast_limit(
    odd_documents, entries
):
    doc_tokens = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    counts = Counter(
        token
        for doc_id, words in doc_tokens
        if doc_id in (1, 2, 5, -7)
        for token in words
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (doc_id, len(words), sum(w in counts for w in words), counts.total(), score)
        for doc_id, words in doc_tokens
        for score in [
            sum(math.log10((counts[word] + 0.1) / smoothed_total) for word in words)
        ]
    ]
    train_df = odd_documents.filter("doc_id IN (1, 2, 5, -7)")
    assert_same_rows(
        unigram_scores(
            odd_documents, train_df, max_broadcast_entries=entries
        ).collect(),
        expected,
    )


def test_held_out_text_does_not_affect_other_scores(spark, tmp_path):
    held_out_id = next(
        doc_id
        for doc_id, _, _ in TRAINING_ROWS
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    results = []
    for run_idx, text in enumerate((generate_text(0, 200), "other words " * 500)):
        rows = [
            (doc_id, text if doc_id == held_out_id else original_text, lang)
            for doc_id, original_text, lang in TRAINING_ROWS
        ]
        make_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{run_idx}/documents.parquet"
        )
        results.append(
            context_mixing_scores(spark, f"{tmp_path}/{run_idx}")
            .filter(f"doc_id != {held_out_id}")
            .collect()
        )
    assert_same_rows(*results)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    for train_df in (odd_documents, no_documents):
        model = train_mixer(train_df, SMALL_PREDICTORS)
        scores = score_documents(odd_documents, model).select("score", "bits").collect()
        assert len(scores) == len(make_edge_case_rows())
        assert all(
            0 < bits < math.inf and score == pytest.approx(-bits * math.log10(2))
            for score, bits in scores
        )
    assert (
        score_documents(no_documents, model).count()
        == unigram_scores(no_documents, no_documents).count()
        == 0
    )
    assert {
        row.base_score for row in unigram_scores(odd_documents, no_documents).collect()
    } == {0}
