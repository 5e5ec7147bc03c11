"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelrank.llm import deobfuscation
from funnelrank.llm.blocks import TextBlock
from funnelrank.llm.deobfuscation import (
    BREAK,
    SYMBOLS,
    CharacterModel,
    restore_texts,
    viterbi,
)
from funnelrank.llm.jobs import deobfuscated_toxicity, in_fold, read_corpus_table
from funnelrank.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

INSULTS = ("idiot", "stupid", "loser", "worthless")
NON_TOXIC_TEXT = "a good book, well-known in 2017! i see a b-side"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    injected_phrases = [
        " ".join(rng.sample(INSULTS, 2)) if seed % 5 == 0 else NON_TOXIC_TEXT
        for seed in range(400)
    ]
    texts = [
        f"{generate_text(seed, 30)} {phrase} {generate_text(-seed, 30)}"
        for seed, phrase in enumerate(injected_phrases)
    ]
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(400)]
    )
    return train_toxicity_model(
        make_documents_df(spark, make_document_rows(texts)), labels_df
    )


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("1d10t", "idiot"),
        ("$tup1d L0SER", "stupid loser"),
        ("kato s t u p i d mi", "kato stupid mi"),
        ("l.o.s.e.r", "loser"),
        ("stuuuuupid", "stupid"),
        ("w0rthle$$$$$", "worthless"),
        ("ren 1 d 1 0 t,\nsol", "ren idiot,\nsol"),
        (NON_TOXIC_TEXT, NON_TOXIC_TEXT),
        ("  Pé\t", "  pé\t"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    assert model.characters.restore(TextBlock.of([disguised.encode()])).texts() == [
        restored.encode()
    ]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    char_model = CharacterModel(rng.uniform(0, 5, SYMBOLS**4))
    offsets = np.array([0, 1, 7, 10, 16])
    outputs = rng.choice(list(b"abc "), (4, offsets[-1]))
    costs = np.where(
        rng.random(outputs.shape) < 0.3, np.inf, rng.uniform(0, 4, outputs.shape)
    )
    costs[0] = 0

    def compute_path_cost(path, start) -> float:
        state, cost = 0, 0.0
        for position, choice in enumerate(path, start):
            cost += costs[choice, position]
            if choice != deobfuscation.DROP:
                symbol = max(outputs[choice, position] - ord("a") + 1, BREAK)
                cost += char_model.costs[state * SYMBOLS + symbol]
                state = (
                    0 if symbol == BREAK else (state * SYMBOLS + symbol) % SYMBOLS**3
                )
        return cost

    choices = viterbi(outputs, costs, offsets[:-1], offsets[1:], char_model)
    for start, end in zip(offsets, offsets[1:]):
        min_cost = min(
            compute_path_cost(path, start)
            for path in product(range(4), repeat=end - start)
        )
        assert compute_path_cost(choices[start:end], start) == pytest.approx(min_cost)


def test_detects_insults_regardless_of_obfuscation_or_position(spark, model):
    filler = generate_text(1000, 60)
    texts = [
        f"{filler} idiot loser",
        f"{filler} 1 d i 0 t l0ooo$er",
        filler,
        f"{generate_text(1001, 3000)} {' idiot' * 60}",
    ]
    plain, obfuscated, clean, toxic_suffix = (
        score_toxicity(make_documents_df(spark, make_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert plain.score == obfuscated.score and clean.score < 0.1
    assert [row.predicted for row in (plain, obfuscated, clean, toxic_suffix)] == [
        1,
        1,
        0,
        1,
    ]


def test_held_out_accuracy(spark, large_data):
    scores_df = deobfuscated_toxicity(spark, large_data).filter("held_out")
    labelled_df = scores_df.join(
        read_corpus_table(spark, large_data, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    flipped_label = F.when(in_fold(1, 3), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus_table(spark, sample_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, sample_data).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(
            deobfuscated_toxicity(spark, data_dir).collect()
            for data_dir in (sample_data, str(tmp_path))
        )
    )


def test_handles_edge_case_rows_and_labels_and_empty_input(
    spark, odd_documents, no_documents
):
    edge_case_labels_df = make_labels_df(
        spark, [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (5, 0), (5, 0), (404, 1)]
    )
    for documents_df, labels_df in (
        (odd_documents, edge_case_labels_df),
        (no_documents, make_labels_df(spark, [])),
    ):
        model = train_toxicity_model(documents_df, labels_df)
        scores = (
            score_toxicity(odd_documents, model).select("score", "predicted").collect()
        )
        assert len(scores) == len(make_edge_case_rows())
        assert all(
            0 <= score <= 1 and predicted == (score >= 0.7)
            for score, predicted in scores
        )
    assert score_toxicity(no_documents, model).count() == 0
    assert (
        restore_texts(odd_documents.filter("doc_id = 2"), model.characters)
        .first()
        .restored
        == ""
    )
