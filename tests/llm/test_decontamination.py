"""Tests that compare benchmark decontamination with a brute-force n-gram search."""

import random
import re

import pytest

from funnelrank.llm.decontamination import (
    AUTOMATON_PATTERN_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_contamination_brute_force(
    rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - 9, 1))
    ]
    results = []
    for doc_id, text, _ in rows:
        words = split_words(text)
        matches = [
            (item_id, start, len(ngram))
            for item_id, ngram in ngrams
            for start in range(len(words))
            if words[start : start + len(ngram)] == ngram
        ]
        matched_positions = {
            position
            for _, start, size in matches
            for position in range(start, start + size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(
                    {str(item_id) for item_id, _, _ in matches if item_id is not None}
                ),
            )
        )
    return sort_rows(results)


def collect_summary(contamination_df) -> list[tuple]:
    return sort_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    )


@pytest.mark.parametrize("pattern_bytes", [AUTOMATON_PATTERN_BYTES, 500])
def test_finds_overlapping_and_nested_matches_with_one_or_more_automata(
    spark, pattern_bytes
):
    rng = random.Random(0)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "aé"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(item_id, make_random_text(rng.randint(5, 13))) for item_id in range(25)]
    rows = make_document_rows(make_random_text(size) for size in range(80))
    contamination_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        pattern_bytes=pattern_bytes,
    )
    assert collect_summary(contamination_df) == find_contamination_brute_force(
        rows, items
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "Où est la gare?", "À gauche")], "item_id string, q string, a string"
    )
    text = "😀 Début — Où  est,\nLA gare!! Hélas: pas À gauches, mais À-gauche."
    (row,) = find_contamination(
        make_documents_df(spark, make_document_rows([text])),
        benchmark_df,
        fields=["q", "a"],
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "Où  est,\nLA gare",
        "À-gauche",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_handles_edge_case_inputs_and_empty_tables(spark, odd_documents, no_documents):
    last_ngram = " ".join(make_edge_case_rows()[-1][1].split()[-10:])
    items = [
        (1, last_ngram),
        (2, generate_text(3, 11)),
        (2, generate_text(3, 11)),
        (None, "X"),
        (4, None),
        (5, "?!"),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    expected = find_contamination_brute_force(make_edge_case_rows(), items)
    assert collect_summary(find_contamination(odd_documents, benchmark_df)) == expected
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert (
        clean_df.dtypes == odd_documents.dtypes
        and clean_df.count() == sum(row[2] == 0 for row in expected) == 8
    )
    assert drop_contaminated(
        odd_documents, make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())
    assert drop_contaminated(no_documents, benchmark_df).count() == 0
