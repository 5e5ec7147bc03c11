"""Tests for the quality rules and their Kneser-Ney model, using the standard formulas as a reference."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from funnelrank.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    code_lengths,
    estimate_model,
)
from funnelrank.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

GERMAN_LIKE_SYLLABLES = (
    "sch",
    "ung",
    "ei",
    "ber",
    "zu",
    "lich",
    "ä",
    "heit",
    "pf",
    "ge",
)


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        raw_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        adjusted_counts = {
            ngram: (
                raw_counts[ngram]
                if len(ngram) == order or ngram[:1] == START
                else continuation_counts[ngram]
            )
            for ngram in raw_counts
        }
        for ngram, count in adjusted_counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        for context_length in range(order):
            n = Counter(
                count
                for ngram, count in adjusted_counts.items()
                if len(ngram) == context_length + 1
            )
            for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
                discount = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[k] and n[1] + n[2]
                    else 0
                )
                self.discounts[context_length, k] = (
                    discount if 0 < discount < k else fallback
                )

    def grams(self, text: str | None) -> list[bytes]:
        padded = START * (self.order - 1) + (text or "").encode() + END
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def chance(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        if not (next_byte_counts := self.following.get(ngram[:-1])):
            return self.chance(ngram[1:])
        discounts = {
            byte: self.discounts[len(ngram) - 1, min(count, 3)]
            for byte, count in next_byte_counts.items()
        }
        discounted_count = next_byte_counts.get(ngram[-1], 0) - discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(discounts.values()) * self.chance(ngram[1:])
        ) / sum(next_byte_counts.values())

    def bits(self, text: str | None) -> float:
        return -sum(math.log2(self.chance(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [2, 5])
def test_code_lengths_match_reference_model_regardless_of_broadcast_limit(spark, order):
    train_rows = make_document_rows(generate_text(seed, 60) for seed in range(12))
    train_rows += [
        (20, generate_text(1, 200, GERMAN_LIKE_SYLLABLES), None),
        (21, "", "en"),
    ]
    eval_rows = [
        *train_rows,
        (30, generate_text(99, 40) + " Q?", "en"),
        (31, None, None),
        (32, "never seen", "fr"),
    ]
    reference_models = {
        lang: ReferenceNgramModel(
            [row[1] for row in train_rows if row[2] == lang], order
        )
        for lang in ("en", None, "fr")
    }
    assert sum(
        reference_models["en"].chance(b"kato"[5 - order :] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    expected = {
        doc_id: reference_models[lang].bits(text) for doc_id, text, lang in eval_rows
    }
    model = estimate_model(make_documents_df(spark, train_rows), order)
    for broadcast_limit in (2**21, 100, 0):
        result_df = code_lengths(
            make_documents_df(spark, eval_rows),
            model,
            max_broadcast_entries=broadcast_limit,
        )
        assert dict(result_df.collect()) == pytest.approx(expected)


def test_metrics_and_base_rules_at_threshold_boundaries(spark):
    def make_unique_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        "a b c\n \na b c\n \n#é<  a b",
        make_unique_words(49),
        make_unique_words(50),
        "x " * 25 + make_unique_words(25),
        "x " * 26 + make_unique_words(25),
    ]
    results = (
        assess_quality(make_documents_df(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [results[0][name] for name in QUALITY_METRICS] == [9, 11, 2, 1, 6]
    rule_results = [(row.n_repeat_words, row.base_failed) for row in results[1:]]
    assert rule_results == [(0, True), (0, False), (25, False), (26, True)]


def test_rejects_documents_above_and_below_per_language_perplexity_band(spark):
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(80)
    )
    padded = generate_text(300, 80).replace(" ", " | | ")
    german_rows = [
        (100 + seed, generate_text(seed, 150, GERMAN_LIKE_SYLLABLES), "de")
        for seed in range(60)
    ]
    outlier_rows = [(200, gibberish, "en"), (201, padded, "en")]
    documents_df = make_documents_df(
        spark,
        [
            *make_document_rows(generate_text(seed, 150) for seed in range(60)),
            *german_rows,
            *outlier_rows,
        ],
    )
    model = estimate_model(documents_df.filter("doc_id != 200"))

    rejected = {
        row.doc_id: row
        for row in assess_quality(documents_df, model=model)
        .filter("NOT kept")
        .collect()
    }
    assert set(rejected) == {200, 201} and not any(
        row.base_failed for row in rejected.values()
    )
    assert rejected[200].log_perplexity > rejected[200].band_high
    assert rejected[201].log_perplexity < rejected[201].band_low
    filtered_df = drop_low_quality(
        documents_df, QualityRules(bands={"de": (1.0, 1.1)}), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))


def test_exact_duplicates_do_not_affect_scores_or_bands_in_any_language(spark):
    rows = [
        *make_document_rows(generate_text(seed, 150) for seed in range(30)),
        (30, generate_text(0, 150), "de"),
    ]
    duplicates = [
        (doc_id, generate_text(0, 150), "en") for doc_id in (0, None, *range(100, 1100))
    ]
    baseline, with_duplicates = (
        assess_quality(make_documents_df(spark, input_rows))
        .filter("doc_id < 100")
        .distinct()
        .collect()
        for input_rows in (rows, rows + duplicates)
    )
    assert all(row.kept for row in with_duplicates)
    assert_same_rows(with_duplicates, baseline)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    results = assess_quality(odd_documents).collect()
    expected_word_counts = sort_rows(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert (
        sort_rows((row.doc_id, row.n_words) for row in results) == expected_word_counts
    )
    assert all(
        row.kept == (row.n_words >= 50) and row.log_perplexity > 0 for row in results
    )
    filtered_df = drop_low_quality(odd_documents)
    assert filtered_df.dtypes == odd_documents.dtypes and filtered_df.count() == sum(
        row.kept for row in results
    )
    assert drop_low_quality(no_documents).count() == 0
