"""Tests for suffix-array deduplication against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelrank.llm.blocks import TextBlock
from funnelrank.llm.repeats import cut_repeats, remove_repeats, repeat_groups
from funnelrank.llm.suffix_array import maximal_repeats
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)


def find_maximal_repeats_brute_force(
    texts: list[bytes], min_length: int
) -> set[tuple[int, frozenset]]:
    positions_by_substring = defaultdict(set)
    for doc_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                positions_by_substring[text[start:end]].add((doc_idx, start))

    def is_maximal_at(positions: set, offset: int) -> bool:
        adjacent_bytes = {
            texts[doc_idx][start + offset :][:1] if start + offset >= 0 else b""
            for doc_idx, start in positions
        }
        return len(adjacent_bytes) > 1 or adjacent_bytes == {b""}

    return {
        (len(substring), frozenset(positions))
        for substring, positions in positions_by_substring.items()
        if len(positions) > 1
        and is_maximal_at(positions, -1)
        and is_maximal_at(positions, len(substring))
    }


def remove_repeats_brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[hash(text[start : start + min_length])] > 1:
                removed_mask[start : start + min_length] = b"\1" * min_length
        n_spans = sum(flag for flag, _ in groupby(removed_mask))
        results.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                n_spans,
                bytes(b for b, is_removed in zip(text, removed_mask) if not is_removed),
            )
        )
    return sort_rows(results)


def find_removed_spans_brute_force(rows: list[tuple], min_words: int) -> list[tuple]:
    tokenized_texts = [tuple((text or "").encode().split()) for _, text, _ in rows]
    window_counts = Counter(
        words[start : start + min_words]
        for words in tokenized_texts
        for start in range(len(words) - min_words + 1)
    )
    results = []
    for (doc_id, _, _), words in zip(rows, tokenized_texts):
        spans = []
        for start in range(len(words) - min_words + 1):
            if window_counts[words[start : start + min_words]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_words))
        results.append((doc_id, spans))
    return sort_rows(results)


def collect_removed_spans(df) -> list[tuple]:
    rows = df.select("doc_id", "repeated_passages").collect()
    return sort_rows((doc_id, list(map(tuple, spans))) for doc_id, spans in rows)


def collect_summary(df) -> list[tuple]:
    return sort_rows(
        df.select(
            "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept_bytes"
        ).collect()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4),
    st.integers(2, 9),
)
def test_interval_tree_maximal_repeats_match_brute_force(texts, min_length):
    block = TextBlock.of(texts)
    positions = [
        (doc_idx, start)
        for doc_idx, text in enumerate(texts)
        for start in range(len(text))
    ]
    suffixes, intervals = maximal_repeats(block, min_length)
    actual = [
        (length, frozenset(positions[offset] for offset in suffixes[start:end]))
        for length, start, end in intervals
    ]
    assert len(actual) == len(set(actual)) and set(
        actual
    ) == find_maximal_repeats_brute_force(texts, min_length)


@pytest.mark.parametrize(
    "min_length, max_anchor_bytes", [(400, 2**21), (40, 2**21), (40, 300)]
)
def test_removal_matches_brute_force_with_and_without_splitting_skewed_anchors(
    many_slices, min_length, max_anchor_bytes
):
    passage = generate_text(1, 90)
    original = generate_text(2, 400)
    ascii_text = generate_text(3, 200).encode("ascii", "ignore").decode()
    rows = make_document_rows(
        [
            *(
                f"{generate_text(10 + seed, 60)} {passage} {generate_text(50 + seed, seed)}"
                for seed in range(25)
            ),
            *(replace_random_words(original, seed, 3) for seed in range(8)),
            *(f"{marker}{ascii_text[:min_length]}{marker}" for marker in "12"),
            *(f"{marker}{ascii_text[1 - min_length :]}{marker}" for marker in "34"),
            "tick tock " * 150,
            passage[: len(passage) // 2],
            passage[len(passage) // 2 :],
        ]
    )
    result_df = cut_repeats(
        make_documents_df(many_slices, rows),
        min_length,
        max_anchor_bytes=max_anchor_bytes,
    )
    assert collect_summary(result_df) == remove_repeats_brute_force(rows, min_length)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert collect_summary(cut_repeats(odd_documents)) == remove_repeats_brute_force(
        make_edge_case_rows(), 400
    )
    assert cut_repeats(no_documents).count() == repeat_groups(no_documents).count() == 0


@pytest.mark.parametrize("words, max_anchor_bytes", [(51, 2**21), (8, 300)])
def test_repeated_passages_match_brute_force_and_do_not_affect_byte_removal(
    many_slices, words, max_anchor_bytes
):
    passage = generate_text(1, 60, "abc")
    original = generate_text(2, 300)
    rows = make_document_rows(
        [
            *(
                f"{generate_text(10 + seed, 60)} {passage} {generate_text(50 + seed, seed)}"
                for seed in range(25)
            ),
            *(replace_random_words(original, seed, 3) for seed in range(8)),
            *(f"{marker} {generate_text(3, words)} {marker}" for marker in "12"),
            *(f"{marker} {generate_text(4, words - 1)} {marker}" for marker in "34"),
            *(f"{marker}{generate_text(5, words)}" for marker in "56"),
            passage.replace(" ", " \n\t"),
            "tick tock " * 150,
            passage[: len(passage) // 2],
            passage[len(passage) // 2 :],
        ]
    )
    result_df = cut_repeats(
        make_documents_df(many_slices, rows),
        passage_words=words,
        max_anchor_bytes=max_anchor_bytes,
    )
    assert collect_removed_spans(result_df) == find_removed_spans_brute_force(
        rows, words
    )
    assert collect_summary(result_df) == remove_repeats_brute_force(rows, 400)


def test_repeated_passages_match_brute_force_on_edge_case_rows(odd_documents):
    assert collect_removed_spans(
        cut_repeats(odd_documents, passage_words=51)
    ) == find_removed_spans_brute_force(make_edge_case_rows(), 51)


def test_group_lists_all_occurrences_of_a_maximal_repeat(spark):
    long_repeat, short_repeat = (
        generate_text(seed, n_words).replace("é", "e")
        for seed, n_words in ((1, 500), (2, 80))
    )
    texts = [
        f"1{long_repeat}1",
        f"22{long_repeat}2{short_repeat}2",
        f"333{short_repeat}3",
        f"{long_repeat}4{short_repeat}4{short_repeat}",
        generate_text(3, 300),
    ]
    groups = defaultdict(set)
    for row in repeat_groups(
        make_documents_df(spark, make_document_rows(texts))
    ).collect():
        groups[row.repeat_id, row.length, row.occurrences].add((row.doc_id, row.start))
    short_positions = {
        (1, len(long_repeat) + 3),
        (2, 3),
        (3, len(long_repeat) + 1),
        (3, len(long_repeat) + len(short_repeat) + 2),
    }
    assert {
        (length, count): positions for (_, length, count), positions in groups.items()
    } == {
        (len(long_repeat), 3): {(0, 1), (1, 2), (3, 0)},
        (len(short_repeat), 4): short_positions,
        (len(short_repeat) + 1, 2): {
            (3, len(long_repeat)),
            (3, len(long_repeat) + len(short_repeat) + 1),
        },
    }


def test_groups_are_maximal_and_cover_all_repeats(spark):
    original = generate_text(1, 40)
    texts = [
        original,
        original[60:150],
        "abc" * 20,
        *(replace_random_words(original, seed, 2) for seed in range(3)),
    ]
    groups = defaultdict(set)
    for row in repeat_groups(
        make_documents_df(spark, make_document_rows(texts)), min_length=12
    ).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    actual = {
        (length, frozenset(positions)) for (_, length), positions in groups.items()
    }
    expected = find_maximal_repeats_brute_force([text.encode() for text in texts], 12)

    def get_covered_windows(repeats: set) -> set:
        return {
            (doc_id, start + offset)
            for length, positions in repeats
            for doc_id, start in positions
            for offset in range(length - 11)
        }

    assert (
        len(actual) == len(groups)
        and actual <= expected
        and get_covered_windows(actual) == get_covered_windows(expected)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 100)
    clean_text = generate_text(2, 100)
    # In UTF-8, "é" and "è" share their first byte; "é" and "ũ" share their last byte.
    texts = [
        f"one é{passage}é two",
        f"three ũ{passage}è four",
        f"\n{passage}\t",
        clean_text,
        None,
        "",
    ]
    documents_df = make_documents_df(spark, make_document_rows(texts)).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    deduplicated_df = remove_repeats(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sort_rows(deduplicated_df.drop("lang").collect()) == [
        (0, "one  two", 8),
        (1, "three  four", 11),
        (3, clean_text, -1),
        (4, None, -1),
        (5, "", -1),
    ]
