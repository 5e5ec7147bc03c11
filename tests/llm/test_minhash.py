"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from funnelrank.llm.blocks import TextBlock
from funnelrank.llm.linking import MIN_MEMBER_BYTES, TILE_BYTES
from funnelrank.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    replace_random_words,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def cluster_brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingles, roots = [get_shingles(text, shingle_size) for _, text, _ in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return sort_rows(
        (row[0], len(shingles[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_are_unbiased_for_each_bit_width(bits):
    minhash = MinHash(shingle_words=2, bits=bits)
    errors = []
    for seed in range(60):
        texts = generate_text(seed, 300), replace_random_words(
            generate_text(seed, 300), seed, 5 * seed
        )
        left, right = (get_shingles(text, 2) for text in texts)
        signatures = minhash.pack(
            minhash.minima(
                minhash.shingles(TextBlock.of([text.encode() for text in texts]))
            )
        )
        assert signatures[0].nbytes == 256 * bits / 8
        errors.append(
            minhash.estimate(*signatures) - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 6 * MIN_MEMBER_BYTES])
def test_groups_match_brute_force_with_and_without_bucket_splitting(
    many_slices, tile_bytes
):
    original = generate_text(1, 200)
    edit_chain = [generate_text(2, 200)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 500 + seed, 9))
    distant_variant = replace_random_words(original, 900, 16)
    texts = [
        *(replace_random_words(original, seed, seed % 16) for seed in range(70)),
        *edit_chain[::-1],
        distant_variant,
        replace_random_words(distant_variant, 901, 10),
    ]
    rows = make_document_rows(
        [
            *texts,
            *[original.upper()] * 5,
            *(generate_text(seed, 80) for seed in range(100, 130)),
        ]
    )
    groups_df = near_duplicate_groups(
        make_documents_df(many_slices, rows),
        MinHash(shingle_words=2),
        tile_bytes=tile_bytes,
    )
    assert sort_rows(groups_df.select(*COLUMNS).collect()) == cluster_brute_force(
        rows, 2
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = [
        " ".join(f"w{pair}_{n}" for n in range(size))
        for pair in range(400)
        for size in (101, 81 - pair % 2)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, make_document_rows(texts)), MinHash(shingle_words=2)
    )
    assert sorted(row.doc_id for row in groups_df.filter("NOT kept").collect()) == list(
        range(1, 800, 4)
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = cluster_brute_force(make_edge_case_rows(), 5)
    assert (
        sort_rows(near_duplicate_groups(odd_documents).select(*COLUMNS).collect())
        == expected
    )
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected if row[3]
    )
    assert drop_near_duplicates(no_documents).count() == 0
