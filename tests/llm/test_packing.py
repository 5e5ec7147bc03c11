"""Round-trip tests for tokenization, sequence packing and binary shards."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelrank.config import SettingsError
from funnelrank.llm.blocks import TextBlock
from funnelrank.llm.jobs import explode_pieces
from funnelrank.llm.packing import (
    PackingSettings,
    balance_steps,
    pack_documents,
    plan_sequences,
)
from funnelrank.llm.tokenizing import TokenizerFile, default_tokenizer_file
from funnelrank.llm.training_order import (
    FeistelPermutation,
    ShardFormat,
    TrainingOrder,
    read_index,
    read_records,
    shard_name,
    write_corpus,
    write_training_order,
)
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
)

FRAGMENTS = [
    *"  \n\t\u00a0\u2003\x1f",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "漢",
    "7",
    ".",
    "<|endoftext|>",
]
SHARD_FORMAT = ShardFormat(window=4, pad_id=9, records_per_shard=10)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TokenizerFile(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    ).encoder()


def count_expected_tokens(tokenizer, rows) -> Counter:
    encoded = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, _ in rows
    )
    return Counter(
        (doc_id, position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )


def get_piece_tokens(piece, ids: list[int]) -> list[tuple]:
    return [
        (piece.doc_id, position, token)
        for position, token in enumerate(ids, piece.start)
    ]


def read_token_ids(order: TrainingOrder, start: int = 0) -> list[list[int]]:
    return [ids for _, records in order.read(start) for ids in records.tolist()]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(TextBlock.of([text.encode() for text in texts]))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_assigns_documents_to_length_tiers_and_fills_gaps_from_shorter_tiers():
    tiers = plan_sequences([27, 5, 7, 4, 3, 2], (4, 8, 16))
    assert tiers[16] == [[(16, 0, 0)], [(11, 0, 16), (5, 1, 0)]]
    assert tiers[8] == [[(7, 2, 0), (1, 5, 0)]]
    assert sorted(tiers[4]) == [[(3, 4, 0), (1, 5, 1)], [(4, 3, 0)]]


def test_attention_cost_is_balanced_across_ranks_in_each_step():
    rng = random.Random(0)
    sequences = plan_sequences([rng.randint(1, 1000) for _ in range(4000)], (1024,))[
        1024
    ]
    critical_path_cost = 0
    for step in balance_steps(sequences, ranks=8, per_rank=2):
        critical_path_cost += max(
            sum(piece.length**2 for r, pieces in step if r == rank for piece in pieces)
            for rank in range(8)
        )
    assert 8 * critical_path_cost < 1.02 * sum(
        piece.length**2 for pieces in sequences for piece in pieces
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_documents, no_documents, tokenizer
):
    packed_df = pack_documents(odd_documents, PackingSettings(pool_bytes=500_000))
    actual_tokens = Counter()
    sequence_lengths = defaultdict(int)
    window_sizes = {}
    for piece in explode_pieces(packed_df).orderBy("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.ids_crc32 == zlib.crc32(piece.ids)
        sequence_lengths[piece.sequence_id] += piece.length
        window_sizes[piece.sequence_id] = piece.window
        actual_tokens.update(
            get_piece_tokens(piece, np.frombuffer(piece.ids, "<u4").tolist())
        )
    assert actual_tokens == count_expected_tokens(tokenizer, make_edge_case_rows())
    padding_lengths = [
        window_size - sequence_lengths[sequence_id]
        for sequence_id, window_size in window_sizes.items()
    ]
    assert (
        min(padding_lengths) == 0
        and np.count_nonzero(padding_lengths)
        <= packed_df.select("pool").distinct().count()
    )
    assert pack_documents(no_documents).count() == 0


def test_packing_is_independent_of_partitioning(spark):
    documents_df = make_documents_df(
        spark, make_document_rows(generate_text(seed, 40) for seed in range(100))
    )
    small_pool_settings = PackingSettings(pool_bytes=10_000)
    baseline, repartitioned = (
        sorted(pack_documents(df, small_pool_settings).collect())
        for df in (documents_df, documents_df.repartition(5))
    )
    assert baseline == repartitioned


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_feistel_network_is_an_invertible_permutation(spark, size):
    indices = np.arange(size)
    permutation = FeistelPermutation(size, key=5)
    slots = (
        spark.range(size).select(permutation.slot(F.col("id"))).toArrow()[0].to_numpy()
    )
    assert (np.sort(slots) == indices).all() and (
        permutation.backward(slots) == indices
    ).all()
    if size >= 1000:
        other_orders = (
            indices,
            np.roll(slots, 1),
            FeistelPermutation(size, key=6).backward(indices).argsort(),
        )
        assert all(
            abs(np.corrcoef(slots, other_order)[0, 1]) < 0.1
            for other_order in other_orders
        )


def test_shards_have_fixed_stride_and_resumable_reads_and_writes(spark, tmp_path):
    token_ids = [[i] * (i % 5) for i in range(37)]
    rows = [
        (i, np.array(ids, "<u2").tobytes() or None) for i, ids in enumerate(token_ids)
    ]
    sequences_df = spark.createDataFrame(rows, "sequence_number long, ids binary")
    shard_dir = str(tmp_path / "shards")
    write_training_order(sequences_df, shard_dir, key=3, layout=SHARD_FORMAT)

    order = TrainingOrder.open(shard_dir)
    paths = [Path(shard_dir, shard_name(shard)) for shard in range(4)]
    expected = [
        (token_ids[i] + [9] * 4)[:4]
        for i in FeistelPermutation(37, 3).backward(np.arange(37))
    ]
    assert [path.stat().st_size for path in paths] == [80, 80, 80, 56]
    assert (
        read_token_ids(order) == expected
        and read_token_ids(order, start=13) == expected[13:]
    )

    paths[2].unlink()
    original_mtime = paths[0].stat().st_mtime_ns
    write_training_order(sequences_df, shard_dir, key=3, layout=SHARD_FORMAT)
    assert (
        read_token_ids(order) == expected
        and paths[0].stat().st_mtime_ns == original_mtime
    )
    with pytest.raises(SettingsError, match="other settings"):
        write_training_order(sequences_df, shard_dir, key=4, layout=SHARD_FORMAT)
    with pytest.raises(SettingsError, match="count the rows from 0"):
        write_training_order(
            sequences_df.filter("sequence_number != 5"), layout=SHARD_FORMAT
        )


def test_edge_case_rows_round_trip_through_shards(
    spark, odd_documents, no_documents, tokenizer
):
    order = write_corpus(odd_documents, layout=ShardFormat(records_per_shard=100))
    actual_tokens = Counter()
    for row in (
        read_records(spark, order).join(read_index(spark, order), "slot").collect()
    ):
        ids = np.frombuffer(row.ids, "<u2").tolist()
        for piece in row.pieces:
            actual_tokens.update(
                get_piece_tokens(piece, ids[piece.offset : piece.offset + piece.length])
            )
    assert actual_tokens == count_expected_tokens(tokenizer, make_edge_case_rows())
    empty_order = write_corpus(no_documents)
    assert (
        empty_order.count
        == read_records(spark, empty_order).count()
        == read_index(spark, empty_order).count()
        == 0
    )
