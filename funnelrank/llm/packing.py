"""Hierarchical packing of documents into training sequences of several lengths.

Short documents train faster in short context windows, while long documents need long ones. Each document is assigned
to the tier with the smallest window that fits it, and each tier is packed separately. Unused space in longer windows
is filled from shorter tiers, and sequences with similar attention cost are grouped into training steps to balance
the load across devices (based on Yao et al. 2025, "Hierarchical Balance Packing").
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.llm.arrays import binary_array, list_array, sizes_to_offsets
from funnelrank.llm.blocks import TextBlock, text_bytes
from funnelrank.llm.frames import broadcast_model
from funnelrank.llm.shuffle import assign_random_buckets
from funnelrank.llm.tokenizing import TextEncoder, TokenizerFile, default_tokenizer_file

SEQUENCE_SCHEMA = """
    sequence_id long, pool long, place long, window long, step long, rank long, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    A training step runs on ``ranks`` devices, each processing ``tokens_per_rank`` tokens in sequences of one of the
    ``windows`` sizes. ``end_id`` is appended to every document, and each token ID is stored in ``id_bytes`` bytes.
    Each task packs one random pool of about ``pool_bytes`` of text at a time.
    """

    windows: tuple[int, ...] = (256, 512, 1024)
    ranks: int = 8
    tokens_per_rank: int = 2048
    end_id: int = 0
    id_bytes: int = 4
    pool_bytes: int = 8 * 2**20
    seed: int = 0


class Piece(NamedTuple):
    """A slice of ``length`` tokens from one document in the pool, beginning at token offset ``start``."""

    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per sequence.

    ``ids`` holds ``n_tokens`` token IDs as unsigned little-endian integers without padding, and ``pieces`` maps them
    to their source documents. Every token belongs to exactly one piece. At most one sequence per pool is shorter
    than its ``window``. ``step`` and ``rank`` identify the training step and device, and ``place`` is the zero-based
    index of the sequence within its ``pool``.

    Empty or null text produces only the end token, and duplicate rows are packed once per occurrence. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    windows = settings.windows
    tokenizer = TokenizerFile(tokenizer_file or default_tokenizer_file())
    require(
        min(windows, default=0) >= 1 and list(windows) == sorted(set(windows)),
        "windows must ascend from 1",
    )
    require(
        settings.ranks >= 1 and settings.tokens_per_rank >= windows[-1],
        "a rank must hold the longest window",
    )
    require(settings.id_bytes in (2, 4), "id_bytes must be 2 or 4")
    require(
        max(tokenizer.id_count() - 1, settings.end_id) < 256**settings.id_bytes,
        "the ids do not fit into id_bytes",
    )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_bytes(F.make_valid_utf8("text")).alias("text"),
    )
    bucketed, num_pools, _ = assign_random_buckets(
        texts, settings.pool_bytes, settings.seed
    )
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pool.sort_by("draw").flatten(),
            num_pools,
            broadcast_tokenizer.value.encoder(),
            settings,
        )

    # Assign pools to partitions round-robin. Hash partitioning on so few keys would cause significant skew.
    num_partitions = min(
        num_pools, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = bucketed.withColumn(
        "bucket", F.col("bucket").cast("int")
    ).repartitionById(num_partitions, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(pack_pool, SEQUENCE_SCHEMA)


def plan_sequences(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given ``lengths`` into sequences of pieces, grouped by window size."""
    pending = sorted(
        Piece(min(windows[-1], length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, windows[-1])
    )
    tiers: dict[int, list[list[Piece]]] = {window: [] for window in windows}
    for smaller_window, window in reversed(list(zip([0, *windows], windows))):
        while (
            split_index := bisect_right(
                pending, smaller_window, key=attrgetter("length")
            )
        ) < len(pending):
            pending, tier_pieces = pending[:split_index], pending[split_index:]
            for sequence in _fill_gaps(
                _best_fit_decreasing(tier_pieces, window), pending, window
            ):
                tiers[windows[bisect_left(windows, _tokens(sequence))]].append(sequence)
    return tiers


def balance_steps(
    sequences: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group one tier's sequences into load-balanced training steps of ``(rank, sequence)`` pairs.

    Attention cost is quadratic in piece length. Sequences are sorted by cost, batched into steps, and assigned to
    ranks in zigzag order.
    """
    by_cost = sorted(
        sequences, key=lambda sequence: sum(piece.length**2 for piece in sequence)
    )
    zigzag_ranks = [*range(ranks), *reversed(range(ranks))] * per_rank
    for start in range(0, len(by_cost), ranks * per_rank):
        yield list(zip(zigzag_ranks, by_cost[start : start + ranks * per_rank]))


def _tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _best_fit_decreasing(sorted_pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Bin-pack pieces into sequences using best-fit decreasing. The input must be sorted by ascending length."""
    sequences: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        if (best_fit_index := bisect_left(gaps, (piece.length, 0))) < len(gaps):
            gap, sequence_index = gaps.pop(best_fit_index)
        else:
            gap, sequence_index = window, len(sequences)
            sequences.append([])
        sequences[sequence_index].append(piece)
        if gap > piece.length:
            insort(gaps, (gap - piece.length, sequence_index))
    return sequences


def _fill_gaps(
    sequences: list[list[Piece]], fillers: list[Piece], window: int
) -> Iterator[list[Piece]]:
    """Fill unused space in each sequence, fullest first, consuming the sorted ``fillers`` list in place.

    Uses the longest filler that fits, and splits one only if none fits. Once the shorter tiers are exhausted, the
    pieces of the shortest remaining sequence are used as fillers.
    """
    pending = deque(sorted(sequences, key=_tokens))
    while pending:
        sequence = pending.pop()
        gap = window - _tokens(sequence)
        while gap and (fillers or pending):
            if not fillers:
                fillers.extend(sorted(pending.popleft()))
            piece = fillers.pop(
                max(bisect_right(fillers, gap, key=attrgetter("length")) - 1, 0)
            )
            if piece.length > gap:
                insort(
                    fillers,
                    Piece(piece.length - gap, piece.document, piece.start + gap),
                )
                piece = piece._replace(length=gap)
            sequence.append(piece)
            gap -= piece.length
        yield sequence


def _pack_pool(
    pool: pa.Table, num_pools: int, encoder: TextEncoder, settings: PackingSettings
) -> pa.Table:
    token_ids, token_counts = encoder.encode(
        TextBlock.of(pool["document.text"].to_pylist())
    )
    token_ids, doc_tokens = (
        np.insert(token_ids, np.cumsum(token_counts), settings.end_id),
        token_counts + 1,
    )
    steps = [
        (window, step)
        for window, sequences in plan_sequences(
            doc_tokens.tolist(), settings.windows
        ).items()
        for step in balance_steps(
            sequences, settings.ranks, settings.tokens_per_rank // window
        )
    ]
    schedule = [
        (window, index, *assignment)
        for index, (window, step) in enumerate(steps)
        for assignment in step
    ]
    windows, step_indices, ranks, sequences = zip(*schedule)

    lengths, doc_indices, starts = np.array(
        [piece for sequence in sequences for piece in sequence]
    ).T.copy()
    piece_counts = np.array([len(sequence) for sequence in sequences])
    first_piece_indices = sizes_to_offsets(piece_counts)
    piece_offsets = sizes_to_offsets(lengths)
    sequence_offsets = piece_offsets[first_piece_indices]
    pieces = {
        "doc_id": pool["document.doc_id"].take(doc_indices).combine_chunks(),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "offset": piece_offsets[:-1] - np.repeat(sequence_offsets[:-1], piece_counts),
    }
    source_spans = zip(
        (sizes_to_offsets(doc_tokens)[doc_indices] + starts).tolist(), lengths.tolist()
    )
    packed_ids = np.concatenate(
        [token_ids[start : start + size] for start, size in source_spans],
        dtype=f"<u{settings.id_bytes}",
    )
    pool_id = pool["bucket"][0].as_py()
    sequence_indices = np.arange(len(sequences))
    return pa.table(
        {
            "sequence_id": sequence_indices * num_pools + pool_id,
            "pool": np.full(len(sequence_indices), pool_id),
            "place": sequence_indices,
            "window": windows,
            "step": np.array(step_indices) * num_pools + pool_id,
            "rank": ranks,
            "n_tokens": np.diff(sequence_offsets),
            "ids": binary_array(sequence_offsets, packed_ids),
            "pieces": list_array(
                first_piece_indices, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
