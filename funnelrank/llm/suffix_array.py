"""Find maximal repeats in a block of texts using an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch 2004)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from funnelrank.llm.arrays import LOW_BYTE_MASKS, sliding_uint64, is_run_start
from funnelrank.llm.blocks import TextBlock

# Sentinel left context for suffixes preceded by different symbols, or for a suffix at the start of its text.
DIVERSE = -1


class WordBlock:
    """Concatenated texts stored as one 64-bit hash per word. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = hashes, offsets
        self.raw = hashes.tobytes()
        self.sizes = np.diff(offsets)


# Positions and lengths are measured in symbols: bytes for a TextBlock, words for a WordBlock.
Symbols = TextBlock | WordBlock


class Repeats(NamedTuple):
    """Suffix array ``intervals``, where each ``(length, start, end)`` is a repeat occurring at ``suffixes[start:end]``.

    Intervals are in post-order: each follows its nested intervals, which are longer repeats with fewer occurrences.
    """

    suffixes: np.ndarray
    intervals: list[tuple[int, int, int]]


def maximal_repeats(block: Symbols, min_length: int) -> Repeats:
    """Find repeated substrings of at least ``min_length`` symbols that cannot be extended without losing occurrences."""
    suffix_lengths = np.repeat(block.offsets[1:], block.sizes) - np.arange(
        len(block.data)
    )
    suffixes = _sort_suffixes(block, suffix_lengths, min_length)
    lcp = _common_prefixes(block, suffixes, suffix_lengths)
    lcp[lcp < min_length] = 0
    preceding_symbols = np.append(DIVERSE, block.data.astype(np.int64))
    preceding_symbols[block.offsets] = DIVERSE
    left_contexts = preceding_symbols[suffixes]

    # Most subtrees fall inside a longer repeat and have a single left context, so they can be pruned.
    subtree_ids = np.cumsum(lcp == 0)
    is_candidate = np.isin(
        subtree_ids,
        subtree_ids[
            (lcp > 0) & (is_run_start(left_contexts) | (left_contexts == DIVERSE))
        ],
    )
    return Repeats(
        suffixes[is_candidate],
        list(
            _left_diverse_intervals(
                lcp[is_candidate].tolist(), left_contexts[is_candidate].tolist()
            )
        ),
    )


def _left_diverse_intervals(
    lcp: list[int], left_contexts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield left-diverse intervals by traversing the LCP interval tree bottom-up with a stack of open intervals.

    Every interval is a right-maximal repeat. It propagates its left context to its parent, and is a maximal repeat
    if that context is diverse.
    """
    stack = [[0, 0, DIVERSE]]
    for index, (next_depth, context) in enumerate(zip([*lcp[1:], 0], left_contexts)):
        start = index
        while stack[-1][0] > next_depth:
            depth, start, interval_context = stack.pop()
            if interval_context != context:
                context = DIVERSE
            if context == DIVERSE:
                yield depth, start, index + 1
        if stack[-1][0] < next_depth:
            stack.append([next_depth, start, context])
        elif stack[-1][2] != context:
            stack[-1][2] = DIVERSE


def _sort_suffixes(
    block: Symbols, suffix_lengths: np.ndarray, min_length: int
) -> np.ndarray:
    """Build the suffix array for suffixes of at least ``min_length`` symbols. Suffixes end at text boundaries.

    Uses a variant of prefix doubling: suffixes are ranked by their leading symbols, then by successively longer
    prefixes. Each sort key packs the ranks of up to four shorter prefixes into 64 bits.
    """
    num_symbols = len(block.data)
    prefix_length = 1
    keys = block.data
    if keys.itemsize == 1:
        prefix_length = 7
        valid_bytes = np.minimum(suffix_lengths, prefix_length)
        keys = sliding_uint64(block.raw, ">")[:num_symbols] & ~LOW_BYTE_MASKS[
            8 - valid_bytes
        ] | valid_bytes.astype(np.uint64)
    while prefix_length < block.sizes.max(initial=0):
        order = np.argsort(keys)
        ranks = np.empty(num_symbols, np.uint64)
        ranks[order] = np.cumsum(is_run_start(keys[order]))
        rank_bits = int(ranks[order[-1]]).bit_length()
        keys = ranks
        ranks_per_key = min(64 // rank_bits, 4)
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys = keys << rank_bits | np.roll(ranks, -offset) * (
                suffix_lengths > offset
            )
        prefix_length *= ranks_per_key
    eligible_starts = np.flatnonzero(suffix_lengths >= min_length)
    return eligible_starts[np.argsort(keys[eligible_starts], kind="stable")]


def _common_prefixes(
    block: Symbols, suffixes: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length between each suffix and its predecessor.

    If an adjacent pair is the previous pair in text order shifted by one symbol, its LCP is one less. Only the
    remaining (irreducible) pairs are compared directly (Kärkkäinen, Manzini and Puglisi 2009).
    """
    text_order = np.argsort(suffixes[1:])
    current = suffixes[1:][text_order]
    previous = suffixes[:-1][text_order]
    is_irreducible = is_run_start(current - np.arange(len(current)), current - previous)
    is_irreducible[1:] |= block.data[current[:-1]] != block.data[previous[:-1]]
    lengths = _match_lengths(
        block, current[is_irreducible], previous[is_irreducible], suffix_lengths
    )
    lcp = np.zeros(len(suffixes), np.int64)
    lcp[1:][text_order] = (current[is_irreducible] + lengths)[
        np.cumsum(is_irreducible) - 1
    ] - current
    return lcp


def _match_lengths(
    block: Symbols,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    suffix_lengths: np.ndarray,
) -> np.ndarray:
    symbol_bytes = block.data.itemsize
    chunks = sliding_uint64(block.raw)[::symbol_bytes]
    max_lengths = np.minimum(suffix_lengths[left_starts], suffix_lengths[right_starts])
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    while len(active):
        diff_bits = (
            chunks[left_starts[active] + lengths[active]]
            ^ chunks[right_starts[active] + lengths[active]]
        )
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // (
            8 * symbol_bytes
        )
        active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
