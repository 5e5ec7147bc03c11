"""Deobfuscation of words disguised by homoglyphs, inserted separators or repeated characters.

This is a noisy-channel decoder. Each character of a word can be kept, replaced by a letter that it resembles, or
deleted, each at a cost. Those choices form a lattice, and the Viterbi algorithm finds the most likely path through it
under the channel model combined with a character language model of the corpus.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    is_run_start,
    segment_sum,
)
from funnelrank.llm.blocks import (
    UTF8_CONTINUATION,
    WHITE_SPACE,
    TextBlock,
    flat_map_blocks,
    map_texts,
)
from funnelrank.llm.frames import expand_struct, broadcast_model

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
}
SEPARATORS = " .-_*~/"
SENTENCE_PUNCTUATION = ".,;:?!"

# Channel costs, as negative natural log probabilities. Doubled letters and single hyphens are usually legitimate.
HOMOGLYPH_COST = 2.0
STRETCH_COST, DOUBLING_COST = 0.5, 7.0
SPACING_COST, LONE_SEPARATOR_COST = 0.5, 6.0

# The language model's alphabet: a word boundary, the 26 letters, and a few classes for all other characters.
BREAK = 0
DIGIT = 27
SENTENCE_MARK = 28
OTHER_MARK = 29
BEYOND_ASCII = 30
SYMBOLS = 32
ORDER = 4

# Longer runs without whitespace are decoded in chunks of this many characters.
LATTICE_CHARACTERS = 64
RESTORE_BLOCK_BYTES = 4 * 2**20

# A character is kept, replaced by one of up to two letters, or dropped.
KEEP, DROP, CHOICES = 0, 3, 4

_NUM_STATES = SYMBOLS ** (ORDER - 1)


class CharacterModel(NamedTuple):
    """A character 4-gram model holding the cost in nats of each symbol given the previous three within a word."""

    costs: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from 4-gram counts using Witten-Bell interpolation."""
        probs = np.full(SYMBOLS, 1 / SYMBOLS)
        for n in range(1, ORDER + 1):
            ngram_counts = counts.reshape(-1, *[SYMBOLS] * n).sum(axis=0)
            n_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probs = (ngram_counts + n_types * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_types
            )
        return cls(-np.log(probs).ravel().astype(np.float32))

    def restore(self, block: TextBlock) -> TextBlock:
        """Return the most likely original of each text, lowercased. Each distinct word is decoded once per block."""
        code_points, offsets, word_ids, token_offsets = _distinct_words(block)
        outputs, costs = _build_candidate_lattice(code_points, offsets)
        has_letter = (
            segment_sum((code_points >= ord("a")) & (code_points <= ord("z")), offsets)
            > 0
        )
        ambiguous_words = np.flatnonzero(
            has_letter & (segment_sum(np.isfinite(costs[1:]).any(axis=0), offsets) > 0)
        )
        sizes = np.diff(offsets)[ambiguous_words]
        n_chunks = -(-sizes // LATTICE_CHARACTERS)
        word_idx = ambiguous_words[sizes_to_segment_ids(n_chunks)]
        starts = offsets[word_idx] + LATTICE_CHARACTERS * concat_ranges(0, n_chunks)
        choices = viterbi(
            outputs,
            costs,
            starts,
            np.minimum(starts + LATTICE_CHARACTERS, offsets[word_idx + 1]),
            self,
        )

        kept_positions = np.flatnonzero(choices != DROP)
        raw = (
            outputs[choices[kept_positions], kept_positions]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        joined = TextBlock.of([raw])
        char_offsets = np.append(
            np.flatnonzero(~joined.matches(UTF8_CONTINUATION)), len(raw)
        )
        words = binary_array(
            char_offsets[np.searchsorted(kept_positions, offsets)], joined.data
        )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(token_offsets, words.take(word_ids)), b""
        )
        return TextBlock.of([text[:-1] for text in texts.to_pylist()])


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train a character model on all texts. The model always takes 4 MB, and is uniform for an empty corpus."""

    def count_ngrams(block: TextBlock) -> tuple:
        code_points, offsets, word_ids, _ = _distinct_words(block)
        symbols = _code_points_to_symbols(code_points)
        ngrams = 0
        in_word = True
        for lag in range(ORDER):
            lagged_symbols = np.roll(symbols, lag) * in_word
            ngrams = ngrams + lagged_symbols * SYMBOLS**lag
            in_word = (lagged_symbols != BREAK) | (lag == 0)
        counts = np.bincount(
            ngrams, np.repeat(np.bincount(word_ids), np.diff(offsets))
        ).astype(np.int64)
        return np.flatnonzero(counts), counts[counts > 0]

    texts = documents.select(valid_utf8_text().alias("text"))
    block_counts = flat_map_blocks(
        texts, count_ngrams, "gram long, seen long", block_bytes=RESTORE_BLOCK_BYTES
    )
    ngrams, totals = (
        column.to_numpy()
        for column in block_counts.groupBy("gram").sum("seen").toArrow().columns
    )
    return CharacterModel.of(np.bincount(ngrams, totals, SYMBOLS**ORDER))


def restore_texts(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated, lowercased text. Null text yields an empty string."""
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def restore(block: TextBlock) -> tuple:
        return (model_broadcast.value.restore(block).texts(),)

    return expand_struct(
        documents,
        map_texts(
            restore,
            "restored string",
            valid_utf8_text(),
            block_bytes=RESTORE_BLOCK_BYTES,
        ),
    )


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8("text")


def viterbi(
    outputs: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the choice at each character on the minimum-cost path through each lattice in ``[starts, ends)``.

    Choice ``c`` at character ``i`` emits ``outputs[c, i]`` and costs ``costs[c, i]``. All lattices are decoded in
    lockstep. A path is pruned only in favor of the cheapest path ending in the same state, so the search is exact.
    """
    lattice = np.arange(len(starts))
    state = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    backpointers = []
    for step in range(np.max(ends - starts, initial=0)):
        active = np.flatnonzero(starts[lattice] + step < ends[lattice])
        row, choice = np.nonzero(np.isfinite(costs.T[starts[lattice[active]] + step]))
        parent = active[row]
        lattice, state = lattice[parent], state[parent]
        pos = starts[lattice] + step
        symbol = _code_points_to_symbols(outputs[choice, pos])
        emits = choice != DROP
        is_last = pos + 1 == ends[lattice]
        ngram = state * SYMBOLS + symbol
        cost = cost[parent] + costs[choice, pos] + emits * model.costs[ngram]
        state = (
            np.where(emits, ngram % _NUM_STATES * (symbol != BREAK), state) * ~is_last
        )

        state_key = lattice * _NUM_STATES + state
        order = np.lexsort((cost, state_key))
        best = order[is_run_start(state_key[order])]
        lattice = lattice[best]
        state = state[best]
        cost = cost[best]
        backpointers.append(
            (parent[best], pos[best], choice[best], np.flatnonzero(is_last[best]))
        )

    choices = np.full(costs.shape[1], KEEP)
    on_path = np.empty(0, np.int64)
    for parent, pos, choice, finished in reversed(backpointers):
        on_path = np.append(on_path, finished)
        choices[pos[on_path]], on_path = choice[on_path], parent[on_path]
    return choices


def _distinct_words(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words, keeping trailing whitespace. Three or more space-separated characters form one word.

    Returns the lowercased code points of the distinct words, their offsets, the word id of each token, and the
    index of each text's first token. A line feed is appended to every text.
    """
    block = block.framed(b"", b"\n")
    starts, ends, _ = block.runs()
    is_single = ends - starts == 1
    can_end = is_single | (ends - starts == 2) & np.isin(
        block.data[ends - 1], list(SENTENCE_PUNCTUATION.encode())
    )
    is_spaced = (
        is_single[:-1]
        & can_end[1:]
        & (starts[1:] == ends[:-1] + 1)
        & (block.data[ends[:-1]] == ord(" "))
    )
    spaced_padded = np.pad(is_spaced, 1)
    boundaries = np.zeros(len(block.data) + 1, bool)
    boundaries[starts] = True
    boundaries[starts[1:][is_spaced & (spaced_padded[:-2] | spaced_padded[2:])]] = False
    boundaries[block.offsets] = True
    boundaries = np.flatnonzero(boundaries)

    encoded = binary_array(boundaries, block.data).dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    return (
        code_points,
        offsets,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, block.offsets),
    )


def _build_candidate_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate outputs and their costs for each character: itself, up to two letters, or deletion."""
    outputs = np.tile(code_points, (CHOICES, 1))
    costs = np.full((CHOICES, len(code_points)), np.inf, np.float32)
    costs[KEEP] = 0
    for character, letters in HOMOGLYPHS.items():
        positions = np.flatnonzero(code_points == ord(character))
        for choice, letter in enumerate(letters, start=1):
            outputs[choice, positions], costs[choice, positions] = (
                ord(letter),
                HOMOGLYPH_COST,
            )

    symbols = _code_points_to_symbols(code_points)
    letter_like = (
        (symbols != BREAK) & (symbols < DIGIT)
        | (symbols >= BEYOND_ASCII)
        | np.isfinite(costs[1])
    )
    is_repeat = letter_like & (outputs[1] == np.roll(outputs[1], 1))
    costs[DROP, is_repeat] = DOUBLING_COST
    costs[DROP, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        STRETCH_COST
    )

    is_separator = (
        np.isin(code_points, list(SEPARATORS.encode()))
        & np.roll(letter_like, 1)
        & np.roll(letter_like, -1)
    )
    is_separator[offsets[1:] - 1] = False
    costs[DROP, is_separator] = LONE_SEPARATOR_COST
    costs[
        DROP, is_separator & (np.roll(is_separator, 2) | np.roll(is_separator, -2))
    ] = SPACING_COST
    return outputs, costs


def _code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    table = np.full(130, OTHER_MARK)
    table[list(WHITE_SPACE)] = BREAK
    table[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
    table[list(string.digits.encode())] = DIGIT
    table[list(SENTENCE_PUNCTUATION.encode())] = SENTENCE_MARK
    table[128:] = BEYOND_ASCII, BEYOND_ASCII + 1
    return table[np.minimum(code_points, 128 + code_points % 2)]
