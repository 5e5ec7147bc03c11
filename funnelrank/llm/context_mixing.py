"""A bit-level language model based on online logistic mixing of hashed contexts.

* Bytes are encoded as four-bit digits. The most frequent take one digit, so a byte is about five binary decisions.
* Each predictor uses one context: the last few digits or the current word prefix. Spark counts the digits that follow
  each context across all training texts, producing one row per context. These counts give the odds of each bit.
  The most frequent contexts are broadcast, and the rest are joined to the texts that contain them.
* A mixer computes a weighted sum of the predictors' log-odds. A gate selects the weight set based on the digit's
  position within its word. An adaptive probability map then corrects over- or underconfident predictions.
* The mixer and map are trained online, only on bits that have already been scored, so the result is a valid
  probability. Both are reset for each text, which makes scores independent of how the corpus is partitioned.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.llm.arrays import (
    LOW_BYTE_MASKS,
    PRIME_1,
    sliding_uint64,
    gather,
    list_array,
    concat_ranges,
    is_run_start,
    segment_sum,
)
from funnelrank.llm.blocks import (
    WHITE_SPACE,
    TextBlock,
    byte_class,
    flat_map_blocks,
    map_texts,
    split_blocks,
    text_bytes,
)
from funnelrank.llm.frames import (
    DOCUMENT_KEY,
    expand_struct,
    join_results,
    row_key,
    settle,
    broadcast_model,
)
from funnelrank.llm.weight_tables import SortedHashArrays, split_by_frequency

DIGIT_BITS, DIGITS = 4, 16
GATES = 8
PRIOR_COUNT = 0.4

# Log-odds are quantized to one byte each, with this step size.
LOG_ODDS_STEP = 1 / 12

# Initial and maximum interval between mixer and map updates, in digits. The interval doubles up to the maximum.
FIRST_STRETCH, LONGEST_STRETCH = 32, 1024
MIXER_RATE, MAP_RATE = 0.15, 0.05
PRIOR_SQUARED_GRADIENT = 40.0

# The probability map has one cell per integer log-odds value in [-MAP_RANGE, MAP_RANGE].
MAP_RANGE = 12

# A task merges its buffered counts at this threshold and flushes them if at least half as many cells remain.
MAX_BUFFERED_CELLS = 2**21

# Counts are grouped into lists for the shuffle, keyed by this many leading bits of the cell key.
RANGE_BITS = 14

_MAP_CELLS = 2 * MAP_RANGE + 1
_HISTORY_DIGITS = 8
_BLOCK_BYTES, _COUNT_BYTES = 2**17, 2**19
_COUNTS_TYPE = "array<struct<cell: long, n: long>>"
_RANGE_COUNTS_SCHEMA = "range long, cells array<long>, n array<long>"

# Number of digits the mixer processes per step, chosen so its arrays fit in the CPU cache.
_STEP_DIGITS = 2**14

# Texts are lowercased, so an uppercase letter can safely mark the start and end of a text.
_BOUNDARY_MARKER = b"E"
_ALPHABET = sorted(
    set(range(256)).difference(string.ascii_uppercase.encode()).union(_BOUNDARY_MARKER)
)
_NO_DIGIT = b"\xff"


class DigitCode(NamedTuple):
    """A prefix code in which 13 byte values take one digit, 32 take two, and the rest take three.

    Each digit is stored in the low bits of a byte whose high bits identify its node in the code tree. ``spellings``
    maps each input byte to up to three such digits, and ``word_breaks`` is the byte class of the digits that end a
    whitespace or boundary marker codeword.
    """

    spellings: np.ndarray
    word_breaks: bytes

    @classmethod
    def of(cls, counts: dict[int, int]) -> "DigitCode":
        """Build the code from byte counts, assigning the shortest codewords to the most frequent bytes."""
        codewords = [[digit] for digit in range(13)]
        codewords += [
            [13 + branch, DIGITS * (1 + branch) + digit]
            for branch, digit in np.ndindex(2, DIGITS)
        ]
        codewords += [
            [15, 3 * DIGITS + branch, DIGITS * (4 + branch) + digit]
            for branch, digit in np.ndindex(12, DIGITS)
        ]
        codebook = dict(
            zip(sorted(_ALPHABET, key=lambda byte: -counts.get(byte, 0)), codewords)
        )
        padded = b"".join(
            bytes(codebook.get(byte, [])).ljust(4, _NO_DIGIT) for byte in range(256)
        )
        return cls(
            np.frombuffer(padded, np.uint32),
            byte_class(codebook[byte][-1] for byte in WHITE_SPACE + _BOUNDARY_MARKER),
        )

    def spell(self, block: TextBlock) -> TextBlock:
        """Lowercase and encode each text, adding ``_HISTORY_DIGITS`` digits of start padding and an end marker."""

        def encode(text: bytes) -> bytes:
            return (
                gather(self.spellings, np.frombuffer(text, np.uint8))
                .tobytes()
                .translate(None, _NO_DIGIT)
            )

        start_padding = encode(_HISTORY_DIGITS * _BOUNDARY_MARKER)[-_HISTORY_DIGITS:]
        return TextBlock.of(
            [
                start_padding + encode(text + _BOUNDARY_MARKER)
                for text in block.lower().texts()
            ]
        )


class Digits(NamedTuple):
    """A block's digits after the first eight, each with its eight-digit history and word prefix length (up to 8)."""

    values: np.ndarray
    history: np.ndarray
    word_so_far: np.ndarray

    @classmethod
    def of(cls, encoded: TextBlock, code: DigitCode) -> "Digits":
        """Extract the digits and their histories from a block encoded with ``code``."""
        num_digits = len(encoded.data) - _HISTORY_DIGITS
        in_word = (~encoded.matches(code.word_breaks)).view(np.uint8)
        same_word = np.ones(num_digits, np.uint8)
        prefix_lengths = np.zeros(num_digits, np.uint8)
        for lag in range(1, _HISTORY_DIGITS + 1):
            same_word &= in_word[_HISTORY_DIGITS - lag : -lag]
            prefix_lengths += same_word
        history = sliding_uint64(encoded.raw, ">")[:num_digits].astype(np.uint64)
        return cls(
            encoded.data[_HISTORY_DIGITS:] & (DIGITS - 1), history, prefix_lengths
        )

    def at(self, places: np.ndarray) -> "Digits":
        """Select digits by index array or boolean mask."""
        return Digits(*(field[places] for field in self))


@dataclass(frozen=True)
class PredictorSettings:
    """Settings for one predictor per context length in ``orders`` (in digits), plus a word predictor.

    Up to ``2 ** table_bits`` cells are broadcast. This controls how many contexts are joined and never affects scores.
    """

    orders: tuple[int, ...] = (1, 3, 5)
    table_bits: int = 23

    def contexts(self, digits: Digits) -> Iterator[np.ndarray]:
        """Yield each predictor's context hashes, one per digit. A digit's cell key is its context hash plus its value."""
        for length, multiplier in zip(
            [*self.orders, digits.word_so_far], self._factors()
        ):
            yield _hash_contexts(digits.history, length, multiplier)

    def longest_contexts(self, digits: Digits) -> np.ndarray:
        """Return the hash of each digit's longest context. It contains the others, so they are at least as frequent."""
        max_order = max(self.orders)
        multipliers = self._factors()
        multiplier_by_length = np.where(
            np.arange(_HISTORY_DIGITS + 1) < max_order,
            multipliers[self.orders.index(max_order)],
            multipliers[-1],
        )
        return _hash_contexts(
            digits.history,
            digits.word_so_far.clip(max_order),
            gather(multiplier_by_length, digits.word_so_far),
        )

    def _factors(self) -> list[np.uint64]:
        return [
            np.uint64(pow(int(PRIME_1), i + 1, 2**64))
            for i in range(len(self.orders) + 1)
        ]


class OddsTable(NamedTuple):
    """A lookup table with one ``log_odds`` cell per (context, digit) pair, packing the log-odds of the digit's four
    bits. The opposite bit value has the negated log-odds, so the two probabilities sum to one.

    ``firsts`` maps each context to the offset of its first cell. Offset 0 holds even odds for unknown contexts.
    """

    firsts: SortedHashArrays
    log_odds: np.ndarray

    @classmethod
    def of(cls, counts: pa.Array) -> "OddsTable":
        """Build the table from lists of (cell, count) pairs, which may contain duplicate entries."""
        cells, cell_counts = (field.to_numpy() for field in counts.flatten().flatten())
        contexts, context_indices = np.unique(cells & -DIGITS, return_inverse=True)
        table = np.zeros(
            (len(contexts) + 1, DIGITS), np.min_scalar_type(cell_counts.max(initial=0))
        )
        table[context_indices + 1, cells & (DIGITS - 1)] = cell_counts
        log_odds = np.concatenate(
            [
                _bit_log_odds(chunk.ravel())
                for chunk in np.array_split(table, 1 + len(table) // 2**13)
            ]
        )
        return cls(
            SortedHashArrays.of(
                contexts, np.arange(DIGITS, table.size, DIGITS, dtype=np.int32)
            ),
            log_odds,
        )


class _ContextIndex:
    """A direct-mapped index over ``OddsTable.firsts``. Most lookups take one read, and misses fall back to a search.

    The leading bits of a context hash select a slot. Each slot packs the remaining bits of one hash above that
    context's cell offset, so XOR with a matching shifted hash leaves only the offset.
    """

    def __init__(self, context_offsets: SortedHashArrays):
        self.firsts = context_offsets
        self.bits = len(context_offsets.keys).bit_length() + 2
        keys = context_offsets.keys.view(np.uint64)
        self.slots = np.zeros(2**self.bits, np.uint64)
        self.slots[keys >> (64 - self.bits)] = (
            keys << self.bits | context_offsets.weights.astype(np.uint64)
        )

    def find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's first cell offset (0 if unknown) and the indices of the unknown contexts."""
        keys = contexts.view(np.uint64)
        key_bits = keys >> (64 - self.bits)
        offsets = gather(self.slots, key_bits.view(np.int64))
        offsets ^= np.left_shift(keys, self.bits, out=key_bits)
        misses = np.flatnonzero((offsets >= DIGITS << self.bits) | (offsets == 0))
        offsets[misses], is_known = self.firsts.find(gather(contexts, misses))
        return offsets.view(np.int64), misses[~is_known]


@dataclass(frozen=True)
class ContextMixer:
    """A trained model with an ``OddsTable`` for frequent contexts and materialized counts for any ``rare`` ones."""

    predictors: PredictorSettings
    code: DigitCode
    firsts: SortedHashArrays
    log_odds: np.ndarray
    rare: DataFrame | None

    def bits(self, block: TextBlock, rare_counts: pa.Array | None = None) -> np.ndarray:
        """Return the code length in bits of each text, including its end marker. Texts are scored in lockstep.

        Tasks pass the ``rare_counts`` joined to their texts. If omitted, the counts are fetched with a Spark query.
        """
        rare = OddsTable.of(
            self._ask_for(block) if rare_counts is None else rare_counts
        )
        encoded = self.code.spell(block)
        digits = Digits.of(encoded, self.code)
        gates = np.minimum(digits.word_so_far, GATES - 1)
        predictions = self._predict(digits, rare)
        learner = _OnlineLearner(len(block), len(predictions))
        for text_ids, offset, lengths in _iter_scoring_steps(
            encoded.sizes - _HISTORY_DIGITS
        ):
            positions = concat_ranges(encoded.offsets[text_ids] + offset, lengths)
            # Weights are fixed within an update interval, so its digits can be grouped by weight set.
            step_gates = gather(gates, positions)
            order = np.argsort(step_gates, kind="stable")
            positions = gather(positions, order)
            weight_set_ids = gather(
                np.repeat(GATES * text_ids, lengths) + step_gates, order
            )
            run_starts = np.flatnonzero(is_run_start(weight_set_ids))
            inputs = gather(predictions, positions).view(np.int8).astype(np.float32)
            learner.read(inputs, weight_set_ids[run_starts], DIGIT_BITS * run_starts)
        return learner.nats.reshape(-1, GATES).sum(axis=1) / math.log(2)

    def with_rare_counts(self, documents: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct, with its ``text`` and the ``rare_counts`` for its contexts."""
        if self.rare is None:
            empty_counts = F.array().cast(_COUNTS_TYPE).alias("rare_counts")
            return documents.select(
                F.struct("*").alias("document"), "text", empty_counts
            )
        # Omit the log-odds from the broadcast, since only the keys are needed to find missing contexts.
        model_broadcast = broadcast_model(
            documents.sparkSession, replace(self, log_odds=self.log_odds[:0], rare=None)
        )
        schema_ddl = "keys array<long>"
        missing_contexts = map_texts(
            lambda block: [model_broadcast.value.missed(block)],
            schema_ddl,
            "text",
            block_bytes=_BLOCK_BYTES,
        )
        lookup_keys = documents.select(
            *row_key(), missing_contexts.alias("missed")
        ).select(*DOCUMENT_KEY, F.explode("missed.keys").alias("key"))
        matches_by_document = lookup_keys.join(self.rare.hint("merge"), "key").groupBy(
            *DOCUMENT_KEY
        )
        counts = matches_by_document.agg(
            F.flatten(F.collect_set("counts")).alias("rare_counts")
        )
        return join_results(documents, counts).select(
            "document", "document.text", "rare_counts"
        )

    def scores(self, spark: SparkSession) -> Column:
        """Return a struct column of ``score`` (log10 probability), ``bits`` and ``bits_per_byte``.

        The column must be evaluated on the output of ``with_rare_counts``.
        """
        model_broadcast = broadcast_model(spark, replace(self, rare=None))

        def score_block(block: TextBlock, rare_counts: pa.Array) -> tuple:
            bits = model_broadcast.value.bits(block, rare_counts)
            return -bits * math.log10(2), bits, bits / (block.sizes + 1)

        schema_ddl = "score double, bits double, bits_per_byte double"
        return map_texts(
            score_block,
            schema_ddl,
            "text",
            F.col("rare_counts"),
            block_bytes=_BLOCK_BYTES,
        )

    def missed(self, block: TextBlock) -> pa.Array:
        """Return each text's distinct contexts that are missing from the frequent context table."""
        encoded = self.code.spell(block)
        keys = []
        text_ids = []
        digits = Digits.of(encoded, self.code)
        _, positions = self._frequent.find(self.predictors.longest_contexts(digits))
        positions = positions[_text_digit_mask(encoded)[positions]]
        digit_text_ids = np.searchsorted(encoded.offsets, positions, "right") - 1
        for contexts in self.predictors.contexts(digits.at(positions)):
            _, misses = self._frequent.find(contexts)
            keys.append(contexts[misses])
            text_ids.append(digit_text_ids[misses])
        pairs = np.array([np.concatenate(keys), np.concatenate(text_ids)])
        pairs = pairs[:, np.lexsort(pairs)]
        keys, text_ids = pairs[:, is_run_start(*pairs)]
        return list_array(np.searchsorted(text_ids, np.arange(len(block) + 1)), keys)

    @cached_property
    def _frequent(self) -> _ContextIndex:
        return _ContextIndex(self.firsts)

    def _predict(self, digits: Digits, rare: OddsTable) -> np.ndarray:
        """Look up each predictor's packed log-odds for every digit."""
        predictions = np.empty(
            (len(self.predictors.orders) + 1, len(digits.values)), np.uint32
        )
        for row, contexts in zip(predictions, self.predictors.contexts(digits)):
            cells, misses = self._frequent.find(contexts)
            cells += digits.values
            row[:] = gather(self.log_odds, cells)
            row[misses] = gather(
                rare.log_odds,
                rare.firsts.find(contexts[misses])[0] + digits.values[misses],
            )
        return predictions

    def _ask_for(self, block: TextBlock) -> pa.Array:
        if self.rare is None:
            return pa.array(
                [], pa.list_(pa.struct({"cell": pa.int64(), "n": pa.int64()}))
            )
        lookup_keys = self.rare.sparkSession.createDataFrame(
            pa.table({"key": self.missed(block).flatten()})
        )
        return _collect_counts(self.rare.join(lookup_keys, "key", "left_semi"))


class _OnlineLearner:
    """A gated mixer and an adaptive probability map for each text in a block, both trained with AdaGrad."""

    def __init__(self, texts: int, num_predictors: int):
        # Initialize the word predictor (the last one) with half the weight and split the rest evenly among the others.
        self.weights = np.full(
            (num_predictors, texts * GATES), 0.5 / (num_predictors - 1), np.float32
        )
        self.weights[-1] = 0.5
        self.corrections = np.zeros((texts, _MAP_CELLS), np.float32)
        self.weight_squares = np.full_like(self.weights, PRIOR_SQUARED_GRADIENT)
        self.correction_squares = np.full_like(self.corrections, PRIOR_SQUARED_GRADIENT)
        self.nats = np.zeros(texts * GATES)

    def read(
        self, inputs: np.ndarray, weight_set_ids: np.ndarray, run_starts: np.ndarray
    ) -> None:
        """Score a batch of bits, then train on it. The run starting at ``run_starts[i]`` uses ``weight_set_ids[i]``.

        ``inputs`` is overwritten in place.
        """
        run_lengths = np.append(run_starts[1:], inputs.shape[1]) - run_starts
        weights = np.repeat(
            self.weights[:, weight_set_ids] * LOG_ODDS_STEP, run_lengths, axis=1
        )
        logits = np.einsum("ij,ij->j", weights, inputs)
        logits.clip(-MAP_RANGE, MAP_RANGE, out=logits)
        cells = np.rint(logits).astype(np.intp)
        cells += np.repeat(
            weight_set_ids // GATES * _MAP_CELLS + MAP_RANGE, run_lengths
        )
        logits += gather(self.corrections.ravel(), cells)
        inverse_probs = np.exp(np.negative(logits, out=logits), out=logits)
        inverse_probs += 1
        self.nats[weight_set_ids] += np.add.reduceat(np.log(inverse_probs), run_starts)

        errors = np.subtract(1, np.divide(1, inverse_probs, out=logits), out=logits)
        gradients = (
            np.add.reduceat(np.multiply(inputs, errors, out=inputs), run_starts, axis=1)
            * LOG_ODDS_STEP
        )
        self.weight_squares[:, weight_set_ids] += gradients**2
        self.weights[:, weight_set_ids] += (
            MIXER_RATE * gradients / np.sqrt(self.weight_squares[:, weight_set_ids])
        )
        # Keep corrections antisymmetric: raising the odds of one bit value lowers the other's, in the mirrored cell.
        gradients = np.bincount(cells, errors, self.corrections.size).reshape(
            self.corrections.shape
        )
        gradients = gradients - gradients[:, ::-1]
        self.correction_squares += gradients**2
        self.corrections += MAP_RATE * gradients / np.sqrt(self.correction_squares)


def train_mixer(
    documents: DataFrame, predictors: PredictorSettings = PredictorSettings()
) -> ContextMixer:
    """Train a model by counting every digit in ``documents`` per context. Contexts are keyed by a 60-bit hash.

    Null texts are treated as empty, and rows are not deduplicated. With no training texts, all odds are even.
    """
    require(
        bool(predictors.orders) and all(0 <= order <= 8 for order in predictors.orders),
        "orders are from 0 to 8",
    )
    require(10 <= predictors.table_bits <= 28, "table_bits must be from 10 to 28")

    def count_bytes(block: TextBlock) -> tuple:
        return np.arange(256), np.bincount(block.lower().data, minlength=256)

    code = DigitCode.of(
        dict(
            flat_map_blocks(documents, count_bytes, "byte long, n long")
            .groupBy("byte")
            .sum("n")
            .collect()
        )
    )
    partial_counts = documents.select(text_bytes()).mapInArrow(
        lambda batches: _count_cells(batches, predictors, code), _RANGE_COUNTS_SCHEMA
    )
    sorted_counts = partial_counts.repartition("range").sortWithinPartitions("range")
    context_counts = settle(
        sorted_counts.mapInArrow(
            _merge_counts_by_context, f"key long, seen long, counts {_COUNTS_TYPE}"
        )
    )
    frequent, rare = split_by_frequency(
        context_counts, 2**predictors.table_bits // DIGITS
    )
    return ContextMixer(
        predictors, code, *OddsTable.of(_collect_counts(frequent)), rare
    )


def score_documents(documents: DataFrame, model: ContextMixer) -> DataFrame:
    """Add ``score``, ``bits`` and ``bits_per_byte`` columns, computed on the full text with ASCII letters lowercased.

    The end marker counts as one byte, so a null or empty text is scored on that marker alone.
    """
    return expand_struct(
        model.with_rare_counts(documents),
        model.scores(documents.sparkSession),
        "document.*",
    )


def _count_cells(
    batches: Iterator[pa.RecordBatch], predictors: PredictorSettings, code: DigitCode
) -> Iterator[pa.RecordBatch]:
    """Yield partial cell counts for one partition, grouped by key range. A cell may appear in multiple lists."""
    buffered: list[tuple[np.ndarray, np.ndarray]] = []
    encoded_blocks = (
        code.spell(block)
        for batch in batches
        for (block,) in split_blocks(batch[0], block_bytes=_COUNT_BYTES)
    )
    for encoded in encoded_blocks:
        digits = Digits.of(encoded, code).at(_text_digit_mask(encoded))
        for cells in predictors.contexts(digits):
            cells += digits.values
            cells.sort()
            unique_cells, offsets = _unique_with_offsets(cells)
            buffered.append((unique_cells, np.diff(offsets)))
        if sum(len(cells) for cells, _ in buffered) >= MAX_BUFFERED_CELLS:
            buffered = [_merge_counts(buffered)]
            if 2 * len(buffered[0][0]) >= MAX_BUFFERED_CELLS:
                yield _group_by_range(*buffered.pop())
    if buffered:
        yield _group_by_range(*_merge_counts(buffered))


def _merge_counts_by_context(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge range-sorted partial counts into one row per context. Only the last range carries over between batches."""
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        cells, counts = _merge_counts(
            [
                *pending,
                (batch["cells"].flatten().to_numpy(), batch["n"].flatten().to_numpy()),
            ]
        )
        last_range_start = np.searchsorted(
            cells, batch["range"][-1].as_py() << (64 - RANGE_BITS)
        )
        yield _group_by_context(cells[:last_range_start], counts[:last_range_start])
        pending = [(cells[last_range_start:], counts[last_range_start:])]
    yield from starmap(_group_by_context, pending)


def _group_by_range(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    range_ids, offsets = _unique_with_offsets(cells >> (64 - RANGE_BITS))
    return pa.record_batch(
        [range_ids, list_array(offsets, cells), list_array(offsets, counts)],
        ["range", "cells", "n"],
    )


def _group_by_context(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    contexts, offsets = _unique_with_offsets(cells & -DIGITS)
    count_lists = list_array(
        offsets, pa.StructArray.from_arrays([cells, counts], ["cell", "n"])
    )
    return pa.record_batch(
        [contexts, segment_sum(counts, offsets), count_lists], ["key", "seen", "counts"]
    )


def _unique_with_offsets(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their start offsets, with the array length as the last offset."""
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return gather(sorted_values, run_starts), np.append(run_starts, len(sorted_values))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    run_starts = np.flatnonzero(is_run_start(gather(cells, order)))
    return cells[order[run_starts]], np.add.reduceat(gather(counts, order), run_starts)


def _iter_scoring_steps(
    text_lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield each step's text indices, their common digit offset, and the number of digits to score in each text."""
    offset = 0
    while len(active_ids := np.flatnonzero(text_lengths > offset)):
        interval = min(max(offset, FIRST_STRETCH), LONGEST_STRETCH)
        texts_per_step = math.ceil(_STEP_DIGITS / interval)
        for start in range(0, len(active_ids), texts_per_step):
            text_ids = active_ids[start : start + texts_per_step]
            yield text_ids, offset, np.minimum(
                text_lengths[text_ids] - offset, interval
            )
        offset += interval


def _hash_contexts(
    history: np.ndarray, lengths: np.ndarray | int, multipliers: np.ndarray | np.uint64
) -> np.ndarray:
    """Hash the last ``lengths`` digits of each history to 60 bits, reserving the low four bits for the next digit."""
    contexts = history | gather(~LOW_BYTE_MASKS, lengths)
    contexts *= multipliers
    contexts &= ~np.uint64(DIGITS - 1)
    return contexts.view(np.int64)


def _text_digit_mask(encoded: TextBlock) -> np.ndarray:
    """Return a mask over the digits after the first eight that excludes the start padding of subsequent texts."""
    mask = np.ones(len(encoded.data) - _HISTORY_DIGITS, bool)
    mask[encoded.offsets[1:-1, None] - np.arange(1, _HISTORY_DIGITS + 1)] = False
    return mask


def _bit_log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute the packed, quantized log-odds of each bit of each cell's digit, conditioned on the preceding bits."""
    quantized = np.empty((len(counts), DIGIT_BITS), np.int8)
    for bit in range(DIGIT_BITS):
        digits_per_branch = DIGITS >> (bit + 1)
        log_counts = np.log(
            counts.reshape(-1, 2, digits_per_branch).sum(axis=2) + PRIOR_COUNT
        )
        quantized[:, bit] = np.repeat(
            np.rint((log_counts - log_counts[:, ::-1]) / LOG_ODDS_STEP).clip(-127, 127),
            digits_per_branch,
        )
    return quantized.view(np.uint32).ravel()


def _collect_counts(contexts: DataFrame) -> pa.Array:
    return contexts.select("counts").toArrow()["counts"].combine_chunks()
