"""Exact substring deduplication: find and remove long passages that occur more than once in a corpus.

The suffix array of a large corpus does not fit on one machine, so it is built in independent partitions:

1. Each window of ``min_length`` bytes selects an *anchor*, a substring determined only by the window's content (a
   minimizer). Consecutive windows with the same anchor form a *segment*. Identical windows select identical anchors,
   so all occurrences of a window are in segments with the same anchor.
2. Initially, only anchor and segment hashes are shuffled. Anchors that occur once are dropped, and identical
   segments are reported directly as a single repeat, regardless of how many there are.
3. When distinct segments share an anchor, one representative of each is fetched. A task builds their enhanced suffix
   array and traverses its LCP interval tree to find the maximal repeats and all their occurrences.

An anchor with too many distinct segments for one task is split by re-segmenting them with longer anchors. Identical
segments are detected using two 64-bit hashes; all other comparisons use the actual bytes.

Word-level passages are found the same way, using a 64-bit hash of each word in place of a byte.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.llm.arrays import (
    LOW_BYTE_MASKS,
    PRIME_1,
    sliding_uint64,
    merge_spans,
    sizes_to_segment_ids,
    concat_ranges,
    is_run_start,
)
from funnelrank.llm.blocks import (
    TextBlock,
    flat_map_blocks,
    map_texts,
    rebatch_by_group,
)
from funnelrank.llm.frames import (
    DOCUMENT_KEY,
    expand_struct,
    join_results,
    row_key,
    scratch_table,
    settle,
    materialize_with_metrics,
)
from funnelrank.llm.suffix_array import Repeats, Symbols, WordBlock, maximal_repeats
from funnelrank.operators.joins import salted_join

MIN_REPEAT_BYTES = 400

# Matches passages of more than 50 words, which in prose are often shorter than ``MIN_REPEAT_BYTES``.
MIN_PASSAGE_WORDS = 51

# Maximum text size per anchor to sort at once. Sorting uses about 60 bytes of memory per input byte.
MAX_ANCHOR_BYTES = 2 * 2**20

# Small enough for each step's arrays to fit in the CPU cache.
_SMALL_BLOCK_BYTES = 2**17

_WORD_HASH_BYTES = 8

_SEGMENT_KEY = ["anchor", "digest"]
_OCCURRENCE_KEY = [*DOCUMENT_KEY, "start"]

# Converts a block's repeats into arrays of block-relative start offsets, lengths and IDs.
RepeatReporter = Callable[[Symbols, Repeats], tuple[np.ndarray, np.ndarray, np.ndarray]]

SymbolReader = Callable[[TextBlock], Symbols]


class _SymbolUnit(NamedTuple):
    """The matching granularity (bytes or words), with symbol readers for source texts and fetched segments."""

    of_texts: SymbolReader
    of_segments: SymbolReader


def _hash_words(block: TextBlock) -> WordBlock:
    words = block.runs()
    return WordBlock(block.hashes(words.starts, words.ends), words.offsets)


def _read_hashes(block: TextBlock) -> WordBlock:
    return WordBlock(block.data.view(np.uint64), block.offsets // _WORD_HASH_BYTES)


_BYTE_UNIT = _SymbolUnit(lambda block: block, lambda block: block)
_WORD_UNIT = _SymbolUnit(_hash_words, _read_hashes)


def cut_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    *,
    whole_characters: bool = False,
    passage_words: int | None = None,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``. All
    occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Duplicate rows therefore lose their entire text if it is long enough. Null text is treated
    as empty. With ``whole_characters``, partial characters left at span boundaries are dropped from ``kept_bytes``.

    ``passage_words`` does not affect what is removed. It adds ``repeated_passages``: the maximal half-open word ranges
    covered by repeated sequences of that many words, regardless of their byte length. Words are delimited by ASCII
    whitespace, and differences in whitespace are ignored.
    """
    require(
        passage_words is None or passage_words >= 2, "passage_words must be at least 2"
    )
    texts = documents.select(*row_key(), "text")
    doc_spans = _collect_merged_spans(
        _search_repeats(texts, min_length, _covered_ranges, max_anchor_bytes),
        "removed_spans",
    )
    if passage_words is not None:
        word_ranges = _search_repeats(
            texts,
            passage_words,
            _covered_ranges,
            max_anchor_bytes // _WORD_HASH_BYTES,
            _WORD_UNIT,
        )
        doc_spans = doc_spans.join(
            _collect_merged_spans(word_ranges, "repeated_passages"),
            DOCUMENT_KEY,
            "full",
        )

    empty_spans = F.array().cast(doc_spans.schema["removed_spans"].dataType)
    span_columns = {
        name: F.coalesce(name, empty_spans).alias(name)
        for name in doc_spans.drop(*DOCUMENT_KEY).columns
    }
    schema = "n_bytes long, n_removed long, kept_bytes binary"
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    removal_result = map_texts(
        remove_spans, schema, "document.text", span_columns["removed_spans"]
    )
    deduplicated = join_results(documents, doc_spans).select(
        "document", *span_columns.values(), removal_result.alias("cut")
    )
    return expand_struct(
        deduplicated, F.struct("cut.*", *span_columns), keep="document.*"
    )


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove repeated substrings from ``text`` and update ``n_chars`` if that column exists.

    Documents reduced to whitespace or empty text are dropped. Documents without repeats are returned unchanged.
    """
    with_original = documents.select(F.struct("*").alias("original"), "doc_id", "text")
    remaining_text = F.col("kept_bytes").cast("string")
    is_unchanged = F.col("n_removed") == 0
    updated = F.col("original").withField("text", remaining_text)
    if "n_chars" in documents.columns:
        updated = updated.withField(
            "n_chars",
            F.length(remaining_text).cast(documents.schema["n_chars"].dataType),
        )
    return (
        cut_repeats(with_original, min_length, whole_characters=True)
        .filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(
            F.when(is_unchanged, F.col("original")).otherwise(updated).alias("result")
        )
        .select("result.*")
    )


def repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    *,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Find maximal repeats of at least ``min_length`` bytes, with one row per occurrence.

    Returns ``repeat_id``, ``length``, ``occurrences``, ``doc_id`` and ``start``, with lengths and offsets in bytes.
    Each group includes all occurrences in the corpus and cannot be extended in either direction. Together, the groups
    cover every repeated window. A repeat is omitted only if each of its segments also occurs elsewhere and is
    therefore covered by a group with more occurrences. Nulls and duplicate rows are handled as in ``cut_repeats``.
    """
    texts = documents.select(*row_key(), "text")
    fragments = settle(
        _search_repeats(
            texts, min_length, _all_occurrences, max_anchor_bytes
        ).distinct()
    )
    extended = _with_first_occurrence(
        _extend_repeats(
            _merge_adjacent_repeats(fragments, min_length), texts, 2 * min_length
        )
    )
    occurrences = extended.select(
        F.xxhash64("first", "length").alias("repeat_id"), "length", *_OCCURRENCE_KEY
    ).distinct()
    with_doc_ids = settle(
        occurrences.join(documents.select(*row_key(), "doc_id"), DOCUMENT_KEY)
    )
    occurrence_counts = with_doc_ids.groupBy("repeat_id").agg(
        F.count("*").alias("occurrences")
    )
    with_counts = salted_join(
        with_doc_ids, occurrence_counts, ["repeat_id"], "inner", _OCCURRENCE_KEY
    )
    return with_counts.select("repeat_id", "length", "occurrences", "doc_id", "start")


def _collect_merged_spans(ranges: DataFrame, output_column: str) -> DataFrame:
    """Merge overlapping or adjacent ``ranges`` per ``DOCUMENT_KEY`` into a sorted array in ``output_column``."""
    islands = _number_islands(ranges, DOCUMENT_KEY, overlap=0).groupBy(
        *DOCUMENT_KEY, "island"
    )
    spans = islands.agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("length")).alias("end"),
    )
    return settle(
        spans.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_column)
        )
    )


def _with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    first_occurrences = occurrences.groupBy("repeat").agg(
        F.min(F.struct(*_OCCURRENCE_KEY)).alias("first")
    )
    return salted_join(
        occurrences, first_occurrences, ["repeat"], "inner", _OCCURRENCE_KEY
    )


def _merge_adjacent_repeats(occurrences: DataFrame, min_length: int) -> DataFrame:
    """Merge repeats from consecutive segments that have the same occurrences, as they are fragments of one repeat."""
    relative_start = F.col("start") - F.col("first.start")
    fragments = (
        _with_first_occurrence(occurrences)
        .select(
            "repeat",
            "first.start",
            "length",
            F.xxhash64(*DOCUMENT_KEY, relative_start).alias("layout"),
        )
        .groupBy("repeat", "start", "length")
        .agg(F.bit_xor("layout").alias("layout"))
    )
    island_window = Window.partitionBy("layout", "island")
    merged = _number_islands(fragments, ["layout"], overlap=min_length - 1).select(
        "repeat",
        (F.col("start") == F.min("start").over(island_window)).alias("opens"),
        (
            F.max(F.col("start") + F.col("length")).over(island_window) - F.col("start")
        ).alias("length"),
    )
    return settle(
        salted_join(
            occurrences.drop("length"),
            merged.filter("opens").drop("opens"),
            ["repeat"],
            "inner",
            _OCCURRENCE_KEY,
        )
    )


def _extend_repeats(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Extend repeats beyond their segment boundaries for as long as all occurrences match.

    The longest common prefix of a set of strings equals that of its lexicographic minimum and maximum, so it can be
    computed with an aggregation.
    """

    def extract_context(block: TextBlock, requests: pa.Array) -> Iterable:
        rows = [
            (
                repeat_id,
                text[max(start - context_bytes, 0) : start][::-1],
                text[end : end + context_bytes],
            )
            for text, doc_requests in zip(block.texts(), requests.to_pylist())
            for repeat_id, start, end in map(dict.values, doc_requests)
        ]
        return zip(*rows)

    @F.arrow_udf("long")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(commonprefix(pair))
                for pair in zip(min_values.to_pylist(), max_values.to_pylist())
            ]
        )

    request = F.struct(
        "repeat", "start", (F.col("start") + F.col("length")).alias("end")
    )
    with_requests = texts.join(
        occurrences.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list(request).alias("requests")
        ),
        DOCUMENT_KEY,
    )
    contexts = flat_map_blocks(
        with_requests,
        extract_context,
        "repeat long, before binary, after binary",
        "requests",
    ).groupBy("repeat")
    extensions = contexts.agg(
        *[
            common_prefix_length(F.min(side), F.max(side)).alias(side)
            for side in ("before", "after")
        ]
    )
    span_updates = {
        "start": F.expr("start - before"),
        "length": F.expr("before + length + after"),
    }
    needs_more_context = F.greatest("before", "after") == context_bytes
    extended, metrics = materialize_with_metrics(
        salted_join(
            occurrences, extensions, ["repeat"], "inner", _OCCURRENCE_KEY
        ).withColumns(span_updates),
        unfinished=F.count_if(needs_more_context),
    )
    finished = extended.filter(~needs_more_context).select(occurrences.columns)
    if not metrics["unfinished"]:
        return finished
    return finished.union(
        _extend_repeats(
            extended.filter(needs_more_context).select(occurrences.columns),
            texts,
            8 * context_bytes,
        )
    )


def _search_repeats(
    texts: DataFrame,
    min_length: int,
    reporter: RepeatReporter,
    max_anchor_size: int,
    unit: _SymbolUnit = _BYTE_UNIT,
    depth: int = 0,
) -> DataFrame:
    """Find repeats in ``texts``. Returns ``DOCUMENT_KEY``, ``start``, ``length`` and ``repeat`` per ``reporter`` span."""
    require(min_length >= 2, "min_length must be at least 2")
    # With one candidate position, the anchor is the whole window, so its segments are identical and recursion stops.
    choices = math.ceil(0.75 * min_length / 8**depth)
    split_segments = partial(
        _split_into_segments, read=unit.of_texts, window=min_length, choices=choices
    )
    schema = (
        "id_hash long, text_hash long, start long, size long, anchor long, digest long"
    )
    with scratch_table(
        flat_map_blocks(
            texts, split_segments, schema, *DOCUMENT_KEY, block_bytes=_SMALL_BLOCK_BYTES
        )
    ) as all_segments:
        shared_anchors = settle(
            all_segments.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = settle(
            salted_join(
                all_segments, shared_anchors, ["anchor"], "left_semi", _OCCURRENCE_KEY
            )
        )

    representative = F.min(F.struct(*DOCUMENT_KEY, "start", "size")).alias("sample")
    segments = settle(
        candidates.groupBy(*_SEGMENT_KEY).agg(
            F.count("*").alias("copies"), representative
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.sum("sample.size").alias("volume")
    )
    to_fetch = salted_join(
        segments, anchor_stats.filter("kinds > 1"), ["anchor"], "inner", ["digest"]
    )
    to_fetch = to_fetch.withColumn("crowded", F.col("volume") > max_anchor_size)
    fetched, metrics = materialize_with_metrics(
        _fetch_segment_text(texts, to_fetch, unit.of_texts),
        crowded=F.count_if("crowded"),
    )

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor", "size", _SMALL_BLOCK_BYTES):
            block = unit.of_segments(TextBlock.of(batch["text"].to_pylist()))
            starts, lengths, repeat_ids = reporter(
                block, maximal_repeats(block, min_length)
            )
            row_indices = np.searchsorted(block.offsets, starts, side="right") - 1
            columns = [
                *batch.select(_SEGMENT_KEY).take(row_indices).columns,
                starts - block.offsets[row_indices],
                lengths,
                repeat_ids,
            ]
            yield pa.record_batch(
                columns, names=[*_SEGMENT_KEY, "offset", "length", "repeat"]
            )

    by_anchor = (
        fetched.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = by_anchor.mapInArrow(
        find_partition_repeats,
        "anchor long, digest long, offset long, length long, repeat long",
    )
    repeats = repeats.union(
        segments.filter("copies > 1").select(
            *_SEGMENT_KEY, F.lit(0), "sample.size", "digest"
        )
    )
    if metrics["crowded"]:
        skewed_segments = (
            fetched.filter("crowded")
            .select(*_SEGMENT_KEY, "text")
            .toDF(*DOCUMENT_KEY, "text")
        )
        segment_unit = unit._replace(of_texts=unit.of_segments)
        repeats = repeats.union(
            _search_repeats(
                skewed_segments,
                min_length,
                reporter,
                max_anchor_size,
                segment_unit,
                depth + 1,
            )
        )

    occurrences = salted_join(
        candidates, settle(repeats), _SEGMENT_KEY, "inner", _OCCURRENCE_KEY
    )
    return occurrences.select(
        *DOCUMENT_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
        "length",
        "repeat",
    )


def _split_into_segments(
    texts: TextBlock, *keys: pa.Array, read: SymbolReader, window: int, choices: int
) -> tuple:
    """Split texts into segments, anchoring each window at the minimum hash among its first ``choices`` positions."""
    block = read(texts)
    num_symbols = len(block.data)
    symbol_bytes = block.data.itemsize
    anchor_length = window - choices + 1
    ngrams = (
        sliding_uint64(block.raw)[: num_symbols * symbol_bytes : symbol_bytes]
        & LOW_BYTE_MASKS[min(anchor_length * symbol_bytes, 8)]
    )
    minimizers = (ngrams + 1) * PRIME_1 & ~LOW_BYTE_MASKS[4] | np.arange(
        num_symbols, dtype=np.uint64
    )
    scan_width = 1
    while step := min(scan_width, choices - scan_width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        scan_width = scan_width + step

    window_starts = concat_ranges(
        block.offsets[:-1], np.maximum(block.sizes - window + 1, 0)
    )
    anchors = minimizers[window_starts]
    run_starts = np.flatnonzero(is_run_start(anchors))
    starts = window_starts[run_starts]
    sizes = np.diff(run_starts, append=len(window_starts)) + window - 1
    anchors = (anchors[run_starts] & LOW_BYTE_MASKS[4]).astype(np.int64)
    row_indices = np.searchsorted(block.offsets, starts, side="right") - 1
    hashes = _hash_segments(block, anchors, anchor_length), _hash_segments(
        block, starts, sizes
    )
    return (
        *(key.take(row_indices) for key in keys),
        starts - block.offsets[row_indices],
        sizes,
        *hashes,
    )


def _byte_bounds(
    block: Symbols, starts: np.ndarray, sizes: np.ndarray | int
) -> Iterator[tuple[int, int]]:
    symbol_bytes = block.data.itemsize
    return zip(
        (starts * symbol_bytes).tolist(), ((starts + sizes) * symbol_bytes).tolist()
    )


def _hash_segments(
    block: Symbols, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    raw = block.raw
    bounds = _byte_bounds(block, starts, sizes)
    return np.array(
        [xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in bounds], np.uint64
    ).view(np.int64)


def _fetch_segment_text(
    texts: DataFrame, segments: DataFrame, read: SymbolReader
) -> DataFrame:
    """Fetch each segment's ``text`` from the location recorded in its ``sample`` column."""

    def extract_segments(source_texts: TextBlock, requests: pa.Array) -> tuple:
        block = read(source_texts)
        *passthrough_columns, starts, sizes = requests.flatten().flatten()
        starts = (
            block.offsets[sizes_to_segment_ids(requests.value_lengths().to_numpy())]
            + starts.to_numpy()
        )
        bounds = _byte_bounds(block, starts, sizes.to_numpy())
        return (
            *passthrough_columns,
            sizes,
            [block.raw[start:end] for start, end in bounds],
        )

    request = F.struct(*_SEGMENT_KEY, "crowded", "start", "size")
    requests = (
        segments.select("*", "sample.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(request).alias("requests"))
    )
    schema = "anchor long, digest long, crowded boolean, size long, text binary"
    # Duplicate input rows each emit the same segments, so deduplicate the result.
    return flat_map_blocks(
        texts.join(requests, DOCUMENT_KEY), extract_segments, schema, "requests"
    ).distinct()


def _covered_ranges(
    block: Symbols, repeats: Repeats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the union of all occurrences. Nested repeats are omitted, as only the longest at each position matters."""
    max_lengths = np.zeros(len(repeats.suffixes), np.int64)
    for length, start, end in reversed(repeats.intervals):
        max_lengths[start:end] = length
    starts, ends = merge_spans(
        repeats.suffixes, repeats.suffixes + max_lengths, touching=False
    )
    return starts, ends - starts, np.zeros(len(starts), np.int64)


def _all_occurrences(
    block: Symbols, repeats: Repeats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all occurrences of each repeat, using the hash of the repeated bytes as the repeat ID."""
    lengths, starts, ends = np.array(repeats.intervals, np.int64).reshape(-1, 3).T
    repeat_ids = _hash_segments(block, repeats.suffixes[starts], lengths)
    repeat_indices = sizes_to_segment_ids(ends - starts)
    return (
        repeats.suffixes[concat_ranges(starts, ends - starts)],
        lengths[repeat_indices],
        repeat_ids[repeat_indices],
    )


def _number_islands(spans: DataFrame, by: list[str], overlap: int) -> DataFrame:
    """Add an ``island`` ID shared by a group's spans linked by overlaps of at least ``overlap`` (gaps and islands)."""
    ordered_window = Window.partitionBy(*by).orderBy("start", "length")
    previous_max_end = F.max(F.col("start") + F.col("length")).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("island", F.col("start") + overlap > previous_max_end)
    return flagged.withColumn("island", F.count_if("island").over(ordered_window))


def _remove_spans(
    block: TextBlock, spans: pa.Array, *, whole_characters: bool
) -> tuple:
    texts = block.texts()
    removed_counts = np.zeros(len(block), np.int64)
    for row_index in np.flatnonzero(spans.value_lengths()).tolist():
        bounds = [
            0,
            *(bound for span in spans[row_index].as_py() for bound in span.values()),
            len(texts[row_index]),
        ]
        pieces = [
            texts[row_index][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        removed_counts[row_index] = len(texts[row_index]) - sum(map(len, pieces))
        if whole_characters:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        texts[row_index] = b"".join(pieces)
    return block.sizes, removed_counts, texts
