"""Detect benchmark questions and answers in training documents.

The word n-grams of all benchmark items are compiled into an Aho-Corasick automaton. Documents are normalized the
same way as the benchmark and scanned once, and the matches are mapped back to offsets in the original text.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.numbers import total
from funnelrank.llm.arrays import (
    list_array,
    merge_spans,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from funnelrank.llm.blocks import UTF8_CONTINUATION, TextBlock, byte_class, map_texts
from funnelrank.llm.frames import (
    DOCUMENT_KEY,
    expand_struct,
    join_results,
    lower_ascii,
    row_key,
    settle,
    materialize_with_metrics,
)

WINDOW_WORDS = 10

# An automaton uses about 50 bytes of memory per pattern byte.
AUTOMATON_PATTERN_BYTES = 4 * 2**20

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)

# Sentinel word inserted between texts. 0xFF never occurs in valid UTF-8, so no match can span two texts.
_TEXT_SEPARATOR = b"\xff "

_SPANS_TYPE = "array<struct<first_word long, end_word long, start long, end long>>"
_MATCHES_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    pattern_bytes: int = AUTOMATON_PATTERN_BYTES,
) -> DataFrame:
    """Match documents against a benchmark, adding ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` columns.

    ``benchmark`` must have an ``item_id`` and the text columns in ``fields``, such as a question and an answer. Each
    n-gram of ``window`` words in a field is a pattern, and a shorter field is a single pattern. Matching ignores
    ASCII punctuation, whitespace and case. ``n_hit`` counts the words covered by any match, and ``item_ids`` lists
    the matching items as sorted strings. Overlapping matches are merged into ``hit_spans``: zero-based, half-open
    ranges given as both word and character offsets in the original text.

    Documents and benchmark fields that are null or contain no words have a word count of zero and never match. Items
    with a null ID produce hits but are omitted from ``item_ids``. If the total pattern size exceeds ``pattern_bytes``,
    the patterns are split across several automata. Each requires its own scan, and the result is the same.
    """
    require(
        window >= 1 and pattern_bytes >= 1, "window and pattern_bytes must be positive"
    )
    patterns, metrics = materialize_with_metrics(
        _build_patterns(benchmark, fields, window),
        size=total(F.octet_length("pattern") + 8 * F.size("item_ids")),
    )
    num_chunks = max(math.ceil(metrics["size"] / pattern_bytes), 1)
    if num_chunks == 1:
        scanned = documents.select(
            F.struct("*").alias("document"), _match_patterns(patterns).alias("found")
        )
        scanned = scanned.select("document", "found.*")
    else:
        scanned = join_results(
            documents, _match_patterns_in_chunks(documents, patterns, num_chunks)
        )

    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return expand_struct(
        scanned,
        F.struct("n_words", n_hit.alias("n_hit"), "item_ids", "hit_spans"),
        keep="document.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match and return the rest unchanged."""
    wrapped = documents.select(F.struct("*").alias("original"), "text")
    return (
        find_contamination(wrapped, benchmark, fields=fields, window=window)
        .filter("n_hit = 0")
        .select("original.*")
    )


def _build_patterns(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return each distinct ``pattern`` with its ``item_ids``. Patterns are space-padded to match whole words only."""
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0)
    tokenized = texts.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    return (
        tokenized.select("item_id", F.explode(ngrams).alias("window"))
        .groupBy(F.concat(F.lit(" "), "window", F.lit(" ")).alias("pattern"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _match_patterns(patterns: DataFrame) -> Column:
    """Build and broadcast one automaton for ``patterns`` and return a struct column of its matches.

    The patterns are collected to the driver, so the caller must check their size first.
    """
    rows = patterns.collect()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, row in enumerate(rows):
        automaton.add_word(row.pattern.encode().decode("latin-1"), pattern_id)
    automaton.make_automaton()
    word_counts = np.array([row.pattern.count(" ") - 1 for row in rows], np.int64)
    matcher_broadcast = patterns.sparkSession.sparkContext.broadcast(
        (automaton, word_counts, [row.item_ids for row in rows])
    )
    return map_texts(
        lambda block: _match_block(block, *matcher_broadcast.value),
        _MATCHES_SCHEMA,
        "text",
    )


def _match_block(
    block: TextBlock,
    automaton: ahocorasick.Automaton,
    word_counts: np.ndarray,
    item_ids: list[list[str]],
) -> tuple:
    block = block.lower().framed(_TEXT_SEPARATOR, b" ")
    words = block.runs(_WORD_BYTES)
    normalized = block.data.copy()
    keep_mask = block.matches(_WORD_BYTES).copy()
    normalized[words.ends], keep_mask[words.ends] = ord(" "), True
    matches = (
        automaton.iter(normalized[keep_mask].tobytes().decode("latin-1"))
        if len(automaton)
        else ()
    )
    last_byte_offsets, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T

    # In the normalized text every word is followed by exactly one space, so a match ends where the next word starts.
    end_word = np.searchsorted(
        sizes_to_offsets(words.ends - words.starts + 1), last_byte_offsets + 1
    )
    word_text_ids = sizes_to_segment_ids(words.counts())
    items_by_text: list[set[str]] = [set() for _ in range(len(block))]
    for text_idx, pattern_id in set(
        zip(word_text_ids[end_word - 1].tolist(), pattern_ids.tolist())
    ):
        items_by_text[text_idx].update(item_ids[pattern_id])

    first_word, end_word = merge_spans(end_word - word_counts[pattern_ids], end_word)
    text_idx, continuation_offsets = word_text_ids[first_word], np.flatnonzero(
        block.matches(UTF8_CONTINUATION)
    )
    char_base, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            block.offsets[text_idx] + len(_TEXT_SEPARATOR),
            words.starts[first_word],
            words.ends[end_word - 1],
        )
    )
    word_base = words.offsets[text_idx] + 1
    spans = {
        "first_word": first_word - word_base,
        "end_word": end_word - word_base,
        "start": start - char_base,
        "end": end - char_base,
    }
    span_lists = list_array(
        np.searchsorted(text_idx, np.arange(len(block) + 1)),
        pa.record_batch(spans).to_struct_array(),
    )
    return (
        words.counts() - 1,
        span_lists,
        [sorted(matched_ids) for matched_ids in items_by_text],
    )


def _match_patterns_in_chunks(
    documents: DataFrame, patterns: DataFrame, num_chunks: int
) -> DataFrame:
    """Scan the documents with one automaton per pattern chunk and merge the matches by ``DOCUMENT_KEY``."""
    chunks = (
        patterns.filter(F.pmod(F.xxhash64("pattern"), F.lit(num_chunks)) == chunk_id)
        for chunk_id in range(num_chunks)
    )
    chunk_matches = [
        settle(documents.select(*row_key(), _match_patterns(chunk).alias("found")))
        for chunk in chunks
    ]

    def merge_next_span(spans: Column, span: Column) -> Column:
        last_span = F.try_element_at(spans, F.lit(-1))
        merged_span = last_span.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        return (
            F.when(span["end_word"] <= last_span["end_word"], spans)
            .when(
                span["first_word"] <= last_span["end_word"],
                F.array_append(F.array_remove(spans, last_span), merged_span),
            )
            .otherwise(F.array_append(spans, span))
        )

    spans, item_ids = (
        F.sort_array(F.flatten(F.collect_set(f"found.{name}")))
        for name in ("hit_spans", "item_ids")
    )
    return (
        reduce(DataFrame.union, chunk_matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("found.n_words").alias("n_words"),
            F.aggregate(spans, F.array().cast(_SPANS_TYPE), merge_next_span).alias(
                "hit_spans"
            ),
            F.array_distinct(item_ids).alias("item_ids"),
        )
    )
