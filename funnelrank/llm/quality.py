"""Quality filtering of documents that are too short, too repetitive, or perplexity outliers for their language.

Unusually high perplexity indicates gibberish, garbled text or a different language. Unusually low perplexity
indicates padding, separators and other highly predictable filler.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.constants import typed_literal
from funnelrank.llm.arrays import (
    is_duplicated,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from funnelrank.llm.blocks import (
    NON_SPACE,
    UTF8_CONTINUATION,
    TextBlock,
    byte_class,
    map_texts,
    window_hashes,
)
from funnelrank.llm.copies import find_duplicates, annotate_duplicates
from funnelrank.llm.frames import DOCUMENT_KEY, join_results, row_key
from funnelrank.llm.kneser_ney import NgramModel, code_lengths, estimate_model
from funnelrank.operators.joins import join_lookup

REPETITION_WINDOW_WORDS = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Minimum IQR as a fraction of the upper quartile. Keeps the perplexity band from collapsing when many texts are similar.
MIN_RELATIVE_SPREAD = 0.04

_SYMBOLS = byte_class(b"#*$%&|<>")

# The result also depends on the language, so it is part of the join key.
_ID_COLUMNS = ("doc_id", "lang")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    n-grams. The log2 per-word perplexity must also fall within the language's band, which is ``bands[lang]`` if set.
    Otherwise the band extends ``fence`` interquartile ranges (IQRs) beyond the language's quartiles, computed over
    texts that pass the base rules, with one text per group of exact or near duplicates. The default of 3 is Tukey's
    fence for extreme outliers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics, ``base_failed``, ``kept``, ``log_perplexity`` and band.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the
    characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in any trigram that occurs more than once in the text.

    By default, ``model`` is trained on the input documents, counting each duplicate group once. Null or empty text
    has no words and fails, and a null ``lang`` is treated as a separate language. Duplicate rows get the same result.
    Perplexity bounds are inclusive.
    """
    require(
        rules.fence >= 0 and all(low <= high for low, high in rules.bands.values()),
        "a band must ascend",
    )
    metrics = map_texts(
        _compute_quality_metrics,
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
        "text",
    ).alias("measures")
    passthrough_columns = [
        "doc_id",
        "lang",
        F.xxhash64("lang").alias("language"),
        *row_key(_ID_COLUMNS),
        metrics,
    ]
    duplicates = find_duplicates(documents)
    model = model or estimate_model(documents, copies=duplicates)
    scored = code_lengths(documents, model, carry=passthrough_columns).select(
        "*", "measures.*"
    )
    word_count = F.col("n_words")
    log_perplexity = F.col("log_perplexity")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    scored = scored.withColumns(
        {"base_failed": base_failed, "log_perplexity": F.col("bits") / (word_count + 1)}
    )

    # Round to 0.1% precision to reduce cardinality, so the quartiles are computed from a small histogram.
    rounded_score = F.exp(F.round(F.log(log_perplexity), 3)).alias("rounded")
    # A duplicate represents its group only if the original fails the base rules.
    representative_score = F.max(F.struct("share", rounded_score))["rounded"].alias(
        "rounded"
    )
    group_scores = (
        annotate_duplicates(scored.filter("NOT base_failed"), duplicates)
        .groupBy("language", "original")
        .agg(representative_score)
    )
    quartiles = group_scores.groupBy("language").agg(
        F.percentile("rounded", [0.25, 0.75]).alias("quartiles")
    )
    low, high = _perplexity_bounds(rules)
    return join_lookup(scored, quartiles, ["language"], spread_by=DOCUMENT_KEY).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        (~F.col("base_failed") & log_perplexity.between(low, high)).alias("kept"),
        log_perplexity,
        low.alias("band_low"),
        high.alias("band_high"),
        *DOCUMENT_KEY,
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, unchanged."""
    rejected_keys = (
        assess_quality(documents, rules, model)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_results(documents, rejected_keys, "left_anti", _ID_COLUMNS).select(
        "document.*"
    )


def _perplexity_bounds(rules: QualityRules) -> tuple[Column, Column]:
    configured_band = F.try_element_at(
        typed_literal(dict(rules.bands), "map<string, array<double>>"), F.col("lang")
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = rules.fence * F.greatest(q3 - q1, MIN_RELATIVE_SPREAD * q3)
    return F.coalesce(configured_band[0], q1 - margin), F.coalesce(
        configured_band[1], q3 + margin
    )


def _compute_quality_metrics(block: TextBlock) -> tuple:
    words = block.runs()
    ngram_counts = np.maximum(words.counts() - REPETITION_WINDOW_WORDS + 1, 0)
    ngram_starts = concat_ranges(words.offsets[:-1], ngram_counts)
    ngram_hashes = window_hashes(
        block.hashes(words.starts, words.ends), ngram_starts, REPETITION_WINDOW_WORDS
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        ngram_starts[
            is_duplicated(ngram_hashes + mix64(sizes_to_segment_ids(ngram_counts))),
            None,
        ]
        + np.arange(REPETITION_WINDOW_WORDS)
    ] = True

    nonblank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in block.texts()
    )
    return (
        words.counts(),
        segment_sum(
            block.matches(NON_SPACE) & ~block.matches(UTF8_CONTINUATION), block.offsets
        ),
        segment_sum(block.matches(_SYMBOLS), block.offsets),
        [len(lines) - len(set(lines)) for lines in nonblank_lines],
        segment_sum(is_repeated, words.offsets),
    )
