"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman 1998), estimated with Spark.

The model uses UTF-8 byte n-grams, so it needs no tokenizer and supports any script. It is stored as a table of hashed
keys whose weights sum to a log probability. Starting from the uniform distribution, every order with a known context
adds that context's backoff weight, and every known n-gram adds its gain over backing off. A context is the n-gram
that ended one byte earlier, so both of its weights share one entry (Heafield, Koehn and Lavie 2012).
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.llm.arrays import (
    distinct,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    xxhash64,
)
from funnelrank.llm.blocks import TextBlock, flat_map_blocks
from funnelrank.llm.copies import find_duplicates, annotate_duplicates, text_key
from funnelrank.llm.frames import settle
from funnelrank.llm.weight_tables import MAX_BROADCAST_ENTRIES, Lookups, sum_weights
from funnelrank.operators.joins import join_lookup

ORDER = 5
COUNT_BLOCK_BYTES = 2 * 2**20

# An n-gram is packed into an integer, last byte least significant. The bits above the longest n-gram hold a tag.
MAX_ORDER = 5
_LANGUAGE_TAG_MULTIPLIER = 256**MAX_ORDER

UNIFORM_PROBABILITY = 1 / 256

# Discounts for counts of 1, 2 and 3 or more, used when the data gives no usable estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Sentinel bytes that never occur in valid UTF-8.
START, END = b"\xff", b"\xfe"


class NgramModel(NamedTuple):
    """A materialized ``table`` of ``key``, ``weight`` and ``seen`` for n-grams of up to ``order`` bytes."""

    table: DataFrame
    order: int


def estimate_model(
    documents: DataFrame, order: int = ORDER, *, copies: DataFrame | None = None
) -> NgramModel:
    """Estimate an unpruned n-gram model from all texts for each value of ``lang``, including null.

    Only the original in each group of exact or near duplicates is counted, so the model does not memorize that text.
    An n-gram that occurs in no original counts once. ``copies`` defaults to ``find_duplicates(documents)``.
    """
    require(1 <= order <= MAX_ORDER, f"order must be from 1 to {MAX_ORDER}")
    copies = find_duplicates(documents) if copies is None else copies
    ngrams = _apply_discounts(
        _adjusted_counts(
            annotate_duplicates(
                documents.select("doc_id", "text", *text_key()), copies
            ),
            order,
        )
    )

    levels: list[DataFrame] = []
    for n in range(1, order + 1):
        level = ngrams.filter(F.col("n") == n).withColumn(
            "suffix", F.col("gram") % 256 ** (n - 1)
        )
        if levels:
            lower_order = levels[-1].select(
                "language",
                F.col("gram").alias("suffix"),
                F.col("chance").alias("lower"),
            )
            level = level.join(lower_order, ["language", "suffix"])
        else:
            level = level.withColumn("lower", F.lit(UNIFORM_PROBABILITY))
        levels.append(
            level.withColumn("chance", F.col("own") + F.col("backoff") * F.col("lower"))
        )

    def build_entry(
        tagged_ngram: Column, weight: Column, count_col: str
    ) -> list[Column]:
        key = F.xxhash64(tagged_ngram).bitwiseXOR(F.col("language"))
        return [
            key.alias("key"),
            F.log2(weight).alias("weight"),
            F.col(count_col).alias("seen"),
        ]

    length = F.col("n")
    context = F.col("context")
    gain = F.col("chance") / (F.col("backoff") * F.col("lower"))
    gains = reduce(DataFrame.unionByName, levels).select(
        build_entry(length * _LANGUAGE_TAG_MULTIPLIER + F.col("gram"), gain, "seen")
    )
    # No n-gram ends before a text's first byte, so that byte's backoff weights go on END, which occurs once per text.
    backoff_ngram = F.when(
        context % 256 == ord(START), _LANGUAGE_TAG_MULTIPLIER + ord(END)
    ).otherwise((length - 1) * _LANGUAGE_TAG_MULTIPLIER + context)
    backoffs = ngrams.filter("first_of_context").select(
        build_entry(backoff_ngram, F.col("backoff"), "context_seen")
    )
    table = (
        gains.union(backoffs)
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"), F.max("seen").alias("seen"))
    )
    return NgramModel(settle(table), order)


def code_lengths(
    documents: DataFrame,
    model: NgramModel,
    *,
    carry: Sequence[Column | str] = ("doc_id",),
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each document's ``carry`` columns and ``bits``, its negative log2 probability given its ``lang``.

    The end-of-text marker counts as a byte, so null and empty texts also have a probability. In a language unseen
    during training, every byte costs eight bits.
    """
    order = model.order

    def build_lookups(block: TextBlock, languages: pa.Array) -> Lookups:
        lang_hashes, all_ngrams = _extract_longest_ngrams(block, languages, order)
        ngrams, ngram_ids = distinct(all_ngrams)
        keys = np.stack(
            [
                xxhash64(n * _LANGUAGE_TAG_MULTIPLIER + (ngrams & (256**n - 1)))
                for n in range(order + 1)
            ],
            axis=1,
        )
        return Lookups(
            keys ^ lang_hashes[ngrams // _LANGUAGE_TAG_MULTIPLIER, None],
            ngram_ids,
            sizes_to_offsets(block.sizes + 1),
        )

    weight_sums = sum_weights(
        documents,
        model.table,
        build_lookups,
        F.xxhash64("lang"),
        carry=carry,
        max_broadcast_entries=max_broadcast_entries,
    )
    bits = -math.log2(UNIFORM_PROBABILITY) * F.col("n_tokens") - F.col("total")
    return weight_sums.withColumn("bits", bits).drop("n_tokens", "n_found", "total")


def _extract_longest_ngrams(
    block: TextBlock, languages: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct languages and the n-gram ending at each byte, tagged with its language index."""
    padded, (lang_hashes, lang_indices) = block.framed(
        START * (order - 1), END
    ), distinct(languages.to_numpy())
    ngrams = sliding_uint64(padded.raw, ">").astype(np.uint64) >> (64 - 8 * order)
    ngrams = ngrams.view(np.int64)[concat_ranges(padded.offsets[:-1], block.sizes + 1)]
    ngrams += np.repeat(
        lang_indices.astype(np.int64) * _LANGUAGE_TAG_MULTIPLIER, block.sizes + 1
    )
    return lang_hashes, ngrams


def _adjusted_counts(documents: DataFrame, order: int) -> DataFrame:
    """Return every ``gram`` of each length ``n`` with its raw frequency ``seen`` and its adjusted ``count``.

    ``count`` is the continuation count, the number of distinct preceding bytes. For highest-order n-grams and those
    that start a text, it is the deduplicated frequency ``uncopied``. ``seen`` includes duplicates because it
    estimates how often a key will be looked up.
    """

    def count_ngrams(block: TextBlock, languages: pa.Array, weights: pa.Array) -> tuple:
        lang_hashes, all_ngrams = _extract_longest_ngrams(block, languages, order)
        ngrams, ngram_ids = distinct(all_ngrams)
        dedup_counts = np.bincount(
            ngram_ids, np.repeat(weights.to_numpy(), block.sizes + 1)
        )
        return (
            lang_hashes[ngrams // _LANGUAGE_TAG_MULTIPLIER],
            ngrams % _LANGUAGE_TAG_MULTIPLIER,
            np.bincount(ngram_ids),
            dedup_counts,
        )

    schema = "language long, gram long, seen long, uncopied double"
    block_counts = flat_map_blocks(
        documents,
        count_ngrams,
        schema,
        "language",
        "share",
        block_bytes=COUNT_BLOCK_BYTES,
    )
    # The ``share`` weights of a text sum to one, so rounding only removes floating-point error.
    aggs = F.sum("seen").alias("seen"), F.greatest(
        F.round(F.sum("uncopied")).cast("long"), F.lit(1)
    ).alias("uncopied")
    highest_order = settle(block_counts.groupBy("language", "gram").agg(*aggs))
    levels = [
        highest_order.withColumns({"count": F.col("uncopied"), "n": F.lit(order)})
    ]
    for n in reversed(range(1, order)):
        by_suffix = levels[-1].groupBy(
            "language", (F.col("gram") % 256**n).alias("gram")
        )
        level = by_suffix.agg(*aggs, F.count("*").alias("count"))
        is_text_start = F.shiftright("gram", 8 * (n - 1)) == ord(START)
        adjusted_count = F.when(is_text_start, F.col("uncopied")).otherwise(
            F.col("count")
        )
        levels.append(level.withColumns({"count": adjusted_count, "n": F.lit(n)}))
    return settle(reduce(DataFrame.unionByName, levels))


def _apply_discounts(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability as ``own``, and the ``backoff`` mass of its ``context``."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    discounts_by_order = ngrams.groupBy("language", "n").agg(
        F.array(*discounts).alias("discounts")
    )

    # A context has at most 256 continuations, which bounds the size of each window partition.
    context_window = Window.partitionBy("language", "n", "context")
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    context_total = F.sum("count").over(context_window)
    estimates = {
        "own": (F.col("count") - discount) / context_total,
        "backoff": F.sum(discount).over(context_window) / context_total,
        "context_seen": F.sum("seen").over(context_window),
        "first_of_context": F.col("gram") == F.min("gram").over(context_window),
    }
    joined = join_lookup(
        ngrams, discounts_by_order, ["language", "n"], "inner", spread_by=["gram"]
    )
    return settle(
        joined.withColumn("context", F.shiftright("gram", 8))
        .withColumns(estimates)
        .drop("discounts")
    )
