"""A word unigram model with additive smoothing, used as a baseline for other language models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.functions.numbers import total
from funnelrank.llm.arrays import distinct
from funnelrank.llm.blocks import TextBlock, flat_map_blocks
from funnelrank.llm.frames import materialize_with_metrics
from funnelrank.llm.weight_tables import MAX_BROADCAST_ENTRIES, Lookups, sum_weights

SMOOTHING_PSEUDOCOUNT = 0.1
COUNT_BLOCK_BYTES = 8 * 2**20
LOOKUP_BLOCK_BYTES = 2 * 2**20

# End-of-text token. It cannot collide with a word because words are lowercased.
_END_MARKER = b" END"


def unigram_scores(
    documents: DataFrame,
    train_docs: DataFrame,
    *,
    carry: Sequence[Column | str] = ("doc_id",),
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return the ``carry`` columns, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per document.

    Texts are ASCII-lowercased, split on ASCII whitespace and given an end token. A null or empty text has only the
    end token. Tokens are identified by 64-bit hashes. The score is the text's log10 probability with add-0.1
    smoothing over the vocabulary of ``train_docs`` plus one unknown token. If the training set is empty, the score
    is 0.
    """

    def count_tokens(block: TextBlock) -> tuple:
        keys, tokens, _ = _build_token_lookups(block)
        return keys[:, 0], np.bincount(tokens)

    block_counts = flat_map_blocks(
        train_docs, count_tokens, "key long, seen long", block_bytes=COUNT_BLOCK_BYTES
    )
    counts, stats = materialize_with_metrics(
        block_counts.groupBy("key").agg(F.sum("seen").alias("seen")),
        tokens=total("seen"),
        types=F.count("*"),
    )
    # Weights are log-probability ratios relative to the unknown token, so unknown tokens need no entry.
    weights = counts.withColumn(
        "weight", F.log10(1 + F.col("seen") / SMOOTHING_PSEUDOCOUNT)
    )
    unk_log_prob = F.log10(
        F.lit(
            SMOOTHING_PSEUDOCOUNT
            / (stats["tokens"] + SMOOTHING_PSEUDOCOUNT * (stats["types"] + 1))
        )
    )
    limits = {
        "max_broadcast_entries": max_broadcast_entries,
        "block_bytes": LOOKUP_BLOCK_BYTES,
    }
    sums = sum_weights(documents, weights, _build_token_lookups, carry=carry, **limits)
    score_columns = {
        "n_known": F.col("n_found"),
        "train_tokens": F.lit(stats["tokens"]).cast("long"),
        "base_score": F.col("total") + F.col("n_tokens") * unk_log_prob,
    }
    return sums.withColumns(score_columns).drop("n_found", "total")


def _build_token_lookups(block: TextBlock) -> Lookups:
    block = block.lower().framed(b"", _END_MARKER)
    words = block.runs()
    keys, tokens = distinct(block.hashes(words.starts, words.ends).view(np.int64))
    return Lookups(keys[:, None], tokens, words.offsets)
