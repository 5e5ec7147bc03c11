"""Toxicity scoring of deobfuscated documents.

``deobfuscation`` restores each text using a character model trained on the whole corpus. The classifier is a noisy-OR
over word and word-prefix features (``cues``). Any single feature can make a text toxic, so a few insults are not
diluted in a long text. A small logistic regression calibrates the evidence and its density into a probability.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.numbers import total
from funnelrank.llm.arrays import (
    distinct,
    list_array,
    sizes_to_segment_ids,
    is_run_start,
    segment_sum,
)
from funnelrank.llm.blocks import TextBlock, byte_class, flat_map_blocks, map_texts
from funnelrank.llm.deobfuscation import (
    RESTORE_BLOCK_BYTES,
    CharacterModel,
    restore_texts,
    train_character_model,
    valid_utf8_text,
)
from funnelrank.llm.frames import (
    expand_struct,
    materialize_with_metrics,
    broadcast_model,
)
from funnelrank.llm.weight_tables import Lookups, SortedHashArrays
from funnelrank.operators.joins import join_lookup

THRESHOLD = 0.7
STEM_BYTES = (4, 5, 6)

# Training set limits: labelled rows, distinct features and (row, feature) pairs.
MAX_TRAINING_ROWS = 30_000
MAX_FEATURES = 30_000
MAX_TRAINING_ENTRIES = 4_000_000

# Minimum z-score for feature selection: standard errors by which the count in toxic texts must exceed chance.
MIN_FEATURE_SIGNIFICANCE = 3.0

FOLDS = 5
EM_ROUNDS = 60
FEATURE_PRIOR_OCCURRENCES = 1.0
FEATURE_SPARSITY = 0.05
CALIBRATION_PENALTY = 0.1

_LETTERS = byte_class([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
_BACKGROUND_EVIDENCE = 0.01


class ToxicityModel(NamedTuple):
    """The deobfuscation model, feature weights and calibration coefficients."""

    characters: CharacterModel
    cues: SortedHashArrays
    calibration: np.ndarray

    def score(self, block: TextBlock) -> np.ndarray:
        """Return the probability that each text is toxic."""
        keys, tokens, offsets = _extract_features(self.characters.restore(block))
        evidence = segment_sum(self.cues.find(keys)[0].sum(axis=1)[tokens], offsets)
        return _sigmoid(
            (_calibration_inputs(evidence, np.diff(offsets)) * self.calibration).sum(
                axis=1
            )
        )


class _SparseExamples(NamedTuple):
    """Labelled texts as a sparse COO matrix: ``times[i]`` is the count of feature ``cues[i]`` in text ``rows[i]``."""

    rows: np.ndarray
    cues: np.ndarray
    times: np.ndarray
    toxic: np.ndarray

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.cues] * self.times, len(self.toxic))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train the character model on all ``documents`` and the classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a text is toxic if it or any
    duplicate has a toxic label. The classifier is fitted on the ``max_training_rows`` labelled ids with the lowest
    hashes, downsampled if they exceed ``MAX_TRAINING_ENTRIES`` (row, feature) pairs. Features come from the text only.
    Without toxic examples, no text scores above 0.5.
    """
    require(max_training_rows >= 1, "max_training_rows must be positive")
    char_model = train_character_model(documents)
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)
    texts = join_lookup(documents.select("doc_id", "text"), sample, ["doc_id"], "inner")
    restored = restore_texts(
        texts.groupBy("text").agg(F.max("toxic").alias("toxic")), char_model
    )
    labelled, counts = materialize_with_metrics(
        restored.select(F.col("restored").alias("text"), "toxic"),
        toxic=F.count_if("toxic"),
        texts=F.count("*"),
    )
    keys = _select_features(labelled, (counts["toxic"] + 1) / (counts["texts"] + 2))
    examples, word_counts, folds = _collect_examples(labelled, keys)

    # Calibrate on out-of-fold evidence, so each text is scored by weights fitted without it.
    evidence = np.zeros(len(word_counts))
    for fold in range(FOLDS):
        evidence += (folds == fold) * examples.evidence(
            _fit_noisy_or(examples, folds != fold, len(keys))
        )
    weights = _fit_noisy_or(examples, np.ones(len(word_counts), bool), len(keys))
    calibration = _fit_logistic(
        _calibration_inputs(evidence, word_counts), examples.toxic
    )
    return ToxicityModel(
        char_model,
        SortedHashArrays.of(keys[weights > 0], weights[weights > 0]),
        calibration,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a document-level ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    A null or empty text has no features and scores like the shortest non-toxic text. Identical texts score the same.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def predict(block: TextBlock) -> tuple:
        scores = model_broadcast.value.score(block)
        return scores, (scores >= threshold).astype(np.int32)

    schema = "score double, predicted int"
    return expand_struct(
        documents,
        map_texts(predict, schema, valid_utf8_text(), block_bytes=RESTORE_BLOCK_BYTES),
    )


def _extract_features(block: TextBlock) -> Lookups:
    """Hash each word and its stems into feature keys. Stems longer than the word get the placeholder key 0."""
    starts, ends, offsets = block.runs(_LETTERS)
    word_hashes, tokens = distinct(block.hashes(starts, ends))
    representatives = np.empty(len(word_hashes), np.int64)
    representatives[tokens] = np.arange(len(tokens))
    starts, ends = starts[representatives], ends[representatives]
    stems = [
        ~block.hashes(starts, np.minimum(starts + size, ends)) * (ends - starts >= size)
        for size in STEM_BYTES
    ]
    return Lookups(
        np.stack([word_hashes, *stems], axis=1).view(np.int64), tokens, offsets
    )


def _count_text_feature_pairs(
    feature_ids: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (text, feature) pair. ``feature_ids`` holds each word's features, with -1 for none."""
    pairs = np.sort(
        (sizes_to_segment_ids(np.diff(offsets))[:, None] << 32 | feature_ids[tokens])[
            feature_ids[tokens] >= 0
        ]
    )
    run_starts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] % 2**32,
        np.diff(run_starts, append=len(pairs)),
    )


def _select_features(labelled: DataFrame, toxic_rate: float) -> np.ndarray:
    """Return the sorted keys of the features most significantly associated with toxic texts."""

    def count_features(block: TextBlock, toxic: pa.Array) -> tuple:
        keys, tokens, offsets = _extract_features(block)
        vocab, inverse = distinct(keys.ravel())
        rows, features, _ = _count_text_feature_pairs(
            np.where(keys != 0, inverse.reshape(keys.shape), -1), tokens, offsets
        )
        toxic_features = features[toxic.to_numpy(zero_copy_only=False)[rows]]
        return (
            vocab,
            np.bincount(features, minlength=len(vocab)),
            np.bincount(toxic_features, minlength=len(vocab)),
        )

    counts = flat_map_blocks(
        labelled, count_features, "key long, texts long, toxic long", "toxic"
    )
    totals = (
        counts.groupBy("key")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter("toxic > 1")
    )
    expected = F.col("texts") * toxic_rate
    z_score = F.try_divide(
        F.col("toxic") - expected, F.sqrt(expected * (1 - toxic_rate))
    )
    top_features = (
        totals.filter(z_score >= MIN_FEATURE_SIGNIFICANCE)
        .orderBy(z_score.desc(), "key")
        .limit(MAX_FEATURES)
    )
    return np.sort(top_features.toArrow()["key"].to_numpy())


def _collect_examples(
    labelled: DataFrame, feature_keys: np.ndarray
) -> tuple[_SparseExamples, np.ndarray, np.ndarray]:
    """Collect the labelled texts as a sparse feature matrix, with each text's word count and fold."""
    feature_index = SortedHashArrays.of(feature_keys, np.arange(len(feature_keys)) + 1)

    def vectorize(block: TextBlock) -> tuple:
        keys, tokens, offsets = _extract_features(block)
        text_ids, feature_ids, counts = _count_text_feature_pairs(
            feature_index.find(keys)[0] - 1, tokens, offsets
        )
        row_offsets = np.searchsorted(text_ids, np.arange(len(block) + 1))
        return (
            np.diff(offsets),
            list_array(row_offsets, feature_ids),
            list_array(row_offsets, counts),
        )

    vector_col = map_texts(
        vectorize, "words long, cues array<int>, times array<int>", "text"
    ).alias("found")
    vectorized, metrics = materialize_with_metrics(
        labelled.select(F.xxhash64("text").alias("draw"), "toxic", vector_col).select(
            "draw", "toxic", "found.*"
        ),
        entries=total(F.size("cues")),
    )
    sample_fraction = min(MAX_TRAINING_ENTRIES / max(metrics["entries"], 1), 1)
    sample = (
        vectorized.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .toArrow()
        .sort_by("draw")
    )
    hashes, toxic, word_counts, features, counts = (
        column.combine_chunks() for column in sample.columns
    )
    entries = (
        sizes_to_segment_ids(features.value_lengths().to_numpy()),
        features.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    return (
        _SparseExamples(*entries, toxic.to_numpy(zero_copy_only=False)),
        word_counts.to_numpy(),
        hashes.to_numpy() % FOLDS,
    )


def _fit_noisy_or(
    examples: _SparseExamples, train_mask: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit noisy-OR weights by expectation-maximization, with ``P(non-toxic) = exp(-evidence)``.

    Features that only co-occur with stronger ones are explained away, and their weights shrink to 0.
    """
    rows, features, counts, toxic = examples
    occurrences = (
        np.bincount(features, counts * train_mask[rows], num_features)
        + FEATURE_PRIOR_OCCURRENCES
    )
    is_positive = (train_mask & toxic)[rows]
    positives = _SparseExamples(
        rows[is_positive], features[is_positive], counts[is_positive], toxic
    )
    weights = (
        np.bincount(positives.cues, positives.times, num_features) / occurrences
    ) ** 4
    for _ in range(EM_ROUNDS):
        probs = -np.expm1(-positives.evidence(weights) - _BACKGROUND_EVIDENCE)
        expected_counts = weights * np.bincount(
            positives.cues, positives.times / probs[positives.rows], num_features
        )
        weights = np.maximum(expected_counts - FEATURE_SPARSITY, 0) / occurrences
    return weights


def _calibration_inputs(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Build the calibration design matrix: intercept, log1p of the evidence and log1p of the evidence per 100 words."""
    return np.stack(
        [
            np.ones(len(word_counts)),
            np.log1p(evidence),
            np.log1p(100 * evidence / (word_counts + 1)),
        ],
        axis=1,
    )


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(inputs.shape[1])
    penalty = CALIBRATION_PENALTY
    for _ in range(30):
        probs = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + penalty * np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - penalty * coefficients
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
