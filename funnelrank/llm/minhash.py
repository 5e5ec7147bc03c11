"""Near-duplicate detection with b-bit MinHash (Li and König 2010).

1. Compute each document's MinHash values under many permutations. Hash them into LSH bands, and pack only their
   lowest bits into a compact signature. Documents with identical shingle sets are collapsed into one node.
2. Documents that share a band are candidates. Estimate their similarity from the differences between their
   signatures, and cluster those that could reach the threshold.
3. Fetch full shingle sets only for members of these clusters, and verify every link by exact Jaccard similarity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
)
from funnelrank.llm.blocks import TextBlock, map_texts, window_hashes
from funnelrank.llm.frames import (
    DOCUMENT_KEY,
    join_results,
    row_key,
    settle,
    materialize_with_metrics,
)
from funnelrank.llm.linking import TILE_BYTES, find_components_within_groups
from funnelrank.operators.joins import join_lookup

# A pair is discarded only if its estimated similarity is this many standard errors below the threshold.
SCREEN_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``shingle_words``-word shingle sets have Jaccard similarity of at least ``min_percent``.

    Signatures keep ``bits`` bits for each of the ``permutations``, and each LSH band covers ``band_rows`` permutations.
    With the defaults, the false negative rate for a pair exactly at the threshold is about three in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 4

    def shingles(self, block: TextBlock) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms one shingle."""
        block = block.lower()
        words = block.runs()
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = words.counts() - np.maximum(widths - 1, 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        hashes = window_hashes(
            block.hashes(words.starts, words.ends),
            shingle_starts,
            np.repeat(widths, counts),
        )
        sorted_hashes = map(np.sort, np.split(hashes, sizes_to_offsets(counts)[1:-1]))
        return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum hash under each permutation, or zeros for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[non_empty]
        minima = np.zeros((len(shingle_sets), self.permutations), np.uint64)
        for i, multiplier in enumerate(
            mix64(np.arange(self.permutations) + 1).astype(np.uint32) | 1
        ):
            minima[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        return minima

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Build signatures by packing the low bits of the minima into 64-bit words."""
        fields = (minima % 2**self.bits).reshape(len(minima), -1, 64 // self.bits)
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band's index and untruncated minima into an LSH bucket key."""
        n_bands = self.permutations // self.band_rows
        keys = mix64(np.arange(n_bands) + 1)
        for row in range(self.band_rows):
            keys = mix64(keys + minima[:, row * n_bands : (row + 1) * n_bands])
        return keys.view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of signatures, correcting for random collisions."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**step
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1)
        collision_prob = 2.0**-self.bits
        match_rate = (
            1
            - np.bitwise_count(diff_bits & np.uint64(low_bit_mask)).sum(axis=-1)
            / self.permutations
        )
        return (match_rate - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.permutations) / (
            1 - collision_prob
        )
        return threshold - SCREEN_STANDARD_ERRORS * std_error

    def sketch(self, block: TextBlock) -> tuple:
        """Return each text's shingle count, shingle set digest, signature and band keys."""
        shingle_sets = self.shingles(block)
        minima = self.minima(shingle_sets)
        row_offsets = np.arange(len(block) + 1)
        signatures = self.pack(minima)
        bands = self.band_keys(minima)
        return (
            [len(shingles) for shingles in shingle_sets],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            binary_array(row_offsets * signatures.shape[1], signatures.ravel()),
            list_array(row_offsets * bands.shape[1], bands.ravel()),
        )

    def screen(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that prefilters row pairs by the similarity estimated from their ``signature``."""
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), np.uint64
        ).reshape(len(batch), -1)
        return (
            lambda left, right: self.estimate(signatures[left], signatures[right])
            >= self.least_estimate
        )

    def confirm(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that verifies row pairs by the exact Jaccard similarity of their ``shingles``."""
        prefilter = self.screen(batch)
        sets = [
            np.frombuffer(data, np.uint64) for data in batch["shingles"].to_pylist()
        ]

        def meets_threshold(left: int, right: int) -> bool:
            combined = np.concatenate((sets[left], sets[right]))
            combined.sort()
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            return 100 * intersection_size >= self.min_percent * (
                len(combined) - intersection_size
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passed = prefilter(left, right)
            passed[passed] = list(
                map(meets_threshold, left[passed].tolist(), right[passed].tolist())
            )
            return passed

        return is_similar


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), *, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``DOCUMENT_KEY``.

    Text is split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest ``doc_id`` in the
    connected component. Exactly one row per component is ``kept``: one with that id, even if the row is duplicated.
    Null ids sort last. A text that is null or has no words has no shingles and forms a singleton component.
    """
    require(
        minhash.shingle_words >= 1 and 0 < minhash.min_percent <= 100,
        "shingle size or threshold out of range",
    )
    require(minhash.bits in (1, 2, 4, 8, 16), "bits must be a power of two up to 16")
    require(
        minhash.permutations * minhash.bits % 64 == 0,
        "a signature must fill whole 64-bit words",
    )
    require(
        1 <= minhash.band_rows <= minhash.permutations,
        "a band must fit into the permutations",
    )

    sketch = map_texts(
        minhash.sketch,
        "n_shingles long, digest binary, signature binary, bands array<long>",
        "text",
    )
    sketches = documents.select("doc_id", *row_key(), sketch.alias("sketch")).select(
        "doc_id", *DOCUMENT_KEY, "sketch.*"
    )
    sketches = settle(sketches.withColumn("serial", F.monotonically_increasing_id()))
    digest_groups = sketches.groupBy("digest").agg(
        F.min("serial").alias("node"), F.count("*").alias("copies")
    )
    nodes = join_lookup(
        sketches, digest_groups.filter("copies > 1"), ["digest"], spread_by=["serial"]
    )
    nodes = nodes.withColumn("node", F.coalesce("node", "serial"))
    unique_sets = nodes.filter("node = serial AND n_shingles > 0")

    signature_bytes = F.lit(minhash.permutations * minhash.bits // 8).alias("size")
    buckets = unique_sets.select(
        F.explode("bands").alias("group"), "node", signature_bytes
    )
    clusters = find_components_within_groups(
        buckets, unique_sets.select("node", "signature"), minhash.screen, tile_bytes
    )

    candidates = unique_sets.join(clusters, "node").select(
        *DOCUMENT_KEY, "node", F.col("root").alias("group"), "signature"
    )
    shingle_set = map_texts(
        lambda block: [[hashes.tobytes() for hashes in minhash.shingles(block)]],
        "shingles binary",
        "text",
    )
    payloads = join_lookup(
        documents.select(*row_key(), "text"),
        candidates,
        DOCUMENT_KEY,
        "inner",
        spread_by=DOCUMENT_KEY,
    )
    payloads = settle(
        payloads.select(
            "group", "node", "signature", shingle_set["shingles"].alias("shingles")
        ).distinct()
    )
    members = payloads.select("group", "node", F.length("shingles").alias("size"))
    roots = find_components_within_groups(
        members, payloads.drop("group"), minhash.confirm, tile_bytes
    )

    labelled = join_lookup(
        nodes.drop("digest", "signature", "bands"),
        roots,
        ["node"],
        spread_by=["serial"],
    )
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    canonical = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "serial")
    ).alias("leader")
    canonical_docs = (
        labelled.groupBy("root")
        .agg(canonical, F.count("*").alias("members"))
        .filter("members > 1")
    )
    return join_lookup(labelled, canonical_docs, ["root"], spread_by=["serial"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("leader.serial", "serial") == F.col("serial")).alias("kept"),
        *DOCUMENT_KEY,
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as kept, with their columns unchanged."""
    by_key = near_duplicate_groups(documents, minhash).groupBy(*DOCUMENT_KEY)
    duplicate_keys, metrics = materialize_with_metrics(
        by_key.agg(
            F.every("kept").alias("all_stay"), F.some("kept").alias("one_stays")
        ).filter("NOT all_stay"),
        repeated=F.count_if("one_stays"),
    )
    retained = join_results(documents, duplicate_keys, "left_anti").select("document.*")
    if not metrics["repeated"]:
        return retained
    exact_duplicates = join_results(
        documents, duplicate_keys.filter("one_stays"), "left_semi"
    )
    return retained.union(
        exact_duplicates.dropDuplicates(DOCUMENT_KEY).select("document.*")
    )
