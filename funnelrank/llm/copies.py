"""Detect exact and near-duplicate texts within each language so corpus statistics can count each group once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelrank.llm.frames import settle
from funnelrank.llm.minhash import MinHash, near_duplicate_groups
from funnelrank.operators.joins import join_lookup

# An edit changes fewer bigrams than longer shingles, so bigrams also catch more heavily edited duplicates.
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=2)

TEXT_KEY = ["language", "text_hash"]


def text_key() -> list[Column]:
    """Return the ``TEXT_KEY`` columns, which are never null and are equal for exact duplicates in the same ``lang``."""
    return [F.xxhash64("lang").alias("language"), F.xxhash64("text").alias("text_hash")]


def find_duplicates(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with one row per ``TEXT_KEY`` in a group of exact or near duplicates.

    ``original`` is the hash of the group's canonical text: the one with the smallest ID, nulls last. ``share`` is a
    row weight. Rows with the canonical text have equal weights that sum to one, and all other rows have weight zero.
    """
    # doc_id may be null or duplicated, so a composite key is needed to identify a group.
    composite_id = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", *text_key()
    ).alias("doc_id")
    components = near_duplicate_groups(
        documents.select(composite_id, "text"), NEAR_DUPLICATE_MINHASH
    )
    distinct_texts = components.groupBy(
        "doc_id.language",
        "doc_id.text_hash",
        F.col("component_id.text_hash").alias("group"),
    )
    distinct_texts = settle(
        distinct_texts.agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    )
    canonical_hash = F.min("first")["text_hash"].alias("original")
    duplicate_groups = (
        distinct_texts.groupBy("language", "group")
        .agg(canonical_hash, F.sum("rows").alias("members"))
        .filter("members > 1")
    )
    members = join_lookup(
        distinct_texts,
        duplicate_groups,
        ["language", "group"],
        "inner",
        spread_by=["text_hash"],
    )
    weight = F.when(
        F.col("text_hash") == F.col("original"), 1 / F.col("rows")
    ).otherwise(0.0)
    return settle(members.select(*TEXT_KEY, "original", weight.alias("share")))


def annotate_duplicates(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``original`` and ``share`` columns to a DataFrame with ``doc_id`` and the ``TEXT_KEY`` columns.

    A text with no duplicates gets its own hash as ``original`` and a ``share`` of one.
    """
    joined = join_lookup(df, duplicates, TEXT_KEY, spread_by=["doc_id"])
    return joined.withColumns(
        {
            "original": F.coalesce("original", "text_hash"),
            "share": F.coalesce("share", F.lit(1)),
        }
    )
