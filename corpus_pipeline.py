"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of name.
All columns are nullable, text is never truncated for processing, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelrank.llm.decontamination import drop_contaminated
from funnelrank.llm.jobs import explode_pieces, read_corpus_table
from funnelrank.llm.minhash import MinHash, drop_near_duplicates
from funnelrank.llm.packing import pack_documents
from funnelrank.llm.quality import drop_low_quality
from funnelrank.llm.repeats import remove_repeats
from funnelrank.session import new_temp_path

# Low enough to catch a 50-word passage even when the words are short.
MIN_DUPLICATE_PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their language's perplexity range.

    Null or empty text counts as too short. Null ``lang`` has its own range. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked transitively by 80% overlap of five-word shingles.

    The document with the smallest id (nulls last) is kept exactly once, even if its row is duplicated. Documents
    with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long duplicate passages and drop documents with no remaining content.

    Text below the minimum passage length, including null or empty text, is unchanged. If a row with longer text is
    duplicated, every copy is dropped.
    """
    return remove_repeats(docs, MIN_DUPLICATE_PASSAGE_BYTES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word n-gram from a benchmark item, or a shorter item in full.

    Documents with null or empty text are kept, and null or empty benchmark items never match. Duplicate rows are
    all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` and sequence position.

    Null or empty text yields one piece containing only the end token. Duplicate rows are packed once per occurrence.
    """
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, storing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir)
    checkpoint_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{name}", compression="zstd")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
