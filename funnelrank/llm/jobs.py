"""Jobs that run each corpus operator on the tables in a data directory and return one compact row per result.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.functions.numbers import floor_div
from funnelrank.llm.blocks import text_bytes
from funnelrank.llm.context_mixing import train_mixer
from funnelrank.llm.decontamination import find_contamination
from funnelrank.llm.frames import DOCUMENT_KEY
from funnelrank.llm.minhash import MinHash, near_duplicate_groups
from funnelrank.llm.packing import PackingSettings, pack_documents
from funnelrank.llm.quality import assess_quality
from funnelrank.llm.repeats import MIN_PASSAGE_WORDS, cut_repeats
from funnelrank.llm.shuffle import shuffle_into_shards
from funnelrank.llm.toxicity import score_toxicity, train_toxicity_model
from funnelrank.llm.training_order import read_index, read_records, write_corpus
from funnelrank.llm.unigram import unigram_scores
from funnelrank.llm.urls import (
    ALLOW,
    BLOCK,
    find_hosts_by_keyword,
    classify_urls,
    build_rule_table,
)

# (verdict, host, path) rules that take precedence over the blocklist.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold`` (false for null). Uses CRC-32 so any system can reproduce the split."""
    return (F.crc32(text_bytes(F.col("doc_id").cast("string"))) % n_folds).eqNullSafe(
        fold
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more, and report each document's bytes removed and a digest of the remainder.

    Repeated passages of more than fifty words are also counted, including those with too few bytes to be removed.
    """
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_words = F.aggregate(
        "repeated_passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cut_repeats(documents, passage_words=MIN_PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
        F.size("repeated_passages").cast("long").alias("n_repeated_passages"),
    )


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model and a unigram baseline, both trained with 10% held out."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 10)
    train_documents = documents.filter(~held_out)
    model = train_mixer(train_documents)
    texts = model.with_rare_counts(documents.select("doc_id", "text")).select(
        "document.doc_id", "text", "rare_counts"
    )
    passthrough_cols = [
        "doc_id",
        held_out.alias("held_out"),
        model.scores(spark).alias("mixed"),
    ]
    return (
        unigram_scores(texts, train_documents, carry=passthrough_cols)
        .select("*", "mixed.*")
        .drop("mixed", "bits")
    )


def deobfuscated_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a classifier trained with a third of the labels held out."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of word bigrams, marking the first of each as kept."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=2)
    ).drop(*DOCUMENT_KEY)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and flag documents that pass the base rules and their language's perplexity range."""
    return assess_quality(read_corpus_table(spark, data_dir)).drop(*DOCUMENT_KEY)


def shuffled_shards(
    spark: SparkSession, data_dir: str, *, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts, and list the contents of the written shards.

    ``law`` names the balancing strategy. ``grown_shard`` is null because changing the shard count reassigns rows.
    """
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir), output, shards=16, seed=seed
    )
    text = F.coalesce(text_bytes(), F.lit(b""))
    return sharded.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: tuple[tuple[str, ...], ...] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to keywords in its hostname."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, build_rule_table(spark, rules), find_hosts_by_keyword(pages)
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    matches = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into windows of 256, 512 and 1024 tokens, and list every piece with a checksum of its ids."""
    return explode_pieces(
        pack_documents(
            read_corpus_table(spark, data_dir), tokenizer_file=tokenizer_file
        )
    ).drop("ids")


def explode_pieces(
    sequences: DataFrame, id_bytes: int = PackingSettings.id_bytes
) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32."""
    byte_offset, byte_length = (
        (F.col(name) * id_bytes).cast("int") for name in ("offset", "length")
    )
    ids = F.substring("ids", byte_offset + 1, byte_length)
    source_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
    ]
    position_cols = ["sequence_id", "offset", "window", "step", "rank"]
    return sequences.select("*", F.inline("pieces")).select(
        *source_cols, *position_cols, ids.alias("ids")
    )


def training_order_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as binary shards in training order, and list every slot with the checksum of its record."""
    order = write_corpus(
        read_corpus_table(spark, data_dir),
        output,
        key=key,
        tokenizer_file=tokenizer_file,
    )
    checksums = read_records(spark, order).select(
        "slot", F.crc32("ids").alias("record_crc32")
    )
    slot, layout = F.col("slot"), order.format
    # Force a sort-merge join: Spark would estimate the records' size from their few shard numbers and broadcast them.
    return (
        checksums.hint("merge")
        .join(read_index(spark, order), "slot")
        .select(
            "slot",
            floor_div(slot, layout.records_per_shard).alias("shard"),
            (slot % layout.records_per_shard * layout.stride).alias("byte_offset"),
            "sequence_number",
            "n_tokens",
            "record_crc32",
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
