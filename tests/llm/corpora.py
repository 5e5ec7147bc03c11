"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ka",
    "to",
    "mi",
    "ren",
    "sol",
    "ad",
    "ve",
    "lu",
    "or",
    "pé",
    "ni",
    "stu",
    "id",
    "ot",
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    document original page result found cut spans kept kept_bytes n_removed score predicted bits restored shard slot
    bucket draw copy copies count serial node root key id_hash text_hash _salt n_words n_hit item_ids perplexity
    language median measures host path rule verdict best window position size start
""".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang)`` rows with nulls, blanks, duplicates, unusual characters and a very long text."""
    return [
        (1, generate_text(1, 120), "en"),
        (2, None, "en"),
        (3, "", None),
        (4, " \t\n\v\f\r ", "en"),
        (None, generate_text(2, 90), "en"),
        (None, None, None),
        (5, generate_text(3, 100), "en"),
        (5, generate_text(3, 100), "en"),
        (5, generate_text(4, 70), "de"),
        (6, generate_text(3, 100), None),
        (-7, "Ünï code 漢字  😀\0 İ END E <|endoftext|>\n\n x\n x ", "zz"),
        (8, "x", "en"),
        (9, "a" * 5000, "en"),
        (2**40, generate_text(5, 200_000), "en"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang)`` rows."""
    return spark.createDataFrame(
        list(rows), "doc_id long, text string, lang string"
    ).coalesce(3)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build English document rows with sequential IDs starting at 0."""
    return [(doc_id, text, "en") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could conflict with an operator's own columns or break column resolution."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "dotted.name": F.create_map(F.lit("a"), F.lit(1))}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)
