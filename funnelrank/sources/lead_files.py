"""Readers for scored leads delivered as JSON.

Spark's JSON reader coerces values, so an ID sent as a number would be accepted with its leading zeros lost. Each
element is therefore parsed as a variant, and each schema field is extracted only if it has the expected JSON type.
"""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from funnelrank.session import materialize, session_setting
from funnelrank.sources import files
from funnelrank.sources.schemas import DOUBLE, LEAD_SCHEMA, LONG, STRING
from funnelrank.sources.tables import read_table

# Variant types accepted for each target type. Integer literals beyond 64 bits parse as decimals.
_ACCEPTED_VARIANT_TYPES = {
    STRING: ("STRING",),
    LONG: ("BIGINT",),
    DOUBLE: ("BIGINT", "DECIMAL", "DOUBLE"),
}

_PAIR_SCHEMA = "array<array<variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_lead_files(
    spark: SparkSession, data_dir: str, *, lines: bool = False
) -> DataFrame:
    """Read the lead files in ``<data_dir>/lead_files/``, or the ``lead_files`` table if that folder does not exist.

    With ``lines``, each non-blank line of the folder's ``*.jsonl`` files is added as its own array, with its file name.
    """
    folder = f"{data_dir}/lead_files"
    if not files.exists(spark, folder):
        return read_table(spark, data_dir, "lead_files")
    json_df = read_lead_folder(spark, folder)
    if not lines:
        return json_df
    jsonl_df = spark.read.text(folder, pathGlobFilter="*.jsonl").filter(
        F.col("value").rlike(r"\S")
    )
    return json_df.union(
        jsonl_df.select(
            _decode_file_name("_metadata.file_name"),
            F.concat(F.lit("["), "value", F.lit("]")),
        )
    )


def read_lead_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.json`` files as rows of ``file_name`` and ``content``."""
    raw_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    contents = raw_df.select("_metadata.file_name", "value")
    # Zero-byte files produce no rows, so detect them by comparing against the file listing.
    all_files = spark.createDataFrame(
        [(path.rpartition("/")[2],) for path in raw_df.inputFiles()], "file_name string"
    )
    empty_files = all_files.subtract(contents.select("file_name")).select(
        "file_name", F.lit("")
    )
    return contents.union(empty_files).select(
        _decode_file_name("file_name"), F.col("value").alias("content")
    )


def _decode_file_name(column: str) -> Column:
    """Decode a percent-encoded file name, preserving literal plus signs."""
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B"))).alias("file_name")


def read_lead_lines(
    spark: SparkSession, path: str, schema: StructType = LEAD_SCHEMA
) -> DataFrame:
    """Read leads from JSON Lines, which, unlike a single large array, can be split across tasks.

    The read fails if a line is malformed or has duplicate keys.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    elements = lines.select(F.parse_json("value").alias("element"))
    return elements.select(
        [extract_lead_field(F.col("element"), field) for field in schema]
    )


def parse_lead_files(lead_files: DataFrame) -> DataFrame:
    """Parse each file once, materializing its ``elements`` or its parse error in ``problem``."""
    with _allow_duplicate_json_keys(lead_files.sparkSession):
        return materialize(_parse_json_content(lead_files))


def store_typed_leads(lead_files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file once, materializing one typed row per element or one row with the parse error in ``problem``."""
    with _allow_duplicate_json_keys(lead_files.sparkSession):
        # The outer explode keeps a row for each invalid file. Rows it emits for empty arrays are filtered out below.
        elements = _parse_json_content(lead_files).select(
            "*", F.posexplode_outer("elements").alias("index", "element")
        )
        typed_df = materialize(elements.select(*_typed_lead_columns(schema), "problem"))
    return typed_df.filter(
        F.col("problem").isNotNull() | F.col("element_number").isNotNull()
    )


def _allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow duplicate JSON keys. Must stay active from query planning until the last parse task ends."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def _parse_json_content(lead_files: DataFrame) -> DataFrame:
    # The parser stops after the first JSON value. To detect trailing text, parse the content as the first
    # item of a pair whose second item is a random sentinel that the input cannot predict.
    sentinel = uuid.uuid4().hex
    content, pair = F.col("content"), F.col("pair")
    no_content_error = F.when(content.isNull(), "missing").when(
        ~content.rlike(r"\S"), "blank"
    )
    paired_df = lead_files.select(
        "file_name",
        no_content_error.when(~content.rlike(r"\A\s*\["), "not_an_array").alias(
            "problem"
        ),
        F.from_json(
            F.concat(F.lit("["), content, F.lit(f',["{sentinel}"]]')),
            _PAIR_SCHEMA,
            _STRICT_JSON_OPTIONS,
        ).alias("pair"),
    )
    is_well_formed = F.get(F.get(pair, 1), 0).try_cast("string").eqNullSafe(sentinel)
    return paired_df.select(
        "file_name",
        F.coalesce("problem", F.when(~is_well_formed, "malformed_json")).alias(
            "problem"
        ),
        F.when(is_well_formed, F.get(pair, 0)).alias("elements"),
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``reason`` of each file that failed to parse."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        "file_name", F.col("problem").alias("reason")
    )


def explode_leads(parsed_df: DataFrame, schema: StructType = LEAD_SCHEMA) -> DataFrame:
    """Explode successfully parsed files into one typed row per element, numbered from 1 within each file."""
    valid_df = parsed_df.filter(F.col("problem").isNull())
    return valid_df.select(
        "*", F.posexplode("elements").alias("index", "element")
    ).select(_typed_lead_columns(schema))


def _typed_lead_columns(schema: StructType) -> list[Column]:
    element_number = (F.col("index") + 1).cast("long").alias("element_number")
    return [
        F.col("file_name"),
        element_number,
        *[extract_lead_field(F.col("element"), field) for field in schema],
    ]


def extract_lead_field(element: Column, field: StructField) -> Column:
    """Extract a schema field from a JSON element, returning null if it is missing or has the wrong JSON type."""
    value = F.try_variant_get(element, f"$.{field.name}", "variant")
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    typed_value = F.when(
        variant_type.isin(*_ACCEPTED_VARIANT_TYPES[field.dataType]),
        value.try_cast(field.dataType),
    )
    return typed_value.alias(field.name.lower())
