"""Read and write the offline conversion CSV files that ad platforms import."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelrank.sources import files
from funnelrank.sources.outputs import OutputFolder, create_overwrite_writer

# Maps conversion columns to their CSV headers, in file order.
CSV_HEADERS = {
    "click_id": "Google Click ID",
    "conversion_name": "Conversion Name",
    "conversion_time": "Conversion Time",
    "conversion_value": "Conversion Value",
    "conversion_currency": "Conversion Currency",
}
CONVERSION_COLUMNS = tuple(CSV_HEADERS)

# RFC 4180 with LF line endings. Spark's defaults would trim fields and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so the files are not splittable. Keep each one small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000


def write_upload_csv(
    conversions: DataFrame, output: OutputFolder, name: str, by: Sequence[str] = ()
) -> None:
    """Write conversions as CSV part files, each with a header, partitioned by the ``by`` columns.

    Empty, unpartitioned input produces a single header-only file.
    """
    renamed_df = conversions.select(
        *[F.col(column).alias(header) for column, header in CSV_HEADERS.items()], *by
    )
    # Disable the comment character, since the writer would quote a line that starts with it.
    writer = create_overwrite_writer(renamed_df).options(
        **_CSV_OPTIONS, comment="\0", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.partitionBy(*by).csv(output.path(name))


def write_header_only(output: OutputFolder, name: str) -> None:
    """Write a header-only upload file for a group that requires a file but has no conversions."""
    files.write_text(
        output.spark,
        f"{output.path(name)}/part-00000.csv",
        ",".join(CSV_HEADERS.values()) + "\n",
    )


def read_upload_csv(
    output: OutputFolder, *names: str, by: StructType = StructType()
) -> DataFrame:
    """Read upload files, mapping headers back to conversion column names. ``by`` is the partition schema."""
    schema = StructType.fromDDL(
        ", ".join(f"`{header}` string" for header in CSV_HEADERS.values())
    )
    reader = output.spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    df = reader.load(
        [output.path(name) for name in names],
        format="csv",
        schema=StructType([*schema, *by]),
    )
    return df.select(
        *by.names,
        *[
            F.coalesce(header, F.lit("")).alias(name)
            for name, header in CSV_HEADERS.items()
        ],
    )
