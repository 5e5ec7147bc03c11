"""Shared DataFrame helpers for the corpus operators: join keys, struct expansion and intermediate results."""

import pickle
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelrank.session import materialize, session_setting
from funnelrank.sources.files import scratch_folder

# Unlike ``doc_id``, this composite key is never null, and rows share it only if both id and text match.
DOCUMENT_KEY = ["id_hash", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_columns: Sequence[str] = ("doc_id",)) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns used to join narrow results back to their documents."""
    return [
        F.xxhash64(*id_columns).alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_results(
    documents: DataFrame,
    results: DataFrame,
    how: str = "left",
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join ``results`` (one row per ``DOCUMENT_KEY``) to the documents, nesting their columns in ``document``."""
    keyed_documents = documents.select(
        F.struct("*").alias("document"), *row_key(id_columns)
    )
    return keyed_documents.join(results, DOCUMENT_KEY, how)


def expand_struct(rows: DataFrame, struct: Column, keep: str = "*") -> DataFrame:
    """Select the ``keep`` columns followed by the fields of ``struct``, which replace columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct = rows.select(keep, struct.alias(temp_col))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared folder and immediately clean up the upstream shuffle files."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows = rows.select("*")
    return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with ``settle`` and compute the named aggregates over all rows in the same pass."""
    observation = Observation()
    checkpointed = settle(
        rows.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    return checkpointed, observation.get


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary Parquet table in the shared folder, deleted when the context exits.

    For large inputs this is smaller and faster to read than a checkpoint. Any DataFrame derived from the table must
    be checkpointed or written before the context exits.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.parquet(folder, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(folder)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its class definitions, which a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
