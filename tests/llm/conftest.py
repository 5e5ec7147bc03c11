"""Edge-case and empty table fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return Parquet-backed edge-case documents with extra columns that test for name collisions."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return an empty Parquet-backed documents DataFrame."""
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    make_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
