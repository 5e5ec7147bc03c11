"""SparkSession setup, plus checkpointing, concurrency and configuration helpers."""

import logging
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from funnelrank.config import require

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Grouping or sorting this many narrow rows uses about 100 MB of memory per task.
SHUFFLED_ROWS_PER_TASK = 400_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single scoring job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression nearly doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTING_LOCK = threading.RLock()


def build_session(
    app_name: str = "funnelrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    is_local = sc.master == "local" or sc.master.startswith("local[")
    if configured_dir is None and current_dir is None:
        require(
            is_local,
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share",
        )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelrank-"))
    elif configured_dir is not None and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
        if not is_local and sc.getCheckpointDir().startswith("file:"):
            logger.warning(
                "%s is a local path, which must be the same mount on every machine",
                CHECKPOINT_DIR_CONFIG_KEY,
            )
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the named aggregates as observed metrics in the same pass.

    The metrics are collected in the job's final stage, where Spark counts each partition once regardless of retries.
    """
    observation = Observation()
    checkpointed = materialize(
        rows.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    return checkpointed, observation.get


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return spark.range(1).select(F.inline(F.lit(None).cast(ArrayType(schema)))).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting, holding a lock so that threads cannot undo each other's overrides."""
    with _SETTING_LOCK:
        previous = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to average at most ``rows_per_task`` rows each and use every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily set the number of shuffle partitions from the row count, unless all ``rows`` fit in one task.

    AQE coalescing is disabled because it uses compressed size, a poor predictor of aggregation memory. Unlike
    ``repartition``, changing the setting preserves map-side partial aggregation of skewed keys. The override also
    affects other queries running concurrently in the session.
    """
    if rows <= SHUFFLED_ROWS_PER_TASK:
        yield
        return
    with (
        session_setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(task_count(spark, rows, SHUFFLED_ROWS_PER_TASK)),
        ),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
