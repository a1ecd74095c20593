"""Spark session utilities: configuration, checkpointing and concurrent job execution."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 16

# Settings the jobs rely on. Each is applied only if the cluster has not already set it.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if a later aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Snappy cannot compress hex keys or IDs, which make up most of what a load writes.
    "spark.sql.parquet.compression.codec": "zstd",
    # Lets a task write a year of monthly partitions without first sorting its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

_shared_folder_lock = threading.Lock()
_materialised_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Start a session for the jobs. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            # A load plans and compiles hundreds of queries; these four settings cut that overhead.
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: dict[str, str] = DEFAULT_SETTINGS
) -> None:
    """Set each of ``defaults`` that the session has no explicit value for."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.conf.get("spark.master")) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive execution coalesces small partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which every executor must be able to access.

    Only a local session may leave it unset. It then gets a temporary directory, which is removed
    when the process exits.
    """
    with _shared_folder_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(temp_dir)
        return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, truncating its lineage.

    The result survives executor loss and lasts as long as the application. Parquet also gives
    downstream steps column pruning and accurate size statistics for choosing join strategies.
    """
    path = new_scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    files.remove_scratch_dir_at_exit(df.sparkSession, path)
    materialised_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialised_dirs[materialised_df] = path
    return materialised_df


def release_materialised(df: DataFrame) -> None:
    """Delete the files of a :func:`materialise` result early. Call only once no plan reads it."""
    files.remove_scratch_dir(df.sparkSession, _materialised_dirs.pop(df))


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs share the cluster.

    Calls start in input order, so a call may safely wait for an earlier one.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
