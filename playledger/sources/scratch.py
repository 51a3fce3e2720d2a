"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this setting, shuffle files remain until the JVM garbage-collects the query plan.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[..., DataFrame]

_conf_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    This truncates the lineage, so the inputs can be overwritten while the result is in use.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_in_turn(*parts: DataFrame, label: str = "parts") -> DataFrame:
    """Materialize the union of ``parts``, writing them sequentially to limit disk usage.

    Each part is compressed with zstd, and its shuffle files are deleted before the next starts.
    """
    return _write_sequentially(parts, new_scratch_path(parts[0].sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize_in_turn`` whose results are valid until the block exits.

    Results are written to a new scratch directory, and only that directory is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield lambda *parts: _write_sequentially(
            parts, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the block exits. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each query in the block. A lock serializes concurrent callers."""
    with _conf_lock:
        previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def _write_sequentially(parts: Sequence[DataFrame], output_dir: str) -> DataFrame:
    spark = parts[0].sparkSession
    for part in parts:
        with releasing_shuffles(spark):
            part.write.parquet(output_dir, mode="append", compression="zstd")
    return spark.read.schema(parts[0].schema).parquet(output_dir)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-"))
    return sc.getCheckpointDir()
