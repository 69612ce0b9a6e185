"""Shared storage for job checkpoints and intermediate tables.

Nothing is persisted in executor memory or local disk, so losing an executor only reruns its tasks.
"""

import tempfile
import uuid
from functools import cache
from typing import Self
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskloom.session import is_local, preferring

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Shuffle files are not read again once a table is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder, which lasts as long as the
    process. A cluster must name one, because every executor has to reach it. If that is a path of
    the local file system, it is tried once and refused unless it proves to be a shared mount.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir() or ""
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        folder = _get_temp_dir().name
    if not is_local(spark):
        _require_shared_storage(spark, folder)
    if (
        not current_checkpoint_dir
        or urlparse(folder).path.strip("./") not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def checkpoint_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`checkpoint` and collect aggregate metrics in the same pass. Nulls become 0."""
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in totals.items())
    checkpointed_df = checkpoint(rows.observe(observation, *metrics))
    return checkpointed_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for one run's output."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics.
    """
    spark = rows.sparkSession
    with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchDir:
    """Context manager for a temporary directory of intermediate tables, deleted on exit.

    The job's result must not depend on these tables, so checkpoint it or store it elsewhere.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_run_dir(spark, label)
        self._n_tables = 0

    def store(self, rows: DataFrame) -> DataFrame:
        self._n_tables += 1
        return store(rows, f"{self._folder}/{self._n_tables}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, scratch_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(scratch_path, True)


@cache
def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise unless executors share ``folder``. Writes to node-local disk silently lose rows."""
    fs, probe_path = _resolve_hadoop_path(spark, f"{folder}/trial-{uuid.uuid4().hex}")
    if fs.getUri().getScheme() != "file":
        return
    n_tasks = spark.sparkContext.defaultParallelism
    try:
        n_rows_read = store(
            spark.range(n_tasks, numPartitions=n_tasks), probe_path.toString()
        ).count()
    finally:
        fs.delete(probe_path, True)
    if n_rows_read != n_tasks:
        raise RuntimeError(
            f"Executors do not share {folder}, which {CHECKPOINT_DIR_SETTING} names."
        )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)
