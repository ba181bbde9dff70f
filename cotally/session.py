"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: list[str] = []


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries run inside are deleted as soon as each query ends."""
    before = spark.conf.get(_RELEASE, None)
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_RELEASE)
        else:
            spark.conf.set(_RELEASE, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make the configured checkpoint folder the context's checkpoint folder.

    ``fallback`` is used only when the session names no folder, as in tests.
    """
    folder = checkpoint_dir(spark) or fallback
    if folder is None:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder"
        )
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, for one run's tables.

    The folder is deleted when the driver process ends.
    """
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/cotally-{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    What follows starts from files: a lost executor costs its running tasks only, and Spark
    knows the table's size when it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    with released_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@atexit.register
def _delete_scratch() -> None:
    context = SparkContext._active_spark_context
    if context is not None and context._jsc is not None:
        for path in _made:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
