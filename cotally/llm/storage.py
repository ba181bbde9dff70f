"""Intermediate tables on the shared checkpoint folder, and the columns operators read."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.session import scratch_path

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: set[str] = set()


def corpus(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (never null) of the documents that have an id."""
    return docs.where(docs["doc_id"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def released_shuffles(spark: SparkSession):
    """Shuffle files of the queries run inside are deleted as soon as each query ends."""
    return settings(spark, {RELEASE_SHUFFLES: "true"})


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder that all executors share, and read it from there.

    This cuts the lineage: a lost executor costs its running tasks only.  The folder is
    deleted by ``discard`` or when the driver process ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _made.add(path)
    with released_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``stored`` in this process that nothing will read again."""
    for table in tables:
        _delete(table.sparkSession.sparkContext, table._stored_at)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name on shared storage, deleted when the driver process ends."""
    path = scratch_path(spark, name)
    _made.add(path)
    return path


def _delete(context: SparkContext, path: str) -> None:
    if path in _made:
        _made.remove(path)
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _delete_all() -> None:
    context = SparkContext._active_spark_context
    if context is not None and context._jsc is not None:
        for path in list(_made):
            _delete(context, path)
