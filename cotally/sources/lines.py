"""Corpus lines: delivered line tables, plain text files and documents.

Every text job treats one line as the co-occurrence context.  Lines come from

* a delivered line table (``line_id, file_path, line_no, line, arrived_at``),
  where about one row in a hundred is a repeated delivery of the same line;
* plain text files, one row per line;
* a documents table, whose texts are split into numbered lines.

:func:`distinct_lines` removes repeated deliveries by ``line_id``.  Its output
is hash-distributed by ``line_id``, which the per-line operators downstream
reuse, so the only shuffle of raw text in a job is this one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.functions.text import split_lines

LINE_COLUMNS = ("line_id", "file_path", "line_no", "line", "arrived_at")
#: Characters of text in one task.  The terms of its lines take about 50 times as many bytes there.
TEXT_PER_TASK = 8_000_000


def distinct_lines(text_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; repeated deliveries (identical copies) count once.

    A large table is dealt to more tasks than Spark's setting for shuffles names, so that the
    memory of a task does not grow with the table.
    """
    if not text_lines.isStreaming:
        text = text_lines.select(F.sum(F.length("line"))).first()[0] or 0
        tasks = text // TEXT_PER_TASK + 1
        if tasks > int(text_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            text_lines = text_lines.repartition(tasks, "line_id")
    return text_lines.dropDuplicates(["line_id"])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file, directory or glob as one row per line.

    Lines end at LF, CR or CRLF.  Columns: ``line_id`` (a key unique within
    this scan), ``file_path`` and ``line``.  The rows are hash-distributed by
    ``line_id`` like the output of :func:`distinct_lines`.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    return df.withColumn("line_id", F.monotonically_increasing_id()).repartition(
        "line_id"
    ).select("line_id", "file_path", "line")


def split_document_lines(documents: DataFrame) -> DataFrame:
    """Split each document's text into numbered lines (the co-occurrence context).

    Lines end at LF, CRLF or a lone CR; a final line ending starts no new line;
    empty lines are kept.  ``line_no`` counts from 1.  Null texts give nothing.
    """
    return documents.where(F.col("text").isNotNull()).select(
        "doc_id",
        F.posexplode(split_lines("text", lone_cr=True)).alias("pos", "line"),
    ).select("doc_id", (F.col("pos") + 1).alias("line_no"), "line")


def document_lines(documents: DataFrame) -> DataFrame:
    """Document lines keyed like corpus lines, distributed by ``line_id``.

    ``line_id`` is the pair ``(doc_id, line_no)``, so no two lines share one however
    many there are.
    """
    lines = split_document_lines(documents)
    return lines.select(
        F.struct("doc_id", "line_no").alias("line_id"),
        F.col("doc_id").cast("string").alias("file_path"),
        "line",
    ).repartition("line_id")


@dataclass(frozen=True)
class IngestReport:
    """Outcome of one ingest run."""

    delivered: int
    added: int
    repeated_dropped: int


def ingest_text_lines(
    spark: SparkSession, deliveries: DataFrame, table: str
) -> IngestReport:
    """Merge delivered lines into the clean line table at ``table``.

    Copies of a ``line_id`` within the deliveries collapse to one row, and ids
    already in the table are not added again, so a rerun over the same input
    adds nothing.  The table is Parquet and only grows by appends; the report
    counts the delivered rows that were dropped as repeats.
    """
    delivered = deliveries.select(*LINE_COLUMNS)
    before = 0
    fresh = distinct_lines(delivered)
    if table_exists(spark, table):
        present = spark.read.parquet(table).select("line_id")
        before = present.count()
        fresh = fresh.join(present, "line_id", "left_anti")
    fresh.select(*LINE_COLUMNS).write.mode("append").parquet(table)
    n_delivered = delivered.count()
    added = spark.read.parquet(table).count() - before
    return IngestReport(
        delivered=n_delivered, added=added, repeated_dropped=n_delivered - added
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table; storage errors are not taken for a missing one."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True
