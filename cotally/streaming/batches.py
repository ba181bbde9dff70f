"""Counts by arrival day, and an incremental merge of new days into a stored table.

The stored counts table is a folder of versions ``v=<k>`` plus a ledger of
merged batch ids (``_ledger``).  A merge writes the next version as the old
totals plus the counts of all batches that are not in the ledger yet, and then
records them there; batches already recorded are skipped, so rerunning a merge
changes nothing.  Readers use the newest version named in the ledger, so a
merge that dies before its ledger entry is invisible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.functions.text import word_terms
from cotally.operators import terms as T
from cotally.plans import corpus
from cotally.session import scratch_path
from cotally.sources.lines import table_exists

_DAY_MICROS = 86_400 * 1_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS)).cast("int"))


def daily_word_count(spark: SparkSession, root: str) -> DataFrame:
    """``day, term, n``: occurrences per UTC day of arrival (words dialect)."""
    lines = corpus.corpus_lines(spark, root).select("line_id", "line", utc_day("arrived_at").alias("day"))
    words = lines.select("day", F.explode(word_terms("line")).alias("term"))
    return words.groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))


DAILY_WORD_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT line_id, line, (arrived_at AT TIME ZONE 'UTC')::DATE AS day FROM text_lines),
w AS (SELECT day, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM lines)
SELECT day, term, count(*)::BIGINT AS n FROM w GROUP BY day, term
"""


def _ledger(table: str) -> str:
    return f"{table.rstrip('/')}/_ledger"


def merged_batches(spark: SparkSession, table: str) -> DataFrame:
    """``batch_id, version`` of every batch merged into ``table``."""
    if not table_exists(spark, _ledger(table)):
        return spark.createDataFrame([], "batch_id string, version int")
    return spark.read.parquet(_ledger(table))


def _committed(spark: SparkSession, table: str) -> dict[str, int]:
    """Merged batch id to its version.  The ledger holds one row per merged
    batch (one per day of data), so it is small enough to read whole."""
    return {r["batch_id"]: r["version"] for r in merged_batches(spark, table).collect()}


def _version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version}"


def read_stored_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of the stored counts: ``term, n``."""
    versions = _committed(spark, table).values()
    if not versions:
        return spark.createDataFrame([], "term string, n long")
    return spark.read.parquet(_version_path(table, max(versions)))


def merge_word_counts(spark: SparkSession, lines: DataFrame, table: str) -> list[str]:
    """Add the word counts of all batches of ``lines`` that ``table`` does not hold yet.

    ``lines`` has ``batch_id`` and ``line``, one row per distinct line.  However many
    batches are pending, the table is rewritten once: old totals plus new counts, summed
    by term.  The new version becomes visible with its ledger entries, so a merge that dies
    half way is simply redone.  Returns the batches merged now.
    """
    committed = _committed(spark, table)
    named = lines.select("batch_id").distinct().collect()
    pending = sorted(row["batch_id"] for row in named if row["batch_id"] not in committed)
    if not pending:
        return []
    latest = max(committed.values(), default=0)
    merged = T.word_count(lines.where(F.col("batch_id").isin(pending)), "words", min_count=1)
    if latest:
        old = spark.read.parquet(_version_path(table, latest))
        merged = old.unionByName(merged).groupBy("term").agg(F.sum("n").alias("n"))
    merged.write.mode("overwrite").parquet(_version_path(table, latest + 1))
    entries = spark.createDataFrame([(b, latest + 1) for b in pending], "batch_id string, version int")
    entries.coalesce(1).write.mode("append").parquet(_ledger(table))
    return pending


def incremental_word_count_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the days of the corpus that ``table`` does not hold yet; return all its counts.

    A batch is one UTC day of arrival, so the ledger has one row per day.  Without
    ``table`` the counts start empty in a folder that lasts as long as the process.
    """
    table = table or scratch_path(spark, "word-count-merge")
    lines = corpus.corpus_lines(spark, root)
    merge_word_counts(spark, lines.select(utc_day("arrived_at").cast("string").alias("batch_id"), "line"), table)
    return read_stored_counts(spark, table)


INCREMENTAL_WORD_COUNT_MERGE_SQL = """
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
w AS (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM lines)
SELECT term, count(*)::BIGINT AS n FROM w GROUP BY term
"""
