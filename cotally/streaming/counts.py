"""Counts kept current over arriving data with Structured Streaming.

Every stream here follows one pattern:

* the source is a file stream over a table folder (new Parquet files are new
  data); Spark's checkpoint at ``state_dir`` records which files were read,
  so a stopped query resumes from its last committed batch;
* repeated deliveries are dropped by item key; the keys seen stay in RocksDB
  state on disk and never expire, so a row counts once however late it comes;
* each micro-batch is aggregated like the batch job and written by
  ``foreachBatch`` as one *delta* partition ``batch_id=<n>``, overwriting
  only that partition; a batch replayed after a failure rewrites the same
  partition, so no count is ever applied twice;
* the current result is the sum of the latest snapshot and all deltas after it,
  thresholded once on the global total (:func:`read_counts`); sums below the
  threshold are kept until they reach it.

Deltas are folded into a snapshot now and then, so reading the current counts
takes one snapshot and a bounded number of deltas however long a stream has run.

The EXIF stream pairs dumps with tag files by a join of both streams.  Partners
may arrive in either order and any time apart, so both sides stay in the join's
state on disk.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.operators import exif as X
from cotally.operators import features as FT
from cotally.operators import terms as T
from cotally.session import scratch_path
from cotally.sinks.versions import current_table, has_version, replace_tables
from cotally.sources.images import parse_tag_files, read_descriptor_vectors
from cotally.sources.tables import read_table, table_path

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Deltas read beside a snapshot before they are folded into the next one.
MOST_DELTAS = 20
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of folder ``root``.

    The table is a folder of part files, or one or more files ``<name>*.parquet``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = files.exists(path) and files.getFileStatus(path).isDirectory()
    source, pattern = (table_path(root, name), "*.parquet") if folder else (root, f"{name}*.parquet")
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _delta_writer(counts: Callable[[DataFrame], DataFrame], table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        delta = counts(batch).withColumn("batch_id", F.lit(batch_id))
        (
            delta.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )
        if len(_open_deltas(batch.sparkSession, table)) > MOST_DELTAS:
            fold_deltas(batch.sparkSession, table)

    return write


def _snapshot(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """The latest snapshot of a delta table, and the last batch it contains (-1 for none)."""
    if not has_version(spark, f"{table}-snapshots"):
        return None, -1
    totals = current_table(spark, f"{table}-snapshots", "totals")
    return totals.drop("last_batch"), totals.first()["last_batch"]


def _open_deltas(spark: SparkSession, table: str, after: int | None = None) -> list[int]:
    """Numbers of the batches that the latest snapshot does not contain yet."""
    after = _snapshot(spark, table)[1] if after is None else after
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(table)
    storage = folder.getFileSystem(context._jsc.hadoopConfiguration())
    names = [file.getPath().getName() for file in storage.listStatus(folder)] if storage.exists(folder) else []
    found = [int(name.removeprefix("batch_id=")) for name in names if re.fullmatch(r"batch_id=\d+", name)]
    return sorted(number for number in found if number > after)


def _totals(spark: SparkSession, table: str, snapshot: DataFrame | None, batches: list[int]) -> DataFrame | None:
    """Counts of a snapshot and some deltas, summed; None if there are neither.

    A snapshot or delta alone has one row per key already.
    """
    counts = snapshot
    if batches:
        deltas = spark.read.parquet(*[f"{table}/batch_id={number}" for number in batches])
        counts = deltas if snapshot is None else snapshot.unionByName(deltas)
    if counts is None or len(batches) + (snapshot is not None) == 1:
        return counts
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def fold_deltas(spark: SparkSession, table: str) -> None:
    """Write a new snapshot that contains all deltas but the newest.

    The newest batch may still be replayed and rewrite its delta; those before it cannot,
    as a stream starts a batch only after the one before is committed.  The snapshot counts
    once it is complete, so a crash leaves the previous one and its deltas in use.
    """
    snapshot, last = _snapshot(spark, table)
    batches = _open_deltas(spark, table, last)[:-1]
    if batches:
        totals = _totals(spark, table, snapshot, batches).withColumn("last_batch", F.lit(batches[-1]))
        replace_tables(spark, f"{table}-snapshots", {"totals": totals})


def run_delta_stream(stream: DataFrame, counts: Callable[[DataFrame], DataFrame], state_dir: str, table: str) -> None:
    """Process everything available in ``stream`` into delta partitions of ``table``."""
    spark = stream.sparkSession
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ON_DISK)
    try:
        query = (
            stream.writeStream.foreachBatch(_delta_writer(counts, table))
            .option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)


def read_counts(spark: SparkSession, table: str, keys: list[str], min_count: int = 1) -> DataFrame:
    """The current totals of a delta table: ``*keys, n`` with ``n >= min_count``.

    Before any batch has produced a row the totals are empty (keys typed as strings).
    """
    snapshot, last = _snapshot(spark, table)
    totals = _totals(spark, table, snapshot, _open_deltas(spark, table, last))
    if totals is None:
        schema = ", ".join([f"{k} string" for k in keys] + ["n long"])
        return spark.createDataFrame([], schema)
    totals = totals.select(*keys, "n")
    return T.min_support(totals, min_count) if min_count > 1 else totals


def _deduplicated_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["line_id"])


def word_count_stream(lines: DataFrame, state_dir: str, table: str) -> None:
    """Keep word counts (words dialect) of a stream of corpus lines in ``table``."""
    run_delta_stream(
        _deduplicated_lines(lines),
        lambda b: T.word_count(b, "words", min_count=1),
        state_dir,
        table,
    )


def pair_count_stream(lines: DataFrame, state_dir: str, table: str) -> None:
    """Keep weighted co-occurrence pair counts of a stream of corpus lines in ``table``."""

    def counts(batch: DataFrame) -> DataFrame:
        distributed = batch.repartition("line_id")
        return T.cooccurrence_pairs(T.term_bags(distributed, "cooccurrence"), min_count=1)

    run_delta_stream(_deduplicated_lines(lines), counts, state_dir, table)


def feature_tag_count_stream(tag_files: DataFrame, vectors: DataFrame, state_dir: str, table: str) -> None:
    """Keep feature trigram and tag counts of arriving tag files against static vectors."""
    files = tag_files.dropDuplicates(["path"])
    joined = FT.join_descriptors(parse_tag_files(files, "trimmed"), vectors)
    run_delta_stream(joined, lambda b: FT.feature_tag_counts(b), state_dir, table)


def exif_tag_count_stream(dumps: DataFrame, tag_files: DataFrame, state_dir: str, table: str) -> None:
    """Keep EXIF attribute and tag counts of two streams arriving in either order."""
    joined = X.join_companion_tags(dumps.dropDuplicates(["path"]), tag_files.dropDuplicates(["path"]))
    run_delta_stream(joined, lambda b: X.exif_tag_counts(b, min_count=1), state_dir, table)


# --- jobs over a folder of tables --------------------------------------------------


def _run(spark: SparkSession, name: str, start: Callable[[str, str], None], keys: list[str], min_count: int) -> DataFrame:
    base = scratch_path(spark, name)
    table = f"{base}/counts"
    start(f"{base}/state", table)
    return read_counts(spark, table, keys, min_count)


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts (``n >= 3``) kept by a stream over ``text_lines``."""
    lines = table_stream(spark, root, "text_lines")
    return _run(
        spark, "word-count", lambda s, t: word_count_stream(lines, s, t), ["term"], T.DEFAULT_MIN_COUNT
    )


def streaming_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts (``n >= 3``) kept by a stream over ``text_lines``."""
    lines = table_stream(spark, root, "text_lines")
    return _run(
        spark,
        "pair-count",
        lambda s, t: pair_count_stream(lines, s, t),
        ["term_a", "term_b"],
        T.DEFAULT_MIN_COUNT,
    )


def streaming_feature_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feature trigram and tag counts kept by a stream over ``tag_files``."""
    files = table_stream(spark, root, "tag_files")
    vectors = read_descriptor_vectors(read_table(spark, root, "descriptor_lines"))
    return _run(
        spark,
        "feature-tag-count",
        lambda s, t: feature_tag_count_stream(files, vectors, s, t),
        ["ngram", "tag"],
        1,
    )


def streaming_exif_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """EXIF attribute and tag counts (``n >= 3``) kept by streams over dumps and tag files."""
    dumps = table_stream(spark, root, "exif_dumps")
    files = table_stream(spark, root, "tag_files")
    return _run(
        spark,
        "exif-tag-count",
        lambda s, t: exif_tag_count_stream(dumps, files, s, t),
        ["name", "value", "tag"],
        T.DEFAULT_MIN_COUNT,
    )
