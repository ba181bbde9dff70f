"""Text outputs: numbered key-tab-value lines and packed tag directories.

Line numbers over a global order are computed without moving all rows into
one task: the rows are range-partitioned and sorted, the sorted result is
checkpointed to the session's shared checkpoint folder (so both passes below
see the same partitions even after an executor loss), each partition's size
is counted, and every row adds the sizes of the partitions before its own.
Only one number per partition travels to the driver side of the join, so the
broadcast is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotally.functions.paths import tag_directory
from cotally.session import ensure_checkpoint_dir


def number_lines(df: DataFrame, order: list, name: str = "line_no") -> DataFrame:
    """Add a 1-based ``name`` column following the total order ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    located = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sizes = located.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = located.join(F.broadcast(offsets), "_part")
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return numbered.select(line_no.cast("long").alias(name), *df.columns)


def _check_output(spark: SparkSession, out: str, inputs: list[str]) -> None:
    """Refuse an output folder equal to, inside or around an input: replacing it loses data."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()

    def full(name: str) -> str:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(hadoop).makeQualified(path).toString().rstrip("/") + "/"

    target = full(out)
    for name in inputs:
        source = full(name)
        if target.startswith(source) or source.startswith(target):
            raise ValueError(f"output {out!r} overlaps input {name!r}")


def write_text_lines(
    df: DataFrame, out: str, line: Column | str, order: list, inputs: list[str] = (), single_file: bool = False
) -> None:
    """Replace ``out`` with the text lines ``line`` in the global order ``order``.

    Part files are written in range order, so reading them in name order gives
    the sorted text.  ``single_file`` joins the sorted parts into one file.
    ``out`` may not overlap any of ``inputs``.
    """
    _check_output(df.sparkSession, out, list(inputs))
    text = F.col(line) if isinstance(line, str) else line
    df.orderBy(*order).select(text.alias("value")).write.mode("overwrite").text(out)
    if single_file:
        _join_parts(df.sparkSession, out)


def _join_parts(spark: SparkSession, out: str) -> None:
    """Copy the part files just written to ``out`` into one, in name order, and drop them.

    The copy streams through a small buffer.  It gets its name once it is complete; a
    failure before that leaves the sorted parts as they are.
    """
    context = spark.sparkContext
    hadoop, jvm = context._jsc.hadoopConfiguration(), context._jvm.org.apache.hadoop
    folder = jvm.fs.Path(out)
    storage = folder.getFileSystem(hadoop)
    parts = sorted((file.getPath() for file in storage.globStatus(jvm.fs.Path(folder, "part-*"))), key=lambda p: p.getName())
    if len(parts) < 2:
        return
    joined = jvm.fs.Path(folder, "_joined")
    target = storage.create(joined)
    try:
        for part in parts:
            source = storage.open(part)
            try:
                jvm.io.IOUtils.copyBytes(source, target, hadoop, False)
            finally:
                source.close()
    finally:
        target.close()
    for part in parts:
        storage.delete(part, False)
    if not storage.rename(joined, parts[0]):
        raise OSError(f"the joined text stays in {joined}: it could not be renamed")


def write_kv_text(
    df: DataFrame, out: str, key: Column, value: Column | str, inputs: list[str] = (), single_file: bool = False
) -> None:
    """Replace ``out`` with ``key<TAB>value`` lines sorted by key."""
    v = F.col(value) if isinstance(value, str) else value
    keyed = df.select(key.alias("_key"), v.cast("string").alias("_value"))
    line = F.concat(F.col("_key"), F.lit("\t"), F.col("_value"))
    write_text_lines(keyed, out, line, [F.col("_key")], inputs, single_file)


def packed_file_text(text: Column | str) -> Column:
    """One tag file as a packed line: CRLF joined by spaces, ending in one LF.

    Every CRLF becomes a space; LF line endings stay.  The space left by a
    final CRLF is removed, and an LF is added when the result lacks one, so an
    empty file packs to a line of just LF.
    """
    t = F.col(text) if isinstance(text, str) else text
    joined = F.replace(t, F.lit("\r\n"), F.lit(" "))
    cut = F.when(
        t.endswith("\r\n"), F.substring(joined, 1, F.length(joined) - 1)
    ).otherwise(joined)
    return F.when(cut.endswith("\n"), cut).otherwise(F.concat(cut, F.lit("\n")))


def packed_files(tag_files: DataFrame) -> DataFrame:
    """``dir, path, packed``: every tag file as its packed line."""
    return tag_files.select(
        tag_directory("path").alias("dir"), "path", packed_file_text("text").alias("packed")
    )


def pack_directories(tag_files: DataFrame) -> DataFrame:
    """``dir, packed``: each directory's packed lines joined in path order.

    This builds one value per directory; :func:`write_packed_directories`
    writes the same content without assembling it in memory.
    """
    files = packed_files(tag_files)
    return files.groupBy("dir").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("path", "packed"))), lambda s: s["packed"]
            ),
            "",
        ).alias("packed")
    )


def write_packed_directories(tag_files: DataFrame, out: str, inputs: list[str] = ()) -> None:
    """Replace ``out`` with a folder of text per directory (``out/dir=<d>/part-*``).

    Each task writes a range of paths, so a large directory is written by several
    tasks; its parts in name order hold its files in path order.  ``out`` may not overlap any of ``inputs``.
    """
    _check_output(tag_files.sparkSession, out, list(inputs))
    files = packed_files(tag_files)
    # The text writer ends each record with LF, so drop the packed line's own.
    lines = files.select(
        "dir", "path", F.regexp_replace("packed", r"\n\z", "").alias("value")
    )
    (
        lines.repartitionByRange("dir", "path")
        .sortWithinPartitions("dir", "path")
        .select("dir", "value")
        .write.mode("overwrite")
        .partitionBy("dir")
        .text(out)
    )
