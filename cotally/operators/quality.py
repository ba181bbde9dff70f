"""Data-quality reports over corpus lines and the image collection.

These sizing and audit jobs tell how much co-occurrence work a corpus file
will cause, which deliveries repeat, which files cannot be keyed, and which
items lack a partner file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.paths import companion_tag_path
from cotally.functions.text import terms as dialect_terms
from cotally.sources.images import classify_descriptor_lines

# Expected number of values per descriptor line, by descriptor kind.
EXPECTED_WIDTH = {"ht": 12, "eh": 8}


def corpus_file_stats(lines: DataFrame, dialect: str = "cooccurrence") -> DataFrame:
    """Per file: ``lines, blank_lines, terms, max_terms, pair_weight``.

    ``pair_weight`` sums ``(L*L - sum c(t)^2) / 2`` over lines of L terms: the
    number of position pairs of different terms the pair count will expand.
    ``lines`` must be distributed by ``line_id`` (see ``distinct_lines``);
    the per-line counts are then formed without a shuffle.
    """
    tokens = lines.select(
        "line_id", "file_path", F.explode_outer(dialect_terms("line", dialect)).alias("term")
    )
    per_term = tokens.groupBy("line_id", "file_path", "term").agg(
        F.count(F.lit(1)).alias("c")
    )
    c = F.when(F.col("term").isNull(), F.lit(0)).otherwise(F.col("c"))
    per_line = per_term.groupBy("line_id", "file_path").agg(
        F.sum(c).alias("L"), F.sum(c * c).alias("Q")
    )
    return per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("L") == 0, 1).otherwise(0)).cast("long").alias("blank_lines"),
        F.sum("L").alias("terms"),
        F.max("L").alias("max_terms"),
        F.sum((F.col("L") * F.col("L") - F.col("Q")) / 2).cast("long").alias("pair_weight"),
    )


def redelivered_lines(text_lines: DataFrame) -> DataFrame:
    """``line_id, copies, conflicting`` for ids delivered more than once."""
    others = [c for c in text_lines.columns if c != "line_id"]
    return (
        text_lines.groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*others)).alias("_versions"),
        )
        .where(F.col("copies") > 1)
        .select("line_id", "copies", (F.col("_versions") > 1).alias("conflicting"))
    )


def duplicate_line_texts(lines: DataFrame) -> DataFrame:
    """``line, lines, files`` for texts held by at least two distinct lines.

    Lines without a character above U+0020 are ignored.  The per-text file
    count is formed in two aggregation steps, each with a map-side partial
    aggregate, so one very frequent text does not overload a task.
    """
    visible = lines.where(F.col("line").rlike(r"[^\x00-\x20]"))
    per_file = visible.groupBy("line", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"))
        .where(F.col("lines") >= 2)
    )


def descriptor_quality(descriptor_lines: DataFrame) -> DataFrame:
    """Per descriptor file: ``lines, ok, blank, short, long, unparsable, max_line_no``."""
    c = classify_descriptor_lines(descriptor_lines)
    width = F.create_map(*[x for k, v in EXPECTED_WIDTH.items() for x in (F.lit(k), F.lit(v))])
    expected = width[F.col("kind")]
    n = F.size("tokens")
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(expected.isNull(), F.lit("ok"))
        .when(n < expected, F.lit("short"))
        .when(n > expected, F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    s = c.select("file", "line_no", status.alias("s"))

    def count_of(name: str):
        return F.sum(F.when(F.col("s") == name, 1).otherwise(0)).cast("long").alias(name)

    return s.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_of("ok"),
        count_of("blank"),
        count_of("short"),
        count_of("long"),
        count_of("unparsable"),
        F.max("line_no").cast("int").alias("max_line_no"),
    )


def orphan_items(tags: DataFrame, descriptor_lines: DataFrame, dumps: DataFrame, tag_files: DataFrame, kind: str = "ht") -> DataFrame:
    """Items lacking a partner: ``path, kind, reason``.

    ``no_vector``: an image (tag file naming image N > 0) whose descriptor line
    is ``missing``, ``blank`` or ``unparsable``.  ``no_tags``: an EXIF dump
    whose companion tag file is ``missing``.
    """
    images = tags.where(F.col("line_no") > 0).select("path", "shard", "line_no")
    desc = classify_descriptor_lines(descriptor_lines).where(F.col("kind") == kind).select(
        "shard", "line_no", "status"
    )
    no_vector = (
        images.join(desc, ["shard", "line_no"], "left")
        .where(F.col("status").isNull() | (F.col("status") != "ok"))
        .select(
            "path",
            F.lit("no_vector").alias("kind"),
            F.coalesce(F.col("status"), F.lit("missing")).alias("reason"),
        )
    )
    present = tag_files.select(F.col("path").alias("tag_path"))
    no_tags = (
        dumps.select("path", companion_tag_path("path").alias("tag_path"))
        .join(present, "tag_path", "left_anti")
        .select("path", F.lit("no_tags").alias("kind"), F.lit("missing").alias("reason"))
    )
    return no_vector.unionByName(no_tags)
