"""Parsers for the image collection: tag files and descriptor lines.

Input rows are tag files (``path, text``) and descriptor file lines
(``file, line_no, line``), whether they come from Parquet tables or from a
file tree scanned with :mod:`cotally.sources.files`.  Parsing is a row-local
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import all_decimal, to_doubles, value_tokens
from cotally.functions.paths import (
    descriptor_kind,
    descriptor_shard,
    tag_item_number,
    tag_shard,
)
from cotally.functions.text import compat_tags, trimmed_tags, untrimmed_tags

TAG_MODES = ("trimmed", "untrimmed", "compat")


def parse_tag_files(tag_files: DataFrame, mode: str = "trimmed") -> DataFrame:
    """One row per tag file: ``path, shard, line_no, tags``.

    ``shard`` is the directory number d of ``tags/<d>/``.  ``line_no`` is the
    image number N when the file name is exactly ``tags<d-1><N>.txt`` (0
    included), else null; images are the rows with ``line_no > 0``.

    ``mode`` selects how the text becomes tags:

    * ``trimmed``: drop one final LF/CRLF, split at LF/CRLF, trim every tag;
    * ``untrimmed``: split at CRLF, LF or a lone CR, tags untouched;
    * ``compat``: split at LF/CRLF and always drop the last piece, then trim.

    Empty and repeated tags are kept in file order.
    """
    if mode == "trimmed":
        tags = trimmed_tags("text")
    elif mode == "untrimmed":
        tags = untrimmed_tags("text")
    elif mode == "compat":
        tags = compat_tags("text")
    else:
        raise ValueError(f"unknown tag mode {mode!r}; expected one of {TAG_MODES}")
    return tag_files.select(
        "path",
        tag_shard("path").alias("shard"),
        tag_item_number("path").alias("line_no"),
        tags.alias("tags"),
    )


def invalid_tag_file_names(tag_files: DataFrame) -> DataFrame:
    """Tag files that name no image: ``path, reason``.

    ``bad_name`` when the name is not ``tags<d-1><digits>.txt``; ``zero`` when
    it is but the number is 0.
    """
    n = tag_item_number("path")
    return tag_files.select(
        "path",
        F.when(n.isNull(), F.lit("bad_name")).when(n == 0, F.lit("zero")).alias(
            "reason"
        ),
    ).where(F.col("reason").isNotNull())


def classify_descriptor_lines(descriptor_lines: DataFrame) -> DataFrame:
    """Tokenize descriptor lines and tell usable from blank and unparsable ones.

    Adds ``kind``, ``shard``, ``tokens`` and ``status`` (``blank``,
    ``unparsable`` or ``ok``).  Rows whose file is not
    ``<kind>_descriptors/<kind><d>.txt`` get a null kind.
    """
    tokens = value_tokens("line")
    return descriptor_lines.select(
        "*",
        descriptor_kind("file").alias("kind"),
        descriptor_shard("file").alias("shard"),
        tokens.alias("tokens"),
    ).withColumn(
        "status",
        F.when(F.size("tokens") == 0, F.lit("blank"))
        .when(~all_decimal("tokens"), F.lit("unparsable"))
        .otherwise(F.lit("ok")),
    )


def read_descriptor_vectors(descriptor_lines: DataFrame) -> DataFrame:
    """Usable descriptor lines as vectors: ``kind, shard, line_no, features``.

    Blank lines give no row; lines with a non-numeric token go to
    :func:`quarantined_descriptor_lines` instead.
    """
    c = classify_descriptor_lines(descriptor_lines)
    return c.where(F.col("kind").isNotNull() & (F.col("status") == "ok")).select(
        "kind",
        "shard",
        "line_no",
        to_doubles("tokens").alias("features"),
    )


def quarantined_descriptor_lines(descriptor_lines: DataFrame) -> DataFrame:
    """Descriptor lines holding a token that is not a decimal number, unchanged."""
    c = classify_descriptor_lines(descriptor_lines)
    return c.where(F.col("kind").isNotNull() & (F.col("status") == "unparsable")).select(
        *descriptor_lines.columns
    )
