"""Positions of regular-expression matches, from built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_lengths(text: Column, pattern: Column | str, group: int = 0) -> Column:
    """Per match: characters since the previous match, its own, and those of ``group``.

    Matches are leftmost and do not overlap.  Only lengths leave the row, so exploding
    the result never copies the text.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.zip_with(
        F.split(text, regex, -1),
        F.zip_with(
            F.regexp_extract_all(text, regex, F.lit(0)),
            F.regexp_extract_all(text, regex, F.lit(group)),
            lambda whole, part: F.struct(
                F.length(whole).alias("size"), F.length(part).alias("part")
            ),
        ),
        lambda gap, match: F.struct(
            F.length(gap).cast("long").alias("gap"),
            match["size"].cast("long").alias("size"),
            match["part"].cast("long").alias("part"),
        ),
    )


def with_positions(found: DataFrame, keys: list[str]) -> DataFrame:
    """Explode ``lengths`` (of ``match_lengths``) to ``start_at``, ``end_at`` and ``part``.

    ``keys`` name the columns that tell one searched text and pattern from another;
    positions count characters (code points) from 0, the end is exclusive.
    """
    exploded = found.select(
        *[c for c in found.columns if c != "lengths"],
        F.posexplode("lengths").alias("match_no", "match"),
    ).where(F.col("match.size").isNotNull())
    so_far = (
        Window.partitionBy(*keys)
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far)
    return exploded.withColumn("end_at", end).select(
        *[c for c in found.columns if c != "lengths"],
        (F.col("end_at") - F.col("match.size")).alias("start_at"),
        "end_at",
        F.col("match.part").alias("part"),
    )
