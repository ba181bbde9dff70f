"""Statistics of the tags themselves: how often each tag and tag pair is listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.arrays import array_bag
from cotally.operators.terms import DEFAULT_MIN_COUNT, min_support


def tag_counts(tags: DataFrame) -> DataFrame:
    """``tag, n, files``: listings of each tag and files listing it (empty tag included)."""
    per_file = tags.select("path", F.explode("tags").alias("tag")).groupBy(
        "path", "tag"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("tag").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")
    )


def tag_pair_counts(tags: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``tag_a, tag_b, n`` for different non-empty tags of one file, ``a < b``.

    ``n`` is the sum over files of ``c(a) * c(b)``; pairs below ``min_count``
    are dropped after the global sum.  The bag of a file is built inside its
    row, so only the weighted pairs are shuffled, after a partial aggregate.
    """
    bags = tags.select(
        array_bag(F.filter("tags", lambda t: t != "")).alias("bag")
    )
    first = bags.select("bag", F.posexplode_outer("bag").alias("pos", "a"))
    rest = F.slice("bag", F.col("pos") + 2, F.size("bag"))
    pairs = first.select("a", F.explode(rest).alias("b"))
    counts = pairs.groupBy(
        F.col("a.term").alias("tag_a"), F.col("b.term").alias("tag_b")
    ).agg(F.sum(F.col("a.c") * F.col("b.c")).alias("n"))
    return min_support(counts, min_count) if min_count > 1 else counts
