"""Approximate and sizing statistics of a corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.text import terms as dialect_terms
from cotally.operators import terms as T

# HyperLogLog++ relative standard deviation: 0.5% keeps every estimate well
# inside a 2% error while a sketch stays about 50 KB per group.
DISTINCT_RSD = 0.005


def approx_distinct_terms(lines: DataFrame, dialect: str = "cooccurrence", rsd: float = DISTINCT_RSD) -> DataFrame:
    """``file_path, distinct_terms``: per file and (``file_path`` null) overall.

    One HyperLogLog++ sketch per group; files without terms give 0.
    """
    tokens = lines.select("file_path", F.explode_outer(dialect_terms("line", dialect)).alias("term"))
    return tokens.rollup("file_path").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")
    )


def heavy_terms(lines: DataFrame, share: float = 0.001, dialect: str = "words") -> DataFrame:
    """``term, n_est``: every term making up at least ``share`` of all occurrences.

    Counts are exact and the cut is placed at ``0.75 * share``, so terms at or
    above ``share`` are always kept and terms below half of it never are.
    """
    counts = T.word_count(lines, dialect, min_count=1)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(0.75 * share) * total).select(
        "term", F.col("n").cast("double").alias("n_est")
    )


def line_length_quantiles(lines: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), dialect: str = "cooccurrence", accuracy: int = 10_000) -> DataFrame:
    """``q, terms``: approximate quantiles of terms per line, and the exact maximum.

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error under
    1/10,000 of the lines; ``q = 1.0`` is the exact maximum.
    """
    sizes = lines.select(F.size(dialect_terms("line", dialect)).alias("L"))
    agg = sizes.agg(
        F.percentile_approx("L", list(qs), accuracy).alias("p"), F.max("L").alias("m")
    )
    rows = F.arrays_zip(
        F.array(*[F.lit(q) for q in qs], F.lit(1.0)).alias("q"),
        F.concat(F.col("p"), F.array(F.col("m"))).cast("array<double>").alias("terms"),
    )
    return agg.select(F.inline(rows)).select(
        F.col("q").cast("double").alias("q"), F.col("terms").cast("double").alias("terms")
    )


# Count-min sketch defaults: an estimate exceeds the true count by more than
# EPSILON times the total pair weight with probability at most DELTA.
PAIR_SKETCH_EPSILON = 1e-4
PAIR_SKETCH_DELTA = 0.01


def sketch_shape(epsilon: float = PAIR_SKETCH_EPSILON, delta: float = PAIR_SKETCH_DELTA) -> tuple[int, int]:
    """``(depth, width)`` of a count-min sketch (Cormode and Muthukrishnan, 2005)."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / epsilon)


def _pair_buckets(depth: int, width: int) -> Column:
    return F.array(
        *[F.pmod(F.xxhash64(F.lit(r), "term_a", "term_b"), F.lit(width)) for r in range(depth)]
    )


def pair_count_sketch(
    bags: DataFrame, epsilon: float = PAIR_SKETCH_EPSILON, delta: float = PAIR_SKETCH_DELTA
) -> DataFrame:
    """``depth, bucket, n``: a count-min sketch of the weighted pair counts.

    Every pair of different terms of a line adds ``c(a) * c(b)`` to one cell
    per sketch row.  The aggregate has at most ``depth * width`` keys, so the
    map-side partial aggregate ships at most that many rows per task and the
    result stays that small, however many distinct pairs the corpus holds.
    """
    depth, width = sketch_shape(epsilon, delta)
    pairs = T.term_pairs(bags)
    cells = pairs.select(
        F.posexplode(_pair_buckets(depth, width)).alias("depth", "bucket"),
        (F.col("c_a") * F.col("c_b")).alias("w"),
    )
    return cells.groupBy("depth", "bucket").agg(F.sum("w").alias("n"))


def estimate_pair_counts(
    sketch: DataFrame,
    pairs: DataFrame,
    epsilon: float = PAIR_SKETCH_EPSILON,
    delta: float = PAIR_SKETCH_DELTA,
) -> DataFrame:
    """``term_a, term_b, n_est``: sketch estimates for the given pairs.

    The estimate is the smallest of the pair's cells, so it never falls below
    the true count.  The sketch has a fixed number of rows, so it is
    broadcast to the pairs.
    """
    depth, width = sketch_shape(epsilon, delta)
    keyed = pairs.select(
        "term_a", "term_b", F.posexplode(_pair_buckets(depth, width)).alias("depth", "bucket")
    )
    joined = keyed.join(F.broadcast(sketch), ["depth", "bucket"], "left")
    return joined.groupBy("term_a", "term_b").agg(
        F.min(F.coalesce(F.col("n"), F.lit(0))).cast("double").alias("n_est")
    )

