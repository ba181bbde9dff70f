"""How central each term is in the co-occurrence network.

A walker goes from term to term, to a neighbour with a chance in proportion to the pair's
count, and now and then starts anew at any term.  A term's score is the share of time spent
there (PageRank on an undirected, weighted graph).

Scores are found by repeated products of the sparse pair matrix with a vector.  The vector
holds each score divided by the term's strength; in this form a product is a weighted mean,
so the largest change in a step bounds the error of every entry, and the steps can be
accelerated (Chebyshev semi-iteration: about half as many).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.pair_sums import sent_if_small
from cotally.session import materialized

DAMPING = 0.85
#: Largest relative error of a score.
ACCURACY = 5e-4


def term_centrality(pairs: DataFrame, damping: float = DAMPING, accuracy: float = ACCURACY) -> DataFrame:
    """``term, score`` from undirected pairs ``term_a, term_b, n``; scores sum to 1.

    Every step joins the pair matrix with the vector and sums by term.  Both are written
    tables, so Spark sends the vector to all tasks while it is small, and otherwise splits
    the pairs of a hub term over tasks.
    """
    both = F.array(F.struct(F.col("term_a").alias("term")), F.struct(F.col("term_b").alias("term")))
    strengths = pairs.select("n", F.inline(both)).groupBy("term").agg(F.sum("n").cast("double").alias("strength"))
    terms = materialized(strengths.withColumn("id", F.monotonically_increasing_id()), "centrality-terms")
    size, weight = terms.agg(F.count(F.lit(1)), F.sum("strength")).first()
    if not size:
        return terms.select("term", F.col("strength").alias("score"))

    ends = sent_if_small(terms)
    a = ends.select(F.col("term").alias("term_a"), F.col("id").alias("a"), F.col("strength").alias("strength_a"))
    b = ends.select(F.col("term").alias("term_b"), F.col("id").alias("b"), F.col("strength").alias("strength_b"))
    rows = F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("near"), (F.col("n") / F.col("strength_a")).alias("share")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("near"), (F.col("n") / F.col("strength_b")).alias("share")),
    )
    matrix = materialized(pairs.join(a, "term_a").join(b, "term_b").select(F.inline(rows)), "centrality-matrix")

    start = (1 - damping) / size / F.col("strength")
    at = materialized(
        terms.select("id", start.alias("start"), F.lit(1 / weight).alias("value"), F.lit(0.0).alias("before")), "centrality"
    )
    step = 1.0
    while True:
        around = (
            matrix.join(sent_if_small(at.select(F.col("id").alias("near"), "value")), "near")
            .groupBy("id")
            .agg(F.sum(F.col("share") * F.col("value")).alias("mean"))
        )
        following = F.col("start") + damping * F.col("mean")
        moved = at.join(around, "id").select(
            "id",
            "start",
            (step * (following - F.col("before")) + F.col("before")).alias("value"),
            F.col("value").alias("before"),
            following.alias("result"),
            F.abs(following - F.col("value")).alias("change"),
        )
        at = materialized(moved, "centrality")
        change, least = at.agg(F.max("change"), F.min("result")).first()
        if damping / (1 - damping) * change <= accuracy * least:
            break
        step = 1 / (1 - damping**2 / 2) if step == 1.0 else 1 / (1 - damping**2 * step / 4)

    scored = terms.join(at, "id").select("term", (F.col("strength") * F.col("result")).alias("score"))
    total = scored.select(F.sum("score")).scalar()
    return scored.select("term", (F.col("score") / total).alias("score"))
