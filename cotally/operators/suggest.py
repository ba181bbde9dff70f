"""Tag suggestion from association counts, and dense term vectors from co-occurrence.

A tag's score for an item is the highest probability that any single feature of
the item gives it, or its share among all items if that is higher.  The
probabilities are smoothed towards that share, so a feature seen on few items
says little.  As the maximum over features decides, each feature's own best
tags are all that scoring needs: an item meets ``k`` rows per feature, not
every tag its features were ever seen with.

Term vectors use random indexing (Kanerva et al. 2000; Sahlgren 2005) of the
positive PMI matrix of term co-occurrence: every term u has a pseudo-random
sign vector r(u) derived from a hash, and the vector of t is the PPMI-weighted
sum of the r(u) of its neighbours, scaled to unit length.  Terms with similar
neighbourhoods get similar vectors, which makes cosine similarity a cheap
proxy for distributional similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.pair_sums import sent_if_small
from cotally.operators.ranking import top_k_per_group
from cotally.session import ensure_checkpoint_dir, materialized


#: Items that the overall shares count for against the items seen with a feature.
SMOOTHING = 100.0


def tag_probabilities(features: DataFrame, tags: DataFrame, k: int = 5, smoothing: float = SMOOTHING) -> DataFrame:
    """``feature, tag, score``: the ``k`` likeliest tags of every feature.

    ``features`` holds distinct ``item, feature`` rows and ``tags`` distinct
    ``item, tag`` rows; only items with at least one tag count.  Rows without a
    feature hold the most common tags, for items whose features tell nothing.
    """
    ensure_checkpoint_dir(tags.sparkSession)
    tagged = tags.select("item").distinct()
    items = tagged.select(F.count(F.lit(1))).scalar()
    # Checkpointed, so that Spark can split the rows of a common tag or feature in the joins.
    shares = tags.groupBy("tag").agg((F.count(F.lit(1)) / items).alias("share")).checkpoint()
    seen = features.join(tagged, "item", "left_semi").groupBy("feature").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    together = features.join(tags, "item").groupBy("feature", "tag").agg(F.count(F.lit(1)).alias("both"))
    score = (F.col("both") + smoothing * F.col("share")) / (F.col("n") + smoothing)
    scored = together.join(shares, "tag").join(seen, "feature").select("feature", "tag", score.alias("score"))
    order = [F.col("score").desc(), F.col("tag")]
    common = shares.select(F.lit(None).cast("string").alias("feature"), "tag", F.col("share").alias("score"))
    return top_k_per_group(scored, ["feature"], order, k).drop("rank").unionByName(common.orderBy(*order).limit(k))


def suggest_tags(features: DataFrame, model: DataFrame, k: int = 5) -> DataFrame:
    """``item, rank, tag, score``: the ``k`` best tags of every item.

    ``model`` comes from :func:`tag_probabilities` with at least the same ``k``.
    """
    model = model.checkpoint()
    common = model.where("feature is null").select(F.collect_list(F.struct("tag", "score"))).scalar()
    anyway = features.select("item").distinct().withColumn("common", common).select("item", F.inline("common"))
    told = features.join(model, "feature").select("item", "tag", "score")
    best = told.unionByName(anyway).groupBy("item", "tag").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(best, ["item"], [F.col("score").desc(), F.col("tag")], k)
    return ranked.select("item", "rank", "tag", "score")


def precision_at_k(suggested: DataFrame, truth: DataFrame) -> float:
    """Share of suggested ``item, tag`` rows that are true tags of the item."""
    hits = suggested.join(truth, ["item", "tag"], "left_semi").count()
    total = suggested.count()
    return hits / total if total else 0.0


def popular_tags_precision(train_tags: DataFrame, test_tags: DataFrame, k: int = 5) -> float:
    """Precision of suggesting the ``k`` most common training tags to every test item.

    The hits of a fixed tag list are the test items holding each listed tag,
    so no per-item rows are formed.
    """
    common = (
        train_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("tag"))
        .limit(k)
    )
    hits = test_tags.join(common.select("tag"), "tag", "left_semi").count()
    items = test_tags.select("item").distinct().count()
    return hits / (k * items) if items else 0.0


def term_vectors(pair_counts: DataFrame, dims: int = 64) -> DataFrame:
    """``term, vector``: unit-length random-indexing vectors of PPMI rows.

    ``pair_counts`` has ``term_a, term_b, n`` for unordered pairs.  Each
    neighbour contributes ``ppmi * r(u)`` with ``r(u)[d] = +-1`` from the low
    bit of a seeded hash, so no random matrix is stored or broadcast.
    """
    cells = pair_counts.select(
        F.inline(
            F.array(
                F.struct(F.col("term_a").alias("t"), F.col("term_b").alias("u"), F.col("n")),
                F.struct(F.col("term_b").alias("t"), F.col("term_a").alias("u"), F.col("n")),
            )
        )
    )
    # Stored, so that Spark can split the rows of a common term in the joins of a large vocabulary.
    row = sent_if_small(materialized(cells.groupBy("t").agg(F.sum("n").alias("n_t")), "term-totals"))
    total = cells.select(F.sum("n")).scalar()
    col_ = row.select(F.col("t").alias("u"), F.col("n_t").alias("n_u"))
    pmi = F.ln(
        F.col("n").cast("double") * total.cast("double")
        / (F.col("n_t").cast("double") * F.col("n_u").cast("double"))
    )
    ppmi = cells.join(row, "t").join(col_, "u").select("t", "u", pmi.alias("w")).where(
        F.col("w") > 0
    )
    # One signed sum per dimension, all in one partially aggregated pass:
    # the cells are not multiplied into one row per dimension.  The sign of
    # dimension d is bit d % 64 of the neighbour's hash number d // 64.
    hashes = ppmi.select(
        "t", "w", *[F.xxhash64(F.lit(g), F.col("u")).alias(f"_h{g}") for g in range((dims + 63) // 64)]
    )
    w = F.col("w")

    def signed(d: int):
        bit = F.shiftrightunsigned(F.col(f"_h{d // 64}"), d % 64).bitwiseAND(F.lit(1))
        return F.when(bit == 0, w).otherwise(-w)

    summed = hashes.groupBy("t").agg(*[F.sum(signed(d)).alias(f"_x{d}") for d in range(dims)])
    vecs = summed.select("t", F.array(*[F.col(f"_x{d}") for d in range(dims)]).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    return vecs.select(
        F.col("t").alias("term"),
        F.when(norm > 0, F.transform("v", lambda x: x / norm)).otherwise(F.col("v")).alias("vector"),
    )


def cosine(a, b):
    """Cosine of two unit vectors given as array columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
