"""Ranked search of documents through an inverted index.

The index is written once and serves any number of search batches.  A term's postings are
sorted by impact (the part of the score that the document decides) and cut into blocks; each
block tells its highest impact.  A search first scores a few promising documents in full.
The k-th best of them is a lower bound: postings that cannot lift a document above it are
skipped, which spares nearly all postings of common words, and only documents that can still
reach it are scored in full.  So no search text meets every document, and results are exact.

Scores follow BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotally.functions.text import cooccurrence_terms
from cotally.session import materialized, released_shuffles

K1 = 1.2
B = 0.75
#: Postings per block, as a power of two.
BLOCK_BITS = 10
#: Postings of one term that a task sorts.
POSTINGS_PER_TASK = 1_000_000
#: Terms of a search text whose first blocks give the documents that set the lower bound.
FIRST_TERMS = 8
#: Share of the lower bound that skipped postings may add up to.  With less of it, more
#: postings are read, and fewer documents are left to be scored in full.
SKIPPED_SHARE = 0.3
#: Scores are rounded to six decimals, so documents this much below the bound can still tie.
ROUNDING = 1e-6


def build_index(documents: DataFrame, folder: str) -> None:
    """Write the index of ``doc_id, text`` to the new folder ``folder``.

    Tables: ``counts`` (occurrences of each term in each document), ``statistics`` (number
    of documents and their mean length), ``postings`` (blocks) and ``terms`` (document
    frequency, highest impact and the block that holds it).  Documents without a term are
    left out.  Texts are shuffled once, and so are the postings.
    """
    spark = documents.sparkSession
    with released_shuffles(spark):
        _counts(documents).write.parquet(f"{folder}/counts")
        counts = spark.read.parquet(f"{folder}/counts")
        # A document's counts add up to its length, so its shares add up to one document.
        held = F.round(F.sum(F.col("n") / F.col("length")))
        counts.agg(held.alias("documents"), (F.sum("n") / held).alias("mean_length")).write.parquet(f"{folder}/statistics")
        _blocks(spark, folder).write.parquet(f"{folder}/postings")
        (
            spark.read.parquet(f"{folder}/postings")
            .groupBy("term")
            .agg(
                F.sum("documents").alias("documents"),
                F.max("highest").alias("highest"),
                F.max_by("block", "highest").alias("first_block"),
            )
            .write.parquet(f"{folder}/terms")
        )


def _counts(documents: DataFrame) -> DataFrame:
    """``doc_id, length, term, n``; counted where the document is, without another shuffle."""
    listed = documents.select("doc_id", "text").repartition("doc_id").select("doc_id", cooccurrence_terms("text").alias("terms"))
    # The outer form keeps Catalyst from inferring a filter that would tokenize a second time.
    return (
        listed.select("doc_id", F.size("terms").alias("length"), F.explode_outer("terms").alias("term"))
        .where("term is not null")
        .groupBy("doc_id", "length", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )


def _statistics(spark: SparkSession, folder: str) -> tuple[float, float]:
    """Number of documents and their mean length."""
    documents, mean = spark.read.parquet(f"{folder}/statistics").select("documents", "mean_length").first()
    return documents or 0.0, mean or 1.0


def _impact(mean_length: float) -> Column:
    n = F.col("n").cast("double")
    return (K1 + 1) * n / (n + K1 * ((1 - B) + B * F.col("length") / F.lit(mean_length)))


def _impacts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, term, impact`` of every term in every document."""
    mean = _statistics(spark, folder)[1]
    return spark.read.parquet(f"{folder}/counts").select("doc_id", "term", _impact(mean).alias("impact"))


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """``term, block, highest, documents, postings``: postings by falling impact, in blocks.

    A common term's postings are dealt over several tasks, as many as documents need.
    """
    documents, mean = _statistics(spark, folder)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(int(documents) // POSTINGS_PER_TASK + 1))
    counts = spark.read.parquet(f"{folder}/counts").withColumn("part", part)
    ordered = (
        counts.repartition("term", "part")
        .select("term", "part", "doc_id", _impact(mean).alias("impact"))
        .sortWithinPartitions("term", "part", F.desc("impact"))
    )
    # Grouping needs no shuffle: all rows of a block are in one task.
    return (
        ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS))
        .groupBy("term", "part", "block")
        .agg(
            F.max("impact").alias("highest"),
            F.count(F.lit(1)).alias("documents"),
            F.collect_list(F.struct("doc_id", "impact")).alias("postings"),
        )
        .drop("part")
    )


def search_terms(spark: SparkSession, folder: str, searches: DataFrame) -> DataFrame:
    """Distinct terms of each search text that documents hold, with their weights.

    ``bound`` is the most that a term can add to a score and ``later`` the sum of the bounds
    of the terms after it, from the highest bound to the lowest.
    """
    documents = _statistics(spark, folder)[0]
    held = F.col("documents").cast("double")
    by_bound = Window.partitionBy("item_id").orderBy(F.desc("bound"), "term")
    after = by_bound.rowsBetween(1, Window.unboundedFollowing)
    most_held = Window.partitionBy("item_id").orderBy(F.desc("documents"), "term")
    wanted = searches.where("item_id is not null").select("item_id", F.explode(cooccurrence_terms("text")).alias("term"))
    return (
        wanted.distinct()
        .join(spark.read.parquet(f"{folder}/terms"), "term")
        .withColumn("weight", F.ln(1 + (F.lit(documents) - held + 0.5) / (held + 0.5)))
        .withColumn("bound", F.col("weight") * F.col("highest"))
        .withColumn("later", F.coalesce(F.sum("bound").over(after), F.lit(0.0)))
        .withColumn("starts", (F.row_number().over(by_bound) <= FIRST_TERMS) | (F.row_number().over(most_held) == 1))
        .select("item_id", "term", "weight", "bound", "later", "starts", "first_block")
    )


def _best(scored: DataFrame, score: str, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc(score), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scored(spark: SparkSession, folder: str, pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """``item_id, doc_id, score``: full scores of the given pairs."""
    return (
        _impacts(spark, folder)
        .join(pairs.select("item_id", "doc_id"), "doc_id")
        .join(terms.select("item_id", "term", "weight"), ["item_id", "term"])
        .groupBy("item_id", "doc_id")
        .agg(F.round(F.sum(F.col("weight") * F.col("impact")), 6).alias("score"))
    )


def lower_bounds(spark: SparkSession, folder: str, terms: DataFrame, k: int) -> DataFrame:
    """``item_id, reached``: a score that ``k`` documents reach for certain."""
    first = (
        terms.where("starts")
        .join(spark.read.parquet(f"{folder}/postings"), "term")
        .where(F.col("block") == F.col("first_block"))
        .select("item_id", "weight", F.inline("postings"))
        .groupBy("item_id", "doc_id")
        .agg(F.sum(F.col("weight") * F.col("impact")).alias("part"))
    )
    promising = materialized(_best(first, "part", 3 * k), "search-first")
    scored = _best(_scored(spark, folder, promising, terms), "score", k)
    return scored.where(F.col("rank") == k).select("item_id", (F.col("score") - ROUNDING).alias("reached"))


def candidates(spark: SparkSession, folder: str, terms: DataFrame, bounds: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id`` of all documents that may be among the ``k`` best.

    A document that scores ``spare``, a share of the lower bound, does so from its first term
    on: what that term adds, and the bounds of the later terms, are enough.  Postings for
    which they are not are skipped, whole blocks at a time.  What a document's other postings
    add up to is the least that it scores, and gives a closer bound.  With the most that
    skipped postings can add, it must still reach that.
    """
    spare = SKIPPED_SHARE * F.coalesce("reached", F.lit(0.0))
    skipped = F.greatest(F.least(F.col("bound"), F.col("spare") - F.col("later")), F.lit(0.0))
    bounded = terms.join(bounds, "item_id", "left").withColumn("spare", spare).withColumn("skipped", skipped)
    rest = bounded.groupBy("item_id").agg(F.sum("skipped").alias("rest"))

    def enough(impact: str) -> Column:
        return F.col("weight") * F.col(impact) + F.col("later") >= F.col("spare")

    found = (
        bounded.where("bound + later >= spare")
        .join(spark.read.parquet(f"{folder}/postings"), "term")
        .where(enough("highest"))
        .select("item_id", "weight", "later", "spare", "skipped", F.inline("postings"))
        .where(enough("impact"))
        .groupBy("item_id", "doc_id")
        .agg(F.sum(F.col("weight") * F.col("impact")).alias("least"), F.sum("skipped").alias("known"))
    )
    found = materialized(found, "search-found")
    closer = _best(found, "least", k).where(F.col("rank") == k).select("item_id", (F.col("least") - ROUNDING).alias("closer"))
    most = F.col("least") - F.col("known") + F.col("rest")
    return (
        found.join(rest, "item_id")
        .join(closer, "item_id", "left")
        .where(most + ROUNDING >= F.coalesce("closer", F.lit(0.0)))
        .select("item_id", "doc_id")
    )


def search(spark: SparkSession, folder: str, searches: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each search text.

    ``searches`` has ``item_id, text``; rows with the same id are one search.  Ties go to the
    smaller ``doc_id``.  Documents that share no term with the text never appear.
    """
    terms = materialized(search_terms(spark, folder, searches), "search-terms")
    bounds = materialized(lower_bounds(spark, folder, terms, k), "search-bounds")
    possible = materialized(candidates(spark, folder, terms, bounds, k), "search-candidates")
    best = _best(_scored(spark, folder, possible, terms), "score", k)
    return best.select("item_id", "rank", "doc_id", "score")
