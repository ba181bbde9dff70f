"""Terms that set a corpus file apart from the rest of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.ranking import top_k_per_group
from cotally.session import materialized


def file_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """``file_path, rank, term, n, score``: each file's ``k`` most characteristic terms.

    ``counts`` has ``file_path, term, n``.  The score is the log-likelihood ratio of a term's
    count in the file and in all other files (Dunning, 1993).  Only terms that the file uses
    more often than expected take part; ties go to the first term in byte order.
    """
    counts = materialized(counts, "keywords-counts")
    # Written before the join, so that Spark can split the rows of a common term.
    by_term = materialized(counts.groupBy("term").agg(F.sum("n").alias("of_term")), "keywords-terms")
    by_file = counts.groupBy("file_path").agg(F.sum("n").cast("double").alias("inside"))
    total = counts.select(F.sum("n").cast("double")).scalar()
    n, m = F.col("n").cast("double"), (F.col("of_term") - F.col("n")).cast("double")
    expected = F.col("inside") * (n + m) / total
    expected_outside = (total - F.col("inside")) * (n + m) / total
    score = 2 * (n * F.ln(n / expected) + F.when(m > 0, m * F.ln(m / expected_outside)).otherwise(0.0))
    scored = (
        counts.join(by_term, "term")
        .join(by_file, "file_path")
        .where((F.col("inside") < total) & (n > expected))
        .select("file_path", "term", "n", score.alias("score"))
    )
    return top_k_per_group(scored, ["file_path"], [F.desc("score"), "term"], k).select("file_path", "rank", "term", "n", "score")
