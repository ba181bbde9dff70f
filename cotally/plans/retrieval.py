"""Search jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.operators import search as S
from cotally.session import scratch_path
from cotally.sources.tables import read_table


def ranked_document_search(spark: SparkSession, root: str, k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` best documents for each benchmark text: ``item_id, rank, doc_id, score``.

    ``index`` names a folder written by :func:`cotally.operators.search.build_index`; without
    it the documents are indexed first, for as long as the process lasts.
    """
    if index is None:
        index = scratch_path(spark, "search-index")
        S.build_index(read_table(spark, root, "documents"), index)
    found = S.search(spark, index, read_table(spark, root, "benchmark"), k)
    return found.select(F.col("item_id").cast("bigint").alias("item_id"), "rank", "doc_id", "score")


RANKED_DOCUMENT_SEARCH_SQL = """
WITH texts AS (
  SELECT 'd' AS source, doc_id AS id, text FROM documents
  UNION ALL SELECT 'b', item_id, text FROM benchmark WHERE item_id IS NOT NULL),
pieces AS (SELECT source, id, unnest(string_split_regex(text, '[ \\t\\n\\x0B\\f\\r]+')) AS p FROM texts),
terms AS (SELECT source, id, regexp_replace(p, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g') AS term FROM pieces),
f AS (SELECT id AS doc_id, term, count(*) AS f FROM terms WHERE source = 'd' AND term <> '' GROUP BY ALL),
len AS (SELECT doc_id, sum(f) AS len FROM f GROUP BY ALL),
total AS (SELECT count(*) AS d, avg(len) AS mean FROM len),
df AS (SELECT term, count(*) AS df FROM f GROUP BY ALL),
q AS (SELECT DISTINCT id AS item_id, term FROM terms WHERE source = 'b' AND term <> ''),
scored AS (
  SELECT item_id, doc_id,
         round(sum(ln(1 + (d - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM q JOIN df USING (term) JOIN f USING (term) JOIN len USING (doc_id), total GROUP BY ALL),
ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
  FROM scored)
SELECT item_id::BIGINT AS item_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""
