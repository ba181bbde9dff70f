"""Jobs over a delivered corpus line table (``text_lines``).

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame.  Every job first removes repeated deliveries by ``line_id``; that
one shuffle also distributes the lines for all per-line work that follows.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables.  They are written independently of the Spark plans (pairs
as self-joins, tokenizing by splitting and trimming) and serve as test
oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.functions.text import cooccurrence_terms
from cotally.operators import keywords as K
from cotally.operators import quality as Q
from cotally.operators import ranking as R
from cotally.operators import terms as T
from cotally.sources.lines import distinct_lines
from cotally.sources.tables import read_table


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of ``text_lines``: one row per ``line_id``."""
    return distinct_lines(read_table(spark, root, "text_lines"))


def _bags(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return T.term_bags(corpus_lines(spark, root), "cooccurrence", keep)


# Shared SQL fragments: distinct lines and the two tokenizer dialects.
_LINES_SQL = "lines AS (SELECT DISTINCT line_id, file_path, line FROM text_lines)"
_WORDS_SQL = (
    "words AS (SELECT line_id, file_path, "
    "unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM lines)"
)
_COOC_SQL = (
    "pieces AS (SELECT line_id, file_path, "
    "unnest(string_split_regex(line, '[ \\t\\n\\x0B\\f\\r]+')) AS p FROM lines), "
    "cterms AS (SELECT line_id, file_path, "
    "regexp_replace(p, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g') AS term FROM pieces), "
    "bag AS (SELECT line_id, file_path, term, count(*) AS c FROM cterms "
    "WHERE term <> '' GROUP BY line_id, file_path, term)"
)


def word_count(spark: SparkSession, root: str, min_count: int = T.DEFAULT_MIN_COUNT) -> DataFrame:
    """Terms (words dialect) seen at least ``min_count`` times: ``term, n``."""
    return T.word_count(corpus_lines(spark, root), "words", min_count)


WORD_COUNT_SQL = f"""
WITH {_LINES_SQL}, {_WORDS_SQL}
SELECT term, count(*)::BIGINT AS n FROM words GROUP BY term HAVING count(*) >= 3
"""


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every term within each corpus file: ``file_path, term, n``."""
    return T.word_count_per_file(corpus_lines(spark, root), "words")


WORD_COUNT_PER_FILE_SQL = f"""
WITH {_LINES_SQL}, {_WORDS_SQL}
SELECT file_path, term, count(*)::BIGINT AS n FROM words GROUP BY file_path, term
"""


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Each line's terms as the word count reads them: ``line_id, terms``."""
    return T.tokenize(corpus_lines(spark, root), "words")


def tokenize_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Each line's terms as the co-occurrence jobs read them: ``line_id, terms``."""
    return T.tokenize(corpus_lines(spark, root), "cooccurrence")


TOKENIZE_WORDS_SQL = f"""
WITH {_LINES_SQL}
SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS terms FROM lines
"""

TOKENIZE_COOCCURRENCE_SQL = f"""
WITH {_LINES_SQL}
SELECT line_id,
       list_filter(
         list_transform(string_split_regex(line, '[ \\t\\n\\x0B\\f\\r]+'),
                        lambda p: regexp_replace(p, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g')),
         lambda p: p <> '') AS terms
FROM lines
"""


def term_pairs_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Per line, weighted pairs of different terms: ``line_id, term_a, term_b, n``."""
    return T.term_pairs_per_line(_bags(spark, root))


TERM_PAIRS_PER_LINE_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL}
SELECT a.line_id, a.term AS term_a, b.term AS term_b, (a.c * b.c)::BIGINT AS n
FROM bag a JOIN bag b ON a.line_id = b.line_id AND a.term < b.term
"""


def term_neighbours_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Per line and term, every term or repeat it meets there."""
    return T.term_neighbours(_bags(spark, root))


TERM_NEIGHBOURS_PER_LINE_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL}
SELECT a.line_id, a.term, b.term AS neighbour, a.c::BIGINT AS occurrences,
       (CASE WHEN a.term = b.term THEN a.c - 1 ELSE b.c END)::BIGINT AS weight
FROM bag a JOIN bag b ON a.line_id = b.line_id
"""


def cooccurrence_pairs(spark: SparkSession, root: str, min_count: int = T.DEFAULT_MIN_COUNT) -> DataFrame:
    """Pairs of different terms sharing lines, weighted by repeats, ``n >= min_count``."""
    return T.cooccurrence_pairs(_bags(spark, root), min_count)


COOCCURRENCE_PAIRS_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL}
SELECT a.term AS term_a, b.term AS term_b, sum(a.c * b.c)::BIGINT AS n
FROM bag a JOIN bag b ON a.line_id = b.line_id AND a.term < b.term
GROUP BY a.term, b.term HAVING sum(a.c * b.c) >= 3
"""


def cooccurrence_pairs_by_file(spark: SparkSession, root: str, min_count: int = T.DEFAULT_MIN_COUNT) -> DataFrame:
    """Weighted pairs within each corpus file, ``n >= min_count``: ``file_path, term_a, term_b, n``.

    Comparing a file's pairs with the corpus-wide pairs shows files whose
    vocabulary combines differently from the rest.
    """
    return T.cooccurrence_pairs_by_file(_bags(spark, root, ("file_path",)), min_count)


COOCCURRENCE_PAIRS_BY_FILE_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL}
SELECT a.file_path, a.term AS term_a, b.term AS term_b, sum(a.c * b.c)::BIGINT AS n
FROM bag a JOIN bag b ON a.line_id = b.line_id AND a.term < b.term
GROUP BY a.file_path, a.term, b.term HAVING sum(a.c * b.c) >= 3
"""


def cooccurrence_cells(spark: SparkSession, root: str) -> DataFrame:
    """The stripes matrix as flat non-zero cells: ``term, neighbour, n``."""
    return T.cooccurrence_cells(_bags(spark, root))


COOCCURRENCE_CELLS_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL}
SELECT a.term, b.term AS neighbour,
       sum(CASE WHEN a.term <> b.term THEN a.c WHEN a.c >= 2 THEN a.c ELSE 0 END)::BIGINT AS n
FROM bag a JOIN bag b ON a.line_id = b.line_id
GROUP BY a.term, b.term
HAVING sum(CASE WHEN a.term <> b.term THEN a.c WHEN a.c >= 2 THEN a.c ELSE 0 END) > 0
"""


def cooccurrence_stripes(spark: SparkSession, root: str) -> DataFrame:
    """Per term, neighbour to the sum of the term's occurrences on shared lines."""
    return T.cooccurrence_stripes(_bags(spark, root), weighted=False)


def numbered_stripes(spark: SparkSession, root: str) -> DataFrame:
    """The stripes of :func:`cooccurrence_stripes` with each term's place in byte order."""
    return T.numbered_stripes(_bags(spark, root))


def cooccurrence_stripes_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per term, neighbour to the summed product of both terms' repeat counts."""
    return T.cooccurrence_stripes(_bags(spark, root), weighted=True)


def _stripes_sql(cell: str) -> str:
    return f"""
WITH {_LINES_SQL}, {_COOC_SQL},
cells AS (
  SELECT a.term, b.term AS neighbour, sum({cell})::BIGINT AS n
  FROM bag a JOIN bag b ON a.line_id = b.line_id
  GROUP BY a.term, b.term)
SELECT term,
       coalesce(map_from_entries(list(struct_pack(key := neighbour, value := n) ORDER BY neighbour)
                                 FILTER (WHERE n > 0)), MAP {{}}) AS stripe
FROM cells GROUP BY term
"""


COOCCURRENCE_STRIPES_SQL = _stripes_sql(
    "CASE WHEN a.term <> b.term THEN a.c WHEN a.c >= 2 THEN a.c ELSE 0 END"
)
COOCCURRENCE_STRIPES_WEIGHTED_SQL = _stripes_sql(
    "CASE WHEN a.term <> b.term THEN a.c * b.c ELSE a.c * (a.c - 1) END"
)


def term_line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per term: lines and files holding it, and its total: ``term, lines, files, n``."""
    return T.term_line_frequency(_bags(spark, root, ("file_path",)))


TERM_LINE_FREQUENCY_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL}
SELECT term, count(DISTINCT line_id)::BIGINT AS lines,
       count(DISTINCT file_path)::BIGINT AS files, sum(c)::BIGINT AS n
FROM bag GROUP BY term
"""


def term_pair_pmi(spark: SparkSession, root: str, min_lines: int = 3) -> DataFrame:
    """PMI over lines of term pairs sharing at least ``min_lines`` lines."""
    lines = corpus_lines(spark, root)
    bags = T.term_bags(lines, "cooccurrence")
    n_lines = (
        lines.where(F.size(cooccurrence_terms("line")) > 0)
        .select(F.count(F.lit(1)))
        .scalar()
    )
    return T.term_pair_pmi(bags, n_lines, min_lines)


TERM_PAIR_PMI_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL},
df AS (SELECT term, count(*) AS df FROM bag GROUP BY term),
total AS (SELECT count(DISTINCT line_id) AS n FROM bag),
pairs AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS lines
  FROM bag a JOIN bag b ON a.line_id = b.line_id AND a.term < b.term
  GROUP BY a.term, b.term HAVING count(*) >= 3)
SELECT p.term_a, p.term_b, p.lines::BIGINT AS lines,
       ln(p.lines::DOUBLE * total.n / (da.df::DOUBLE * db.df)) AS pmi
FROM pairs p JOIN df da ON da.term = p.term_a JOIN df db ON db.term = p.term_b, total
"""


def ingest_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean line table: one row per ``line_id`` with all its columns.

    :func:`cotally.sources.lines.ingest_text_lines` writes and merges this
    table incrementally; this job computes it over the whole delivery table.
    """
    return corpus_lines(spark, root).select(
        "line_id", "file_path", "line_no", "line", "arrived_at"
    )


INGEST_TEXT_LINES_SQL = """
SELECT DISTINCT line_id, file_path, line_no, line, arrived_at FROM text_lines
"""


def top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms (words dialect): ``rank, term, n``."""
    counts = T.word_count(corpus_lines(spark, root), "words", min_count=1)
    return R.top_k(counts, [F.col("n").desc(), F.col("term").asc()], k).select(
        "rank", "term", "n"
    )


TOP_TERMS_SQL = f"""
WITH {_LINES_SQL}, {_WORDS_SQL},
c AS (SELECT term, count(*)::BIGINT AS n FROM words GROUP BY term)
SELECT (row_number() OVER (ORDER BY n DESC, term))::INTEGER AS rank, term, n
FROM c ORDER BY n DESC, term LIMIT 100
"""


def top_neighbours_per_term(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per term, its ``k`` strongest neighbours by pair count: ``term, rank, neighbour, n``."""
    return T.top_neighbours(_bags(spark, root), k)


TOP_NEIGHBOURS_PER_TERM_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL},
p AS (
  SELECT a.term, b.term AS neighbour, sum(a.c * b.c)::BIGINT AS n
  FROM bag a JOIN bag b ON a.line_id = b.line_id AND a.term <> b.term
  GROUP BY a.term, b.term),
r AS (SELECT term, (row_number() OVER (PARTITION BY term ORDER BY n DESC, neighbour))::INTEGER AS rank,
             neighbour, n FROM p)
SELECT term, rank, neighbour, n FROM r WHERE rank <= 10
"""


def corpus_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus file: line, blank-line and term counts, longest line and pair weight."""
    return Q.corpus_file_stats(corpus_lines(spark, root))


CORPUS_FILE_STATS_SQL = f"""
WITH {_LINES_SQL}, {_COOC_SQL},
pl AS (
  SELECT l.line_id, l.file_path, coalesce(sum(b.c), 0) AS L, coalesce(sum(b.c * b.c), 0) AS Q
  FROM lines l LEFT JOIN bag b ON b.line_id = l.line_id
  GROUP BY l.line_id, l.file_path)
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE L = 0)::BIGINT AS blank_lines,
       sum(L)::BIGINT AS terms, max(L)::BIGINT AS max_terms,
       sum((L * L - Q) // 2)::BIGINT AS pair_weight
FROM pl GROUP BY file_path
"""


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line ids delivered more than once, and whether the copies disagree."""
    return Q.redelivered_lines(read_table(spark, root, "text_lines"))


REDELIVERED_LINES_SQL = """
SELECT line_id, count(*)::BIGINT AS copies,
       count(DISTINCT (file_path, line_no, line, arrived_at)) > 1 AS conflicting
FROM text_lines GROUP BY line_id HAVING count(*) > 1
"""


def duplicate_line_texts(spark: SparkSession, root: str) -> DataFrame:
    """Line texts held by several distinct lines, with the files holding them."""
    return Q.duplicate_line_texts(corpus_lines(spark, root))


DUPLICATE_LINE_TEXTS_SQL = f"""
WITH {_LINES_SQL}
SELECT line, count(*)::BIGINT AS lines, count(DISTINCT file_path)::BIGINT AS files
FROM lines WHERE regexp_matches(line, '[^\\x01-\\x20]')
GROUP BY line HAVING count(*) >= 2
"""


def file_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that set each corpus file apart: ``file_path, rank, term, n, score``."""
    return K.file_keywords(T.word_count_per_file(corpus_lines(spark, root), "words"), k)


FILE_KEYWORDS_SQL = f"""
WITH {_LINES_SQL}, {_WORDS_SQL},
c AS (SELECT file_path, term, count(*) AS n FROM words GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY term) - n AS m, sum(n) OVER (PARTITION BY file_path) AS f,
             sum(n) OVER () AS total FROM c),
e AS (SELECT *, f * (n + m) / total AS e, (total - f) * (n + m) / total AS g FROM t WHERE f < total),
s AS (SELECT file_path, term, n, 2 * (n * ln(n / e) + CASE WHEN m = 0 THEN 0 ELSE m * ln(m / g) END) AS score
      FROM e WHERE n > e),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, term) AS rank FROM s)
SELECT file_path, rank::INTEGER AS rank, term, n::BIGINT AS n, score FROM r WHERE rank <= 10
"""
