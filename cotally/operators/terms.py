"""Term statistics over corpus lines: word counts, pairs, stripes and cells.

The unit of co-occurrence is one line.  Inputs are line tables with at least
``line_id`` and ``line`` (see :mod:`cotally.sources.lines`), distributed by
``line_id``.  ``c(t)`` below is the number of times term ``t`` occurs on one
line.

Plan shape.  Lines are turned into *bags* (one row per line and distinct
term, with its count ``c``) by an aggregate on ``(line_id, term)``.  Because
the input is already hash-distributed by ``line_id``, that aggregate and the
per-line list built from it need no shuffle.  Every result summed over pairs (pair
counts, stripes, weighted stripes, flat cells, neighbour rankings, PMI) comes from
:mod:`cotally.operators.pair_sums`, which forms pairs only where they are summed,
so the quadratic expansion is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.text import terms as dialect_terms
from cotally.operators.pair_sums import NumberedLines, number_terms, pair_sums
from cotally.operators.ranking import top_k_per_group

DEFAULT_MIN_COUNT = 3


def min_support(counts: DataFrame, min_count: int = DEFAULT_MIN_COUNT, col: str = "n") -> DataFrame:
    """Keep groups whose global count reaches ``min_count``.

    Apply it once, to the final aggregate: a threshold on partial sums would
    make the result depend on how the input is split.
    """
    return counts.where(F.col(col) >= F.lit(min_count))


def tokenize(lines: DataFrame, dialect: str, text: str = "line") -> DataFrame:
    """``line_id, terms``: the terms of every line in order, repeats kept.

    Lines without terms keep their row with an empty list.
    """
    return lines.select("line_id", dialect_terms(text, dialect).alias("terms"))


def _terms_exploded(lines: DataFrame, dialect: str, keep: tuple[str, ...]) -> DataFrame:
    return lines.select(*keep, F.explode(dialect_terms("line", dialect)).alias("term"))


def term_bags(lines: DataFrame, dialect: str = "cooccurrence", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line and distinct term: ``line_id, *keep, term, c``.

    ``keep`` names columns that depend only on the line (such as
    ``file_path``); they ride along in the grouping key.
    """
    return (
        _terms_exploded(lines, dialect, ("line_id", *keep))
        .groupBy("line_id", *keep, "term")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def word_count(lines: DataFrame, dialect: str = "words", min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``term, n``: total occurrences of each term, kept when ``n >= min_count``."""
    counts = (
        _terms_exploded(lines, dialect, ())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return min_support(counts, min_count) if min_count > 1 else counts


def word_count_per_file(lines: DataFrame, dialect: str = "words") -> DataFrame:
    """``file_path, term, n``: occurrences of each term within each file."""
    return (
        _terms_exploded(lines, dialect, ("file_path",))
        .groupBy("file_path", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def bag_lists(bags: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, *keep, bag``: each line's distinct terms with counts, sorted by term."""
    return bags.groupBy("line_id", *keep).agg(
        F.sort_array(F.collect_list(F.struct("term", "c"))).alias("bag")
    )


# Entries of a line's sorted bag per block when its pairs are spread out.
PAIR_BLOCK = 64


def _spread_partitions(df: DataFrame) -> int:
    """Partitions for spreading block pairs: at least one per core of the cluster."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        n = max(n, spark.sparkContext.defaultParallelism)
    except Exception:
        # Sessions without a SparkContext (Spark Connect) keep the shuffle setting.
        pass
    return n


def pair_blocks(bags: DataFrame, block: int = PAIR_BLOCK, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, *keep, i, j, block_i, block_j``: the work of pairing each line's terms.

    A few very long lines can hold most of a corpus's pairs, so the expansion
    is not left to the task that holds the line.  Each line's sorted bag is
    cut into blocks of ``block`` entries and every pair of blocks ``i <= j``
    becomes one row; ``block_j`` is null where a block meets itself.  The rows
    are hash-distributed on ``(line_id, i, j)``.  This shuffle carries about
    D * D / block entries per line of D terms instead of D * D / 2 pairs, and
    one line's pairs are generated by many tasks.
    """
    lists = bag_lists(bags, keep)
    n_blocks = F.ceil(F.size("bag") / F.lit(block)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), n_blocks - 1),
        lambda k: F.slice("bag", k * block + 1, block),
    )
    with_blocks = lists.select("line_id", *keep, blocks.alias("blocks"))
    # The outer forms keep Catalyst from inferring a size filter that would
    # evaluate the block expression a second time; bags are never empty.
    first = with_blocks.select(
        "line_id", *keep, "blocks", F.posexplode_outer("blocks").alias("i", "block_i")
    )
    # Blocks j >= i; offset 0 is block i itself, which is not shipped twice.
    later = F.slice("blocks", F.col("i") + 1, F.size("blocks"))
    tasks = first.select(
        "line_id", *keep, "i", "block_i", F.posexplode_outer(later).alias("offset", "block_j")
    ).select(
        "line_id",
        *keep,
        "i",
        (F.col("i") + F.col("offset")).alias("j"),
        "block_i",
        F.when(F.col("offset") > 0, F.col("block_j")).alias("block_j"),
    )
    return tasks.repartition(_spread_partitions(lists), "line_id", "i", "j")


def term_pairs(bags: DataFrame, block: int = PAIR_BLOCK, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, *keep, term_a, term_b, c_a, c_b``: every two different terms of a line.

    ``term_a < term_b`` in byte order.  There is no distance limit; a line with
    D distinct terms gives D * (D - 1) / 2 rows, spread by :func:`pair_blocks`.
    ``keep`` names columns of ``bags`` that depend only on the line (such as
    ``file_path``); they ride along.
    """
    spread = pair_blocks(bags, block, keep)
    left = spread.select(
        "line_id", *keep, "block_i", "block_j", F.posexplode("block_i").alias("p", "a")
    )
    partners = F.when(
        F.col("block_j").isNull(), F.slice("block_i", F.col("p") + 2, F.size("block_i"))
    ).otherwise(F.col("block_j"))
    pairs = left.select("line_id", *keep, "a", F.explode(partners).alias("b"))
    return pairs.select(
        "line_id",
        *keep,
        F.col("a.term").alias("term_a"),
        F.col("b.term").alias("term_b"),
        F.col("a.c").alias("c_a"),
        F.col("b.c").alias("c_b"),
    )


def term_pairs_per_line(bags: DataFrame) -> DataFrame:
    """``line_id, term_a, term_b, n`` with ``n = c(a) * c(b)`` per line."""
    return term_pairs(bags).select(
        "line_id", "term_a", "term_b", (F.col("c_a") * F.col("c_b")).alias("n")
    )


def term_neighbours(bags: DataFrame) -> DataFrame:
    """``line_id, term, neighbour, occurrences, weight`` for every two terms of a line.

    ``neighbour`` may equal ``term``.  ``occurrences = c(term)``; ``weight`` is
    ``c(neighbour)``, or ``c(term) - 1`` on the diagonal.  Rows of weight 0
    are kept, so every term of every line has at least its own row.  The
    off-diagonal rows are the pairs of :func:`term_pairs` read both ways, so
    long lines are spread the same way.
    """
    pairs = term_pairs(bags)
    both = F.array(
        F.struct(
            F.col("term_a").alias("term"), F.col("term_b").alias("neighbour"),
            F.col("c_a").alias("occurrences"), F.col("c_b").alias("weight"),
        ),
        F.struct(
            F.col("term_b").alias("term"), F.col("term_a").alias("neighbour"),
            F.col("c_b").alias("occurrences"), F.col("c_a").alias("weight"),
        ),
    )
    off = pairs.select("line_id", F.inline(both))
    diag = bags.select(
        "line_id", "term", F.col("term").alias("neighbour"),
        F.col("c").alias("occurrences"), (F.col("c") - 1).alias("weight"),
    )
    return off.unionByName(diag)


def pair_statistics(bags: DataFrame) -> DataFrame:
    """Per unordered pair ``term_a < term_b``, summed over lines holding both.

    Columns: ``lines`` (lines holding both), ``sum_a`` (sum of ``c(a)``),
    ``sum_b`` (sum of ``c(b)``) and ``n`` (sum of ``c(a) * c(b)``), and the
    lines holding each term, ``df_a`` and ``df_b``.  Unused columns are pruned
    from the aggregate by the optimizer.
    """
    numbered = number_terms(bags)
    return numbered.named(pair_sums(numbered), term_a="a", term_b="b").drop("group", "a", "b")


def cooccurrence_pairs(bags: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``term_a, term_b, n``: ``n = sum of c(a) * c(b)``, kept when ``n >= min_count``."""
    counts = pair_statistics(bags).select("term_a", "term_b", "n")
    return min_support(counts, min_count) if min_count > 1 else counts


def cooccurrence_pairs_by_file(bags: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``file_path, term_a, term_b, n``: pair counts within each file, ``n >= min_count``.

    ``bags`` must carry ``file_path``.  Pairs are distributed by file and term, so
    a file with a large share of all lines is still spread over many tasks.
    """
    numbered = number_terms(bags, ("file_path",))
    pairs = numbered.named(pair_sums(numbered), term_a="a", term_b="b")
    counts = pairs.select("file_path", "term_a", "term_b", "n")
    return min_support(counts, min_count) if min_count > 1 else counts


def _cells(numbered: NumberedLines, weighted: bool) -> DataFrame:
    """``group, a, b, n`` by term number for every two terms of a line, zero entries included."""
    own = F.col("n") - F.col("sum_a") if weighted else F.col("sum_a") - F.col("once")
    other = F.col("n") if weighted else F.col("sum_a")
    value = F.when(F.col("a") == F.col("b"), own).otherwise(other)
    return pair_sums(numbered, both_ways=True).select("group", "a", "b", value.alias("n"))


def cooccurrence_cells(bags: DataFrame, weighted: bool = False) -> DataFrame:
    """``term, neighbour, n``: the non-zero entries of the stripes matrix.

    For ``neighbour != term``, ``n`` is the sum of ``c(term)`` over lines
    holding both (``c(term) * c(neighbour)`` when weighted).  On the diagonal it
    is the sum of ``c(term)`` over lines where that is 2 or more (``c * (c - 1)``
    when weighted).  This flat form scales to terms whose stripe is too wide for
    one row.  Every pair is summed once and read both ways.
    """
    numbered = number_terms(bags)
    n_a, n_b = ("n", "n") if weighted else ("sum_a", "sum_b")
    both = F.array(
        F.struct(F.col("a"), F.col("b"), F.col(n_a).alias("n")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col(n_b).alias("n")),
    )
    own = numbered.terms.select(F.col("id").alias("a"), F.col("id").alias("b"), F.col("meetings" if weighted else "repeats").alias("n"))
    cells = pair_sums(numbered).select(F.inline(both)).unionByName(own.where(F.col("n") > 0))
    return numbered.named(cells, term="a", neighbour="b").select("term", "neighbour", "n")


def cooccurrence_stripes(bags: DataFrame, weighted: bool = False) -> DataFrame:
    """``term, stripe``: per distinct term, a map of neighbour to cell value.

    Entries are sorted by neighbour and zero entries are absent; a term that
    never shares a line with another occurrence gets an empty map.  A stripe
    holds one entry per distinct neighbour, so a very common term's row grows
    with the vocabulary; :func:`cooccurrence_cells` is the flat alternative.
    """
    return numbered_stripes(bags, weighted).select("term", "stripe")


def numbered_stripes(bags: DataFrame, weighted: bool = False) -> DataFrame:
    """``term_no, term, stripe``: the stripes with the place of each term in byte order, from 1."""
    numbered = number_terms(bags)
    cells = numbered.named(_cells(numbered, weighted), neighbour="b")
    entry = F.when(F.col("n") > 0, F.struct("neighbour", "n"))
    stripes = cells.groupBy("group", "a").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("stripe")
    )
    return numbered.named(stripes, term="a").select(F.col("a").cast("long").alias("term_no"), "term", "stripe")


def top_neighbours(bags: DataFrame, k: int) -> DataFrame:
    """``term, rank, neighbour, n``: the ``k`` other terms with the largest weighted pair counts.

    Equal counts are ranked by neighbour.  Cells are ranked where they are summed.
    """
    numbered = number_terms(bags)
    cells = _cells(numbered, weighted=True).where(F.col("a") != F.col("b"))
    ranked = top_k_per_group(cells, ["group", "a"], [F.col("n").desc(), F.col("b").asc()], k)
    return numbered.named(ranked, term="a", neighbour="b").select("term", "rank", "neighbour", "n")


def term_line_frequency(bags: DataFrame) -> DataFrame:
    """``term, lines, files, n``: lines and files holding a term, and its total.

    ``bags`` must carry ``file_path``.
    """
    per_file = bags.groupBy("term", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("c").alias("n")
    )
    return per_file.groupBy("term").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.sum("n").alias("n"),
    )


def term_pair_pmi(bags: DataFrame, lines_with_terms: Column, min_lines: int = 3) -> DataFrame:
    """``term_a, term_b, lines, pmi`` for pairs sharing at least ``min_lines`` lines.

    ``pmi = ln(df(a,b) * N / (df(a) * df(b)))`` with ``df`` counted in lines and
    ``N`` the number of lines holding at least one term, given as a scalar
    column (for example a scalar subquery).
    """
    joined = pair_statistics(bags).where(F.col("lines") >= min_lines)
    pmi = F.ln(
        F.col("lines").cast("double")
        * lines_with_terms.cast("double")
        / (F.col("df_a").cast("double") * F.col("df_b").cast("double"))
    )
    return joined.select("term_a", "term_b", "lines", pmi.alias("pmi"))
