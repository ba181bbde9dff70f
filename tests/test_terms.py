"""Word counts, pairs, stripes and cells on small corpora built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cotally.operators import terms as T
from cotally.sources.lines import distinct_lines

# The small corpus from the stripe sketch: repeats, a tab run, a lone term,
# an empty line, and case and punctuation kept.
CORPUS = ["a b a", "a b c", "b c", " b  c\tc", "solo", "", "A a,"]


def lines_of(spark, texts, copies=1):
    rows = [(i, f"f{i % 2}", t) for i, t in enumerate(texts) for _ in range(copies)]
    df = spark.createDataFrame(rows, "line_id long, file_path string, line string")
    return distinct_lines(df)


def as_dict(df, key_cols, value_col="n"):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_word_count_threshold(spark):
    got = as_dict(T.word_count(lines_of(spark, CORPUS)), ["term"])
    assert got == {("a",): 3, ("b",): 4, ("c",): 4}


def test_word_count_counts_repeated_deliveries_once(spark):
    got = as_dict(T.word_count(lines_of(spark, CORPUS, copies=3)), ["term"])
    assert got == {("a",): 3, ("b",): 4, ("c",): 4}


def test_threshold_applies_to_global_sum_only(spark):
    # Three lines each holding x once: every partial count is 1, the total 3.
    lines = lines_of(spark, ["x", "x", "x"]).repartition(3)
    assert as_dict(T.word_count(lines), ["term"]) == {("x",): 3}


def test_pairs(spark):
    bags = T.term_bags(lines_of(spark, CORPUS))
    got = as_dict(T.cooccurrence_pairs(bags), ["term_a", "term_b"])
    assert got == {("a", "b"): 3, ("b", "c"): 4}


def test_pairs_unthresholded_and_no_diagonal(spark):
    bags = T.term_bags(lines_of(spark, ["x x x", "a b a"]))
    got = as_dict(T.cooccurrence_pairs(bags, min_count=1), ["term_a", "term_b"])
    assert got == {("a", "b"): 2}


def test_pair_sums_need_no_shuffle_of_pairs(spark):
    """Lines are dealt once, to the groups of their terms; cells and stripes are summed there too."""
    bags = T.term_bags(lines_of(spark, CORPUS))
    for df in (T.cooccurrence_cells(bags), T.cooccurrence_stripes(bags), T.top_neighbours(bags, 2)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange shufflepartitionidpassthrough") == 1
        assert "Exchange hashpartitioning" not in plan


def test_pair_sums_of_a_line_longer_than_the_number_of_tasks(spark):
    """Groups that hold several terms of a line still pair each of them with every other once."""
    words = [f"w{i:03d}" for i in range(60)]
    bags = T.term_bags(lines_of(spark, [" ".join(words), " ".join(words + ["w007"])]))
    got = as_dict(T.cooccurrence_pairs(bags, min_count=1), ["term_a", "term_b"])
    assert got == {(a, b): 3 if "w007" in (a, b) else 2 for a in words for b in words if a < b}


def stripes(spark, texts, weighted):
    df = T.cooccurrence_stripes(T.term_bags(lines_of(spark, texts)), weighted=weighted)
    return {r["term"]: dict(r["stripe"]) for r in df.collect()}


def test_stripes_default(spark):
    assert stripes(spark, CORPUS, False) == {
        "A": {"a,": 1},
        "a": {"a": 2, "b": 3, "c": 1},
        "a,": {"A": 1},
        "b": {"a": 2, "c": 3},
        "c": {"a": 1, "b": 4, "c": 2},
        "solo": {},
    }


def test_stripes_weighted(spark):
    got = stripes(spark, CORPUS, True)
    assert got["b"] == {"a": 3, "c": 4}
    assert got["a"] == {"a": 2, "b": 3, "c": 1}
    assert got["solo"] == {}


def test_stripe_of_repeated_term(spark):
    assert stripes(spark, ["x x x"], False) == {"x": {"x": 3}}
    assert stripes(spark, ["x x x"], True) == {"x": {"x": 6}}


def test_stripes_are_asymmetric(spark):
    got = stripes(spark, ["a b a"], False)
    assert got["a"]["b"] == 2 and got["b"]["a"] == 1


def test_stripe_entries_are_sorted(spark):
    df = T.cooccurrence_stripes(T.term_bags(lines_of(spark, ["z y x w"])))
    for r in df.select(F.map_keys("stripe").alias("keys")).collect():
        keys = list(r["keys"])
        assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_cells_equal_stripe_entries(spark):
    bags = T.term_bags(lines_of(spark, CORPUS))
    cells = {(r["term"], r["neighbour"]): r["n"] for r in T.cooccurrence_cells(bags).collect()}
    flat = {
        (t, u): n for t, s in stripes(spark, CORPUS, False).items() for u, n in s.items()
    }
    assert cells == flat


def test_dialects(spark):
    lines = lines_of(spark, ["a\x0bb", "a b", "\x01x\x02 y"])
    words = as_dict(T.word_count(lines, "words", min_count=1), ["term"])
    assert words == {("a\x0bb",): 1, ("a b",): 1, ("\x01x\x02",): 1, ("y",): 1}
    cooc = as_dict(T.word_count(lines, "cooccurrence", min_count=1), ["term"])
    assert cooc == {("a",): 1, ("b",): 1, ("a b",): 1, ("x",): 1, ("y",): 1}


def test_supplementary_characters_and_byte_order(spark):
    # An emoji (outside the BMP) sorts after a BMP private-use character in
    # UTF-8 byte order.
    bags = T.term_bags(lines_of(spark, ["\U0001F600 "] * 3))
    got = as_dict(T.cooccurrence_pairs(bags), ["term_a", "term_b"])
    assert got == {("", "\U0001F600"): 3}


def test_neighbours_keep_zero_weight_rows(spark):
    df = T.term_neighbours(T.term_bags(lines_of(spark, ["solo", "a b a"])))
    rows = {(r["term"], r["neighbour"]): (r["occurrences"], r["weight"]) for r in df.collect()}
    assert rows[("solo", "solo")] == (1, 0)
    assert rows[("a", "a")] == (2, 1)
    assert rows[("a", "b")] == (2, 1)
    assert rows[("b", "a")] == (1, 2)


@pytest.mark.parametrize("parts", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, parts):
    lines = lines_of(spark, CORPUS * 3).repartition(parts)
    got = as_dict(T.cooccurrence_pairs(T.term_bags(lines), min_count=1), ["term_a", "term_b"])
    ref = as_dict(
        T.cooccurrence_pairs(T.term_bags(lines_of(spark, CORPUS * 3)), min_count=1),
        ["term_a", "term_b"],
    )
    assert got == ref


def test_sum_properties_on_real_lines(spark, sf001):
    from cotally.plans import corpus

    lines = corpus.corpus_lines(spark, sf001)
    toks = T.tokenize(lines, "cooccurrence")
    total = toks.select(F.sum(F.size("terms"))).first()[0]
    wc = T.word_count(lines, "cooccurrence", min_count=1).select(F.sum("n")).first()[0]
    assert wc == total
    bags = T.term_bags(lines)
    per_line = bags.groupBy("line_id").agg(
        F.sum("c").alias("L"), F.sum(F.col("c") * F.col("c")).alias("Q")
    )
    expected = per_line.select(F.sum((F.col("L") * F.col("L") - F.col("Q")) / 2)).first()[0]
    got = T.cooccurrence_pairs(bags, min_count=1).select(F.sum("n")).first()[0]
    assert got == expected
    weighted = T.cooccurrence_cells(bags, weighted=True)
    mirrored = weighted.select(
        F.col("neighbour").alias("term"), F.col("term").alias("neighbour"), "n"
    )
    assert weighted.exceptAll(mirrored).count() == 0


def test_a_large_line_table_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("cotally.sources.lines.TEXT_PER_TASK", 100)
    df = spark.createDataFrame([(i % 200, "ten chars.") for i in range(400)], "line_id long, line string")
    lines = distinct_lines(df)
    assert lines.rdd.getNumPartitions() == 41 and lines.count() == 200
