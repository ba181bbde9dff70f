"""Components, similarity joins, sketches and learned models against brute force."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cotally.functions.text import cooccurrence_terms
from cotally.operators import approx as A
from cotally.operators import centrality as CE
from cotally.operators import correlation as CR
from cotally.operators import pair_summary as PS
from cotally.operators import suggest as SG
from cotally.operators import terms as T
from cotally.plans import corpus


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_distinct_estimates_within_two_percent(spark, sf01):
    lines = corpus.corpus_lines(spark, sf01)
    est = {r["file_path"]: r["distinct_terms"] for r in A.approx_distinct_terms(lines).collect()}
    toks = lines.select("file_path", F.explode(cooccurrence_terms("line")).alias("t"))
    exact = {r["file_path"]: r["n"] for r in toks.groupBy("file_path").agg(F.countDistinct("t").alias("n")).collect()}
    exact[None] = toks.select(F.countDistinct("t")).first()[0]
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.02 * n, f
    assert set(est) >= set(exact)


def test_heavy_terms_and_quantiles(spark, sf01):
    lines = corpus.corpus_lines(spark, sf01)
    counts = {r["term"]: r["n"] for r in T.word_count(lines, "words", 1).collect()}
    total = sum(counts.values())
    got = {r["term"]: r["n_est"] for r in A.heavy_terms(lines, 0.001).collect()}
    for t, n in counts.items():
        if n >= 0.001 * total:
            assert t in got and abs(got[t] - n) <= 0.0005 * total
        if n < 0.0005 * total:
            assert t not in got
    sizes = sorted(len(r[0]) for r in T.tokenize(lines, "cooccurrence").select("terms").collect())
    q = {r["q"]: r["terms"] for r in A.line_length_quantiles(lines).collect()}
    assert q[1.0] == sizes[-1]
    n = len(sizes)
    for p in (0.5, 0.9, 0.99, 0.999):
        lo = sizes[max(0, int(p * n - 0.001 * n) - 1)]
        hi = sizes[min(n - 1, int(p * n + 0.001 * n))]
        assert lo <= q[p] <= hi


def test_tag_suggestion_held_out(spark):
    # Made-up items: feature f<k> goes with tag t<k>; noise features are random.
    rnd = random.Random(11)
    feats, tags = [], []
    for i in range(300):
        k = i % 6
        item = f"img{i:03d}"
        feats += [(item, f"f{k}"), (item, f"f{k}b")] + [(item, f"n{rnd.randrange(50)}")]
        tags += [(item, f"t{k}"), (item, f"z{rnd.randrange(9)}")]
    feats.append(("stranger", "never seen"))
    f = spark.createDataFrame(feats, "item string, feature string").distinct()
    t = spark.createDataFrame(tags, "item string, tag string").distinct()
    test_items = f.select("item").distinct().where("xxhash64(item) % 5 = 0 or item = 'stranger'")
    train_t = t.join(test_items, "item", "left_anti")
    test_t = t.join(test_items, "item", "left_semi")
    model = SG.tag_probabilities(f, train_t, k=1)
    top1 = SG.suggest_tags(f.join(test_items, "item", "left_semi"), model, k=1).checkpoint()
    assert top1.count() == test_items.count()
    precision = SG.precision_at_k(top1.where("item != 'stranger'"), test_t)
    assert precision > 0.9 and precision > SG.popular_tags_precision(train_t, test_t, k=1)


def test_term_vectors_reflect_shared_contexts(spark):
    # Made-up corpus: "cat" and "dog" share every context word, "car" none.
    lines = []
    for i in range(40):
        ctx = f"w{i % 8} w{(i + 3) % 8}"
        lines += [f"cat {ctx}", f"dog {ctx}", f"car v{i % 5} v{(i + 2) % 5}"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    pairs = T.cooccurrence_pairs(T.term_bags(df), min_count=1)
    vecs = SG.term_vectors(pairs, dims=128)
    v = {r["term"]: r["vector"] for r in vecs.collect()}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    assert abs(dot(v["cat"], v["cat"]) - 1) < 1e-9
    assert dot(v["cat"], v["dog"]) > 0.95
    assert abs(dot(v["cat"], v["car"])) < 0.5


def _exact_pairs(texts):
    from collections import Counter

    exact = Counter()
    for text in texts:
        bag = Counter(text.split())
        for a, b in itertools.combinations(sorted(bag), 2):
            exact[(a, b)] += bag[a] * bag[b]
    return exact


def test_pair_sketch_never_underestimates_and_stays_within_bound(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(40)]
    texts = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(1, 12))) for _ in range(300)]
    texts += ["w0 w0 w0 w1", "", "w2"]
    rows = [(i, "f", t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line string")
    bags = T.term_bags(lines, "cooccurrence")
    # A deliberately small sketch, so that many pairs share cells.
    epsilon, delta = 0.05, 0.01
    sketch = A.pair_count_sketch(bags, epsilon, delta)
    depth, width = A.sketch_shape(epsilon, delta)
    assert sketch.count() <= depth * width
    exact = _exact_pairs(texts)
    total = sum(exact.values())
    wanted = spark.createDataFrame(list(exact), "term_a string, term_b string")
    est = {
        (r["term_a"], r["term_b"]): r["n_est"]
        for r in A.estimate_pair_counts(sketch, wanted, epsilon, delta).collect()
    }
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)
    over = [k for k in exact if est[k] - exact[k] > epsilon * total]
    assert len(over) <= max(1, int(0.05 * len(exact)))


def pair_weights(lines):
    weights = {}
    for line in lines:
        bag = sorted(collections.Counter(line.split()).items())
        for (a, c), (b, d) in itertools.combinations(bag, 2):
            weights[a, b] = weights.get((a, b), 0) + c * d
    return weights


def test_pair_summary_bounds_hold_and_its_size_does_not_grow(spark):
    """Made-up lines: some pairs recur, and ten times more lines only bring new rare pairs."""
    rnd = random.Random(9)
    sizes = []
    for rare in (300, 3000):
        lines = [f"zig zag w{rnd.randrange(20)} w{rnd.randrange(20)} w{rnd.randrange(20)}" for _ in range(300)]
        lines += ["zig " * 40 + "zag " * 30, "", "alone"] + [f"r{i}a r{i}b r{i}c r{i}d" for i in range(rare)]
        df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").repartition(4)
        error = 0.005
        summary = PS.summarize_pairs(T.term_bags(df, "cooccurrence"), error).cache()
        exact = pair_weights(lines)
        total = sum(exact.values())
        assert summary.where("term_a is null").first()["n"] == total
        wanted = spark.createDataFrame(list(exact), "term_a string, term_b string")
        for row in PS.estimated_counts(summary, wanted).collect():
            assert 0 <= exact[row.term_a, row.term_b] - row.n_est <= error * total
        heavy = {(row.term_a, row.term_b) for row in PS.heavy_pairs(summary, 2 * error, error).collect()}
        assert {p for p, n in exact.items() if n >= 2 * error * total} <= heavy
        assert heavy <= {p for p, n in exact.items() if n >= error * total} and ("zag", "zig") in heavy
        sizes.append(summary.count())
    assert max(sizes) <= 2 / error and sizes[1] <= sizes[0]
    assert PS.heavy_pairs(PS.summarize_pairs(T.term_bags(df.limit(0), "cooccurrence"))).count() == 0


def test_counters_stay_few_while_pairs_are_added():
    """Made-up terms: one pair in three is always the same, the others never come again."""
    counters = PS.PairCounters(50)
    for i in range(200):
        names = pa.array(["a", f"x{i}", f"y{i}", "b"])
        a, x, y, b = counters.number(names)
        counters.add(np.array([a, x, x]), np.array([b, y, b]), np.array([1, 1, 1]))
        counters.settle(20)
        assert len(counters.keys) <= 50 and len(counters.names) <= 150
    counters.settle()
    best = counters.keys[counters.counts.argmax()]
    assert (counters.names[best >> 32], counters.names[best & 0xFFFFFFFF]) == ("a", "b")
    assert counters.total == 600 and 200 - 600 / 51 <= counters.counts.max() <= 200


def test_centrality_matches_a_dense_solution(spark):
    """Made-up pairs: a hub, a chain and a network apart from both."""
    rnd = random.Random(12)
    pairs = {("hub", f"n{i:03d}"): i % 7 + 3 for i in range(120)}
    pairs |= {(f"n{i:03d}", f"n{i + 1:03d}"): 5 for i in range(119)}
    pairs |= {(f"x{i}", f"x{j}"): rnd.randrange(3, 5000) for i, j in itertools.combinations(range(9), 2)}
    names = sorted({name for pair in pairs for name in pair})
    weight = np.zeros((len(names), len(names)))
    for (a, b), n in pairs.items():
        weight[names.index(a), names.index(b)] = weight[names.index(b), names.index(a)] = n
    size = len(names)
    want = np.linalg.solve(np.eye(size) - 0.85 * weight / weight.sum(axis=0), np.full(size, 0.15 / size))
    df = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "term_a string, term_b string, n long")
    got = {row.term: row.score for row in CE.term_centrality(df).collect()}
    assert sorted(got) == names and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[name] / score - 1) for name, score in zip(names, want)) < 1e-3
    assert CE.term_centrality(df.limit(0)).count() == 0


def test_feature_correlation_matches_dense_pearson_despite_an_offset(spark):
    """Made-up images: vectors of different lengths, with a huge common offset."""
    rnd = random.Random(13)
    images = []
    for i in range(60):
        tags = rnd.choices(["sea", "sun", "", "fog"], k=rnd.randrange(5))
        features = [1e9 + rnd.random() + ("sea" in tags), float(i), 7.0][: rnd.randrange(1, 4)]
        images.append((f"i{i}", tags + ["all"], features))
    df = spark.createDataFrame(images, "path string, tags array<string>, features array<double>")
    rows = CR.tag_feature_correlation(df).collect()
    assert {row.tag for row in rows} == {"sea", "sun", "", "fog", "all"}
    for row in rows:
        reach = [(f[row.pos - 1], row.tag in tags) for _, tags, f in images if len(f) >= row.pos]
        x, present = np.array(reach, float).T
        assert row.images == present.sum()
        if row.pos == 3 or row.tag == "all":
            assert row.r is None
        else:
            assert abs(row.r - np.corrcoef(x - 1e9 * (row.pos == 1), present)[0, 1]) < 1e-6


def test_pair_counters_hold_a_bounded_number_of_pairs(monkeypatch):
    """A batch of 2,000 full blocks has 8 million pairs; they never wait all at once."""
    waiting, settle = [], PS.PairCounters.settle

    def noted(self, least=0):
        waiting.append(self._buffered)
        settle(self, least)

    monkeypatch.setattr(PS.PairCounters, "settle", noted)
    blocks = [[{"term": f"{side}{i}", "c": 1} for i in range(64)] for side in "ab"]
    entries = pa.list_(pa.struct([("term", pa.string()), ("c", pa.int64())]))
    batch = pa.record_batch({f"block_{n}": pa.array([b] * 2000, entries) for n, b in zip("ij", blocks)})
    rows = [row for out in PS._count(100_000)(iter([batch])) for row in out.to_pylist()]
    assert {row["n"] for row in rows if row["term_a"]} == {2000} and len(rows) == 64 * 64 + 1
    assert max(waiting) <= PS.BUFFERED_PAIRS + 250 * 64 * 64
