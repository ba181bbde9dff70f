"""Families of documents around the similarity threshold, against all pairs compared.

All texts are made up for these tests.
"""

from __future__ import annotations

import itertools
import random

import pytest

from cotally.llm.jaccard import BITMAP, _nearest_leaders, link_similar


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_families_near_the_threshold(spark, words, percent):
    rnd = random.Random(percent)
    texts: dict[int, str] = {}
    for family in range(8):
        base = [f"f{family}w{rnd.randrange(500)}" for _ in range(rnd.choice([40, 150, 600]))]
        for _ in range(35):
            text = list(base)
            for _ in range(rnd.randrange(1 + len(base) // 40)):
                text[rnd.randrange(len(text))] = f"new{rnd.randrange(10**6)}"
            texts[rnd.randrange(10**6)] = " ".join(text)
    passage = " ".join(f"shared{i}" for i in range(60))
    texts |= {10**6 + i: f"{passage} " + " ".join(f"own{i}x{j}" for j in range(i % 50)) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(6)
    split = {i: text.split() for i, text in texts.items()}
    sets = {i: {tuple(t[k : k + words]) for k in range(max(1, len(t) - words + 1))} for i, t in split.items()}
    want = components(sets, percent)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in link_similar(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), want[i]) for i in texts}
    assert 20 < len(set(want.values())) < len(texts)


def test_later_rounds_compare_a_document_with_other_leaders(spark):
    """A document unlike the leader of one round meets several other members of the family."""
    same = ["100 size", "1 matches", "1L weight", *(f"0L {name}" for name in BITMAP)]
    family = spark.range(30).selectExpr("id doc_id", "0L label", "0L low", *same)
    outside = spark.range(100, 101).selectExpr("id doc_id", "id label", "0L low", *same)
    shingles = spark.range(40).withColumnRenamed("id", "shingle")
    apart = family.unionByName(outside).crossJoin(shingles)
    met = [{(row.a, row.b) for row in _nearest_leaders(apart, 80, stars).collect()} for stars in range(3)]
    assert {b for pairs in met for _, b in pairs} == {100}
    assert len(met[0]) == 1 and len(met[1]) > 3
    assert met[1] != met[2]
