"""Ranked search against scores computed one by one."""

from __future__ import annotations

import collections
import math
import random

from cotally.operators import search as S


def scores(documents: dict[int, str], text: str) -> list[tuple[int, float]]:
    """All documents that share a term with the text, best first."""
    bags = {i: collections.Counter(words.split()) for i, words in documents.items() if words and words.split()}
    mean = sum(bag.total() for bag in bags.values()) / len(bags)
    held = collections.Counter(term for bag in bags.values() for term in bag)
    found = {}
    for i, bag in bags.items():
        shared = set(text.split()) & set(bag)
        if shared:
            found[i] = round(sum(
                math.log(1 + (len(bags) - held[t] + 0.5) / (held[t] + 0.5))
                * 2.2 * bag[t] / (bag[t] + 1.2 * (0.25 + 0.75 * bag.total() / mean))
                for t in shared
            ), 6)
    return sorted(found.items(), key=lambda pair: (-pair[1], pair[0]))


def test_one_index_serves_several_searches(spark, scratch):
    """Made-up documents: common and rare words, copies that tie, and empty texts."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    documents = {i: " ".join(rnd.choices(words, [1 / (j + 1) for j in range(60)], k=rnd.randint(1, 40))) for i in range(400)}
    documents |= {500 + i: documents[i % 3] for i in range(30)}
    documents |= {600: None, 601: "", 602: " \n\t", 603: "only here"}
    index = str(scratch / "index")
    S.build_index(spark.createDataFrame(list(documents.items()), "doc_id long, text string").repartition(5), index)
    batches = [
        {1: "w0 w1 w2", 2: "w59", 3: "nothing known", 4: None, 5: "here w0 w0 w0"},
        {i: " ".join(rnd.choices(words, k=rnd.randint(1, 30))) for i in range(10, 30)},
    ]
    for texts in batches:
        searches = spark.createDataFrame([*texts.items(), (None, "w0")], "item_id long, text string")
        for k in (1, 10):
            got = [tuple(row) for row in S.search(spark, index, searches, k).collect()]
            want = {
                (item, rank, doc, score)
                for item, text in texts.items()
                for rank, (doc, score) in enumerate(scores(documents, text or "")[:k], 1)
            }
            assert len(got) == len(set(got)) and set(got) == want
