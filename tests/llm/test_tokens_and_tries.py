"""Token ids, shared conversation beginnings and hard negatives against brute force.

All texts and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotally.llm import byte_pairs
from cotally.llm.conversation_trie import conversation_trie
from cotally.llm.hard_negatives import mine_hard_negatives
from cotally.llm.node_table import NodeTable
from cotally.llm.threshold_search import Rows

PIECES = ["a", "'s", "'", "'re", "!", "\n", " ", "  ", "é", "漢", "🎉", "12", "the", "ing", "<|endoftext|>", "<|", "|>", "\x00", " "]


def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_joined_halves_equal_the_whole():
    coder, ranks = tokenizer(), byte_pairs.default_ranks()
    encode, unbroken = byte_pairs.encoder(ranks), byte_pairs.encoding(ranks).special_tokens_set
    rnd = random.Random(1)
    for _ in range(2000):
        some = rnd.sample(PIECES, rnd.randint(2, 8))
        text = "".join(rnd.choices(some, k=rnd.randint(1, 60)))
        parts = byte_pairs.cut_text(text, rnd.choice([1, 2, 3, 7]), unbroken)
        assert "".join(parts) == text
        joined = byte_pairs.join_all([encode(part) for part in parts], ranks)
        assert joined.tolist() == coder.encode(text, add_special_tokens=False).ids, text


def test_long_and_odd_texts_round_trip(spark):
    texts = [None, "", "x <|endoftext|> y", "ab" * 3000, "漢字" * 1500 + " <|endoftext|>" * 200, " \n\t", "é" * 500]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "again", None), (3, "again", None), (None, "gone", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    coder = tokenizer()
    want = sorted((i, text or "") for i, text, _ in rows if i is not None)
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, part=256)).collect()
    assert sorted((row.doc_id, row.text) for row in found) == want
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == coder.encode(row.text, add_special_tokens=False).ids
    assert byte_pairs.encode_texts(docs.limit(0)).count() == 0


def test_every_digest_has_its_own_slot():
    keys = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, (2, 5000))
    table = NodeTable(*keys)
    slots = table.slots(*keys)
    assert sorted(slots) == list(range(5000))
    assert (table.slots(keys[0], keys[1] ^ 1) == -1).all()


def trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    children = {node: [other for other in members if other and other[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
            leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, found in members.items()
    }


def test_conversation_trie(spark):
    rnd = random.Random(3)
    conversations = {c: [(rnd.choice("ua"), rnd.choice(["hi", "yes", "", "été"])) for _ in range(rnd.randint(0, 6))] for c in range(150)}
    conversations |= {1000 + c: [("u", "hello"), ("a", "hi"), ("u", "bye")] for c in range(60)}  # copies
    conversations[2000] = [("u", "hello")] * 300  # a long one
    conversations[2001] = [("", "")]
    rows = [(c, None if d == 0 else d, r or None, t or None, 7) for c, said in conversations.items() for d, (r, t) in enumerate(said)]
    rows.append((None, 1, "u", "lost", 7))
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = [tuple(row) for row in conversation_trie(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == trie(conversations)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_threshold_search_finds_every_pair():
    rnd = np.random.default_rng(4)
    vectors, queries = (rnd.integers(-90, 90, (n, 21)) for n in (300, 20))
    vectors[7] = 0
    products = queries @ vectors.T
    for least in (30_000, 9_000, 1, 0, -5_000, -(1 << 62)):
        query, row, score = Rows(vectors).reaching(queries, np.full(20, least))
        assert {*zip(query.tolist(), row.tolist())} == {*zip(*(found.tolist() for found in np.nonzero(products >= least)))}
        assert (score == products[query, row]).all()


def negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            entry = (label, [math.floor(256 * x) for x in vector])
            usable[vec_id] = min(usable.get(vec_id, entry), entry)
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every == 0:
            score = {i: sum(x * y for x, y in zip(vector, other)) for i, (_, other) in usable.items()}
            order = sorted(usable, key=lambda i: (-score[i], i))
            for positive in [i for i in order if usable[i][0] == label and i != anchor][:5]:
                top = score[positive]
                near = [i for i in order if usable[i][0] != label and 80 * top <= 100 * score[i] <= 100 * top]
                out |= {(anchor, positive, rank, i, top, score[i]) for rank, i in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("block", [10_000, 7])
def test_hard_negatives(spark, block):
    rnd = random.Random(5)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(10)], rnd.randrange(3)) for i in range(200)]
    rows += [(200 + i, [0.5] * 10, i % 2) for i in range(60)]  # ties
    rows += [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")], 1), (303, [float("inf")], 0), (304, [1.0], None)]
    rows += [(None, [1.0], 1), (305, [2.0, 1.0], 1), (306, [], 2), (5, [3.0] * 10, 0), rows[20]]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, label int, rank int")
    found = [tuple(row) for row in mine_hard_negatives(table.repartition(4), F.col("vec_id") % 10 == 0, block=block).collect()]
    assert len(found) == len(set(found)) and set(found) == negatives(rows, 10)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
