"""Find benchmark passages in training documents by suffix arrays over the documents.

Each slice of the documents is a shard.  Its suffix array lists, in word order, every place
from which a benchmark passage could start.  Every benchmark suffix is looked up by binary
search; the range it finds gives all verbatim matches with their locations, and matches
that overlap join to the longest ones.  The benchmark is sent to the tasks in blocks of
bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.grams import LETTERS_AND_DIGITS, sliced, text_bytes, words_of
from cotally.llm.storage import corpus, stored

#: Words of a passage that must stand together.
WINDOW = 13
#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 2 << 20

HITS = "row bigint, doc_id bigint, n_words bigint, hit_words array<int>, items array<string>"


class Passages(NamedTuple):
    """Benchmark windows to look up: sorted vocabulary, word ranks, lengths and item numbers."""

    vocabulary: np.ndarray
    ranks: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]


def passages(items: list[tuple[str, str]]) -> Passages:
    """All windows of the items; an item with fewer words is one shorter window."""
    data, at = text_bytes(pa.array([text or "" for _, text in items], pa.string()))
    words = words_of(data, at, LETTERS_AND_DIGITS)
    vocabulary = np.unique(words.hashes)
    ranks = (np.searchsorted(vocabulary, words.hashes) + 1).astype(np.uint32)
    rows, lengths, owners = [], [], []
    for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        size = min(WINDOW, end - start)
        if size:
            found = np.zeros((end - start - size + 1, WINDOW), np.uint32)
            found[:, :size] = np.lib.stride_tricks.sliding_window_view(ranks[start:end], size)
            rows.append(found)
            lengths += [size] * len(found)
            owners += [item] * len(found)
    table = np.concatenate(rows) if rows else np.zeros((0, WINDOW), np.uint32)
    return Passages(vocabulary, table, np.array(lengths, np.int64), np.array(owners, np.int64), [name for name, _ in items])


def sort_keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of word ranks as byte strings that sort in word order."""
    return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def suffix_array(ranks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes (to ``WINDOW`` words) that start with ``least`` known words, and where.

    A rank of 0 is a word no benchmark has, or the end of a text; what follows it is cut off.
    """
    unknown = np.flatnonzero(ranks == 0)
    places = np.flatnonzero(ranks)
    known = np.append(unknown, len(ranks))[np.searchsorted(unknown, places)] - places
    places, known = places[known >= least], known[known >= least]
    padded = np.append(ranks, np.zeros(WINDOW, np.uint32))
    suffixes = padded[places[:, None] + np.arange(WINDOW)]
    suffixes[np.arange(WINDOW) >= known[:, None]] = 0
    keys = sort_keys(suffixes)
    order = np.argsort(keys, kind="stable")
    return keys[order], places[order]


def find_passages(docs: DataFrame, sought: Passages) -> DataFrame:
    """Per document (``row, doc_id, text``) its number of words, the words inside a match, and the items matched."""
    sent = docs.sparkSession.sparkContext.broadcast(sought)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        least = int(wanted.lengths.min()) if len(wanted.lengths) else WINDOW
        above = wanted.ranks.copy()
        above[np.arange(WINDOW) >= wanted.lengths[:, None]] = 0xFFFFFFFF
        lowest, highest = sort_keys(wanted.ranks), sort_keys(above)
        for batch in sliced(batches):
            data, at = text_bytes(batch.column("text"))
            words = words_of(data, at, LETTERS_AND_DIGITS)
            n = len(words.hashes)
            # One free place after each text keeps matches from running on into the next.
            ranks = np.zeros(n + batch.num_rows, np.uint32)
            place = np.arange(n) + words.text_of
            if len(wanted.vocabulary):
                near = np.searchsorted(wanted.vocabulary, words.hashes).clip(max=len(wanted.vocabulary) - 1)
                ranks[place] = np.where(wanted.vocabulary[near] == words.hashes, near + 1, 0)
            keys, places = suffix_array(ranks, least)
            low = np.searchsorted(keys, lowest, side="left")
            high = np.searchsorted(keys, highest, side="right")
            yield _hits(batch, words.first, wanted, places, low, high)

    return docs.mapInArrow(scan, HITS)


def _hits(batch, first, wanted, places, low, high) -> pa.RecordBatch:
    hits: list[set[int]] = [set() for _ in range(batch.num_rows)]
    items: list[set[int]] = [set() for _ in range(batch.num_rows)]
    starts = first[:-1] + np.arange(batch.num_rows)
    for window in np.flatnonzero(high > low):
        found = places[low[window] : high[window]]
        texts = np.searchsorted(starts, found, side="right") - 1
        for text, word in zip(texts.tolist(), (found - starts[texts]).tolist()):
            hits[text].update(range(word, word + int(wanted.lengths[window])))
            items[text].add(int(wanted.items[window]))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("row"),
            batch.column("doc_id"),
            pa.array(np.diff(first), pa.int64()),
            pa.array([sorted(h) for h in hits], pa.list_(pa.int32())),
            pa.array([sorted({wanted.names[i] for i in found}) for found in items], pa.list_(pa.string())),
        ],
        ["row", "doc_id", "n_words", "hit_words", "items"],
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents hold passages of the benchmark (``item_id, text``), and how much.

    Result: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` and the
    ``items`` themselves.  A document is contaminated if at least a twentieth of its words
    lie in matches.  Null or empty texts have no words, match nothing and are clean; items
    without an id or without words are never found.  Repeated rows give a row each.
    """
    texts = corpus(docs).withColumn("row", F.monotonically_increasing_id())
    items = benchmark.where(benchmark["item_id"].isNotNull()).select(
        benchmark["item_id"].cast("string").alias("item_id"), benchmark["text"].cast("string").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    if blocks > 1:  # written, so that every pass meets the same row numbers
        texts = stored(texts, "benchmark-texts")
    found = None
    for block in range(blocks):
        sought = passages([tuple(row) for row in items.where(part == block).collect()])
        here = find_passages(texts, sought)
        found = here if found is None else found.unionByName(here)
    if blocks > 1:
        found = found.groupBy("row", "doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        "items",
    )
