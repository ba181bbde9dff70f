"""Estimated pair counts from a summary of fixed size.

The summary holds counters for the heaviest pairs only (Misra and Gries, 1982).  When a task
has more pairs than counters, the first counter that is one too many is subtracted from all,
and those that reach zero are given up.  Each subtraction takes its amount from all counters
at once, so that no pair can lose more than the total weight divided by the number of
counters, whatever the order.  Summaries of different tasks or corpora are merged by adding
them up (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.terms import pair_blocks

#: Largest error of an estimate as a share of the total pair weight.
ERROR = 1e-5
#: Pairs that a task gathers before it adds them to its counters.
BUFFERED_PAIRS = 2_000_000
#: Pairs of blocks that a task expands at once: a million pairs of terms at most.
BATCH_ROWS = 250

SUMMARY = "term_a string, term_b string, n bigint"


class PairCounters:
    """At most ``size`` counters of pairs, and the weight of all pairs that were added."""

    def __init__(self, size: int):
        self.size, self.total = size, 0
        self.names: list[str] = []
        self.numbers: dict[str, int] = {}
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._buffered = 0

    def number(self, terms: pa.Array) -> np.ndarray:
        """A number for each term, the same whenever it comes again."""
        coded = terms.dictionary_encode()
        numbers = []
        for term in coded.dictionary.to_pylist():
            if term not in self.numbers:
                self.numbers[term] = len(self.names)
                self.names.append(term)
            numbers.append(self.numbers[term])
        return np.array(numbers, np.int64)[coded.indices.to_numpy()]

    def add(self, first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> None:
        self._new.append((first << 32 | second, weight))
        self._buffered += len(weight)

    def settle(self, least: int = 0) -> None:
        """Bring buffered pairs into the counters once there are more than ``least``."""
        if self._buffered <= least:
            return
        keys = np.concatenate([self.keys, *(keys for keys, _ in self._new)])
        counts = np.concatenate([self.counts, *(weight for _, weight in self._new)])
        self.total += int(counts[len(self.counts) :].sum())
        self.keys, slot = np.unique(keys, return_inverse=True)
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(self.counts, slot, counts)
        if len(self.keys) > self.size:
            self.counts -= np.partition(self.counts, -self.size - 1)[-self.size - 1]
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]
        self._new, self._buffered = [], 0
        self._forget_terms()

    def _forget_terms(self) -> None:
        """Keep only the names that a counter still needs."""
        used, number = np.unique(np.concatenate([self.keys >> 32, self.keys & 0xFFFFFFFF]), return_inverse=True)
        self.names = [self.names[i] for i in used]
        self.numbers = {name: i for i, name in enumerate(self.names)}
        self.keys = number[: len(self.keys)] << 32 | number[len(self.keys) :]


def _count(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = PairCounters(size)
        for batch in (whole.slice(start, BATCH_ROWS) for whole in batches for start in range(0, whole.num_rows, BATCH_ROWS)):
            blocks = []
            for name in ("block_i", "block_j"):
                lists = batch.column(name)
                entries, lengths = lists.flatten(), np.diff(lists.offsets.to_numpy())
                lengths[lists.is_null().to_numpy(zero_copy_only=False)] = 0
                ends = np.cumsum(lengths)
                blocks.append((counters.number(entries.field("term")), entries.field("c").to_numpy(), ends - lengths, ends))
            (terms_i, c_i, starts_i, ends_i), (terms_j, c_j, starts_j, ends_j) = blocks
            for a, b, c, d in zip(starts_i.tolist(), ends_i.tolist(), starts_j.tolist(), ends_j.tolist()):
                if c == d:  # a block with itself
                    left, right = np.triu_indices(b - a, 1)
                    counters.add(terms_i[a:b][left], terms_i[a:b][right], c_i[a:b][left] * c_i[a:b][right])
                else:
                    first, second = np.repeat(terms_i[a:b], d - c), np.tile(terms_j[c:d], b - a)
                    counters.add(first, second, np.outer(c_i[a:b], c_j[c:d]).ravel())
            counters.settle(BUFFERED_PAIRS)
        counters.settle()
        names = pa.array([*counters.names, None], pa.string())
        # The last row, without terms, carries the total.
        first, second = (np.append(part, len(names) - 1) for part in (counters.keys >> 32, counters.keys & 0xFFFFFFFF))
        table = pa.table({"term_a": names.take(pa.array(first)), "term_b": names.take(pa.array(second)), "n": np.append(counters.counts, counters.total)})
        yield from table.to_batches(max_chunksize=50_000)

    return count


def summarize_pairs(bags: DataFrame, error: float = ERROR) -> DataFrame:
    """``term_a, term_b, n``: a summary of all weighted pair counts, with at most ``2 / error`` rows.

    One row without terms holds the total weight of all pairs.  A pair's ``n`` is at most its
    count, and less by ``error`` times the total at most; a pair that is not listed has no
    more than that.
    """
    # A quarter of the error goes to the counters, the rest to rows that are left out below.
    blocks = pair_blocks(bags).select("block_i", "block_j")
    return merge_summaries(blocks.mapInArrow(_count(int(4 / error)), SUMMARY), error)


def merge_summaries(summaries: DataFrame, error: float = ERROR) -> DataFrame:
    """One summary from the rows of several, of different tasks or corpora."""
    merged = summaries.groupBy("term_a", "term_b").agg(F.sum("n").alias("n"))
    total = summaries.where("term_a is null").select(F.sum("n")).scalar()
    return merged.where((F.col("n") >= 0.75 * error * total) & (F.col("n") > 0))


def estimated_counts(summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """``term_a, term_b, n_est`` for any pairs with ``term_a < term_b``."""
    return pairs.select("term_a", "term_b").join(summary, ["term_a", "term_b"], "left").select(
        "term_a", "term_b", F.coalesce("n", F.lit(0)).cast("double").alias("n_est")
    )


def heavy_pairs(summary: DataFrame, share: float = 2 * ERROR, error: float = ERROR) -> DataFrame:
    """``term_a, term_b, n_est``: all pairs with at least ``share`` of the total weight.

    Pairs with less than ``share - error`` of it are never among them.
    """
    total = summary.where("term_a is null").select(F.sum("n")).scalar()
    listed = summary.where("term_a is not null").where(F.col("n") >= (share - error / 2) * total)
    return listed.select("term_a", "term_b", F.col("n").cast("double").alias("n_est"))
