"""All pairs of vectors whose inner product reaches a threshold, without most of the products.

The dimensions of every row are indexed in groups, up to the group from which the row's
remaining norm is so small that these dimensions alone cannot reach the threshold.  Partial
scores are summed over the indexed groups only.  A pair whose partial score and remaining
norms stay below the threshold is dropped; the others are completed.
"""

from __future__ import annotations

import numpy as np

#: Dimensions that are indexed or left out together.
GROUP = 8


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds all inner products of two integer matrices exactly."""
    largest = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def tail_norms(rows: np.ndarray) -> np.ndarray:
    """Each row's norm from every group of dimensions on; the last column is 0."""
    squares = np.add.reduceat(rows.astype(np.float64) ** 2, np.arange(0, rows.shape[1], GROUP), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([tails, np.zeros((len(rows), 1))], axis=1))


class Rows:
    """Integer vectors to be searched, one per row."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.tails = vectors, tail_norms(vectors)
        self.longest = self.tails[:, 0].max(initial=0)

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, row number and score of every pair that scores at least ``least``."""
        kind = exact_type(queries, self.vectors)
        query_tails = tail_norms(queries)
        length = np.maximum(query_tails[:, 0], 1e-9)
        # Rows sorted by the number of groups they index: each group's postings are then a prefix.
        indexed = (self.tails[:, :-1] >= (least / length).min() * (1 - 1e-9)).sum(axis=1)
        order = np.argsort(-indexed, kind="stable")
        indexed, rows, asked = indexed[order], self.vectors[order].astype(kind), queries.astype(kind)
        scores = np.zeros((len(queries), len(rows)), kind)
        groups = self.tails.shape[1] - 1
        ends = [np.searchsorted(-indexed, -group, side="left") for group in range(groups + 1)]
        for group in range(groups):
            dims, end = slice(group * GROUP, (group + 1) * GROUP), ends[group]
            if end:
                scores[:, :end] += asked[:, dims] @ rows[:end, dims].T
        found = []
        for group in range(1, groups + 1):  # a row without any indexed group reaches no threshold
            start, end = ends[group], ends[group - 1]
            if start < end:
                rest = query_tails[:, group, None] * self.tails[order[start:end], group]
                q, r = np.nonzero(scores[:, start:end] + rest * (1 + 1e-6) + 1e-3 >= least[:, None])
                r += start
                dims = slice(group * GROUP, None)
                score = scores[q, r].astype(np.int64)
                if group < groups:
                    score += np.einsum("ij,ij->i", asked[q, dims], rows[r, dims]).astype(np.int64)
                enough = score >= least[q]
                found.append((q[enough], order[r[enough]], score[enough]))
        if not found:
            none = np.zeros(0, np.int64)
            return none, none, none
        return tuple(np.concatenate(parts) for parts in zip(*found))
