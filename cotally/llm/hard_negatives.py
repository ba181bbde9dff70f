"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Anchors are compared with all rows, a block of anchors at a time.  Every task searches its
rows for pairs above a threshold (see ``threshold_search``).  It starts with a high threshold
and lowers it until each of the anchor's windows holds enough rows; what the windows hold
then is the threshold for the task's next rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.llm.storage import stored
from cotally.llm.threshold_search import Rows

#: Anchors that are sent to all tasks at once: a few megabytes.
ANCHORS_PER_BLOCK = 10_000
#: Rows for one task.  Each task returns its own best rows of every window.
ROWS_PER_TASK = 200_000
#: Rows and anchors that are compared in one step; their scores take 16 MB.
ROWS_PER_STEP, ANCHORS_PER_STEP = 16_384, 256
#: Each lower threshold as a share of the one before.
STEP_DOWN = 0.75

NONE = -(1 << 62)
FOUND = "anchor_id bigint, place int, vec_id bigint, score bigint"
RESULT = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)


class Windows(NamedTuple):
    """What is searched for a block of anchors; all scores are between ``floor`` and ``ceiling``.

    Each anchor has one row of windows.  A window whose ceiling is below its floor is unused.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    same_label: bool
    size: int


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, one row per ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    tasks = max(vectors.count() // ROWS_PER_TASK + 1, vectors.sparkSession.sparkContext.defaultParallelism)
    return (
        rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), vector.alias("vector")).alias("row"))
        .repartition(tasks, "vec_id")
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    size = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (size == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = values
    return out


def _best(scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` of each row by higher score, then smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :size]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


class Search:
    """The best rows seen so far in every window of a block of anchors."""

    def __init__(self, asked: Windows):
        self.asked = asked
        shape = (*asked.floor.shape, asked.size)
        self.scores, self.ids = np.full(shape, NONE), np.full(shape, np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        rows = Rows(vectors)
        for start in range(0, len(self.asked.ids), ANCHORS_PER_STEP):
            anchors = np.arange(start, min(start + ANCHORS_PER_STEP, len(self.asked.ids)))
            self._add(anchors, rows, ids, labels)

    def _needed(self, anchors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The least score that could still enter one of the anchor's windows."""
        floor, used = self.asked.floor[anchors], self.asked.floor[anchors] <= self.asked.ceiling[anchors]
        return np.where(used, np.maximum(floor, scores[..., -1]), 1 << 62).min(axis=1)

    def _add(self, anchors: np.ndarray, rows: Rows, ids: np.ndarray, labels: np.ndarray) -> None:
        needed = self._needed(anchors, self.scores[anchors])
        queries = self.asked.vectors[anchors]
        most = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * rows.longest + 1
        most = np.minimum(most, self.asked.ceiling[anchors].max(axis=1)).astype(np.int64)
        full = (self.scores[anchors][..., -1] > NONE).all(axis=1)
        least = np.where(full, needed, np.maximum(needed, (STEP_DOWN * most).astype(np.int64)))
        left = np.flatnonzero(needed <= most)
        while len(left):
            query, row, score = rows.reaching(queries[left], least[left])
            scores, found = self._with(anchors[left], query, ids[row], labels[row], score)
            needed = self._needed(anchors[left], scores)
            done = least[left] <= needed
            self.scores[anchors[left[done]]], self.ids[anchors[left[done]]] = scores[done], found[done]
            left, needed = left[~done], needed[~done]
            lower = np.where(least[left] > 16, STEP_DOWN * least[left], NONE).astype(np.int64)
            least[left] = np.maximum(lower, needed)

    def _with(self, anchors, query, ids, labels, score) -> tuple[np.ndarray, np.ndarray]:
        """The anchors' windows with the pairs that were found added to them."""
        asked = self.asked
        same = labels == asked.labels[anchors[query]]
        fits = same & (ids != asked.ids[anchors[query]]) if asked.same_label else ~same
        query, ids, score = query[fits], ids[fits], score[fits]
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        scores, found = self.scores[anchors].copy(), self.ids[anchors].copy()
        for place in range(asked.floor.shape[1]):
            at = anchors[query]
            inside = np.flatnonzero((score >= asked.floor[at, place]) & (score <= asked.ceiling[at, place]))
            owner = query[inside]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            inside, owner, rank = inside[rank < asked.size], owner[rank < asked.size], rank[rank < asked.size]
            more_scores = np.full((len(anchors), asked.size), NONE)
            more_ids = np.full((len(anchors), asked.size), np.iinfo(np.int64).max)
            more_scores[owner, rank], more_ids[owner, rank] = score[inside], ids[inside]
            scores[:, place], found[:, place] = _best(
                np.concatenate([scores[:, place], more_scores], axis=1),
                np.concatenate([found[:, place], more_ids], axis=1),
                asked.size,
            )
        return scores, found

    def result(self) -> pa.RecordBatch:
        anchor, place, rank = np.nonzero(self.scores > NONE)
        return pa.record_batch({
            "anchor_id": self.asked.ids[anchor],
            "place": place.astype(np.int32),
            "vec_id": self.ids[anchor, place, rank],
            "score": self.scores[anchor, place, rank],
        })


def best_rows(rows: DataFrame, asked: Windows) -> DataFrame:
    """``anchor_id, place, vec_id, score, rank``: the first ``asked.size`` rows of each window."""
    sent = rows.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, width, held = Search(sent.value), sent.value.vectors.shape[1], []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_PER_STEP:
                add(found, held, width)
                held = []
        if held:
            add(found, held, width)
        yield found.result()

    def add(found: Search, held: list[pa.RecordBatch], width: int) -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        if table.num_rows:
            vectors = matrix(pa.concat_arrays(table["vector"].chunks), width)
            found.add(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors)

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= asked.size)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    scale: int = 256,
    block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` is a condition on ``vec_id``.
    A score is the inner product of two vectors of whole numbers, ``floor(scale * x)``.  An
    anchor's positives are the ``positives`` other rows of its label with the highest scores.
    For each of them, the negatives are the best rows of other labels that score between
    ``least`` and ``most`` percent of it.  Ties go to the smaller id.

    Rows with a null or non-finite component, vector, label or id take no part.  Of rows that
    repeat a ``vec_id``, the one with the smallest label and vector counts.  Shorter vectors
    end in zeros.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors, scale), "negatives-rows")
    width = rows.select(F.max(F.size("vector"))).first()[0] or 1
    mined, last = [], None
    while True:
        chosen = rows.where(anchors) if last is None else rows.where(anchors).where(F.col("vec_id") > last)
        taken = chosen.orderBy("vec_id").limit(block).toArrow().combine_chunks()
        if taken.num_rows:
            mined.append(_mine(rows, taken, width, positives, negatives, least, most))
            last = taken["vec_id"][-1].as_py()
        if taken.num_rows < block:
            break
    if not mined:
        return spark.createDataFrame([], RESULT)
    found = mined[0]
    for more in mined[1:]:
        found = found.unionAll(more)
    return found


def _mine(rows: DataFrame, taken: pa.Table, width: int, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    ids, labels = taken["vec_id"].to_numpy(), taken["label"].to_numpy()
    block = (ids, labels, matrix(pa.concat_arrays(taken["vector"].chunks), width))
    anywhere = np.full((len(ids), 1), NONE), np.full((len(ids), 1), -NONE)
    near = best_rows(rows, Windows(*block, *anywhere, same_label=True, size=positives)).toArrow()
    anchor, place = np.searchsorted(ids, near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1
    score = near["score"].to_numpy()
    floor, ceiling = np.full((len(ids), positives), 1), np.full((len(ids), positives), 0)
    floor[anchor, place], ceiling[anchor, place] = -(-least * score // 100), most * score // 100
    found = best_rows(rows, Windows(*block, floor, ceiling, same_label=False, size=negatives))
    partners = rows.sparkSession.createDataFrame(
        near.select(["anchor_id", "rank", "vec_id", "score"]).rename_columns(["anchor_id", "nth", "positive_id", "positive_score"])
    )
    joined = found.join(partners, (found["anchor_id"] == partners["anchor_id"]) & (found["place"] + 1 == partners["nth"]))
    return stored(
        joined.select(
            found["anchor_id"], "positive_id", found["rank"], F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ),
        "negatives-block",
    )
