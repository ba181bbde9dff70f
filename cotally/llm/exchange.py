"""Compare windows of all documents by hash without making a row for every window.

Tasks read documents in slices.  A slice sends its entries, packed by numpy, to shards
chosen by hash; a shard sees all entries with its hashes and answers the slices that need
to know.  Answers are then handed out per document.  Entries that a slice holds several
times are settled there, so a passage that very many documents share reaches its shard
once per slice, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.grams import sliced
from cotally.llm.storage import corpus, discard, stored

#: Text whose entries one shard compares.
SHARD_BYTES = 16 << 20

SENT = "slice bigint, shard int, packed binary, doc_ids binary, text_ids binary"
ANSWERED = "slice bigint, packed binary"
FOUND = "doc_id bigint, text_id bigint, found binary"


class Outgoing(NamedTuple):
    """What a slice sends: entries with the hash that routes each, and what it knows itself.

    Both arrays are structured; the field ``text`` is the row of the slice they belong to.
    """

    routes: np.ndarray
    entries: np.ndarray
    settled: np.ndarray


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, text``: rows that repeat an id with another text stay apart."""
    return corpus(docs).select("doc_id", F.xxhash64("text").alias("text_id"), "text")


def shard_count(texts: DataFrame) -> int:
    """Shards grow with the text, so that each compares about as much at any size."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // SHARD_BYTES))


def exchanged(
    texts: DataFrame,
    shards: int,
    send: Callable[[pa.RecordBatch], Outgoing],
    entry: np.dtype,
    settle: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    answer: np.dtype,
) -> DataFrame:
    """Per document the packed answers it got: ``doc_id, text_id, found``.

    ``settle`` gets all entries of a shard and each one's slice; it returns answers and the
    slice each goes to.  Documents without an answer are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in sliced(batches):
            out = send(batch)
            route = (out.routes % np.uint64(shards)).astype(np.int64)
            order = np.argsort(route, kind="stable")
            entries = out.entries[order]
            used, starts = np.unique(route[order], return_index=True)
            ends = np.append(starts[1:], len(entries))
            parts = [entries[a:b].tobytes() for a, b in zip(starts, ends)]
            nothing = [None] * len(used)
            # The slice's own row lists its documents and what is already settled.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number] * (len(used) + 1), pa.int64()),
                    pa.array([*used.tolist(), -1], pa.int32()),
                    pa.array([*parts, out.settled.tobytes()], pa.binary()),
                    pa.array([*nothing, batch.column("doc_id").to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                    pa.array([*nothing, batch.column("text_id").to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                ],
                ["slice", "shard", "packed", "doc_ids", "text_ids"],
            )
            number += 1

    def compare(table: pa.Table) -> pa.Table:
        parts = table["packed"].to_pylist()
        slices = np.repeat(table["slice"].to_numpy(), [len(p) // entry.itemsize for p in parts])
        answers, to = settle(np.frombuffer(b"".join(parts), entry), slices)
        order = np.argsort(to, kind="stable")
        used, starts = np.unique(to[order], return_index=True)
        ends = np.append(starts[1:], len(to))
        packed = [answers[order[a:b]].tobytes() for a, b in zip(starts, ends)]
        return pa.table({"slice": pa.array(used, pa.int64()), "packed": pa.array(packed, pa.binary())})

    def deliver(table: pa.Table) -> pa.Table:
        answers = np.frombuffer(b"".join(table["packed"].to_pylist()), answer)
        doc_ids, text_ids = (
            np.frombuffer(next(x for x in table[name].to_pylist() if x is not None), np.int64)
            for name in ("doc_ids", "text_ids")
        )
        answers = answers[np.argsort(answers["text"], kind="stable")]
        used, starts = np.unique(answers["text"], return_index=True)
        ends = np.append(starts[1:], len(answers))
        return pa.table(
            {
                "doc_id": doc_ids[used],
                "text_id": text_ids[used],
                "found": pa.array([answers[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            }
        )

    sent = stored(texts.mapInArrow(pack, SENT), "exchange-sent")
    answered = sent.where("shard >= 0").select("shard", "slice", "packed").groupBy("shard").applyInArrow(compare, ANSWERED)
    own = sent.where("shard < 0").select("slice", "packed", "doc_ids", "text_ids")
    both = own.unionByName(answered, allowMissingColumns=True)
    found = stored(both.groupBy("slice").applyInArrow(deliver, FOUND), "exchange-found")
    discard(sent)
    return found


def with_answers(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Texts with the list ``found`` of their packed answers."""
    lists = found.dropDuplicates(["doc_id", "text_id"])
    return texts.join(lists.hint("shuffle_hash"), ["doc_id", "text_id"], how)


def unpacked(batch: pa.RecordBatch, answer: np.dtype) -> np.ndarray:
    """All answers of a batch's rows; ``text`` becomes their row in this batch."""
    parts = [part or b"" for part in batch.column("found").to_pylist()]
    answers = np.frombuffer(b"".join(parts), answer).copy()
    answers["text"] = np.repeat(np.arange(len(parts)), [len(p) // answer.itemsize for p in parts])
    return answers


def packed(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """A structured array from its columns."""
    rows = np.empty(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        rows[name] = values
    return rows


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where rows, sorted by the keys, start a new combination of them."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)
