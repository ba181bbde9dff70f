"""Pack tokenized documents into training sequences by hierarchical best fit.

Each task packs its own pieces by best fit, longest first.  Sequences that are nearly full
are finished.  The others become items themselves, are brought together in fewer tasks and
packed again, until packing them gains nothing more.  Tokens never leave the task that made
them; only piece lengths are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.byte_pairs import default_ranks, encoder
from cotally.llm.storage import corpus, stored

CAPACITY = 1024
END_OF_TEXT = 2

#: Items that one task packs; their lengths and places take a few megabytes.
ITEMS_PER_TASK = 50_000

PIECES = "item bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACES = "item bigint, bin bigint, offset bigint, fill bigint"


def cut_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each text, add the end-of-text id, and cut what exceeds one sequence.

    All pieces but the first have ``capacity`` ids.  An added token's name in a text becomes
    that token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        task = TaskContext.get().partitionId() << 36
        made = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text), END_OF_TEXT).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((task + made, doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, made = end, made + 1
            yield _batch(rows, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), PIECES)

    return docs.mapInArrow(cut, PIECES)


def _batch(rows: list[tuple], kinds: tuple, schema: str) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items longest first, each in the fullest bin that still holds it.

    Returns each item's bin and offset, and each bin's fill.  Open bins are kept by the
    room they have left; a bit mask finds the least sufficient room at once.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                mask ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, capacity - room
        fill[chosen] += length
        if room > length:
            with_room[room - length].append(chosen)
            mask |= 1 << (room - length)
    return bins, offsets, np.array(fill, np.int64)


def _packer(level: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            bins, offsets, fill = best_fit(table["length"].to_numpy(), capacity)
            task = (level << 58) + (TaskContext.get().partitionId() << 34)
            yield from pa.table(
                {"item": table["item"], "bin": bins + task, "offset": offsets, "fill": fill[bins]}
            ).to_batches()

    return pack


def pack_sequences(
    docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY, nearly_full: float = 0.998
) -> DataFrame:
    """One row per piece with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``ranks_path`` is the tokenizer's rank file (default: in the folder TOKENIZER_DIR).
    Null and empty texts still give one piece that holds the end-of-text id.  An empty
    table gives no rows; repeated rows are packed each on its own.
    """
    ranks_path = ranks_path or default_ranks()
    pieces = stored(cut_pieces(corpus(docs), ranks_path, capacity), "packing-pieces")
    items, count, level = pieces.select("item", "length"), pieces.count(), 0
    placed = pieces.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    while count:
        tasks = max(1, round(count / ITEMS_PER_TASK))
        level += 1
        places = stored(items.repartition(tasks, "item").mapInArrow(_packer(level, capacity), PLACES), "packing-places")
        step = places.select(F.col("item").alias("sequence_id"), "bin", F.col("offset").alias("more"))
        placed = placed.join(step, "sequence_id", "left").select(
            "item",
            F.coalesce("bin", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("more", F.lit(0))).alias("offset"),
        )
        underfull = places.where(F.col("fill") < nearly_full * capacity).groupBy(F.col("bin").alias("item")).agg(F.first("fill").alias("length"))
        left = underfull.count()
        if tasks == 1 or left > 0.98 * count:
            break
        items, count = underfull, left
    return pieces.join(placed, "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
