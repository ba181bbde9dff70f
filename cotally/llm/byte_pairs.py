"""Turn texts into byte-pair token ids and back.

A long text is cut into parts that are encoded in parallel.  The ids of neighbouring parts
are then joined like a tree, two by two: the tokens around a join are encoded again as one
text, over a window that grows until its first and last token are those that both sides
already had.  What lies outside the window cannot change, so the result is exactly that of
encoding the whole text at once.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.grams import sliced
from cotally.llm.storage import corpus, stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text that one task encodes at once.
PART = 1 << 14
#: Tokens on either side of a join that are encoded again at first.
WINDOW = 4

IDS = "doc_id bigint, ids binary"

_encodings: dict[str, object] = {}


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encoding(ranks_path: str):
    """The byte-pair encoding of a rank file, loaded once per process.

    The added tokens, such as an end-of-text mark, stand in the JSON file beside it.
    """
    if ranks_path not in _encodings:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        described = json.loads(Path(ranks_path).with_suffix(".json").read_text(encoding="utf-8"))
        added = {token["content"]: token["id"] for token in described["added_tokens"]}
        _encodings[ranks_path] = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added
        )
    return _encodings[ranks_path]


def encoder(ranks_path: str) -> Callable[[str], np.ndarray]:
    """Encodes one text; an added token's name in it becomes that token."""
    coder = encoding(ranks_path)
    return lambda text: coder.encode_to_numpy(text, allowed_special="all")


def cut_text(text: str, size: int, unbroken: set[str]) -> list[str]:
    """Parts of about ``size`` characters; the ``unbroken`` strings are never cut."""
    parts, start = [], 0
    while start < len(text):
        end = start + size
        for token in unbroken:
            # A token that the cut would divide begins less than its length before it.
            at = text.find(token, max(start, end - len(token) + 1), end + len(token) - 1)
            if at >= 0:
                end = at + len(token)
        parts.append(text[start:end])
        start = end
    return parts


def join_ids(left: np.ndarray, right: np.ndarray, ranks_path: str) -> np.ndarray:
    """Token ids of a text from the ids of its two halves."""
    coder, encode = encoding(ranks_path), encoder(ranks_path)
    reach = WINDOW
    while True:
        before, after = left[-reach:], right[:reach]
        whole = len(before) == len(left) and len(after) == len(right)
        window = coder.decode_bytes(np.concatenate([before, after]).tolist())
        try:
            again = encode(window.decode("utf-8"))
        except UnicodeDecodeError:  # the window starts or ends within a character
            again = None
        if again is not None:
            same_start = len(before) == len(left) or again[0] == before[0]
            same_end = len(after) == len(right) or again[-1] == after[-1]
            if whole or (same_start and same_end):
                return np.concatenate([left[: len(left) - len(before)], again, right[len(after) :]])
        reach *= 2


def join_all(parts: list[np.ndarray], ranks_path: str) -> np.ndarray:
    """Join neighbours two by two until one list of ids is left."""
    while len(parts) > 1:
        pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
        parts = [join_ids(*pair, ranks_path) if len(pair) == 2 else pair[0] for pair in pairs]
    return parts[0]


def encode_texts(docs: DataFrame, ranks_path: str | None = None, part: int = PART) -> DataFrame:
    """One row per document: ``doc_id, ids``, the ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Rows that repeat a ``doc_id`` are encoded each on its
    own; rows without one are left out.  An empty table gives no rows.
    """
    ranks_path = ranks_path or default_ranks()
    texts = corpus(docs)

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        for batch in sliced(batches):
            ids = [encode(text).astype("<u4").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unbroken = encoding(ranks_path).special_tokens_set
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("row", "doc_id", "text"))):
                parts = cut_text(text, part, unbroken)
                yield pa.record_batch({
                    "row": pa.array([row] * len(parts), pa.int64()),
                    "doc_id": pa.array([doc_id] * len(parts), pa.int64()),
                    "part": pa.array(range(len(parts)), pa.int64()),
                    "text": pa.array(parts, pa.string()),
                })

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        for batch in sliced(batches):
            ids = [encode(text).astype("<u4").tobytes() for text in batch.column("text").to_pylist()]
            yield batch.drop_columns("text").append_column("ids", pa.array(ids, pa.binary()))

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        ids = join_all([np.frombuffer(data, "<u4") for data in parts["ids"].to_pylist()], ranks_path)
        return pa.table({"doc_id": parts["doc_id"][:1], "ids": pa.array([ids.astype("<u4").tobytes()], pa.binary())})

    short = texts.where(F.length("text") <= part).mapInArrow(encode_whole, IDS)
    # The row numbers are written, so that a repeated task cannot number the rows anew.
    numbered = texts.where(F.length("text") > part).withColumn("row", F.monotonically_increasing_id())
    cut_rows = stored(numbered.mapInArrow(cut, "row bigint, doc_id bigint, part bigint, text string"), "text-parts")
    encoded = cut_rows.repartition("row", "part").mapInArrow(encode_parts, "row bigint, doc_id bigint, part bigint, ids binary")
    return short.unionAll(encoded.groupBy("row").applyInArrow(join, IDS))


def decode_texts(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The texts of ``doc_id, ids`` rows: ``doc_id, ids, text``.

    Bytes that are no valid UTF-8 become replacement characters.  Null ids give an empty text.
    """
    ranks_path = ranks_path or default_ranks()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks_path)
        for batch in sliced(batches, "ids"):
            # One text at a time: a list of ids takes ten times the memory of their bytes.
            texts = [
                coder.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", errors="replace")
                for ids in batch.column("ids").to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")).mapInArrow(decode, f"{IDS}, text string")
