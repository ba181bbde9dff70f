"""Remove byte strings that occur earlier, by refining buckets of suffixes.

A suffix array would sort the suffixes of all texts; only whether two agree in their first
100 bytes matters here.  Suffixes start out in buckets by one 37-byte gram, the one with
the smallest hash within reach, so neighbouring suffixes share a bucket.  Sorting on
the identifiers of the buckets at later offsets refines them: first for the whole run of
neighbours at once, which settles long repeats and everything that occurs once, and then,
only in buckets still mixed, for every single suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.exchange import (
    Outgoing,
    exchanged,
    identified,
    packed,
    run_starts,
    shard_count,
    unpacked,
    with_answers,
)
from cotally.llm.grams import byte_codes, prefix_sums, ranges_hashed, sliced, text_bytes

LENGTH = 100
GRAM = 37
#: Grams that start in the first ``REACH`` places of a string of ``LENGTH`` lie within it.
REACH = LENGTH - GRAM + 1
CODES = byte_codes([], lower=False)

RUN = np.dtype([("bucket", "<u4"), ("refined", "<u8"), ("doc_id", "<i8"), ("start", "<u4"), ("end", "<u4"), ("text", "<u2")])
SUFFIX = np.dtype([("refined", "<u8"), ("doc_id", "<i8"), ("start", "<u4"), ("text", "<u2")])
#: Suffixes ``start`` to ``end`` of a text: repeated ones, or such that need a closer look.
ANSWER = np.dtype([("text", "<u2"), ("start", "<u4"), ("end", "<u4"), ("mixed", "u1")])

KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"


def smallest_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of the ``reach`` values from each place on; ``reach`` is a power of two."""
    step = 1
    while step < reach:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def send_runs(batch: pa.RecordBatch) -> Outgoing:
    """Send runs of neighbouring suffixes in the same bucket, each distinct one once."""
    data, at = text_bytes(batch.column("text"))
    if len(data) < LENGTH:
        return Outgoing(np.zeros(0, np.uint64), np.zeros(0, RUN), np.zeros(0, ANSWER))
    sums = prefix_sums(CODES[data])
    places = np.arange(len(data) - GRAM + 1)
    grams = ranges_hashed(sums, places, places + GRAM)
    buckets = smallest_ahead(grams, REACH)
    text_of = np.repeat(np.arange(batch.num_rows), np.diff(at))[: len(buckets)]
    inside = np.arange(len(buckets)) + LENGTH <= at[1:][text_of]
    # A run ends where the bucket or the text changes, where strings no longer fit, and
    # behind the gram that names the bucket; so no two suffixes of a run are equal.
    passed = np.flatnonzero(grams[: len(buckets) - 1] == buckets[:-1]) + 1
    starts = np.union1d(run_starts(buckets, text_of, inside), passed)
    ends = np.append(starts[1:], len(buckets)) - 1
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    text, bucket = text_of[starts], buckets[starts]
    refined = ranges_hashed(sums, starts, ends + LENGTH)
    doc_ids = batch.column("doc_id").to_numpy()[text]
    order = np.lexsort((starts - at[text], doc_ids, refined, bucket))
    rows = packed(
        RUN, bucket=bucket >> np.uint64(32), refined=refined, doc_id=doc_ids, start=starts - at[text], end=ends - at[text], text=text
    )[order]
    first = run_starts(bucket[order], rows["refined"])
    sizes = np.diff(np.append(first, len(rows)))
    return Outgoing(bucket[order][first], rows[first], _later(rows, first, sizes))


def _later(rows: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Answers for rows that come after the first of their group, in document order."""
    lead = rows[np.repeat(first, sizes)]
    later = rows[(rows["doc_id"] > lead["doc_id"]) | ((rows["doc_id"] == lead["doc_id"]) & (rows["start"] > lead["start"]))]
    end = later["end"] if "end" in rows.dtype.names else later["start"]
    return packed(ANSWER, text=later["text"], start=later["start"], end=end, mixed=np.zeros(len(later), np.uint8))


def settle_runs(rows: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Later copies of a run are repeats; first copies in mixed buckets need a closer look."""
    order = np.lexsort((rows["start"], rows["doc_id"], rows["refined"], rows["bucket"]))
    rows, slices = rows[order], slices[order]
    first = run_starts(rows["bucket"], rows["refined"])
    sizes = np.diff(np.append(first, len(rows)))
    number = np.arange(len(rows)) - np.repeat(first, sizes)
    bucket = run_starts(rows["bucket"][first])
    mixed = first[np.repeat(np.diff(np.append(bucket, len(first))) > 1, np.diff(np.append(bucket, len(first))))]
    lead = np.repeat(first, sizes)
    same = (rows["doc_id"] == rows["doc_id"][lead]) & (rows["start"] == rows["start"][lead])
    later = np.flatnonzero((number > 0) & ~same)
    chosen = np.concatenate([later, mixed])
    answers = packed(
        ANSWER,
        text=rows["text"][chosen],
        start=rows["start"][chosen],
        end=rows["end"][chosen],
        mixed=np.arange(len(chosen)) >= len(later),
    )
    return answers, slices[chosen]


def send_suffixes(batch: pa.RecordBatch) -> Outgoing:
    """Send every suffix of the runs that need a closer look, each distinct one once."""
    data, at = text_bytes(batch.column("text"))
    runs = unpacked(batch, ANSWER)
    runs = runs[runs["mixed"] > 0]
    sizes = runs["end"].astype(np.int64) - runs["start"] + 1
    run = np.repeat(np.arange(len(runs)), sizes)
    start = runs["start"][run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = runs["text"][run]
    places = at[text] + start
    refined = ranges_hashed(prefix_sums(CODES[data]), places, places + LENGTH)
    rows = packed(SUFFIX, refined=refined, doc_id=batch.column("doc_id").to_numpy()[text], start=start, text=text)
    rows = rows[np.lexsort((rows["start"], rows["doc_id"], refined))]
    first = run_starts(rows["refined"])
    return Outgoing(rows["refined"][first], rows[first], _later(rows, first, np.diff(np.append(first, len(rows)))))


def settle_suffixes(rows: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first 100 bytes also start earlier."""
    order = np.lexsort((rows["start"], rows["doc_id"], rows["refined"]))
    rows, slices = rows[order], slices[order]
    first = run_starts(rows["refined"])
    lead = np.repeat(first, np.diff(np.append(first, len(rows))))
    later = np.flatnonzero(
        (rows["doc_id"] != rows["doc_id"][lead]) | (rows["start"] != rows["start"][lead])
    )
    start = rows["start"][later]
    return packed(ANSWER, text=rows["text"][later], start=start, end=start, mixed=np.zeros(len(later), np.uint8)), slices[later]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of all repeated strings out of each text."""
    for batch in sliced(batches):
        data, at = text_bytes(batch.column("text"))
        found = unpacked(batch, ANSWER)
        found = found[found["mixed"] == 0]
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, at[found["text"]] + found["start"], 1)
        np.add.at(edges, at[found["text"]] + found["end"] + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = at[:-1][np.diff(at) > 0]
        opens[first] = gone[first]
        removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
        texts = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(at), pa.int64()),
                pa.array(removed[at[1:]] - removed[at[:-1]], pa.int64()),
                pa.array(spans[at[1:]] - spans[at[:-1]], pa.int64()),
                pa.array(texts, pa.binary()),
                pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
            ],
            [column.split()[0] for column in KEPT.split(", ")],
        )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``.

    A byte goes if a 100-byte string that covers it also starts earlier: in a document
    with a smaller id, or earlier in the same one.  ``kept`` may start or end inside a
    character.  Null, empty and shorter texts stay whole; a repeated row does not lose
    bytes to its own copies.
    """
    texts = identified(docs)
    shards = shard_count(texts)
    runs = exchanged(texts, shards, send_runs, RUN, settle_runs, ANSWER)
    suffixes = exchanged(with_answers(texts, runs, "inner"), shards, send_suffixes, SUFFIX, settle_suffixes, ANSWER)
    near = suffixes.dropDuplicates(["doc_id", "text_id"]).withColumnRenamed("found", "near")
    both = runs.dropDuplicates(["doc_id", "text_id"]).join(near, ["doc_id", "text_id"], "left")
    # Every text with near repeats has runs too, so this keeps all answers.
    found = both.select("doc_id", "text_id", F.concat("found", F.coalesce("near", F.lit(b""))).alias("found"))
    return with_answers(texts, found, "left").mapInArrow(_kept, KEPT)
