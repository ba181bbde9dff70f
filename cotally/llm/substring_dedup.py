"""Remove passages that an earlier document already has, anchored on fixed blocks.

Any 13 words in a row contain a whole block of 7 if a text is cut into blocks of 7.  The
blocks of all documents are indexed; every rolling window of 7 words of every document
probes the index.  Around hits, windows of 13 words are compared in full, which extends
each hit to the longest exact repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cotally.llm.exchange import Outgoing, exchanged, identified, packed, run_starts, shard_count, unpacked, with_answers
from cotally.llm.grams import AS_WRITTEN, Words, covered, sliced, text_bytes, whole_windows, windows_hashed, words_of
from cotally.llm.storage import discard

WINDOW = 13
BLOCK = (WINDOW + 1) // 2

PROBE = np.dtype([("gram", "<u4"), ("text", "<u2"), ("block", "u1")])
HIT = np.dtype([("text", "<u2"), ("gram", "<u4")])
PASSAGE = np.dtype([("window", "<u8"), ("doc_id", "<i8"), ("text", "<u2")])
REPEAT = np.dtype([("text", "<u2"), ("window", "<u8")])

REMOVED = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string"


def _high(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _words(batch: pa.RecordBatch) -> Words:
    return words_of(*text_bytes(batch.column("text")), AS_WRITTEN)


def probe_blocks(batch: pa.RecordBatch) -> Outgoing:
    """Send each distinct 7-word window of a slice once, marked if it is an indexed block.

    A window that several documents of the slice share is a hit for all of them at once.
    """
    words = _words(batch)
    grams = windows_hashed(words.hashes, BLOCK)
    places = np.flatnonzero(whole_windows(words.first, BLOCK, len(grams)))
    grams, text = grams[places], words.text_of[places]
    block = (places - words.first[text]) % BLOCK == 0
    order = np.argsort(grams, kind="stable")
    grams, text, block = grams[order], text[order], block[order]
    starts = run_starts(grams)
    if not len(starts):
        return Outgoing(grams, np.zeros(0, PROBE), np.zeros(0, HIT))
    # Stable order: the first and last row of a window are its first and last document.
    ends = np.append(starts[1:], len(grams))
    shared = np.repeat(text[ends - 1] != text[starts], ends - starts)
    entries = packed(PROBE, gram=_high(grams[starts]), text=text[starts], block=np.maximum.reduceat(block, starts))
    return Outgoing(grams[starts], entries, packed(HIT, text=text[shared], gram=_high(grams[shared])))


def match_blocks(entries: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that several slices have and that are a block somewhere."""
    order = np.argsort(entries["gram"], kind="stable")
    grams = entries["gram"][order]
    starts = run_starts(grams)
    sizes = np.diff(np.append(starts, len(grams)))
    blocks = np.maximum.reduceat(entries["block"][order], starts)
    hit = order[np.repeat((sizes > 1) & (blocks > 0), sizes)]
    return packed(HIT, text=entries["text"][hit], gram=entries["gram"][hit]), slices[hit]


def _in_lists(text: np.ndarray, values: np.ndarray, lists_text: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Whether each text's value is in that text's list."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(values ^ (text.astype(np.uint64) * salt), lists ^ (lists_text.astype(np.uint64) * salt))


def send_passages(batch: pa.RecordBatch) -> Outgoing:
    """Send the 13-word windows around hits, each once with its first document in the slice."""
    words, hits = _words(batch), unpacked(batch, HIT)
    grams = windows_hashed(words.hashes, BLOCK)
    text = words.text_of
    hit = np.flatnonzero(
        _in_lists(text[: len(grams)], _high(grams).astype(np.uint64), hits["text"], hits["gram"].astype(np.uint64))
    )
    windows = windows_hashed(words.hashes, WINDOW)
    near = covered(len(windows), np.maximum(hit - (WINDOW - BLOCK), 0), np.minimum(hit, WINDOW - BLOCK) + 1)
    places = np.flatnonzero(near & whole_windows(words.first, WINDOW, len(windows)))
    windows, text = windows[places], text[places]
    doc_ids = batch.column("doc_id").to_numpy()[text]
    order = np.lexsort((doc_ids, windows))
    windows, text, doc_ids = windows[order], text[order], doc_ids[order]
    starts = run_starts(windows)
    first_ids = np.repeat(doc_ids[starts], np.diff(np.append(starts, len(windows))))
    later = doc_ids > first_ids
    return Outgoing(
        windows[starts],
        packed(PASSAGE, window=windows[starts], doc_id=doc_ids[starts], text=text[starts]),
        packed(REPEAT, text=text[later], window=windows[later]),
    )


def match_passages(entries: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a document with a smaller id has too."""
    order = np.lexsort((entries["doc_id"], entries["window"]))
    windows, doc_ids = entries["window"][order], entries["doc_id"][order]
    starts = run_starts(windows)
    later = order[doc_ids > np.repeat(doc_ids[starts], np.diff(np.append(starts, len(windows))))]
    return packed(REPEAT, text=entries["text"][later], window=entries["window"][later]), slices[later]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of repeated windows and join the others by single spaces."""
    for batch in sliced(batches):
        data, at = text_bytes(batch.column("text"))
        words, repeats = words_of(data, at, AS_WRITTEN), unpacked(batch, REPEAT)
        n = len(words.hashes)
        gone = np.zeros(n, bool)
        if len(repeats):
            windows = windows_hashed(words.hashes, WINDOW)
            again = _in_lists(words.text_of[: len(windows)], windows, repeats["text"], repeats["window"])
            gone = covered(n, np.flatnonzero(again & whole_windows(words.first, WINDOW, len(windows))), WINDOW)
        # Keep each word's bytes and one more, which becomes the space behind it.
        spaced = np.append(data, np.uint8(32))
        starts, ends = words.starts[~gone], words.ends[~gone]
        edges = np.zeros(len(spaced) + 1, np.int8)
        edges[starts] += 1
        edges[ends] -= 1
        keep = np.cumsum(edges[:-1], dtype=np.int8) > 0
        text_of = words.text_of
        inner = ends[ends < at[text_of[~gone] + 1]]
        spaced[inner], keep[inner] = 32, True
        last_end = np.zeros(batch.num_rows, np.int64)
        last_end[text_of[~gone]] = ends
        texts = [
            spaced[start:end][keep[start:end]].tobytes() for start, end in zip(at[:-1].tolist(), last_end.tolist())
        ]
        removed = np.bincount(text_of[gone], minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
            ],
            [column.split()[0] for column in REMOVED.split(", ")],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_words, n_removed, kept_text, kept_sha256``.

    A word goes if it lies in 13 consecutive words that also stand in a document with a
    smaller id.  Texts that are null, empty or shorter than 13 words lose nothing, and a
    repeated row never loses words to its own copies.
    """
    texts = identified(docs)
    shards = shard_count(texts)
    hits = exchanged(texts, shards, probe_blocks, PROBE, match_blocks, HIT)
    near_hits = with_answers(texts, hits, "inner")
    repeats = exchanged(near_hits, shards, send_passages, PASSAGE, match_passages, REPEAT)
    discard(hits)
    return with_answers(texts, repeats, "left").mapInArrow(_kept, REMOVED)
