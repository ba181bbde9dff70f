"""Toxicity scores from document labels only, by multiple-instance learning.

A document is a bag of sentences.  Each sentence gets a probability from the character
5-grams in it, and the document's score is their noisy-or: one offending sentence is
enough.  Training sees only document labels; which sentences offend is found on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.exchange import run_starts
from cotally.llm.grams import byte_codes, sliced, text_bytes, windows_hashed
from cotally.llm.storage import corpus

GRAM = 5
BUCKETS = 1 << 18
THRESHOLD = 0.7
#: Bound of the labelled sample that the model is fitted on, drawn by a hash of the id.
SAMPLE_DOCUMENTS = 4000

CODES = byte_codes([], lower=True)
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class ToxicityModel(NamedTuple):
    """A weight per 5-gram bucket and the bias of every sentence."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """5-gram buckets of the non-empty texts, first gram and text number of each sentence."""

    buckets: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def sentences_of(data: np.ndarray, at: np.ndarray) -> Sentences:
    """Cut texts into sentences of 5-grams.

    Grams that would run on into the next text fall into bucket 0, whose weight stays 0.
    """
    padded = np.append(data, np.full(GRAM - 1, 32, np.uint8))
    buckets = (windows_hashed(CODES[padded], GRAM) >> np.uint64(46)).astype(np.int32)
    full = np.flatnonzero(np.diff(at))
    for back in range(1, GRAM):
        buckets[np.maximum(at[full + 1] - back, at[full])] = 0
    after_end = np.flatnonzero(SENTENCE_ENDS[data]) + 1
    starts = np.union1d(after_end[after_end < len(data)], at[full]).astype(np.int64)
    return Sentences(buckets, starts, full[np.searchsorted(at[full], starts, side="right") - 1])


def sentence_logits(model: ToxicityModel, found: Sentences) -> np.ndarray:
    if not len(found.starts):
        return np.zeros(0)
    return np.add.reduceat(model.weights[found.buckets], found.starts).astype(np.float64) + model.bias


def noisy_or(logits: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """Probability that at least one sentence of each text offends; 0 for empty texts."""
    return -np.expm1(-np.bincount(texts, np.logaddexp(0, logits), minlength=count)[:count])


def evidence(parts: list[Sentences], labels: list[np.ndarray], least: float = 2.5) -> np.ndarray:
    """How far a gram's count of toxic documents lies above chance, in standard deviations."""
    held, held_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for part, toxic in zip(parts, labels):
        edges = np.append(part.starts[run_starts(part.texts)], len(part.buckets))
        for text, start, end in zip(np.unique(part.texts), edges[:-1], edges[1:]):
            grams = np.unique(part.buckets[start:end])
            held[grams] += 1
            held_toxic[grams] += toxic[text]
    expected = held * np.concatenate(labels).mean()
    above = (held_toxic - expected) / np.sqrt(expected + 0.5)
    above[0] = 0
    return np.where(above >= least, above, 0) / max(1.0, above.max())


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 150, rate: float = 0.3, decay: float = 1e-6) -> ToxicityModel:
    """Fit the sentence model so that the noisy-or agrees with the document labels (Adam).

    Only grams with ``evidence`` take part, and weights move in proportion to it, so a few
    labels do not teach the model grams that stand in single documents only.
    """
    weights, bias = np.zeros(BUCKETS, np.float32), -6.0
    if not toxic.any():
        return ToxicityModel(weights, -20.0)
    parts, labels, seen = [], [], 0
    for batch in sliced([pa.record_batch({"text": texts})]):
        parts.append(sentences_of(*text_bytes(batch.column("text"))))
        labels.append(toxic[seen : seen + batch.num_rows])
        seen += batch.num_rows
    scale = evidence(parts, labels)
    grams, owners, text_of, sentences, first_text = [], [], [], 0, 0
    for part, marked in zip(parts, labels):
        useful = np.flatnonzero(scale[part.buckets])
        grams.append(part.buckets[useful])
        owners.append(np.searchsorted(part.starts, useful, side="right") - 1 + sentences)
        text_of.append(part.texts + first_text)
        sentences += len(part.starts)
        first_text += len(marked)
    buckets, owner, text = np.concatenate(grams), np.concatenate(owners), np.concatenate(text_of)
    first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, rounds + 1):
        logits = np.bincount(owner, weights[buckets], minlength=sentences) + bias
        score = noisy_or(logits, text, len(toxic)).clip(1e-9, 1 - 1e-9)
        chance = np.exp(-np.logaddexp(0, -logits))
        pull = np.where(toxic, -(1 - score) / score, 1.0)[text] * chance
        slope = np.bincount(buckets, pull[owner], minlength=BUCKETS) / len(toxic)
        slope = np.append((slope + decay * weights) * scale, pull.sum() / len(toxic))
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights = (weights - move[:-1] * scale).astype(np.float32)
        bias -= move[-1]
    return ToxicityModel(weights, float(bias))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id's decimal text leaves remainder ``fold``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> pa.Table:
    """At most about ``most`` labelled training documents: ``text, toxic``.

    Ids are drawn by hash before any text is read; the sample's size is bounded, so it is
    broadcast and documents are not shuffled.
    """
    train = labels.where(labels["toxic"].isNotNull() & labels["doc_id"].isNotNull()).select(
        labels["doc_id"].cast("long").alias("doc_id"), (labels["toxic"] == 1).alias("toxic")
    ).where(~in_fold(F.col("doc_id"), 3, 1))
    share = most / max(most, train.count())
    drawn = train.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return corpus(docs).join(F.broadcast(drawn), "doc_id").select("text", "toxic").toArrow()


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, labels).combine_chunks()
    texts = pa.chunked_array(sample["text"]).combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return fit(texts, np.array(sample["toxic"].to_pylist(), bool))


SCORES = "doc_id bigint, score double, worst_start bigint, worst_end bigint"


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document ``doc_id, held_out, score, predicted`` and its worst sentence's bytes.

    Only the text is scored.  Null and empty texts score 0 and have no worst sentence.
    Repeated rows are each scored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, at = text_bytes(batch.column("text"))
            found = sentences_of(data, at)
            logits = sentence_logits(sent.value, found)
            scores = noisy_or(logits, found.texts, batch.num_rows)
            # In order of text, then logit: the last sentence of each text is its worst.
            order = np.lexsort((logits, found.texts))
            last = np.flatnonzero(np.diff(np.append(found.texts[order], -1)))
            worst, text = order[last], found.texts[order][last]
            ends = np.append(found.starts, len(data))[worst + 1]
            start, end = np.full(batch.num_rows, -1), np.full(batch.num_rows, -1)
            start[text], end[text] = found.starts[worst] - at[text], ends - at[text]
            none = start < 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(start, mask=none), pa.array(end, mask=none)],
                [column.split()[0] for column in SCORES.split(", ")],
            )

    return corpus(docs).mapInArrow(score, SCORES).select(
        "doc_id",
        in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "worst_start",
        "worst_end",
    )
