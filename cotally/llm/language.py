"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in runs of 64 bytes, forwards and backwards, and gives every
position a probability for each language; a document's probabilities are their mean.  It
is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.grams import sliced, text_bytes
from cotally.llm.storage import corpus
from cotally.llm.toxicity import in_fold

RUN = 64
HIDDEN = 8
#: Runs that go through the network together; their state fits into a core's cache.
RUNS_AT_ONCE = 4096
#: Bound of the labelled sample, drawn by a hash of the id.
SAMPLE_DOCUMENTS = 3000
#: Passages that a sampled text gives for training, from its start to its end, and their
#: characters.  Passages of shorter texts adjoin, so these are learned from as a whole.
PASSAGES, PASSAGE = 20, 1000
UNDETERMINED = "und"


class Reader(NamedTuple):
    """One direction: a column of gate inputs per byte value, and recurrent weights.

    Rows are the update gate, the reset gate and the candidate state, ``HIDDEN`` each.
    """

    inputs: np.ndarray
    recurrent: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    readers: tuple[Reader, Reader]
    output: np.ndarray
    bias: np.ndarray


def read_runs(reader: Reader, runs: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each byte (time, hidden, run), and what backpropagation needs.

    ``runs`` has a row per time step.  Sigmoids are written as half a tanh.
    """
    h = HIDDEN
    state = np.zeros((h, runs.shape[1]), np.float32)
    states, steps = np.empty((len(runs), *state.shape), np.float32), []
    for time, values in enumerate(runs):
        given = np.take(reader.inputs, values, axis=1)
        past = reader.recurrent @ state
        gates = np.tanh((given[: 2 * h] + past[: 2 * h]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        update, reset = gates[:h], gates[h:]
        candidate = np.tanh(given[2 * h :] + reset * past[2 * h :])
        steps.append((values, state, update, reset, candidate, past[2 * h :]))
        state = candidate + update * (state - candidate)
        states[time] = state
    return states, steps


def position_probabilities(model: LanguageModel, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Probability of each language at each byte: (time, language, run)."""
    ahead, steps = read_runs(model.readers[0], runs)
    back, back_steps = read_runs(model.readers[1], runs[::-1])
    both = np.concatenate([ahead, back[::-1]], axis=1)
    odds = np.exp(np.matmul(model.output, both) + model.bias[:, None])
    return odds / odds.sum(axis=1, keepdims=True), both, steps, back_steps


def back_through_time(reader: Reader, steps: list[tuple], slopes: np.ndarray) -> Reader:
    """Gradients of one direction from the loss's slope in each of its states."""
    h = HIDDEN
    inputs, recurrent = np.zeros_like(reader.inputs), np.zeros_like(reader.recurrent)
    carried = np.zeros_like(slopes[0])
    for (values, state, update, reset, candidate, past), slope in zip(reversed(steps), slopes[::-1]):
        slope = slope + carried
        to_candidate = slope * (1 - update) * (1 - candidate * candidate)
        to_update = slope * (state - candidate) * update * (1 - update)
        to_reset = to_candidate * past * reset * (1 - reset)
        given = np.concatenate([to_update, to_reset, to_candidate])
        gates = np.concatenate([to_update, to_reset, to_candidate * reset])
        recurrent += gates @ state.T
        one_hot = np.zeros((len(values), 256), np.float32)
        one_hot[np.arange(len(values)), values] = 1
        inputs += given @ one_hot
        carried = reader.recurrent.T @ gates + slope * update
    return Reader(inputs, recurrent)


def fit(texts: list[bytes], labels: list[str], steps: int = 700, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Train on random runs of the labelled texts, languages in equal parts (Adam)."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[t for t, label in zip(texts, labels) if label == name] for name in languages]
    scale = np.float32(HIDDEN**-0.5)
    weights = [draw.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.5, (3 * HIDDEN, 256)), (scale, (3 * HIDDEN, HIDDEN)),
        (0.5, (3 * HIDDEN, 256)), (scale, (3 * HIDDEN, HIDDEN)),
        (scale, (len(languages), 2 * HIDDEN)), (0.0, (len(languages),)),
    )]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        model = _model(languages, weights)
        wanted = draw.integers(len(languages), size=batch)
        runs = np.zeros((RUN, batch), np.uint8)
        for i, language in enumerate(wanted):
            text = by_language[language][draw.integers(len(by_language[language]))]
            start = draw.integers(max(1, len(text) - RUN + 1))
            run = np.frombuffer(text[start : start + RUN], np.uint8)
            runs[: len(run), i] = run
        chances, both, ahead, back = position_probabilities(model, runs)
        chances[:, wanted, np.arange(batch)] -= 1
        chances /= RUN * batch
        slopes = np.matmul(model.output.T, chances)
        found = [
            *back_through_time(model.readers[0], ahead, slopes[:, :HIDDEN]),
            *back_through_time(model.readers[1], back, slopes[::-1, HIDDEN:]),
            np.einsum("tlb,thb->lh", chances, both, optimize=True),
            chances.sum(axis=(0, 2)),
        ]
        rate = 0.02 * (1 - 0.9 * step / steps)
        for w, m, v, slope in zip(weights, first, second, found):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return _model(languages, weights)


def _model(languages: list[str], weights: list[np.ndarray]) -> LanguageModel:
    return LanguageModel(languages, (Reader(*weights[:2]), Reader(*weights[2:4])), weights[4], weights[5])


def pooled(model: LanguageModel, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mean position probabilities of each text: (text, language); zeros for empty texts."""
    lengths = np.diff(at)
    runs_in = -(-lengths // RUN)
    first = np.concatenate([[0], np.cumsum(runs_in)])
    run = np.arange(first[-1])
    text_of = np.repeat(np.arange(len(lengths)), runs_in)
    starts = at[text_of] + (run - first[text_of]) * RUN
    sizes = np.minimum(at[text_of + 1] - starts, RUN)
    padded = np.append(data, np.zeros(RUN, np.uint8))
    totals = np.zeros((len(run), len(model.languages)), np.float32)
    clock = np.arange(RUN)[:, None]
    for low in range(0, len(run), RUNS_AT_ONCE):
        part = slice(low, low + RUNS_AT_ONCE)
        inside = clock < sizes[part]
        values = padded[starts[part] + clock] * inside
        chances = position_probabilities(model, values)[0]
        totals[part] = np.einsum("tlb,tb->bl", chances, inside.astype(np.float32), optimize=True)
    sums = np.stack([np.bincount(text_of, column, minlength=len(lengths)) for column in totals.T], axis=1)
    return sums / np.maximum(lengths, 1)[:, None]


def passages(text: Column) -> Column:
    """Evenly spread passages of a text, joined."""
    apart = F.greatest(F.lit(PASSAGE), F.ceil(F.length(text) / PASSAGES).cast("int"))
    places = F.sequence(F.lit(0), F.lit(PASSAGES - 1))
    return F.array_join(F.transform(places, lambda i: F.substr(text, i * apart + 1, F.lit(PASSAGE))), "")


def train(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from labelled documents outside the held-out fold, at most about ``most``."""
    rows = docs.where(docs["doc_id"].isNotNull() & docs["lang"].isNotNull() & docs["text"].isNotNull()).select(
        docs["doc_id"].alias("doc_id"), docs["text"].alias("text"), docs["lang"].alias("lang")
    ).where(~in_fold(F.col("doc_id"), 4, 2))
    share = most / max(most, rows.select("doc_id").count())
    sample = rows.where(
        (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        & (F.octet_length("text") > 0)
    ).select(passages(F.col("text")).alias("text"), "lang").toArrow()
    texts = [text.encode() for text in sample["text"].to_pylist()]
    return fit(texts, sample["lang"].to_pylist()) if texts else LanguageModel([], (), np.zeros(0), np.zeros(0))


PREDICTED = "doc_id bigint, lang_pred string, score double"


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document ``doc_id, held_out, lang_pred, score`` from its whole text alone.

    A text that is null, empty or without a letter is ``und`` with score 0, as is every
    text when there was nothing to learn from.  Repeated rows are each labelled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = sent.value
        names = [*learned.languages, UNDETERMINED]
        for batch in sliced(batches):
            known = np.array(batch.column("lettered").to_pylist(), bool) & bool(learned.languages)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if known.any():
                chances = pooled(learned, *text_bytes(batch.column("text")))
                best = np.where(known, chances.argmax(axis=1), best)
                score = np.where(known, chances.max(axis=1), score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([names[i] for i in best], pa.string()), pa.array(score.clip(0, 1))],
                ["doc_id", "lang_pred", "score"],
            )

    texts = corpus(docs).withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    return texts.mapInArrow(predict, PREDICTED).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score"
    )
