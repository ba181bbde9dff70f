"""Link documents whose sets of word shingles are similar, by adaptive multi-match prefixes.

Shingles are put in one order for all documents, rare ones first.  Two similar sets share
at least one shingle in a short prefix of either, and ``m`` of them if both prefixes are
``m - 1`` longer.  Each document picks the ``m`` for which the estimated number of
candidates, plus the prefix it has to send, is least.  A pair is verified on its full sets
if it shares the smaller ``m`` of the two.

Only components are asked for, so pairs inside a group that is already linked are never
formed: identical sets count as one document, every document is first compared with one
leader at a time, and then only pairs between different groups are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.components import connected
from cotally.llm.grams import LOWER_CASE, sliced, text_bytes, windows_hashed, words_of
from cotally.llm.storage import corpus, discard, released_shuffles, stored

#: Places of the table that tells which shingles are common: four megabytes, however many
#: shingles there are.  Shingles that share a place count as the more common one.
PLACES = 1 << 22
#: Documents from which on a shingle is put behind the rare ones.
COMMON = 4
#: The most shared prefix shingles a document may ask for.
MOST_MATCHES = 6
#: Pairs for each prefix shingle that are few enough to form them all at once.
FEW_PAIRS = 2
#: Leaders that a document is compared with from the second round on; one in the first.
LEADERS = 8

#: A set's bitmap: bit ``i`` tells whether an odd number of its shingles fall on it.  Two
#: sets differ in at least as many shingles as their bitmaps differ in bits.
BITMAP = tuple(f"bits_{i}" for i in range(8))
BITS = 64 * len(BITMAP)

SETS = (
    "doc_id bigint, size bigint, sum bigint, parity bigint, " + ", ".join(f"{name} bigint" for name in BITMAP)
)
PREFIXES = "shingle bigint, doc_id bigint, size int, matches int"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    found = words_of(*text_bytes(texts), LOWER_CASE)
    hashes = windows_hashed(found.hashes, words)
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if end - start >= words:
            yield np.unique(hashes[start : end - words + 1])
        else:
            yield windows_hashed(found.hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64)


def summarized(texts: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, two checksums and the bitmap."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows, bitmaps = [], []
            for found in shingle_sets(batch.column("text"), words):
                rows.append((len(found), found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found)))
                odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % BITS, minlength=BITS) & 1
                bitmaps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            size, total, parity = np.ascontiguousarray(np.array(rows, np.uint64).T).view(np.int64)
            bits = dict(zip(BITMAP, np.array(bitmaps).T))
            yield _rows(SETS, doc_id=batch.column("doc_id"), size=size, sum=total, parity=parity, **bits)

    return texts.mapInArrow(summarize, SETS)


def _rows(schema: str, **columns) -> pa.RecordBatch:
    """A batch with the schema's columns in order; those not given are null."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    length = len(next(iter(columns.values())))
    fields = [column.split() for column in schema.split(", ")]
    arrays = [pa.array(columns.get(name, [None] * length), kinds[kind]) for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """For each place, how many documents hold its most common shingle, as a power of two.

    All shingles of all documents are counted.  Only the places of common ones reach the
    driver, so what it gets has a fixed bound.
    """

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), words)])
            yield pa.record_batch({"shingle": found.view(np.int64)})

    common = (
        texts.mapInArrow(list_all, "shingle bigint")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= COMMON)
        .groupBy(F.col("shingle").bitwiseAND(PLACES - 1).cast("int").alias("place"))
        .agg(F.floor(F.log2(F.max("n"))).cast("tinyint").alias("power"))
        .toArrow()
    )
    powers = np.zeros(PLACES, np.uint8)
    powers[common["place"].to_numpy()] = common["power"].to_numpy()
    return powers


def overlap_needed(size: int, percent: int) -> int:
    """Least overlap with any set that is at least ``percent`` similar to one of ``size``."""
    return -(-percent * size // 100)


def prefix_of(found: np.ndarray, powers: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its shingles a partner must share.

    At most ``sum of document counts / m`` documents can share ``m`` shingles of a prefix.
    """
    power = powers[(found & np.uint64(PLACES - 1)).astype(np.int64)]
    order = np.lexsort((found, power))
    shortest = len(found) - overlap_needed(len(found), percent) + 1
    most = min(MOST_MATCHES, len(found) - shortest + 1)
    lengths = shortest + np.arange(most)
    cost = np.cumsum(2.0 ** power[order])[lengths - 1] / np.arange(1, most + 1) + lengths
    matches = int(cost.argmin()) + 1
    return found[order[: shortest + matches - 1]], matches


def prefixes(texts: DataFrame, powers: np.ndarray, words: int, percent: int) -> DataFrame:
    """One row per prefix shingle of each document."""
    sent = texts.sparkSession.sparkContext.broadcast(powers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            parts, owners, sizes, matches = [np.zeros(0, np.uint64)], [], [], []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)):
                if len(found):
                    prefix, needed = prefix_of(found, sent.value, percent)
                    parts.append(prefix)
                    owners.append(doc_id)
                    sizes.append(len(found))
                    matches.append(needed)
            lengths = [len(p) for p in parts[1:]]
            yield _rows(
                PREFIXES,
                shingle=np.concatenate(parts).view(np.int64),
                doc_id=np.repeat(np.array(owners, np.int64), lengths),
                size=np.repeat(np.array(sizes, np.int32), lengths),
                matches=np.repeat(np.array(matches, np.int32), lengths),
            )

    return texts.mapInArrow(cut, PREFIXES)


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are at least ``percent`` similar."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    held = stored(texts.join(ids.hint("shuffle_hash"), "doc_id"), "jaccard-texts")
    first = held.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = held.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text_b"):
            alike = []
            known: dict[int, np.ndarray] = {}
            for row, found in enumerate(shingle_sets(batch.column("text_b"), words)):
                a = batch.column("a")[row].as_py()
                if a not in known:
                    known = {a: next(shingle_sets(batch.column("text_a").slice(row, 1), words))}
                shared = len(np.intersect1d(known[a], found, assume_unique=True))
                alike.append(100 * shared >= percent * (len(known[a]) + len(found) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    links = stored(
        pairs.select("a", "b").join(first, "a").join(second, "b").mapInArrow(compare, "a bigint, b bigint"),
        "jaccard-links",
    )
    discard(held)
    return links


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when the Jaccard similarity of their shingle sets is at least
    ``percent``; the component is named by the smallest id that links reach.  A text with
    fewer words than a shingle is one shingle; null and empty texts have none and link to
    nothing.  Rows that repeat a ``doc_id`` count as one document's copies.
    """
    texts = corpus(docs)
    summaries = stored(summarized(texts, words), "jaccard-sets")
    same_set = ["size", "sum", "parity"]
    sets = summaries.select("doc_id", *same_set)
    classes = stored(
        sets.where("size > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "jaccard-classes"
    )
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    # Of equal sets only the first document goes on.
    unequal = texts.join(firsts.hint("shuffle_hash"), "doc_id", "left_semi")
    unequal = stored(unequal, "jaccard-unequal")
    with released_shuffles(docs.sparkSession):
        powers = common_shingles(unequal, words)
    entries = stored(prefixes(unequal, powers, words, percent), "jaccard-prefixes")
    bitmaps = summaries.dropDuplicates(["doc_id"]).select("doc_id", *BITMAP)
    links = _links(entries, bitmaps, texts, words, percent)
    named = classes.join(links, classes["first_id"] == links["id"], "left").select(
        *same_set, F.coalesce("label", "first_id").alias("component_id")
    )
    named = stored(named, "jaccard-named")
    return sets.join(named, same_set, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _links(entries: DataFrame, bitmaps: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of similar documents, ``id, label``, from their prefix shingles."""
    spark = entries.sparkSession
    # Shingles of one shared passage stand in the same documents.  One of them goes on for all,
    # so that two documents meet once for each passage and not for each of its words.
    holders = [F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")).alias(f"holders_{seed}") for seed in range(2)]
    several = (
        entries.groupBy("shingle")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), *holders)
        .where("low != high")
        .groupBy("low", "high", "holders_0", "holders_1")
        .agg(F.min("shingle").alias("shingle"), F.count(F.lit(1)).alias("weight"))
        .select("shingle", "weight")
    )
    shared = stored(entries.join(several, "shingle").join(bitmaps, "doc_id"), "jaccard-shared")
    discard(entries)
    links = spark.createDataFrame([], "a bigint, b bigint")
    groups = spark.createDataFrame([], "id bigint, label bigint")
    # Stars first: they join large families with few comparisons per document.  They are
    # repeated, with other leaders, while many pairs of documents in different groups are left
    # and each round leaves at least a tenth fewer; then all pairs that are left are compared.
    before, stars, finished = None, 0, False
    while not finished:
        apart = _between_groups(shared, groups)
        shingles, ahead = _pairs_ahead(apart)
        finished = ahead <= FEW_PAIRS * shingles or (before is not None and ahead > 0.9 * before)
        before = ahead
        chosen = _all_pairs(apart, percent) if finished else _nearest_leaders(apart, percent, stars)
        stars += 1
        pairs = stored(chosen, "jaccard-pairs")
        found = verified(pairs, texts, words, percent)
        discard(apart, pairs)
        if not found.isEmpty():
            links = links.unionAll(found)
            groups = connected(links)
    discard(shared)
    return groups


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of the shingles that documents of different groups have, with their ``label``."""
    labelled = stored(
        shared.join(groups, shared["doc_id"] == groups["id"], "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
        .drop("id"),
        "jaccard-labelled",
    )
    several = (
        labelled.groupBy("shingle")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low != high")
        .select("shingle", "low")
    )
    apart = stored(labelled.join(several, "shingle"), "jaccard-apart")
    discard(labelled)
    return apart


def _pairs_ahead(apart: DataFrame) -> tuple[int, int]:
    """Entries, and pairs of entries with the same shingle in different groups."""
    in_group = apart.groupBy("shingle", "label").agg(F.count(F.lit(1)).cast("double").alias("n"))
    by_shingle = in_group.groupBy("shingle").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    entries, pairs = by_shingle.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
    return int(entries or 0), int(pairs or 0)


def _differing(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ."""
    found = F.lit(0)
    for name in BITMAP:
        found = found + F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")))
    return found


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps allow the similarity; true for every pair that has it."""
    differing = _differing(a, b)
    smaller, larger = (f(f"{a}.size", f"{b}.size") for f in (F.least, F.greatest))
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 * smaller >= percent * larger) & (100 * (total - differing) >= percent * (total + differing))


def _sharing_enough(joined: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with as many common prefix shingles as the less demanding one asks for."""
    return (
        joined.groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .agg(F.sum("a.weight").alias("n"), F.min(F.least("a.matches", "b.matches")).alias("needed"))
        .where("n >= needed")
    )


def _nearest_leaders(apart: DataFrame, percent: int, stars: int) -> DataFrame:
    """Each document with the leaders of other groups whose bitmaps are most like its own.

    Every shingle draws its own leader from the members of its lowest group, another one in
    each round.  A document thus meets several members of a family, as not all of them need
    be similar to it.  After the first round few documents are left, and each is compared with
    more leaders.
    """
    drawn = F.min_by("doc_id", F.xxhash64(F.lit(stars), "shingle", "doc_id"))
    firsts = apart.where("label = low").groupBy("shingle").agg(drawn.alias("doc_id"))
    leaders = stored(apart.join(firsts, ["shingle", "doc_id"]).dropDuplicates(["shingle"]), "jaccard-leaders")
    a, b = leaders.alias("a"), apart.alias("b")
    met = a.join(
        b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label")) & _may_link("a", "b", percent)
    )
    distance = _differing("a", "b") / (F.col("a.size") + F.col("b.size"))
    # Leaders are dealt into parts, and the nearest one of each part is taken.
    part = F.pmod(F.xxhash64("a.doc_id"), F.lit(LEADERS if stars else 1))
    nearest = met.groupBy(F.col("b.doc_id").alias("b"), part.alias("part")).agg(F.min_by("a.doc_id", distance).alias("a"))
    return nearest.select("a", "b")


def _all_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Every pair of documents of different groups that may still be similar."""
    a, b = apart.alias("a"), apart.alias("b")
    met = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.doc_id") < F.col("b.doc_id"))
        & (F.col("a.label") != F.col("b.label"))
        & _may_link("a", "b", percent),
    )
    return _sharing_enough(met).select("a", "b")
