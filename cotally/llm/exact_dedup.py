"""Exact deduplication with keyed state that never expires.

Documents arrive as a stream of rows without their texts.  Structured Streaming keeps one
state entry per digest in RocksDB, on disk: the number of rows, the largest ``doc_id``, which
is the stable identifier of the group, and the place where the group's text is stored.  A
digest that was seen before is only a hint: every hit is compared byte by byte with that text.

A state folder serves any number of runs.  It holds

* ``arrivals``: which documents were counted, with their digests;
* ``state``: the stream's checkpoint with the keyed state;
* ``texts``: one text for each digest, in a folder for each run;
* ``clashes``: digests that different texts share.

A document that is delivered again with the same text is not counted again, so a run that
failed is simply repeated.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm.storage import corpus, discard, new_folder, settings, stored
from cotally.sources.lines import table_exists

#: State lives on disk.  Without preallocated files, many small partitions stay small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Copies of one text that a task compares; a larger group is spread over more tasks.
COMPARED_TOGETHER = 1000

DOCUMENT = ["doc_id", "digest", "text_sha256"]


def update_state(spark: SparkSession, folder: str) -> DataFrame:
    """Feed new arrivals to the keyed state: ``digest, keep_id, group_size, stored_in``.

    Files of ``arrivals`` that the state already contains are not read again.
    """
    with settings(spark, STATE_SETTINGS):
        query = (
            spark.readStream.schema("doc_id bigint, digest binary, copies bigint, stored_in bigint")
            .parquet(f"{folder}/arrivals")
            .groupBy("digest")
            .agg(F.max("doc_id"), F.sum("copies"), F.min("stored_in"))
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    state = spark.read.format("statestore").load(f"{folder}/state")
    largest, copies, place = [f"value.`{field.name}`" for field in state.schema["value"].dataType.fields][-3:]
    return state.select(
        F.col("key.digest").alias("digest"),
        F.col(largest).alias("keep_id"),
        F.col(copies).alias("group_size"),
        F.col(place).alias("stored_in"),
    )


def group_exact_copies(
    docs: DataFrame, state_folder: str | None = None, digest: Column | None = None
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; null counts as empty.  Of equal texts the row with the
    largest ``doc_id`` stays; if rows repeat that id, all of them are marked as kept.  With a
    ``state_folder``, groups contain the documents of earlier runs too; a run adds a row that
    repeats id and text only where no earlier run had as many of it.  Documents without an id
    are left out.  ``digest`` (default: SHA-256 of the text) only finds candidates, and must
    be the same in all runs of a state folder.
    """
    spark = docs.sparkSession
    texts = corpus(docs).withColumn("digest", F.unhex(F.sha2("text", 256)) if digest is None else digest)
    rows = stored(texts.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")), "dedup-rows")
    folder = state_folder.rstrip("/") if state_folder else new_folder(spark, "dedup-state")
    _record_arrivals(texts, rows, folder, keep_texts=state_folder is not None)
    groups = stored(update_state(spark, folder), "dedup-groups")
    _record_clashes(texts, rows, groups, folder, texts_kept=state_folder is not None)
    grouped = rows.join(groups, "digest")
    if table_exists(spark, f"{folder}/clashes"):
        grouped = _regrouped(grouped, folder)
    return grouped.select(
        "doc_id",
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _record_arrivals(texts: DataFrame, rows: DataFrame, folder: str, keep_texts: bool) -> None:
    """Append the documents that are new to the folder; store a text for each new digest first."""
    spark = rows.sparkSession
    fresh = rows.groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("copies"))
    place = F.lit(None).cast("long")
    if table_exists(spark, f"{folder}/arrivals"):
        before = spark.read.parquet(f"{folder}/arrivals")
        counted = before.groupBy(*DOCUMENT).agg(F.sum("copies").alias("counted"))
        more = F.col("copies") - F.coalesce("counted", F.lit(0))
        fresh = fresh.join(counted, DOCUMENT, "left").withColumn("copies", more).where("copies > 0").drop("counted")
        fresh = fresh.join(before.select("digest", F.lit(True).alias("known")).distinct(), "digest", "left")
    else:
        fresh = fresh.withColumn("known", F.lit(None).cast("boolean"))
    if keep_texts:
        number = time.time_ns()
        place = F.when(F.col("known").isNull(), F.lit(number))
        fresh = stored(fresh, "dedup-fresh")
        chosen = fresh.where("known is null").groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        one_each = texts.join(chosen, ["digest", "doc_id"]).dropDuplicates(["digest"])
        one_each.select("digest", "text").write.parquet(f"{folder}/texts/stored_in={number}")
    fresh.select(*DOCUMENT, "copies", place.alias("stored_in")).write.mode("append").parquet(f"{folder}/arrivals")


def _record_clashes(texts: DataFrame, rows: DataFrame, groups: DataFrame, folder: str, texts_kept: bool) -> None:
    """Compare every hit with its group's text; append digests that led to other bytes.

    Only texts of groups with several rows are compared.  Copies of the group's text let a
    group of any size spread over many tasks.
    """
    spark = rows.sparkSession
    parts = (F.floor(F.col("group_size") / COMPARED_TOGETHER) + 1).cast("int")
    several = groups.where("group_size > 1").withColumn("parts", parts)
    members = rows.join(several, "digest").select("doc_id", "digest", "keep_id", "parts", "stored_in").distinct()
    hits = stored(texts.join(members.hint("shuffle_hash"), ["doc_id", "digest"]), "dedup-hits")
    if texts_kept:
        needed = hits.select("digest", "parts", "stored_in").distinct()
        kept = spark.read.parquet(f"{folder}/texts").join(needed, ["stored_in", "digest"])
    else:
        kept = hits.where("doc_id = keep_id").dropDuplicates(["digest"])
    kept = kept.select(
        "digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    different = (
        hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .join(kept, ["digest", "part"])
        .where(F.col("text") != F.col("kept_text"))
        .select("digest")
        .distinct()
    )
    different = stored(different, "dedup-different")
    discard(hits)
    if not different.isEmpty():
        different.write.mode("append").parquet(f"{folder}/clashes")


def _regrouped(grouped: DataFrame, folder: str) -> DataFrame:
    """Group the documents of shared digests, of all runs, by their texts instead."""
    spark = grouped.sparkSession
    clashes = spark.read.parquet(f"{folder}/clashes").distinct()
    apart = (
        spark.read.parquet(f"{folder}/arrivals")
        .join(clashes, "digest", "left_semi")
        .groupBy("digest", "text_sha256")
        .agg(F.max("doc_id").alias("own_keep_id"), F.sum("copies").alias("own_size"))
    )
    return (
        grouped.join(apart, ["digest", "text_sha256"], "left")
        .withColumn("keep_id", F.coalesce("own_keep_id", "keep_id"))
        .withColumn("group_size", F.coalesce("own_size", "group_size"))
    )
