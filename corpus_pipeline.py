"""Prepare documents for language-model training, stage by stage.

Toxic documents go, then exact copies, near copies and documents that hold benchmark
passages; what stays is packed into training sequences.  Each stage reads what the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotally.llm import decontaminate, toxicity
from cotally.llm.exact_dedup import group_exact_copies
from cotally.llm.jaccard import link_similar
from cotally.llm.packing import pack_sequences
from cotally.llm.storage import stored
from cotally.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``; all columns stay as they are."""
    ids = rejected.select(rejected["doc_id"].alias("rejected_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.train(docs, read_table(spark, tables, "labels"))
    return without(docs, toxicity.score_toxicity(docs, model).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, group_exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by similar word shingles."""
    groups = link_similar(docs, words=5, percent=80)
    return without(docs, groups.where("component_id != doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a noticeable share of benchmark passages."""
    found = decontaminate.benchmark_overlap(docs, read_table(spark, tables, "benchmark"))
    return without(docs, found.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The places of all remaining documents' tokens in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's output is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs
