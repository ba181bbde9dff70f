"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.llm.storage import discard, stored


def connected(links: DataFrame) -> DataFrame:
    """``id, label`` for every linked id; the label is the smallest id it can reach.

    Each round takes the smallest label among an id's neighbours and then that label's own
    label, so long chains shorten quickly.  Both sides of every join are written tables:
    Spark can split the rows of an id that has very many links.
    """
    pairs = links.select(F.col(links.columns[0]).alias("a"), F.col(links.columns[1]).alias("b")).where("a != b")
    both = stored(pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("label")),
        "labels",
    )
    while True:
        nearest = (
            both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        )
        closer = labels.join(nearest, labels["id"] == nearest["a"]).select(
            "id", F.col("label").alias("before"), F.least("label", "near").alias("label")
        )
        closer = stored(closer, "labels")
        jump = closer.select(F.col("id").alias("via"), F.col("label").alias("further"))
        after = stored(
            closer.join(jump, closer["label"] == jump["via"], "left").select(
                "id", "before", F.least("label", F.coalesce("further", "label")).alias("label")
            ),
            "labels",
        )
        changed = not after.where("label != before").isEmpty()
        discard(labels, closer)
        labels = after
        if not changed:
            discard(both)
            return labels.select("id", "label")
