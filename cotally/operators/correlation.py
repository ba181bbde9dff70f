"""How strongly tags go together with feature values and EXIF attributes over images.

A tag's presence is 1 on the images that list it and 0 on all others.  Rows exist only for
images that have a tag; what the others contribute follows from the totals of all images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.exif import attribute_pairs
from cotally.operators.terms import DEFAULT_MIN_COUNT, min_support
from cotally.session import materialized


def tag_feature_correlation(joined: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``tag, pos, images, r``: Pearson correlation of a feature value and a tag's presence.

    ``joined`` has one row per image with ``tags`` and ``features``.  Only images whose vector
    reaches ``pos`` count for it.  Values are centred on the mean of their position before
    anything is squared or summed, so a large common offset costs no precision.  ``r`` is null
    where the value or the presence is the same on all images.
    """
    values = materialized(
        joined.select(F.array_distinct("tags").alias("tags"), F.posexplode("features").alias("pos", "x")), "correlation-values"
    )
    middle = values.groupBy("pos").agg(F.avg("x").alias("middle"), (F.min("x") == F.max("x")).alias("constant"))
    # Both sides that are broadcast have one row per position of a vector.
    centred = values.join(F.broadcast(middle), "pos").withColumn("x", F.col("x") - F.col("middle"))
    totals = centred.groupBy("pos").agg(
        F.count(F.lit(1)).alias("all_images"),
        F.sum("x").alias("all_x"),
        F.sum(F.col("x") * F.col("x")).alias("squares"),
        F.first("constant").alias("constant"),
    )
    tagged = centred.select("pos", "x", F.explode("tags").alias("tag")).groupBy("tag", "pos").agg(
        F.count(F.lit(1)).alias("images"), F.sum("x").alias("sum_x")
    )
    n, k = F.col("all_images").cast("double"), F.col("images").cast("double")
    together = F.col("sum_x") - k * F.col("all_x") / n
    apart = F.sqrt((F.col("squares") - F.col("all_x") * F.col("all_x") / n) * k * (n - k) / n)
    r = F.when(~F.col("constant") & (k < n), F.greatest(F.least(together / apart, F.lit(1.0)), F.lit(-1.0)))
    return min_support(tagged, min_count, "images").join(F.broadcast(totals), "pos").select(
        "tag", (F.col("pos") + 1).cast("int").alias("pos"), "images", r.alias("r")
    )


def exif_tag_correlation(joined: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """``name, value, tag, images, phi``: correlation of an EXIF attribute's and a tag's presence.

    ``joined`` has one row per image with ``text``, the EXIF dump, and ``tags``.  Only
    attributes and tags that share at least ``min_count`` images are compared.  ``phi`` is
    null if all images have the attribute, or all have the tag.
    """
    listed = F.transform(attribute_pairs("text"), lambda a: F.struct(a["name"].alias("name"), a["value"].alias("value")))
    images = materialized(
        joined.select(F.array_distinct(listed).alias("attributes"), F.array_distinct("tags").alias("tags")), "correlation-images"
    )
    both = images.select(F.explode("attributes").alias("a"), "tags").select("a.*", F.explode("tags").alias("tag"))
    shared = min_support(both.groupBy("name", "value", "tag").agg(F.count(F.lit(1)).alias("images")), min_count, "images")
    # Written before the join, so that Spark can split the rows of a common attribute or tag.
    with_attribute = materialized(
        images.select(F.inline("attributes")).groupBy("name", "value").agg(F.count(F.lit(1)).cast("double").alias("a")),
        "correlation-attributes",
    )
    with_tag = materialized(
        images.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("t")),
        "correlation-tags",
    )
    n = F.lit(float(images.count()))
    a, t = F.col("a"), F.col("t")
    spread = F.sqrt(a * (n - a)) * F.sqrt(t * (n - t))
    phi = F.when((a < n) & (t < n), F.greatest(F.least((n * F.col("images") - a * t) / spread, F.lit(1.0)), F.lit(-1.0)))
    return shared.join(with_attribute, ["name", "value"]).join(with_tag, "tag").select(
        "name", "value", "tag", "images", phi.alias("phi")
    )
