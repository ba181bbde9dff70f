"""One row per image, gathered from its tag file, EXIF dump and descriptor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.paths import image_number, image_shard
from cotally.functions.text import trimmed_tags
from cotally.operators.exif import attribute_pairs
from cotally.sources.images import quarantined_descriptor_lines, read_descriptor_vectors

KEY = ["shard", "number"]


def _keyed(files: DataFrame, folder: str) -> DataFrame:
    """Files with the image that their path names; both keys are null if it names none."""
    return files.select("path", "text", image_shard("path", folder).alias("shard"), image_number("path", folder).alias("number"))


def image_catalogue(tag_files: DataFrame, dumps: DataFrame, descriptor_lines: DataFrame) -> DataFrame:
    """``shard, number, tags, attributes, ht, eh`` of every image that has any of them.

    Of several files that name one image, the one with the smallest path counts.  What an
    image lacks is null; a file that lists nothing gives an empty list.  The sources are
    stacked and grouped, so all of them together are shuffled once.
    """
    attributes = F.transform(attribute_pairs("text"), lambda a: F.struct(a["name"].alias("name"), a["value"].alias("value")))
    tagged = _keyed(tag_files, "tags").select(*KEY, F.struct("path", trimmed_tags("text").alias("tags")).alias("tagged"))
    dumped = _keyed(dumps, "exif").select(*KEY, F.struct("path", attributes.alias("attributes")).alias("dumped"))
    vectors = read_descriptor_vectors(descriptor_lines).where("line_no > 0 and shard > 0 and kind in ('ht', 'eh')").select(
        "shard",
        F.col("line_no").cast("bigint").alias("number"),
        *[F.when(F.col("kind") == kind, F.col("features")).alias(kind) for kind in ("ht", "eh")],
    )
    stacked = tagged.unionByName(dumped, allowMissingColumns=True).unionByName(vectors, allowMissingColumns=True)
    return (
        stacked.where("number is not null")
        .groupBy(*KEY)
        .agg(*[F.min(name).alias(name) for name in ("tagged", "dumped", "ht", "eh")])
        .select(*KEY, "tagged.tags", "dumped.attributes", "ht", "eh")
    )


def image_quarantine(tag_files: DataFrame, dumps: DataFrame, descriptor_lines: DataFrame) -> DataFrame:
    """``path, line_no, content, reason`` of everything that the catalogue leaves out.

    ``names_no_image`` and ``image_taken`` are files, ``not_numeric`` descriptor lines.
    """
    left_out = []
    for files, folder in ((tag_files, "tags"), (dumps, "exif")):
        keyed = _keyed(files, folder)
        several = (
            keyed.where("number is not null")
            .groupBy(*KEY)
            .agg(F.min("path").alias("first"), F.count(F.lit(1)).alias("files"))
            .where("files > 1")
        )
        taken = keyed.join(several, KEY).where("path != first")
        for found, reason in ((keyed.where("number is null"), "names_no_image"), (taken, "image_taken")):
            left_out.append(found.select("path", F.lit(None).cast("bigint").alias("line_no"), F.col("text").alias("content"), F.lit(reason).alias("reason")))
    lines = quarantined_descriptor_lines(descriptor_lines).select(
        F.col("file").alias("path"), F.col("line_no").cast("bigint").alias("line_no"), F.col("line").alias("content"), F.lit("not_numeric").alias("reason")
    )
    for found in left_out:
        lines = lines.unionByName(found)
    return lines
