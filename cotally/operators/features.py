"""Feature trigram and tag association counts over an image collection.

An image has a tag file and a descriptor vector (one line of a descriptor
file).  Each vector value is rounded to a two-decimal *symbol*; every run of
three adjacent symbols is a *trigram*; and within each image every trigram
occurrence meets every listed tag.  The association count of a trigram and a
tag is the number of such meetings over all images.  It is a raw joint count;
no coefficient is derived from it.

Plan shape: the tag table and the vector table are equi-joined once on
``(shard, line_no)`` (one row per image on each side, so no key is hot); the
trigram and tag expansion happens inside each joined row, and the counts are
summed with a partial aggregate before the shuffle on ``(ngram, tag)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import adjacent_ngrams, quantize

DEFAULT_WIDTH = 3
DEFAULT_DECIMALS = 2


def quantize_vectors(vectors: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Replace ``features`` by ``symbols``: the rounded values printed as strings."""
    cols = [c for c in vectors.columns if c != "features"]
    return vectors.select(*cols, quantize("features", decimals).alias("symbols"))


def vector_ngrams(quantized: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per run of ``width`` adjacent symbols: ``..., pos, ngram``.

    ``pos`` is the 1-based start position; a vector of L symbols gives
    ``max(L - width + 1, 0)`` rows.  Equal runs at different positions are
    separate rows.
    """
    cols = [c for c in quantized.columns if c != "symbols"]
    return quantized.select(
        *cols, F.posexplode(adjacent_ngrams("symbols", width)).alias("pos", "ngram")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def images(tags: DataFrame) -> DataFrame:
    """Tag files that name an image: ``line_no`` (the image number) above 0."""
    return tags.where(F.col("line_no") > 0)


def join_descriptors(tags: DataFrame, vectors: DataFrame, kind: str = "ht", compat: bool = False) -> DataFrame:
    """Pair each image's tags with its descriptor vector.

    ``tags`` comes from :func:`cotally.sources.images.parse_tag_files` and
    ``vectors`` from :func:`cotally.sources.images.read_descriptor_vectors`.
    Image N of directory d reads line N of ``<kind>_descriptors/<kind><d>.txt``;
    with ``compat`` it reads line ``max(N, 2)`` as the original job did.  Images
    without a usable line drop out of the inner join.
    """
    img = images(tags)
    key = F.greatest(F.col("line_no"), F.lit(2)) if compat else F.col("line_no")
    left = img.select("path", "shard", "line_no", "tags", key.alias("_line"))
    right = vectors.where(F.col("kind") == kind).select(
        "shard", F.col("line_no").alias("_line"), "features"
    )
    return left.join(right, ["shard", "_line"], "inner").select(
        "path", "shard", "line_no", "tags", "features"
    )


def _trigrams_and_tags(joined: DataFrame, width: int, decimals: int) -> DataFrame:
    return joined.select(
        "path",
        adjacent_ngrams(quantize("features", decimals), width).alias("ngrams"),
        "tags",
    )


def feature_tag_rows(joined: DataFrame, width: int = DEFAULT_WIDTH, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Every trigram occurrence of an image paired with every listed tag.

    Columns ``path, pos, tag_pos, ngram, tag`` (positions 1-based).  This is
    the lateral product within one image, never a table-wide cross join.
    """
    grams = _trigrams_and_tags(joined, width, decimals)
    with_pos = grams.select(
        "path", "tags", F.posexplode("ngrams").alias("pos", "ngram")
    )
    rows = with_pos.select(
        "path", "pos", "ngram", F.posexplode("tags").alias("tag_pos", "tag")
    )
    return rows.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("pos"),
        (F.col("tag_pos") + 1).cast("int").alias("tag_pos"),
        "ngram",
        "tag",
    )


def feature_tag_counts(joined: DataFrame, width: int = DEFAULT_WIDTH, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """``ngram, tag, n``: trigram occurrences times tag listings, summed over images."""
    grams = _trigrams_and_tags(joined, width, decimals)
    rows = grams.select(F.explode("ngrams").alias("ngram"), "tags").select(
        "ngram", F.explode("tags").alias("tag")
    )
    return rows.groupBy("ngram", "tag").agg(F.count(F.lit(1)).alias("n"))


def trigram_counts(joined: DataFrame, width: int = DEFAULT_WIDTH, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """``ngram, n, images``: occurrences of each trigram and images holding it."""
    grams = _trigrams_and_tags(joined, width, decimals)
    per_image = grams.select("path", F.explode("ngrams").alias("ngram")).groupBy(
        "path", "ngram"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_image.groupBy("ngram").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("images")
    )


def image_trigram_sets(joined: DataFrame, width: int = DEFAULT_WIDTH, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """``path, ngrams``: the set of distinct trigrams of each image, sorted."""
    grams = _trigrams_and_tags(joined, width, decimals)
    return grams.select(
        "path", F.sort_array(F.array_distinct("ngrams")).alias("ngrams")
    ).where(F.size("ngrams") > 0)
