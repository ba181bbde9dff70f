"""Jobs over an image collection held as tables.

Tables: ``tag_files`` (``path, text, modified_at``), ``descriptor_lines``
(``file, line_no, line``) and ``exif_dumps`` (``path, text, modified_at``).
Each job takes a Spark session and the folder holding the tables and returns
a DataFrame.  The ``*_SQL`` constants restate the results in DuckDB SQL over
views named after the tables, for use as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.operators import catalogue as C
from cotally.operators import correlation as CR
from cotally.operators import exif as X
from cotally.operators import features as FT
from cotally.operators import quality as Q
from cotally.operators import ranking as R
from cotally.operators import tags as TG
from cotally.session import scratch_path
from cotally.sinks.versions import current_table, replace_tables
from cotally.sources.images import (
    invalid_tag_file_names as _invalid_names,
    parse_tag_files,
    quarantined_descriptor_lines,
    read_descriptor_vectors as _read_vectors,
)
from cotally.sources.tables import read_table


def _tag_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_files")


def _descriptors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "descriptor_lines")


def _dumps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exif_dumps")


def image_vectors(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Images joined to their ``ht`` descriptor vectors (see :func:`join_descriptors`)."""
    tags = parse_tag_files(_tag_files(spark, root), "compat" if compat else "trimmed")
    vectors = _read_vectors(_descriptors(spark, root))
    return FT.join_descriptors(tags, vectors, "ht", compat)


# --- SQL fragments -----------------------------------------------------------

# Tag files with their directory number d and image number n (null unless the
# name is exactly tags<d-1><digits>.txt).
_TAGKEY_SQL = """
tk0 AS (
  SELECT path, text, TRY_CAST(regexp_extract(path, '^tags/([^/]+)/', 1) AS INTEGER) AS d,
         regexp_extract(path, '^tags/[^/]+/([^/]*)$', 1) AS fname
  FROM tag_files),
tk AS (
  SELECT path, text, d,
         CASE WHEN regexp_full_match(fname, 'tags' || (d - 1)::VARCHAR || '[0-9]+[.]txt')
              THEN TRY_CAST(fname[5 + length((d - 1)::VARCHAR) : length(fname) - 4] AS INTEGER)
         END AS n
  FROM tk0)"""

_TRIM = "regexp_replace({x}, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g')"

_TRIMMED_TAGS = (
    "CASE WHEN text = '' THEN []::VARCHAR[] ELSE list_transform("
    "string_split_regex(regexp_replace(text, '\\r?\\n$', ''), '\\r?\\n'), lambda t: "
    + _TRIM.format(x="t")
    + ") END"
)
_UNTRIMMED_TAGS = (
    "CASE WHEN text = '' THEN []::VARCHAR[] ELSE "
    "string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END"
)
_COMPAT_TAGS = (
    "list_transform(string_split_regex(text, '\\r?\\n')[1:-2], lambda t: "
    + _TRIM.format(x="t")
    + ")"
)

# Descriptor lines classified: kind, shard, tokens and status.
_DESC_SQL = """
dl AS (
  SELECT file, line_no, line,
         regexp_extract(file, '^([A-Za-z]+)_descriptors/([A-Za-z]+)([0-9]+)[.]txt$', 1) AS k1,
         regexp_extract(file, '^([A-Za-z]+)_descriptors/([A-Za-z]+)([0-9]+)[.]txt$', 2) AS k2,
         TRY_CAST(regexp_extract(file, '^([A-Za-z]+)_descriptors/([A-Za-z]+)([0-9]+)[.]txt$', 3) AS INTEGER) AS shard,
         regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') AS toks
  FROM descriptor_lines),
dc AS (
  SELECT file, line_no, line, k1 AS kind, shard, toks,
         CASE WHEN len(toks) = 0 THEN 'blank'
              WHEN NOT list_bool_and(list_transform(toks, lambda t:
                   regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))
              THEN 'unparsable' ELSE 'ok' END AS status
  FROM dl WHERE k1 <> '' AND k1 = k2),
vec AS (
  SELECT kind, shard, line_no, list_transform(toks, lambda t: t::DOUBLE) AS features
  FROM dc WHERE status = 'ok')"""


def _symbols(x: str) -> str:
    return f"list_transform({x}, lambda v: (round_even(v * 100, 0) / 100)::VARCHAR)"


def _trigrams(s: str) -> str:
    return (
        f"list_transform(range(1, len({s}) - 1), lambda i: {s}[i] || ' ' || {s}[i + 1] || ' ' || {s}[i + 2])"
    )


def _joined_sql(tags_expr: str, line_expr: str) -> str:
    return f"""
WITH {_TAGKEY_SQL}, {_DESC_SQL},
img AS (SELECT path, d, n, {tags_expr} AS tags FROM tk WHERE n > 0),
joined AS (
  SELECT img.path, img.d AS shard, img.n AS line_no, img.tags, vec.features,
         {_trigrams(_symbols('vec.features'))} AS grams
  FROM img JOIN vec ON vec.kind = 'ht' AND vec.shard = img.d AND vec.line_no = {line_expr})"""


_JOINED_SQL = _joined_sql(_TRIMMED_TAGS, "img.n")
_JOINED_COMPAT_SQL = _joined_sql(_COMPAT_TAGS, "greatest(img.n, 2)")


# --- parsers -------------------------------------------------------------------


def read_tag_files(spark: SparkSession, root: str) -> DataFrame:
    """Tag files as ``path, shard, line_no, tags`` with trimmed tags."""
    return parse_tag_files(_tag_files(spark, root), "trimmed")


READ_TAG_FILES_SQL = f"""
WITH {_TAGKEY_SQL}
SELECT path, d AS shard, n AS line_no, {_TRIMMED_TAGS} AS tags FROM tk
"""


def read_tag_files_untrimmed(spark: SparkSession, root: str) -> DataFrame:
    """Tag files as ``path, shard, line_no, tags`` with tags untouched."""
    return parse_tag_files(_tag_files(spark, root), "untrimmed")


READ_TAG_FILES_UNTRIMMED_SQL = f"""
WITH {_TAGKEY_SQL}
SELECT path, d AS shard, n AS line_no, {_UNTRIMMED_TAGS} AS tags FROM tk
"""


def invalid_tag_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Tag files the feature job cannot key to an image, with the reason."""
    return _invalid_names(_tag_files(spark, root))


INVALID_TAG_FILE_NAMES_SQL = f"""
WITH {_TAGKEY_SQL}
SELECT path, CASE WHEN n IS NULL THEN 'bad_name' ELSE 'zero' END AS reason
FROM tk WHERE n IS NULL OR n = 0
"""


def read_descriptor_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Usable descriptor lines as ``kind, shard, line_no, features``."""
    return _read_vectors(_descriptors(spark, root))


READ_DESCRIPTOR_VECTORS_SQL = f"""
WITH {_DESC_SQL}
SELECT kind, shard, line_no, features FROM vec
"""


def quarantined_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Descriptor lines set aside because a value is not a decimal number."""
    return quarantined_descriptor_lines(_descriptors(spark, root))


def quantize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's values rounded to two-decimal symbols."""
    return FT.quantize_vectors(_read_vectors(_descriptors(spark, root)))


QUANTIZE_VECTORS_SQL = f"""
WITH {_DESC_SQL}
SELECT kind, shard, line_no, {_symbols('features')} AS symbols FROM vec
"""


def vector_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Every trigram of adjacent symbols of each descriptor vector."""
    return FT.vector_ngrams(FT.quantize_vectors(_read_vectors(_descriptors(spark, root))))


VECTOR_NGRAMS_SQL = f"""
WITH {_DESC_SQL},
g AS (SELECT kind, shard, line_no, {_trigrams(_symbols('features'))} AS grams FROM vec)
SELECT kind, shard, line_no, (gi)::INTEGER AS pos, grams[gi] AS ngram
FROM g, range(1, len(grams) + 1) r(gi)
"""


# --- joins and counts -------------------------------------------------------------


def join_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Each image's trimmed tags with its descriptor vector."""
    return image_vectors(spark, root)


JOIN_DESCRIPTORS_SQL = f"""
{_JOINED_SQL}
SELECT path, shard, line_no, tags, features FROM joined
"""


def feature_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """Within each image, every trigram occurrence with every tag."""
    return FT.feature_tag_rows(image_vectors(spark, root))


FEATURE_TAG_ROWS_SQL = f"""
{_JOINED_SQL}
SELECT path, gi::INTEGER AS pos, ti::INTEGER AS tag_pos, grams[gi] AS ngram, tags[ti] AS tag
FROM joined, range(1, len(grams) + 1) g(gi), range(1, len(tags) + 1) t(ti)
"""


def feature_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trigram and tag association counts: ``ngram, tag, n``."""
    return FT.feature_tag_counts(image_vectors(spark, root))


_FEATURE_COUNTS_TAIL = """
, ng AS (SELECT path, unnest(grams) AS ngram FROM joined),
tg AS (SELECT path, unnest(tags) AS tag FROM joined)
SELECT ng.ngram, tg.tag, count(*)::BIGINT AS n
FROM ng JOIN tg ON ng.path = tg.path GROUP BY ng.ngram, tg.tag
"""

FEATURE_TAG_COUNTS_SQL = _JOINED_SQL + _FEATURE_COUNTS_TAIL


def feature_tag_counts_compat(spark: SparkSession, root: str) -> DataFrame:
    """Trigram and tag counts with the original line offset and dropped last tag."""
    return FT.feature_tag_counts(image_vectors(spark, root, compat=True))


FEATURE_TAG_COUNTS_COMPAT_SQL = _JOINED_COMPAT_SQL + _FEATURE_COUNTS_TAIL


def trigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each trigram over images with a vector, and images holding it."""
    return FT.trigram_counts(image_vectors(spark, root))


TRIGRAM_COUNTS_SQL = f"""
{_JOINED_SQL},
ng AS (SELECT path, unnest(grams) AS ngram FROM joined)
SELECT ngram, count(*)::BIGINT AS n, count(DISTINCT path)::BIGINT AS images
FROM ng GROUP BY ngram
"""


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings of each trimmed tag and the files listing it."""
    return TG.tag_counts(parse_tag_files(_tag_files(spark, root), "trimmed"))


TAG_COUNTS_SQL = f"""
WITH {_TAGKEY_SQL},
t AS (SELECT path, unnest({_TRIMMED_TAGS}) AS tag FROM tk)
SELECT tag, count(*)::BIGINT AS n, count(DISTINCT path)::BIGINT AS files FROM t GROUP BY tag
"""


def tag_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different tags of one image, weighted by repeats, ``n >= 3``."""
    return TG.tag_pair_counts(parse_tag_files(_tag_files(spark, root), "trimmed"))


TAG_PAIR_COUNTS_SQL = f"""
WITH {_TAGKEY_SQL},
t AS (SELECT path, unnest({_TRIMMED_TAGS}) AS tag FROM tk),
b AS (SELECT path, tag, count(*) AS c FROM t WHERE tag <> '' GROUP BY path, tag)
SELECT x.tag AS tag_a, y.tag AS tag_b, sum(x.c * y.c)::BIGINT AS n
FROM b x JOIN b y ON x.path = y.path AND x.tag < y.tag
GROUP BY x.tag, y.tag HAVING sum(x.c * y.c) >= 3
"""


# --- EXIF ----------------------------------------------------------------------------

_ATTRS_SQL = """
el AS (
  SELECT path, string_split_regex(regexp_replace(text, '\\r?\\n$', ''), '\\r?\\n') AS ls
  FROM exif_dumps),
attrs AS (
  SELECT path, i::INTEGER AS pos,
         regexp_replace(ls[i], '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g') AS name, ls[i + 1] AS value
  FROM el, range(1, len(ls)) r(i)
  WHERE starts_with(regexp_replace(ls[i], '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g'), '-')
    AND ls[i + 1] <> '')"""

_COMPANION_SQL = f"""
comp AS (
  SELECT e.path, t.path AS tag_path, {_UNTRIMMED_TAGS.replace('text', 't.text')} AS tags
  FROM exif_dumps e JOIN tag_files t ON t.path = replace(e.path, 'exif', 'tags'))"""


def extract_exif_attributes(spark: SparkSession, root: str) -> DataFrame:
    """EXIF dumps as an attribute table: ``path, pos, name, value``."""
    return X.extract_exif_attributes(_dumps(spark, root))


EXTRACT_EXIF_ATTRIBUTES_SQL = f"""
WITH {_ATTRS_SQL}
SELECT path, pos, name, value FROM attrs
"""


def attribute_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Times each EXIF name and value is emitted, and dumps emitting it."""
    return X.attribute_value_counts(_dumps(spark, root))


ATTRIBUTE_VALUE_COUNTS_SQL = f"""
WITH {_ATTRS_SQL}
SELECT name, value, count(*)::BIGINT AS n, count(DISTINCT path)::BIGINT AS dumps
FROM attrs GROUP BY name, value
"""


def exif_attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per EXIF name: dumps holding it, their share, distinct values and rows.

    Tells which attributes are common and varied enough to be worth
    correlating with tags.
    """
    return X.attribute_coverage(_dumps(spark, root))


EXIF_ATTRIBUTE_COVERAGE_SQL = f"""
WITH {_ATTRS_SQL}
SELECT name, count(DISTINCT path)::BIGINT AS dumps,
       count(DISTINCT path)::DOUBLE / (SELECT count(DISTINCT path) FROM exif_dumps) AS share,
       count(DISTINCT value)::BIGINT AS distinct_values, count(*)::BIGINT AS occurrences
FROM attrs GROUP BY name
"""


def companion_tags(spark: SparkSession, root: str) -> DataFrame:
    """Dumps joined to the untrimmed tags of their image's tag file."""
    return X.join_companion_tags(_dumps(spark, root), _tag_files(spark, root))


def join_companion_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each dump's path, its tag file path and that file's untrimmed tags."""
    return companion_tags(spark, root).select("path", "tag_path", "tags")


JOIN_COMPANION_TAGS_SQL = f"""
WITH {_COMPANION_SQL}
SELECT path, tag_path, tags FROM comp
"""


def exif_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """Within each image, every EXIF attribute with every tag, before counting."""
    return X.exif_tag_rows(companion_tags(spark, root))


EXIF_TAG_ROWS_SQL = f"""
WITH {_ATTRS_SQL}, {_COMPANION_SQL}
SELECT a.path, a.pos, ti::INTEGER AS tag_pos, a.name, a.value, c.tags[ti] AS tag
FROM attrs a JOIN comp c ON a.path = c.path, range(1, len(c.tags) + 1) t(ti)
"""


def exif_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """EXIF attribute value and tag counts, ``n >= 3``."""
    return X.exif_tag_counts(companion_tags(spark, root))


EXIF_TAG_COUNTS_SQL = f"""
WITH {_ATTRS_SQL}, {_COMPANION_SQL},
tg AS (SELECT path, unnest(tags) AS tag FROM comp)
SELECT a.name, a.value, tg.tag, count(*)::BIGINT AS n
FROM attrs a JOIN tg ON a.path = tg.path
GROUP BY a.name, a.value, tg.tag HAVING count(*) >= 3
"""


def exif_tag_counts_compat(spark: SparkSession, root: str) -> DataFrame:
    """EXIF attribute and tag counts on the original joined text key."""
    return X.exif_tag_counts_compat(companion_tags(spark, root))


EXIF_TAG_COUNTS_COMPAT_SQL = f"""
WITH {_ATTRS_SQL}, {_COMPANION_SQL},
tg AS (SELECT path, unnest(tags) AS tag FROM comp)
SELECT a.name || ':' || a.value || ' ' || tg.tag AS key, count(*)::BIGINT AS n
FROM attrs a JOIN tg ON a.path = tg.path
GROUP BY key HAVING count(*) >= 3
"""


# --- rankings and audits -----------------------------------------------------------


def top_tags_per_ngram(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per trigram, the ``k`` tags it meets most often: ``ngram, rank, tag, n``."""
    counts = FT.feature_tag_counts(image_vectors(spark, root))
    ranked = R.top_k_per_group(counts, ["ngram"], [F.col("n").desc(), F.col("tag").asc()], k)
    return ranked.select("ngram", "rank", "tag", "n")


TOP_TAGS_PER_NGRAM_SQL = (
    FEATURE_TAG_COUNTS_SQL.replace(
        "SELECT ng.ngram, tg.tag, count(*)::BIGINT AS n",
        ", cnt AS (SELECT ng.ngram, tg.tag, count(*)::BIGINT AS n",
    ).replace("GROUP BY ng.ngram, tg.tag", "GROUP BY ng.ngram, tg.tag)")
    + """
SELECT ngram, rank, tag, n FROM (
  SELECT ngram, (row_number() OVER (PARTITION BY ngram ORDER BY n DESC, tag))::INTEGER AS rank, tag, n
  FROM cnt) WHERE rank <= 5
"""
)


def descriptor_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per descriptor file: usable, blank, short, long and unparsable line counts."""
    return Q.descriptor_quality(_descriptors(spark, root))


DESCRIPTOR_QUALITY_SQL = f"""
WITH {_DESC_SQL},
s AS (
  SELECT d.file, d.line_no,
         CASE WHEN dc.status IS NULL THEN 'ok'
              WHEN dc.status <> 'ok' THEN dc.status
              WHEN len(dc.toks) < (CASE dc.kind WHEN 'ht' THEN 12 WHEN 'eh' THEN 8 END) THEN 'short'
              WHEN len(dc.toks) > (CASE dc.kind WHEN 'ht' THEN 12 WHEN 'eh' THEN 8 END) THEN 'long'
              ELSE 'ok' END AS s
  FROM descriptor_lines d LEFT JOIN dc ON dc.file = d.file AND dc.line_no = d.line_no)
SELECT file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE s = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE s = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE s = 'short')::BIGINT AS short,
       count(*) FILTER (WHERE s = 'long')::BIGINT AS long,
       count(*) FILTER (WHERE s = 'unparsable')::BIGINT AS unparsable,
       max(line_no)::INTEGER AS max_line_no
FROM s GROUP BY file
"""


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """Images without a usable descriptor line and dumps without a tag file."""
    tag_files = _tag_files(spark, root)
    return Q.orphan_items(
        parse_tag_files(tag_files, "trimmed"), _descriptors(spark, root), _dumps(spark, root), tag_files
    )


ORPHAN_ITEMS_SQL = f"""
WITH {_TAGKEY_SQL}, {_DESC_SQL}
SELECT tk.path, 'no_vector' AS kind, coalesce(dc.status, 'missing') AS reason
FROM tk LEFT JOIN dc ON dc.kind = 'ht' AND dc.shard = tk.d AND dc.line_no = tk.n
WHERE tk.n > 0 AND (dc.status IS NULL OR dc.status <> 'ok')
UNION ALL
SELECT e.path, 'no_tags' AS kind, 'missing' AS reason
FROM exif_dumps e WHERE replace(e.path, 'exif', 'tags') NOT IN (SELECT path FROM tag_files)
"""


# --- catalogue and correlations -----------------------------------------------------


def image_catalogue(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per image with its tags, EXIF attributes and vectors.

    Replaces the tables ``images`` and ``quarantine`` of ``folder`` in one step and returns
    the first (see :func:`cotally.sinks.versions.current_table`).  Without ``folder`` they
    last as long as the process.
    """
    sources = _tag_files(spark, root), _dumps(spark, root), _descriptors(spark, root)
    folder = folder or scratch_path(spark, "image-catalogue")
    replace_tables(spark, folder, {"images": C.image_catalogue(*sources), "quarantine": C.image_quarantine(*sources)})
    return current_table(spark, folder, "images")


def _named_sql(table: str, folder: str, listed: str) -> str:
    """The first file of each image that a path of ``folder`` names, with what it lists."""
    return f"""
  SELECT shard, number, arg_min({listed}, path) AS listed FROM (
    SELECT *, regexp_extract(path, '^{folder}/([1-9][0-9]*)/', 1)::INTEGER AS shard,
           TRY_CAST(substr(regexp_extract(path, '/{folder}([0-9]+)[.]txt$', 1),
             1 + length((regexp_extract(path, '^{folder}/([1-9][0-9]*)/', 1)::INTEGER - 1)::VARCHAR)) AS BIGINT) AS number
    FROM {table}
    WHERE regexp_full_match(path, '{folder}/[1-9][0-9]*/{folder}[0-9]+[.]txt')
      AND starts_with(path, concat('{folder}/', regexp_extract(path, '^{folder}/([0-9]+)/', 1), '/{folder}',
                                   regexp_extract(path, '^{folder}/([0-9]+)/', 1)::INTEGER - 1)))
  WHERE number IS NOT NULL GROUP BY ALL"""


IMAGE_CATALOGUE_SQL = f"""
WITH {_DESC_SQL}, {_ATTRS_SQL},
listed AS (SELECT e.path, coalesce(list({{'name': a.name, 'value': a.value}} ORDER BY a.pos) FILTER (a.pos IS NOT NULL), [])
             AS attributes FROM exif_dumps e LEFT JOIN attrs a ON a.path = e.path GROUP BY e.path),
t AS ({_named_sql('tag_files', 'tags', _TRIMMED_TAGS)}),
e AS ({_named_sql('listed', 'exif', 'attributes')}),
ht AS (SELECT shard, line_no::BIGINT AS number, features FROM vec WHERE kind = 'ht' AND line_no > 0),
eh AS (SELECT shard, line_no::BIGINT AS number, features FROM vec WHERE kind = 'eh' AND line_no > 0)
SELECT shard, number, t.listed AS tags, e.listed AS attributes, ht.features AS ht, eh.features AS eh
FROM t FULL JOIN e USING (shard, number) FULL JOIN ht USING (shard, number) FULL JOIN eh USING (shard, number)
"""


def tag_feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each feature value with the presence of each tag: ``tag, pos, images, r``."""
    return CR.tag_feature_correlation(image_vectors(spark, root))


TAG_FEATURE_CORRELATION_SQL = f"""
{_JOINED_SQL},
x AS (SELECT path, pos::INTEGER AS pos, features[pos] AS x FROM joined, range(1, len(features) + 1) r(pos)),
m AS (SELECT *, x - avg(x) OVER (PARTITION BY pos) AS c FROM x),
a AS (SELECT pos, count(*) AS n, sum(c) AS s, sum(c * c) AS q, min(x) = max(x) AS same FROM m GROUP BY pos),
t AS (SELECT DISTINCT path, unnest(tags) AS tag FROM joined),
k AS (SELECT tag, pos, count(*) AS images, sum(c) AS c FROM t JOIN m USING (path) GROUP BY ALL HAVING count(*) >= 3)
SELECT tag, pos, images::BIGINT AS images,
       CASE WHEN NOT same AND images < n
            THEN (c - images * s / n) / sqrt((q - s * s / n) * images * (n - images) / n) END AS r
FROM k JOIN a USING (pos)
"""


def exif_tag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of EXIF attributes with tags: ``name, value, tag, images, phi``."""
    return CR.exif_tag_correlation(companion_tags(spark, root))


EXIF_TAG_CORRELATION_SQL = f"""
WITH {_ATTRS_SQL}, {_COMPANION_SQL},
tg AS (SELECT DISTINCT path, unnest(tags) AS tag FROM comp),
ia AS (SELECT DISTINCT path, name, value FROM attrs WHERE path IN (SELECT path FROM comp)),
a AS (SELECT name, value, count(*)::DOUBLE AS a FROM ia GROUP BY ALL),
t AS (SELECT tag, count(*)::DOUBLE AS t FROM tg GROUP BY ALL),
b AS (SELECT name, value, tag, count(*) AS images FROM ia JOIN tg USING (path) GROUP BY ALL HAVING count(*) >= 3),
n AS (SELECT count(*)::DOUBLE AS n FROM comp)
SELECT name, value, tag, images::BIGINT AS images,
       CASE WHEN a < n AND t < n THEN (n * images - a * t) / sqrt(a * (n - a) * t * (n - t)) END AS phi
FROM b JOIN a USING (name, value) JOIN t USING (tag), n
"""
