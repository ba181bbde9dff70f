"""Tag files, descriptors, trigrams and EXIF dumps on small collections built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cotally.functions.numbers import round_symbol
from cotally.operators import features as FT
from cotally.operators.correlation import tag_feature_correlation
from cotally.sources.images import (
    invalid_tag_file_names,
    parse_tag_files,
    quarantined_descriptor_lines,
    read_descriptor_vectors,
)

DESCRIPTOR = "9 9 9\n0.125 0.375 -0.001 1\n0.12 0.38 0.001\n0.5 0.5\n"
TAG_FILES = [
    ("tags/2/tags10000.txt", "zero\r\n"),
    ("tags/2/tags10001.txt", "sky\r\n"),
    ("tags/2/tags10002.txt", "sky\r\n sea \r\n"),
    ("tags/2/tags10003.txt", "sky\r\nlast"),
    ("tags/2/tags10004.txt", "short\r\n"),
    ("tags/2/tags20002.txt", "other\r\n"),
]


def tag_table(spark, rows=TAG_FILES):
    return spark.createDataFrame(rows, "path string, text string")


def descriptor_table(spark, text=DESCRIPTOR, file="ht_descriptors/ht2.txt"):
    lines = text.split("\n")[:-1]
    rows = [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def counts(df, keys):
    return {tuple(r[k] for k in keys): r["n"] for r in df.collect()}


def test_tag_keys(spark):
    parsed = {r["path"]: (r["shard"], r["line_no"]) for r in parse_tag_files(tag_table(spark)).collect()}
    assert parsed["tags/2/tags10000.txt"] == (2, 0)
    assert parsed["tags/2/tags10003.txt"] == (2, 3)
    assert parsed["tags/2/tags20002.txt"] == (2, None)
    bad = {r["path"]: r["reason"] for r in invalid_tag_file_names(tag_table(spark)).collect()}
    assert bad == {"tags/2/tags10000.txt": "zero", "tags/2/tags20002.txt": "bad_name"}


@pytest.mark.parametrize(
    "text, trimmed, untrimmed, compat",
    [
        ("a\n\nb\n", ["a", "", "b"], ["a", "", "b"], ["a", "", "b"]),
        ("sky\r\nlast", ["sky", "last"], ["sky", "last"], ["sky"]),
        ("", [], [], []),
        ("\r\n", [""], [""], [""]),
        (" x \t\r\ny\rz\n", ["x", "y\rz"], [" x \t", "y", "z"], ["x", "y\rz"]),
    ],
)
def test_tag_splitting(spark, text, trimmed, untrimmed, compat):
    df = tag_table(spark, [("tags/1/tags01.txt", text)])
    for mode, want in (("trimmed", trimmed), ("untrimmed", untrimmed), ("compat", compat)):
        assert parse_tag_files(df, mode).first()["tags"] == want, mode


def test_rounding_symbols(spark):
    values = [0.125, 0.375, 0.285, 1.015, 2.675, 1.0, 0.001, -0.001, -0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_symbol("x")).collect()]
    assert got == ["0.12", "0.38", "0.28", "1.01", "2.68", "1.0", "0.0", "-0.0", "-0.0"]


def test_descriptor_parsing_and_quarantine(spark):
    text = "1 2 3\n\n  1.5e-01\t2 \nn/a 1\n"
    df = descriptor_table(spark, text, "eh_descriptors/eh3.txt")
    vecs = {r["line_no"]: (r["kind"], r["shard"], r["features"]) for r in read_descriptor_vectors(df).collect()}
    assert vecs == {1: ("eh", 3, [1.0, 2.0, 3.0]), 3: ("eh", 3, [0.15, 2.0])}
    assert [r["line_no"] for r in quarantined_descriptor_lines(df).collect()] == [4]


def joined(spark, compat=False):
    tags = parse_tag_files(tag_table(spark), "compat" if compat else "trimmed")
    vectors = read_descriptor_vectors(descriptor_table(spark))
    return FT.join_descriptors(tags, vectors, "ht", compat)


def test_feature_tag_counts(spark):
    got = counts(FT.feature_tag_counts(joined(spark)), ["ngram", "tag"])
    assert got == {
        ("0.12 0.38 -0.0", "sea"): 1,
        ("0.12 0.38 -0.0", "sky"): 1,
        ("0.12 0.38 0.0", "last"): 1,
        ("0.12 0.38 0.0", "sky"): 1,
        ("0.38 -0.0 1.0", "sea"): 1,
        ("0.38 -0.0 1.0", "sky"): 1,
        ("9.0 9.0 9.0", "sky"): 1,
    }


def test_feature_tag_counts_compat(spark):
    got = counts(FT.feature_tag_counts(joined(spark, compat=True)), ["ngram", "tag"])
    assert got == {
        ("0.12 0.38 -0.0", "sea"): 1,
        ("0.12 0.38 -0.0", "sky"): 2,
        ("0.12 0.38 0.0", "sky"): 1,
        ("0.38 -0.0 1.0", "sea"): 1,
        ("0.38 -0.0 1.0", "sky"): 2,
    }


def test_repeats_multiply(spark):
    tags = parse_tag_files(tag_table(spark, [("tags/1/tags01.txt", "t\nt\n")]))
    vectors = read_descriptor_vectors(descriptor_table(spark, "1 1 1 1\n", "ht_descriptors/ht1.txt"))
    got = counts(FT.feature_tag_counts(FT.join_descriptors(tags, vectors)), ["ngram", "tag"])
    assert got == {("1.0 1.0 1.0", "t"): 4}


def test_feature_rows_count_to_feature_counts(spark):
    j = joined(spark)
    rows = FT.feature_tag_rows(j).groupBy("ngram", "tag").count()
    assert counts(rows.withColumnRenamed("count", "n"), ["ngram", "tag"]) == counts(
        FT.feature_tag_counts(j), ["ngram", "tag"]
    )


# EXIF dumps and tag files made up for the test; dump 4 has no tag file.
DUMP = "-Make\r\nCanon\r\n-Bias\r\n-1/3\r\n-Flash\r\n\r\n"
DUMPS = [(f"exif/2/exif{i}.txt", DUMP) for i in range(1, 5)]
EXIF_TAGS = [
    ("tags/2/tags1.txt", "sky\r\nsea\r\n"),
    ("tags/2/tags2.txt", "sky\r\n"),
    ("tags/2/tags3.txt", "sky"),
]


def test_an_unparsable_line_stops_no_job_that_expands_vectors(spark):
    """Spark may look into the parsed values before it drops the line."""
    found = read_descriptor_vectors(descriptor_table(spark, "1 2\n3 n/a\n4\n")).select("line_no", F.posexplode("features"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 1.0), (1, 1, 2.0), (3, 0, 4.0)]


def test_tags_are_correlated_beside_an_unparsable_line(spark):
    tags = tag_table(spark, [(f"tags/1/tags0{i}.txt", "sky\r\n" if i < 4 else "sea\r\n") for i in range(1, 7)])
    vectors = read_descriptor_vectors(descriptor_table(spark, "1\n1\n1\n0\n0\nn/a\n", "ht_descriptors/ht1.txt"))
    found = tag_feature_correlation(FT.join_descriptors(parse_tag_files(tags, "trimmed"), vectors)).collect()
    assert [(r.tag, r.pos, r.images, round(r.r, 9)) for r in found] == [("sky", 1, 3, 1.0)]
