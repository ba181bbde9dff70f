"""File-tree readers, the text sink, line numbering and directory packing."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from cotally.operators import terms as T
from cotally.sinks.text import (
    number_lines,
    pack_directories,
    write_kv_text,
    write_packed_directories,
    write_text_lines,
)
from cotally.sources.images import read_descriptor_vectors
from cotally.sources.lines import ingest_text_lines, read_text_lines


def write(path: Path, data: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_text_files_feed_the_pair_count(spark, scratch):
    write(scratch / "corpus" / "a.txt", b"a b a\r\na b c\n")
    write(scratch / "corpus" / "b.txt", b"b c\rsolo\n")
    lines = read_text_lines(spark, str(scratch / "corpus"))
    assert lines.count() == 4
    pairs = {(r[0], r[1]): r[2] for r in T.cooccurrence_pairs(T.term_bags(lines), 1).collect()}
    assert pairs == {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2}


def test_one_file_of_sorted_parts(spark, scratch):
    df = spark.range(5000).select(F.format_string("%05d", F.col("id") * 37 % 5000).alias("k"), F.col("id").alias("n"))
    for _ in range(2):
        write_kv_text(df.repartition(5), str(scratch / "out"), F.col("k"), "n", single_file=True)
        (part,) = (scratch / "out").glob("part-*")
        assert part.read_text() == "".join(f"{i * 37 % 5000:05d}\t{i}\n" for i in sorted(range(5000), key=lambda i: i * 37 % 5000))
    write_kv_text(df.where("n < 0"), str(scratch / "out"), F.col("k"), "n", single_file=True)
    assert "".join(p.read_text() for p in (scratch / "out").glob("part-*")) == ""


def test_a_large_directory_is_packed_by_several_tasks(spark, scratch):
    paths = [f"tags/1/tags0{i:04d}.txt" for i in range(3000)] + ["tags/2/tags10001.txt"]
    files = spark.createDataFrame([(p, f"{p}\r\nsky\r\n") for p in reversed(paths)], "path string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_packed_directories(files, str(scratch / "packed"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted((scratch / "packed" / "dir=1").glob("part-*"))
    assert len(parts) > 3
    assert "".join(p.read_text() for p in parts) == "".join(f"{p} sky\n" for p in paths[:-1])


def test_kv_text_round_trip_and_overwrite(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 10), ("cé", 3)], "k string, n long")
    out = str(scratch / "out")
    write_kv_text(df, out, F.col("k"), "n")
    write_kv_text(df.where("n > 2"), out, F.col("k"), "n")
    files = sorted(Path(out).glob("part-*"))
    text = "".join(f.read_text("utf-8") for f in files)
    assert text == "a\t10\ncé\t3\n"


def test_kv_text_refuses_output_inside_input(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, n long")
    with pytest.raises(ValueError):
        write_kv_text(df, str(scratch / "in" / "out"), F.col("k"), "n", [str(scratch / "in")])


def test_number_lines_matches_a_local_sort(spark):
    rows = [(f"k{i % 97:03d}-{i}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = [(r["line_no"], r["k"]) for r in number_lines(df, [F.col("k")]).orderBy("line_no").collect()]
    want = list(enumerate(sorted(k for k, _ in rows), start=1))
    assert got == want


def test_pack_directories(spark, scratch):
    files = spark.createDataFrame(
        [
            ("tags/1/a.txt", "sky\r\nsea\r\n"),
            ("tags/1/b.txt", "sun\r\nsky\r\n"),
            ("tags/2/c.txt", "red\nblue\n"),
            ("tags/2/d.txt", "x\r\ny"),
            ("tags/2/e.txt", "z\r\n"),
            ("tags/3/f.txt", ""),
        ],
        "path string, text string",
    )
    got = {r["dir"]: r["packed"] for r in pack_directories(files).collect()}
    assert got == {"1": "sky sea\nsun sky\n", "2": "red\nblue\nx y\nz\n", "3": "\n"}
    out = scratch / "packed"
    write_packed_directories(files, str(out))
    write_packed_directories(files, str(out))
    for d, want in got.items():
        parts = sorted((out / f"dir={d}").glob("part-*"))
        assert "".join(p.read_text() for p in parts) == want
    with pytest.raises(ValueError):
        write_packed_directories(files, str(scratch / "src" / "x"), [str(scratch / "src")])


def test_ingest_is_idempotent(spark, scratch):
    rows = [(1, "f", 1, "a", None), (1, "f", 1, "a", None), (2, "f", 2, "b", None)]
    schema = "line_id long, file_path string, line_no int, line string, arrived_at timestamp"
    deliveries = spark.createDataFrame(rows, schema)
    table = str(scratch / "lines")
    first = ingest_text_lines(spark, deliveries, table)
    assert (first.delivered, first.added, first.repeated_dropped) == (3, 2, 1)
    again = ingest_text_lines(spark, deliveries, table)
    assert again.added == 0
    more = spark.createDataFrame([(3, "f", 3, "c", None), (2, "f", 2, "b", None)], schema)
    assert ingest_text_lines(spark, more, table).added == 1
    assert spark.read.parquet(table).count() == 3


@pytest.mark.parametrize("out", ["in", "in/deeper", "."])
def test_output_that_overlaps_an_input_is_refused(spark, scratch, out):
    source = scratch / "in"
    source.mkdir()
    (source / "kept.txt").write_text("kept")
    lines = spark.createDataFrame([("a",)], "value string")
    with pytest.raises(ValueError, match="overlaps"):
        write_text_lines(lines, str(scratch / out), "value", ["value"], [f"file://{source}"])
    assert (source / "kept.txt").read_text() == "kept"
