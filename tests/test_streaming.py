"""Streams resume without double counting; partners may arrive in either order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cotally.operators import terms as T
from cotally.plans import corpus
from cotally.streaming import batches, counts

LINE_SCHEMA = "line_id long, file_path string, line_no int, line string, arrived_at timestamp"


def t(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, 0, minute)


def write_part(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / name))


def stage(spark, rows, schema, root, table, part):
    """Write ``rows`` as one more Parquet file of ``table`` in ``root``."""
    tmp = root / f"_{table}_{part}"
    write_part(spark, rows, schema, root, f"_{table}_{part}")
    (f,) = tmp.glob("part-*.parquet")
    f.rename(root / f"{table}-{part}.parquet")


def test_word_count_stream_resumes_and_drops_redeliveries(spark, scratch):
    root = scratch / "tables"
    root.mkdir()
    first = [(1, "f", 1, "a b a", t(1)), (2, "f", 2, "b", t(1, 5)), (2, "f", 2, "b", t(1, 5))]
    stage(spark, first, LINE_SCHEMA, root, "text_lines", 1)
    state, table = str(scratch / "state"), str(scratch / "counts")
    counts.word_count_stream(counts.table_stream(spark, str(root), "text_lines"), state, table)
    after_first = {r["term"]: r["n"] for r in counts.read_counts(spark, table, ["term"]).collect()}
    assert after_first == {"a": 2, "b": 2}
    # The query stops; later a new line and a redelivery of line 1 arrive.
    second = [(3, "g", 1, "a c", t(2)), (1, "f", 1, "a b a", t(1))]
    stage(spark, second, LINE_SCHEMA, root, "text_lines", 2)
    counts.word_count_stream(counts.table_stream(spark, str(root), "text_lines"), state, table)
    # Rerunning with nothing new changes nothing.
    counts.word_count_stream(counts.table_stream(spark, str(root), "text_lines"), state, table)
    got = {r["term"]: r["n"] for r in counts.read_counts(spark, table, ["term"]).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}
    batch = spark.read.parquet(str(root)).dropDuplicates(["line_id"])
    assert got == {r["term"]: r["n"] for r in T.word_count(batch, "words", 1).collect()}


def test_exif_stream_pairs_partners_in_either_order(spark, scratch):
    root = scratch / "tables"
    root.mkdir()
    file_schema = "path string, text string, modified_at timestamp"
    # Made-up dumps and tag files: image 1's dump comes first, image 2's tags first.
    stage(spark, [("exif/1/exif01.txt", "-Make\nA\n", t(1))], file_schema, root, "exif_dumps", 1)
    stage(spark, [("tags/1/tags02.txt", "sky\nsky\n", t(1))], file_schema, root, "tag_files", 1)
    state, table = str(scratch / "state"), str(scratch / "counts")

    def run():
        counts.exif_tag_count_stream(
            counts.table_stream(spark, str(root), "exif_dumps"),
            counts.table_stream(spark, str(root), "tag_files"),
            state,
            table,
        )

    run()
    assert counts.read_counts(spark, table, ["name", "value", "tag"]).count() == 0
    stage(spark, [("tags/1/tags01.txt", "sky\n", t(2))], file_schema, root, "tag_files", 2)
    stage(spark, [("exif/1/exif02.txt", "-Make\nA\n", t(2))], file_schema, root, "exif_dumps", 2)
    run()
    # Delivered again, or with nothing new, the same files add nothing.
    stage(spark, [("exif/1/exif02.txt", "-Make\nA\n", t(2))], file_schema, root, "exif_dumps", 3)
    run()
    run()
    got = {(r["name"], r["value"], r["tag"]): r["n"]
           for r in counts.read_counts(spark, table, ["name", "value", "tag"]).collect()}
    assert got == {("-Make", "A", "sky"): 3}


def test_merge_adds_pending_days_once(spark, scratch):
    lines = spark.createDataFrame([("d1", "a b a"), ("d2", "b"), ("d3", "c")], "batch_id string, line string")
    table = str(scratch / "stored")
    assert batches.merge_word_counts(spark, lines.where("batch_id = 'd1'"), table) == ["d1"]
    assert batches.merge_word_counts(spark, lines, table) == ["d2", "d3"]
    assert batches.merge_word_counts(spark, lines, table) == []
    got = {r["term"]: r["n"] for r in batches.read_stored_counts(spark, table).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    # All days pending at once cost one version of the table.
    assert {r["version"] for r in batches.merged_batches(spark, table).collect()} == {1, 2}


def test_merged_corpus_equals_its_word_count(spark, sf001, scratch):
    table = str(scratch / "stored")
    want = sorted(T.word_count(corpus.corpus_lines(spark, sf001), min_count=1).collect())
    for _ in range(2):
        assert sorted(batches.incremental_word_count_merge(spark, sf001, table).collect()) == want


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = df.select(batches.utc_day("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2026, 1, 1) or day == dt.date(2026, 1, 2)
    utc = spark.createDataFrame([("2026-01-01 23:30:00+00:00",)], "s string").select(
        batches.utc_day(F.to_timestamp("s")).alias("d")
    ).first()[0]
    assert utc == dt.date(2026, 1, 1)


def test_late_rows_count_once_from_a_folder_of_part_files(spark, scratch):
    """A row two months older than the newest still counts; a repeated delivery does not."""
    root, state, table = str(scratch / "tables"), str(scratch / "state"), str(scratch / "counts")
    schema = "line_id bigint, file_path string, line_no int, line string, arrived_at timestamp"
    new, old = (1, "a", 1, "dusk dawn", dt.datetime(2026, 3, 1)), (2, "a", 2, "dusk", dt.datetime(2026, 1, 1))
    for rows in ([new], [old, new], [old]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/text_lines.parquet")
        counts.word_count_stream(counts.table_stream(spark, root, "text_lines", 1), state, table)
    found = {r.term: r.n for r in counts.read_counts(spark, table, ["term"]).collect()}
    assert found == {"dusk": 2, "dawn": 1}


def test_late_lines_count_in_pairs(spark, scratch):
    """Two lines of one pair, the second two months older; its repeated delivery adds nothing."""
    root, state, table = str(scratch / "tables"), str(scratch / "state"), str(scratch / "counts")
    new, old = (1, "a", 1, "dusk dawn", dt.datetime(2026, 3, 1)), (2, "a", 2, "dawn dusk dusk", dt.datetime(2026, 1, 1))
    for rows in ([new], [old, new], [old]):
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(f"{root}/text_lines.parquet")
        counts.pair_count_stream(counts.table_stream(spark, root, "text_lines"), state, table)
    assert [tuple(r) for r in counts.read_counts(spark, table, ["term_a", "term_b"]).collect()] == [("dawn", "dusk", 3)]


def delta(spark, table, number, rows):
    """Write one batch's delta as the stream does, a replay included."""
    batch = spark.createDataFrame(rows, "term string, n long")
    counts._delta_writer(lambda b: b, table)(batch, number)


def test_snapshots_keep_the_read_small_over_many_batches(spark, scratch):
    table = str(scratch / "counts")
    for number in range(50):
        delta(spark, table, number, [("oak", 1), (f"t{number}", 2)])
        if number % 20 == 0:
            delta(spark, table, number, [("oak", 1), (f"t{number}", 2)])
        assert len(counts._open_deltas(spark, table)) <= counts.MOST_DELTAS
    found = {r.term: r.n for r in counts.read_counts(spark, table, ["term"]).collect()}
    assert found == {"oak": 50} | {f"t{number}": 2 for number in range(50)}
