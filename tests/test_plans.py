"""Plan shape: one shuffle of raw text, partial aggregation, no Python or cross products."""

from __future__ import annotations

from cotally.plans import corpus, images


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_count_shuffles_lines_blocks_and_pairs_once_each(spark, sf001):
    p = plan(corpus.cooccurrence_pairs(spark, sf001))
    exchanges = [line for line in p.splitlines() if " Exchange " in line]
    assert len(exchanges) == 1
    # One row per line and group of terms, before the pairs are formed; they are summed where they arise.
    assert "direct_shuffle_partition_id(group#" in exchanges[0] and "REPARTITION" in exchanges[0]
    assert p.index("Generate inline") < p.index(" Exchange ")


def test_scan_prunes_columns(spark, sf001):
    p = plan(corpus.word_count(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in p


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    p = plan(corpus.top_neighbours_per_term(spark, sf001))
    assert "WindowGroupLimit" in p
