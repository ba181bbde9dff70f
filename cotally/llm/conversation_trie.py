"""Merge conversations into a trie of shared beginnings, to see what prefix caching saves.

Every beginning of a conversation has a digest.  Conversations are dealt to shards in the
order of their turns, so that most of a subtree lies in one shard, however common its first
turn is.  A shard gives each distinct digest a slot of a minimal perfect hash, scatters the
members' counts into flat arrays, and adds the arrays up from the deepest nodes to the root
by their parents' slots.  Only the beginnings of a shard's first and last conversation can
occur in other shards too; these few nodes are merged and added up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.node_table import NodeTable
from cotally.llm.storage import stored

#: Turns of different conversations that one shard holds; its arrays take about 100 MB.
TURNS_PER_SHARD = 400_000

KEY = ["high", "low"]
NODES = (
    "high bigint, low bigint, parent_high bigint, parent_low bigint, depth bigint, chars bigint, conv_id bigint, "
    "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, shared boolean"
)
EMPTY_HASH = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, high, low``: each conversation's turns as hashes, and their digest.

    A turn's two hashes depend on its place, so the exclusive or of the hashes of a beginning
    tells its whole sequence.
    """
    role, text = (F.coalesce(turns[name].cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.select(
        "conv_id",
        F.struct(
            turns["turn"].alias("turn"),
            F.xxhash64(F.lit(0), role, text).alias("a"),
            F.xxhash64(F.lit(1), role, text).alias("b"),
            F.length(text).cast("bigint").alias("chars"),
        ).alias("said"),
    )
    if conversations is not None:
        ids = conversations.select(conversations["conv_id"].cast("bigint").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)

    def placed(said: Column, place: Column) -> Column:
        hashes = [F.xxhash64(F.lit(seed), place, said["a"], said["b"]).alias(name) for seed, name in enumerate("ab")]
        return F.struct(*hashes, said["chars"].alias("chars"))

    def digest(name: str) -> Column:
        return F.aggregate("path", F.lit(0).cast("bigint"), lambda found, said: found.bitwiseXOR(said[name]))

    return (
        rows.where("conv_id is not null")
        .groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.transform("said", placed).alias("path"))
        .select("conv_id", "path", digest("a").alias("high"), digest("b").alias("low"))
    )


def add_up(nodes: dict[str, np.ndarray], parent: np.ndarray, done: np.ndarray) -> None:
    """Add each finished node's subtree to its parent, from the deepest nodes to the root."""
    order = np.argsort(-nodes["depth"], kind="stable")
    order = order[done[order]]
    for level in np.split(order, np.flatnonzero(np.diff(nodes["depth"][order])) + 1):
        nodes["n_leaves"][level] += nodes["n_children"][level] == 0
        nodes["saved_tokens"][level] += (nodes["n_convs"][level] - 1) * nodes["chars"][level]
        below = level[nodes["depth"][level] > 0]
        np.add.at(nodes["n_children"], parent[below], 1)
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(nodes[name], parent[below], nodes[name][below])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard's conversations; ``shared`` ones lack what other shards hold."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    paths, convs, members = table["path"].combine_chunks(), table["conv_id"].to_numpy(), table["n"].to_numpy()
    size, said = pc.list_value_length(paths).to_numpy().astype(np.int64), paths.flatten()
    row = np.repeat(np.arange(len(size)), size)
    start = np.cumsum(size) - size

    def column(name: str) -> np.ndarray:
        return pc.struct_field(said, name).to_numpy(zero_copy_only=False)

    def beginnings(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of all beginnings and of those one turn shorter, the roots last."""
        running = np.concatenate([np.zeros(1, np.int64), np.bitwise_xor.accumulate(own)]) if len(own) else np.zeros(1, np.int64)
        found, root = running[1:] ^ running[start][row], np.zeros(len(size), np.int64)
        return np.concatenate([found, root]), np.concatenate([found ^ own, root])

    (high, parent_high), (low, parent_low) = beginnings(column("a")), beginnings(column("b"))
    depth = np.concatenate([np.arange(len(row)) - start[row] + 1, np.zeros(len(size), np.int64)])
    chars = np.concatenate([column("chars"), np.zeros(len(size), np.int64)])
    row = np.concatenate([row, np.arange(len(size))])

    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    slots = NodeTable(high[order[new]], low[order[new]])
    slot, parent = slots.slots(high, low), np.zeros(new.sum(), np.int64)
    parent[slot] = slots.slots(parent_high, parent_low)

    nodes = {"high": slots.high, "low": slots.low, "parent_high": slots.high[parent], "parent_low": slots.low[parent]}
    for name in ("depth", "chars", "n_convs", "n_children", "n_leaves", "saved_tokens"):
        nodes[name] = np.zeros(len(parent), np.int64)
    nodes["depth"][slot], nodes["chars"][slot] = depth, chars
    np.add.at(nodes["n_convs"], slot, members[row])
    nodes["conv_id"] = np.full(len(parent), np.iinfo(np.int64).max)
    np.minimum.at(nodes["conv_id"], slot, convs[row])
    shared = np.zeros(len(parent), bool)
    shared[slot[(row == 0) | (row == len(size) - 1)]] = True
    add_up(nodes, parent, ~shared)
    yield from _rows(nodes, parent, shared)


def _rows(nodes: dict[str, np.ndarray], parent: np.ndarray, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    unknown = shared[parent] | (nodes["depth"] == 0)
    columns = nodes | {"parent_conv_id": pa.array(nodes["conv_id"][parent], mask=unknown), "shared": shared}
    names = [column.split()[0] for column in NODES.split(", ")]
    yield from pa.table({name: columns[name] for name in names}).to_batches(max_chunksize=50_000)


def _crown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several shards share."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    found = {name: table[name].to_numpy().copy() for name in table.column_names}
    slots = NodeTable(found["high"], found["low"])
    slot = slots.slots(found["high"], found["low"])
    parent = np.zeros(len(slot), np.int64)
    parent[slot] = slots.slots(found["parent_high"], found["parent_low"])
    nodes = {name: np.empty_like(values) for name, values in found.items()}
    for name, values in found.items():
        nodes[name][slot] = values
    nothing = np.zeros(len(slot), bool)
    add_up(nodes, parent, ~nothing)
    yield from _rows(nodes, parent, nothing)


def hashed_ids(ends: DataFrame) -> DataFrame:
    """``high, low, ends_sha256``: hash of the comma-joined ids with the same digest, ascending.

    The ids are sorted over all tasks and joined to long strings there, so the one task that
    must hash a very common conversation's ids reads few rows, and holds one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, ids = (batch.column(name).to_numpy() for name in (*KEY, "conv_id"))
            edges = np.flatnonzero((np.diff(high) != 0) | (np.diff(low) != 0)) + 1
            starts = np.concatenate([np.zeros(1, np.int64), edges])[: len(ids)]
            names = ids.astype("U").tolist()
            joined = [",".join(names[a:b]) for a, b in zip(starts.tolist(), [*edges.tolist(), len(ids)])]
            yield pa.record_batch({"high": high[starts], "low": low[starts], "first": ids[starts], "ids": pa.array(joined, pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            rows = []
            for high, low, ids in zip(*(batch.column(name).to_pylist() for name in (*KEY, "ids"))):
                if (high, low) == current:
                    state.update(b",")
                else:
                    if state:
                        rows.append((*current, state.hexdigest()))
                    current, state = (high, low), hashlib.sha256()
                state.update(ids.encode())
            yield _hashes(rows)
        if state:
            yield _hashes([(*current, state.hexdigest())])

    def _hashes(rows: list[tuple]) -> pa.RecordBatch:
        high, low, found = zip(*rows) if rows else ((), (), ())
        return pa.record_batch({"high": pa.array(high, pa.int64()), "low": pa.array(low, pa.int64()), "ends_sha256": pa.array(found, pa.string())})

    ordered = ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    strings = ordered.mapInArrow(join, "high bigint, low bigint, first bigint, ids string")
    return (
        strings.repartition(*KEY)
        .sortWithinPartitions(*KEY, "first")
        .mapInArrow(digest, "high bigint, low bigint, ends_sha256 string")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are put in order of ``turn``, null
    first, and equal numbers in an order that depends on role and text only.  A null role or
    text is empty.  ``conversations`` may name further ``conv_id``s, which have no turns if
    ``turns`` has none for them.  Rows without ``conv_id`` are left out; no row at all gives
    no nodes.  A task holds a conversation's turns as 32 bytes each.

    Columns: ``conv_id``, the smallest member, which with ``depth`` names the node;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` over its subtree, the latter being the characters that all members but
    the first need not send again; ``ends_sha256``, hash of the ids of members that end here.
    """
    spark = turns.sparkSession
    paths = stored(turn_paths(turns, conversations), "trie-paths")
    distinct = stored(
        paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")), "trie-distinct"
    )
    said = distinct.select(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(said // TURNS_PER_SHARD + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = distinct.repartitionByRange(int(shards), "path").sortWithinPartitions("path")
    nodes = stored(dealt.mapInArrow(_shard, NODES), "trie-nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = ["parent_high", "parent_low", "depth", "chars"]
    merged = nodes.where("shared").groupBy(*KEY, *same).agg(F.min("conv_id").alias("conv_id"), *sums)
    crown = stored(merged.coalesce(1).mapInArrow(_crown, NODES), "trie-crown")

    above = crown.select(
        F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("above")
    )
    complete = (
        nodes.where("not shared")
        .join(above, ["parent_high", "parent_low"], "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
        .drop("above")
    )
    return (
        complete.unionByName(crown)
        .join(hashed_ids(paths), KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(EMPTY_HASH)).alias("ends_sha256"),
        )
    )
