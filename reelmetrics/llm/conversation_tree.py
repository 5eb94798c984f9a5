"""The tree of conversations that begin alike: which turns could be stored or scored only once.

A node is a distinct sequence of first turns. Conversations are sorted by id and dealt to shards
of bounded size. In a shard each turn at each position has a bitmap of the conversations that hold
it there. Going down from the root, a node's bitmap is intersected with those of the next
position; what remains are its children. The nodes of all shards are then merged by a hash of
their turns.

Sums over subtrees count every node once although several shards hold it: only the shard with its
smallest member counts it. As every ancestor of a node is in the same shard, each shard adds up
its own counts, and the sums of all shards are added.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.common import stored

SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 200_000
ROOT = bytes(16)

_NODES = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("up", pa.int64()),
                    ("path", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
                    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("chars", pa.int64()),
                    ("ends", pa.string())])
_NODES_SQL = ("shard bigint, place bigint, up bigint, path binary, parent binary, depth bigint, "
              "conv_id bigint, n_convs bigint, chars bigint, ends string")


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], conversations: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, each before its children. `ids` rise; `conversations` holds (hash,
    code points) of the turns of each."""
    holding: dict[tuple[int, bytes], int] = defaultdict(int)
    longer: dict[int, int] = defaultdict(int)
    for i, turns in enumerate(conversations):
        for position, (turn, _) in enumerate(turns):
            holding[position, turn] |= 1 << i
            longer[position] |= 1 << i
    todo = [((1 << len(ids)) - 1, 0, ROOT, None, 0, None)]
    place = 0
    while todo:
        members, depth, path, parent, chars, up = todo.pop()
        going = members & longer[depth]
        ends = ",".join(str(ids[i]) for i in _members(members ^ going)) or None
        yield (ids[0], place, up, path, parent, depth, ids[next(_members(members))],
               members.bit_count(), chars, ends)
        while going:
            turn, length = conversations[next(_members(going))][depth]
            child = going & holding[depth, turn]
            going ^= child
            todo.append((child, depth + 1, hashlib.md5(path + turn).digest(), path, length, place))
        place += 1


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Nodes of runs of up to `size` conversations; rows come sorted by conversation and turn."""
    ids, conversations, turns = [], [], 0

    def nodes() -> pa.RecordBatch:
        columns = zip(*shard_nodes(ids, conversations))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)],
                                          schema=_NODES)

    for batch in batches:
        for conv_id, turn, chars in zip(*(batch.column(c).to_pylist()
                                          for c in ("conv_id", "key", "chars"))):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= size or turns >= SHARD_TURNS:
                    yield nodes()
                    ids, conversations, turns = [], [], 0
                ids.append(conv_id)
                conversations.append([])
            if turn is not None:
                conversations[-1].append((turn, chars))
                turns += 1
    if ids:
        yield nodes()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A SHA-256 of each path's ids. Rows come sorted by path and shard and are read as a stream,
    so a path's ids are never held together."""
    path = digest = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()),
                                           pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

    for batch in batches:
        for key, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if key == path:
                digest.update(b"," + ends.encode())
                continue
            if path is not None:
                yield done()
            path, digest = key, hashlib.sha256(ends.encode())
    if path is not None:
        yield done()


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("place", ignore_index=True)
    leaves, saved = shard["leaf"].tolist(), shard["saved"].tolist()
    for place, up in zip(range(len(shard) - 1, 0, -1), shard["up"].astype("Int64")[:0:-1].tolist()):
        leaves[up] += leaves[place]
        saved[up] += saved[place]
    return pd.DataFrame({"path": shard["path"], "n_leaves": leaves, "saved_tokens": saved})


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None,
                      shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the tree of first turns.

    `turns` has conv_id, turn (their order, null first), role and text; `ids` can name further
    conversations by conv_id, also some without turns. Two turns are equal if role and text are; null
    means empty. Turns with equal numbers are ordered by a hash. Rows without conv_id are left
    out. Columns, all long but the last:

    conv_id (smallest member), depth (turns), parent_conv_id (null for the root), n_convs
    (conversations that begin like this), n_children, n_leaves and saved_tokens (both of the
    subtree with its top: nodes without children; code points of turns that repeat an equal
    beginning) and ends_sha256 (of the comma-joined ids, in rising order, of the conversations that
    end here).
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
                      .cast("binary"))).alias("key"),
        F.char_length(text).cast("long").alias("chars"))
    if ids is not None:
        nothing = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[1:]}
        rows = rows.unionByName(ids.select(ids["conv_id"].cast("long").alias("conv_id"),
                                           *nothing.values()))
    rows = stored(rows.where("conv_id is not null"), "turn-keys")
    in_order = rows.repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "key")
    parts = stored(in_order.mapInArrow(partial(_shards, size=shard_size), _NODES_SQL), "shard-nodes")

    # Parent, depth and length follow from the path, so grouping by them too changes nothing.
    merged = stored(parts.groupBy("path", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("path")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(merged.join(children, "path", "left").na.fill(0, ["n_children"]), "nodes")

    counted = nodes.select("path", F.col("conv_id").alias("owner"),
                           (F.col("n_children") == 0).cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    own = F.col("conv_id") == F.col("owner")
    sums = (parts.join(counted, "path")
            .select("shard", "place", "up", "path", *(F.when(own, F.col(c)).otherwise(0).alias(c)
                                                      for c in ("leaf", "saved")))
            .groupBy("shard").applyInPandas(_subtree_sums, "path binary, n_leaves bigint, saved_tokens bigint")
            .groupBy("path").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    ends = (parts.where("ends is not null").select("path", "shard", "ends").repartition("path")
            .sortWithinPartitions("path", "shard").mapInArrow(_digests, "path binary, ends_sha256 string"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "path").join(ends, "path", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
