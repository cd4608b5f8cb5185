"""The prefix trie of conversations: who shares which first turns, and what sharing saves.

A conversation's turns are hashed in a chain, so that one digest stands for a
turn and all before it, and so for a node of the trie. Equal conversations count
as one with their number. They are put in the order of their digests, which
brings those with a common beginning together, and are stored in shards.

Every shard writes its part of the trie as balanced parentheses: a node opens,
then its subtree follows, then it closes. With the excess of opening over closing
ones at each place, and the least excess of ranges of places, ``find_close`` finds
where each subtree ends. Pairs that close at once are leaves, so ranks of them
count the leaves of a subtree; running sums give its members and savings.

A shard knows the last conversation before it and the first after it. A node
that it shares with them is opened in one shard only, so the numbers of all its
parts add up.

Defined results for odd rows: conversations without turns, null or empty, end at
the root; a null role or text is empty; an empty table gives an empty result.
``conv_id`` names a conversation and is not null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.batches import slices
from fleetpulse.sinks.tables import fresh_dir

#: A shard has at most about so many turns.
SHARD_STEPS = 300_000
#: A turn in a path: 16 bytes of the digest of all turns so far, and the characters of its text.
STEP = 20
ROOT = bytes(16)


def path_of(turns: list[dict] | None) -> bytes:
    """The steps of a conversation, one after another."""
    path, digest = [], ROOT
    for turn in turns or []:
        role, text = ((turn[c] or "").encode() for c in ("role", "text"))
        digest = hashlib.blake2b(b"%b%d:%b%b" % (digest, len(role), role, text), digest_size=16).digest()
        path.append(digest + len(turn["text"] or "").to_bytes(4, "big"))
    return b"".join(path)


def common_steps(a: bytes, b: bytes) -> int:
    """How many steps two paths share from the start."""
    return next((k for k in range(0, min(len(a), len(b)), STEP) if a[k:k + STEP] != b[k:k + STEP]), min(len(a), len(b))) // STEP


def find_close(opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis of ``opens`` (true for opening) is closed.

    The least excess of every range of 2, 4, 8 ... places is kept. From its opening, each search climbs
    to ever wider ranges until one falls below the excess there, and descends to the place in it.
    """
    levels = [np.cumsum(np.where(opens, 1, -1))]
    while len(levels[-1]) > 1:
        wide = np.append(levels[-1], levels[-1][-1:]) if len(levels[-1]) % 2 else levels[-1]
        levels.append(wide.reshape(-1, 2).min(axis=1))
    at = np.flatnonzero(opens)
    below = levels[0][at] - 1
    at = at + 1
    found_on = np.full(len(at), -1)
    for k, least in enumerate(levels):
        here = np.flatnonzero((found_on < 0) & ((at & 1 == 1) | (k == len(levels) - 1)))
        hit = least[at[here]] <= below[here]
        found_on[here[hit]] = k
        at[here[~hit]] += 1
        at[found_on < 0] >>= 1
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(found_on == k)
        at[down] *= 2
        at[down] += levels[k - 1][at[down]] > below[down]
        found_on[down] -= 1
    return at


_NODES = ("shard long, node binary, parent binary, shared boolean, parent_shared boolean, depth long, conv_id long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long")


def trie_of(paths: list[bytes], convs: list[int], least: list[int], before: bytes | None, after: bytes | None) -> dict[str, list | np.ndarray]:
    """The nodes of sorted, different ``paths``, each with its number of conversations and their least id.

    ``before`` and ``after`` are the neighbouring paths of other shards. Nodes on them are parts of
    ``shared`` nodes: the members, children, leaves and savings of all parts add up.
    """
    opens, nodes, lengths, depths, parent, own, first = [], [], [], [], [], [], []
    branch: list[int] = []  # the open nodes, from the root down
    last = b""
    for path, n, conv in zip(paths, convs, least):
        keep = 1 + common_steps(last, path) if branch else 0
        opens += [False] * (len(branch) - keep)
        del branch[keep:]
        for depth in range(keep, 1 + len(path) // STEP):
            step = path[(depth - 1) * STEP:depth * STEP] if depth else ROOT + bytes(4)
            parent.append(branch[-1] if branch else -1)
            branch.append(len(nodes))
            opens.append(True)
            nodes.append(step[:16])
            lengths.append(int.from_bytes(step[16:], "big"))
            depths.append(depth)
            own.append(0)
            first.append(conv)
        own[branch[-1]], first[branch[-1]], last = n, conv, path
    for node in range(len(nodes) - 1, 0, -1):  # children come after their parents
        first[parent[node]] = min(first[parent[node]], first[node])
    opens = np.array(opens + [False] * len(branch))
    start, close = np.flatnonzero(opens), find_close(opens)
    ends = np.cumsum(opens)[close]  # nodes are numbered as they open, so a subtree is a range of numbers

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[ends] - sums[:-1]

    parent, depths, first, lengths = (np.array(x, np.int64) for x in (parent, depths, first, lengths))
    new, shared, leaf = np.ones(len(nodes), bool), np.zeros(len(nodes), bool), close == start + 1
    if before is not None:
        new[:1 + common_steps(before, paths[0])] = False
        shared = ~new
    if after is not None:
        common = common_steps(last, after)
        shared[branch[:1 + common]] = True
        leaf[branch[-1]] = common < len(last) // STEP
    members = below(np.array(own, np.int64))
    below_root = parent >= 0
    return {"node": nodes, "parent": [nodes[p] if p >= 0 else None for p in parent], "shared": shared, "parent_shared": below_root & shared[parent],
            "depth": depths, "conv_id": first, "parent_conv_id": pa.array(first[parent], mask=~below_root), "n_convs": members,
            "n_children": np.bincount(parent[below_root & new], minlength=len(nodes)), "n_leaves": below(leaf),
            "saved_tokens": below((members - new) * lengths)}


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array([path_of(turns.as_py()) for turns in batch["turns"]], pa.binary())],
                                         names=["conv_id", "path"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, pc.binary_length(batch["path"]).to_numpy() // STEP + 1, SHARD_STEPS):
            lists = [pa.ListArray.from_arrays([0, part.num_rows], part[c]) for c in ("path", "convs", "least")]
            yield pa.RecordBatch.from_arrays([pa.array([shard]), part["path"][:1], part["path"][-1:], *lists],
                                             names=["shard", "first", "last", "paths", "convs", "least"])
            shard += 1


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _NODES.split(", ")]
    types = {"node": pa.binary(), "parent": pa.binary()}
    for batch in batches:
        for row in batch.to_pylist():
            nodes = trie_of(row["paths"], row["convs"], row["least"], row["before"], row["after"])
            nodes["shard"] = np.full(len(nodes["node"]), row["shard"])
            yield pa.RecordBatch.from_arrays([pa.array(nodes[c], types.get(c)) for c in names], names=names)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each run of equal nodes as one text."""
    for batch in batches:
        if batch.num_rows:
            runs = batch["node"].dictionary_encode().indices.to_numpy()
            starts = np.append(0, np.flatnonzero(np.diff(runs)) + 1)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(runs)), pa.int32()), batch["conv_id"].cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["node"].take(starts), batch["conv_id"].take(starts), pc.binary_join(lists, ",")],
                                             names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of all texts of each node, which come one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for new, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if new == node:
                digest.update(b"," + ids.encode())
            else:
                done.append((node, digest))
                node, digest = new, hashlib.sha256(ids.encode())
        done = [(n, d.hexdigest()) for n, d in done if d]
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id, turns``; turns are structs with ``role`` and ``text``).

    ``conv_id`` is the least of the node's members, ``parent_conv_id`` that of its parent's. ``n_convs`` counts the
    members, ``n_children`` the nodes right below and ``n_leaves`` the childless ones of the subtree. ``saved_tokens`` is
    the text, in characters, that need not be repeated within the subtree if shared turns are kept once.
    ``ends_sha256`` is a digest of the ids of the members that end here, in ascending order.
    """
    paths = _stored(conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(_paths, "conv_id long, path binary"), "paths")

    different = paths.groupBy("path").agg(F.count("*").alias("convs"), F.min("conv_id").alias("least"))
    shards = _stored(different.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _shards, "shard long, first binary, last binary, paths array<binary>, convs array<long>, least array<long>"), "shards")
    order = Window.orderBy("shard")  # a row for each shard
    near = shards.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    parts = _stored(shards.drop("first", "last").join(near, "shard").mapInArrow(_tries, _NODES), "nodes")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = parts.where("shared")
    merged = shared.groupBy("node", "parent", "parent_shared", "depth").agg(
        F.min("shard").alias("shard"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in sums])
    known = shared.select("shard", "node").join(merged.select("node", "conv_id"), "node").select(
        "shard", F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    nodes = parts.where("NOT shared").drop("shared").unionByName(merged).withColumn("above", F.when(F.col("parent_shared"), F.col("parent")))

    last = F.when(F.length("path") > 0, F.expr(f"substring(path, -{STEP}, {len(ROOT)})")).otherwise(F.lit(ROOT))
    ends = paths.select(last.alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    ids = ends.mapInArrow(_joined_ids, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    digests = ids.mapInArrow(_digests, "node binary, ends_sha256 string")
    return nodes.join(known, ["shard", "above"], "left").join(digests, "node", "left").select(
        "conv_id", "depth", F.coalesce("above_conv_id", "parent_conv_id").alias("parent_conv_id"), *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
