"""The prefix trie of conversations, from vertical bitmaps.

Conversations are sorted by their turns and cut into shards.  A shard indexes
every (position, turn) as a bitset of its conversations.  Going depth first,
the intersection of a node's bitset with the index gives its children, its
population count the members, and what no child takes the conversations that
end there.  Since shards follow the order of turns, only nodes on the path that
two neighbouring shards share lie in both; their shares add up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.session import checkpoint_dir

#: Conversations to a shard, about.
SHARD = 8192

#: Bytes that stand for one turn.
TURN = 16

ROOT = b""

NODE = pa.schema([
    ("key", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()),
    ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()), ("ends_sha256", pa.string())])

NODE_SQL = ("key binary, parent binary, shard int, conv_id long, parent_conv_id long, "
            "depth long, n_convs long, n_children long, n_leaves long, saved long, ends string, "
            "ends_sha256 string")


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: each conversation's turns as 16-byte digests and their text bytes."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    one = F.struct("turn", F.substring(digest, 1, 2 * TURN).alias("digest"),
                   F.octet_length(text).cast("long").alias("bytes"))
    listed = turns.select("conv_id", F.when(F.col("turn").isNotNull() | F.col("role").isNotNull()
                                            | F.col("text").isNotNull(), one).alias("one"))
    return (listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
            .select("conv_id", F.unhex(F.array_join("all.digest", "")).alias("path"),
                    F.col("all.bytes").alias("sizes")))


def common_turns(a: bytes, b: bytes) -> int:
    """How many leading turns two paths share."""
    most = min(len(a), len(b))
    return next((at for at in range(0, most, TURN) if a[at:at + TURN] != b[at:at + TURN]), most) // TURN


class Shard:
    """One shard's conversations, in ascending id order, with their bitmap index."""

    def __init__(self, rows: list[tuple[int, bytes, list[int]]], before: int, after: int):
        """``before`` and ``after``: turns that the first and last path share with the next shards, or -1."""
        first, last = rows[0][0], rows[-1][0]
        self.rows = sorted(rows)
        ids = [r[0] for r in self.rows]
        self.first, self.last = 1 << ids.index(first), 1 << ids.index(last)
        self.before, self.after = before, after
        self.index: dict[tuple[int, bytes], int] = {}
        for i, (_, path, _) in enumerate(self.rows):
            for at in range(0, len(path), TURN):
                turn = (at, path[at:at + TURN])
                self.index[turn] = self.index.get(turn, 0) | 1 << i

    def children(self, members: int, depth: int) -> tuple[list[tuple[bytes, int]], list[int]]:
        """The turns that follow a node with their members, and the conversations that end there."""
        at, found, ends = depth * TURN, [], []
        while members:
            i = (members & -members).bit_length() - 1
            turn = self.rows[i][1][at:at + TURN]
            if turn:
                child = members & self.index[at, turn]
                found.append((turn, child))
                members &= ~child
            else:
                ends.append(self.rows[i][0])
                members &= members - 1
        return found, ends

    def nodes(self) -> list[dict]:
        """All nodes with this shard's part of their figures, parents before children."""
        found, waiting = [], [((1 << len(self.rows)) - 1, 0, None, ROOT, 0)]
        while waiting:
            members, depth, parent, turn, size = waiting.pop()
            begun = bool(members & self.first) and depth <= self.before
            goes_on = bool(members & self.last) and depth <= self.after
            children, ends = self.children(members, depth)
            count = members.bit_count()
            lowest = self.rows[(members & -members).bit_length() - 1]
            node = {"up": parent, "turn": turn, "depth": depth, "shared": begun or goes_on,
                    "begun": begun, "conv_id": lowest[0], "n_convs": count, "n_children": 0,
                    "n_leaves": int(not children and not goes_on),
                    "saved": (count - (not begun)) * size, "ends": ends}
            found.append(node)
            waiting += [(m, depth + 1, node, t, self.rows[(m & -m).bit_length() - 1][2][depth])
                        for t, m in children]
        for node in reversed(found):
            up = node["up"]
            if up:
                up["n_children"] += not node["begun"]
                up["n_leaves"] += node["n_leaves"]
                up["saved"] += node["saved"]
        return found


def _shard_nodes(shard: int, rows: list, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """A shard's nodes as rows of ``NODE``; a node of this shard alone is complete."""
    out = []
    for node in Shard(rows, before, after).nodes():
        up, ends = node["up"], ",".join(map(str, node["ends"]))
        if node["shared"]:  # the prefix names it in every shard; its ids are hashed when all are known
            node["hash"] = up["hash"].copy() if up else hashlib.sha256()
            node["hash"].update(node["turn"])
        out.append({
            "key": node["hash"].digest() if node["shared"] else None, "shard": shard,
            "parent": up["hash"].digest() if up and up["shared"] else None,
            "conv_id": node["conv_id"], "parent_conv_id": up["conv_id"] if up else None,
            **{c: node[c] for c in ("depth", "n_convs", "n_children", "n_leaves", "saved")},
            "ends": ends if node["shared"] else None,
            "ends_sha256": None if node["shared"] else hashlib.sha256(ends.encode()).hexdigest()})
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, NODE)
            out = []
    yield pa.RecordBatch.from_pylist(out, NODE)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shared node from its rows, which follow each other in shard order."""
    node, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if node and node["key"] == row["key"]:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved"):
                    node[c] += row[c]
            else:
                if node:
                    yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], NODE)
                node, digest, any_end = row | {"ends": None}, hashlib.sha256(), False
            if row["ends"]:
                digest.update((("," if any_end else "") + row["ends"]).encode())
                any_end = True
    if node:
        yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], NODE)


def prefix_trie(turns: DataFrame, shard: int = SHARD) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` as a node of their trie.

    ``turns`` holds ``conv_id, turn, role, text``.  A conversation's turns are
    ordered by ``turn``, nulls first, then by a digest of role and text; a null
    role or text is the empty one.  A row whose three columns are all null adds
    no turn: it stands for a conversation without any.  Repeated rows are turns
    of their own, and rows with a null ``conv_id`` form one conversation, -1.
    Other columns don't matter; an empty table has no nodes, not even a root.

    Returns per node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (text bytes that members share with an earlier one, over
    the node's subtree) and ``ends_sha256`` of the ids that end at the node.
    One conversation has to fit into a task, at 24 bytes a turn.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    paths = stored(turn_paths(turns.withColumn("conv_id", F.coalesce("conv_id", F.lit(-1)))))
    shards = -(-paths.count() // shard) or 1
    order = ["path", "conv_id"]
    dealt = paths.repartitionByRange(shards, *order).sortWithinPartitions(*order).checkpoint()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first = first or batch.column("path")[0:1]
                last = batch.column("path")[len(batch) - 1:]
        if last is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), first, last],
                names=["shard", "first", "last"])

    # one row per shard, so the driver can line up neighbours
    known = sorted(dealt.select("path").mapInArrow(
        edges, "shard int, first binary, last binary").collect())
    links = [-1, *(common_turns(a["last"], b["first"])
                   for a, b in zip(known, known[1:], strict=False)), -1]
    around = {row["shard"]: (links[i], links[i + 1]) for i, row in enumerate(known)}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        if rows:
            part = TaskContext.get().partitionId()
            yield from _shard_nodes(part, rows, *around[part])

    nodes = stored(dealt.select("conv_id", "path", "sizes").mapInArrow(walk, NODE_SQL))
    joined = stored(nodes.where("key is not null").repartition("key")
                    .sortWithinPartitions("key", "shard").mapInArrow(_add_up, NODE_SQL))
    every = nodes.where("key is null").unionByName(joined)
    # only a shared parent's smallest member can lie in another shard
    names = joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    looked_up = every.where("parent is not null").drop("parent_conv_id").join(names, "parent")
    return every.where("parent is null").unionByName(looked_up).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), "ends_sha256")
