"""Prefix tree of conversations: which beginnings they share, and what storing each shared turn once would save.

A turn is known by 16 bytes: a digest of its role and text, and the text's
length as a big-endian number.  A conversation is the string of its turns'
bytes.  Equal conversations are counted first.  Spark then sorts the distinct
ones and deals them out in ranges, and each task puts its range into an adaptive
radix tree.  Nodes of the prefix tree are the tree's paths at whole turns.

Beginnings of a range's first and last conversation may go on in the
neighbouring ranges.  Only these nodes stay open: each task reports what it
found below them, and one pass over the ranges' ends, in order, adds it up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm import radix_tree
from claimforge.llm.common import stored

#: Distinct conversations in one task's tree, about.
CONVERSATIONS_PER_TREE = 100_000
#: Bytes of a turn in a key; the last four give the text's length.
TURN = 16
#: Conversation ids are listed in blocks of so many possible ids, so that no list grows with the table.
BLOCK_BITS = 16

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
BUILT = NODE + (", parent_node binary, part int, side int, path binary, "
                "below array<struct<n: long, low: long, children: long, leaves: long, saved: long, ends: string>>")
NOTHING = sha256(b"").hexdigest()


def turn_code(role: Column, text: Column) -> Column:
    """A turn's bytes as hexadecimal digits; different turns differ."""
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.md5(whole), 1, 2 * TURN - 8), F.lpad(F.hex(F.length(text)), 8, "0"))


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """key, block, n, low (smallest id) and ids (ascending, as text) for all equal conversations of each block of ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"),
                                                      F.struct(F.col("turn"), role.alias("role"), turn_code(role, text).alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                  allowMissingColumns=True)
    keys = coded.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: t["code"]), "")).alias("key"))
    return keys.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))


@dataclass
class Below:
    """What lies below a prefix, as far as it is known; ``nodes`` are the numbers of its finished children."""

    n: int = 0
    low: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NOTHING
    nodes: list = field(default_factory=list)

    def add(self, n: int, low: int | None, children: int, leaves: int, saved: int, nodes: Iterable = ()) -> None:
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved
        if low is not None and (self.low is None or low < self.low):
            self.low = low
        self.nodes.extend(nodes)

    def finish(self, last_turn: bytes) -> None:
        """Count the node itself, whose last turn has these bytes."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * int.from_bytes(last_turn[-4:])

    def row(self, depth: int) -> list:
        return [self.low, depth, None, self.n, self.children, self.leaves, self.saved, self.ends]


def _ended(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple[int, int, str]]]:
    """Each distinct key with the number of its conversations, the smallest id, and the digest of all ids."""
    last = None
    for batch in batches:
        for key, n, low, ids in zip(*(batch[c].to_pylist() for c in ("key", "n", "low", "ids")), strict=True):
            if key == last:
                digest.update(b",")
                total += n
            else:
                if last is not None:
                    yield last, (total, least, digest.hexdigest())
                last, total, least, digest = key, n, low, sha256()  # blocks are in order, so the first has the smallest id
            digest.update(ids.encode())
    if last is not None:
        yield last, (total, least, digest.hexdigest())


def _open_paths(root: radix_tree.Node) -> tuple[bytes, bytes, set[int]]:
    """The first and the last key, and the tree's nodes on the way to them."""
    on_way, ends = set(), []
    for side in (0, -1):
        node = root
        on_way.add(id(node))
        while node.children is not None and (side or node.key is None):
            node = list(node.children.items())[side][1]
            on_way.add(id(node))
        ends.append(node.key)
    return *ends, on_way


def _nodes(root: radix_tree.Node) -> tuple[list[list], list[tuple[bytes, list[Below | None]]]]:
    """The prefix tree's finished nodes as rows, and the first and last key with what lies below each of their turns.

    Rows whose parent is open have its name as their last value.
    """
    first, last, on_way = _open_paths(root)
    paths = [(key, [None] * (len(key) // TURN + 1)) for key in (first, last)]
    rows: list[list] = []
    # each entry: node, where its path starts, what lies below it, a key below it, and the children not yet visited
    stack = [[root, 0, Below(), root.key, _children(root)]]
    while stack:
        node, start, below, key, children = stack[-1]
        if (child := next(children, None)) is not None:
            stack.append([child[1], start + len(node.path) + 1, Below(), child[1].key, _children(child[1])])
            continue
        stack.pop()
        end = start + len(node.path)
        if node.key is not None:
            n, low, ends = node.value
            below.add(n, low, 0, 0, 0)
            below.ends = ends
        for cut in range(end // TURN * TURN, start - 1, -TURN):
            if id(node) in on_way:
                paths[not first.startswith(key[:cut])][1][cut // TURN] = below
                below = Below()
                continue
            below.finish(key[cut - TURN:cut])
            for number in below.nodes:
                rows[number][2] = below.low
            rows.append([*below.row(cut // TURN), None])
            below = Below(below.n, below.low, 1, below.leaves, below.saved, nodes=[len(rows) - 1])
        if stack:
            above = stack[-1]
            above[2].add(below.n, below.low, below.children, below.leaves, below.saved, below.nodes)
            above[3] = above[3] or key
    for key, parts in paths:
        for below, name in zip(parts, _names(key), strict=True):
            for number in below.nodes if below else ():
                rows[number][-1] = name
    return rows, paths


def _children(node: radix_tree.Node) -> Iterator[tuple[int, radix_tree.Node]]:
    return iter(node.children.items() if node.children is not None else ())


def _names(key: bytes) -> Iterator[bytes]:
    """A name for each beginning of a key, from the empty one on."""
    digest = md5()
    yield digest.digest()
    for at in range(0, len(key), TURN):
        digest.update(key[at:at + TURN])
        yield digest.digest()


def _batch(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[at:at + 10_000], schema)


NODE_FIELDS = [*((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
               ("ends_sha256", pa.string())]
BELOW = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()),
                   ("saved", pa.int64()), ("ends", pa.string())])
BUILT_SCHEMA = pa.schema([*NODE_FIELDS, ("parent_node", pa.binary()), ("part", pa.int32()), ("side", pa.int32()),
                          ("path", pa.binary()), ("below", pa.list_(BELOW))])
OPEN_SCHEMA = pa.schema([*NODE_FIELDS, ("node", pa.binary())])


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one range of conversations, and a row for each end of the range."""
    root = radix_tree.tree(_ended(batches))
    if root is None:
        return
    rows, paths = _nodes(root)
    names = [*OPEN_SCHEMA.names[:-1], "parent_node"]
    yield from _batch([dict(zip(names, row, strict=True)) for row in rows], BUILT_SCHEMA)
    fields = [f.name for f in BELOW]
    yield from _batch([{"part": TaskContext.get().partitionId(), "side": side, "path": path,
                        "below": [below and {f: getattr(below, f) for f in fields} for below in parts]}
                       for side, (path, parts) in enumerate(paths)], BUILT_SCHEMA)


def _join_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes, from the ends of all ranges in order; keeps only those on the way to the current end."""
    way: list[tuple[bytes, bytes, Below]] = []  # turn, name and what lies below
    done: list[dict] = []

    def close() -> None:
        turn, name, below = way.pop()
        if turn:
            below.finish(turn)
        for row in below.nodes:
            row["parent_conv_id"] = below.low
        done.extend(below.nodes)
        row = dict(zip(OPEN_SCHEMA.names, [*below.row(len(way)), name], strict=True))
        if way:
            way[-1][2].add(below.n, below.low, 1, below.leaves, below.saved, [row])
        else:
            done.append(row)

    for batch in batches:
        for path, parts in zip(batch["path"].to_pylist(), batch["below"].to_pylist(), strict=True):
            turns = [b"", *(path[at:at + TURN] for at in range(0, len(path), TURN))]
            same = next((k for k, (turn, entry) in enumerate(zip(turns, way, strict=False)) if turn != entry[0]), min(len(turns), len(way)))
            while len(way) > same:
                close()
            for turn, name in list(zip(turns, _names(path), strict=True))[same:]:
                way.append((turn, name, Below()))
            for (_, _, below), part in zip(way, parts, strict=True):
                if part:
                    below.add(part["n"], part["low"], part["children"], part["leaves"], part["saved"])
                    below.ends = part["ends"] if part["ends"] != NOTHING else below.ends
        yield from _batch(done, OPEN_SCHEMA)
        done.clear()
    while way:
        close()
    yield from _batch(done, OPEN_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of all conversations in ``turns(conv_id, turn, role, text)``.

    Turns are in the order of ``turn``, null first; those that share a number
    are in the order of role, then of their digest.  A null role or text counts
    as empty.  ``conversations(conv_id)`` may name more conversations, which
    then have no turns.  Rows without a conv_id are left out; other columns are
    ignored.

    A node stands for the first ``depth`` turns of its members, the
    conversations that start with them.  Returns conv_id (smallest member),
    depth, parent_conv_id (the parent's conv_id; null for the root), n_convs
    (members), n_children, n_leaves (childless nodes at or below it),
    saved_tokens (characters of text saved at or below it by storing each
    node's last turn once) and ends_sha256 (digest of the ids of members that
    end here, ascending, joined by commas).  No conversations give no nodes.

    One pass over two rows per range of conversations runs in a single task.
    """
    distinct = stored(distinct_conversations(turns, conversations))
    ranges = max(distinct.count() // CONVERSATIONS_PER_TREE + 1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    built = stored(distinct.repartitionByRange(ranges, "key").sortWithinPartitions("key", "block").mapInArrow(_build, BUILT))
    open_nodes = stored(built.where("path is not null").select("part", "side", "path", "below").repartition(1)
                        .sortWithinPartitions("part", "side").drop("part", "side").mapInArrow(_join_ends, NODE + ", node binary"))
    finished = built.where("path is null")
    columns = [name for name, _ in NODE_FIELDS]
    parents = open_nodes.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent"))
    below_open = finished.where("parent_node is not null").join(parents, "parent_node").withColumn("parent_conv_id", F.col("parent"))
    return (finished.where("parent_node is null").select(columns).unionAll(below_open.select(columns)).unionAll(open_nodes.select(columns)))
