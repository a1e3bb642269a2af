"""The prefix trie of conversations: which first turns they share, and what that saves.

Conversations are sorted by their turns, so those with common first turns are
neighbours.  Each partition joins its sorted neighbours by union-find, those with
the longest common prefix first.  Components that meet at some depth become one
node of the trie; the turns in between are nodes with one child.

A partition knows all conversations of a node unless its first or last one is
among them.  Those open nodes, two paths for each partition, are contracted to
sums over the closed nodes below, merged with those of other partitions, and
completed in one small task.  Equal conversations may so be spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.storage import small_side, stored

DIGEST = 16
NODES = ("prefix binary, parent binary, open boolean, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, size long")
NODE_TYPES = [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 8]
Batches = Iterator[pa.RecordBatch]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Written table of conversations (conv_id, path, sizes, prefix), from conv_id and turns.

    ``turns`` is an array of (role, text).  A path is a digest for each turn, and
    prefix one of the path; sizes are the bytes of the texts.  Null roles and texts
    are empty, null arrays have no turns.  Rows without a conv_id are left out;
    rows with the same conv_id count as conversations of their own."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    digests, sizes = F.transform("turns", digest), F.transform("turns", lambda t: F.octet_length(text(t)))
    found = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.coalesce(F.array_join(digests, ""), F.lit(""))).alias("path"),
        F.coalesce(sizes, F.array().cast("array<int>")).alias("sizes"))
    return stored(found.withColumn("prefix", F.unhex(F.md5("path"))), "conversation_paths")


def _common_turns(a: bytes, b: bytes) -> int:
    turns = 0
    while len(a) > turns * DIGEST and a[turns * DIGEST: (turns + 1) * DIGEST] == b[turns * DIGEST: (turns + 1) * DIGEST]:
        turns += 1
    return turns


def _find(leader: list[int], x: int) -> int:
    while leader[x] != x:
        leader[x] = leader[leader[x]]
        x = leader[x]
    return x


class _Forest:
    """The trie of the sorted conversations of one partition."""

    def __init__(self, ids: list[int], paths: list[bytes]):
        self.depth: list[int] = []
        self.conv: list[int] = []
        self.count: list[int] = []
        self.children: list[int] = []
        self.parent: list[int] = []
        self.example: list[int] = []  # a conversation below the node
        self.same: list[int] = []  # the node with which it was merged, or itself
        top = [self._add(len(path) // DIGEST, conv, 1, 0, row) for row, (conv, path) in enumerate(zip(ids, paths))]
        shared = [_common_turns(a, b) for a, b in zip(paths, paths[1:])]
        leader = list(range(len(ids)))
        for row in sorted(range(len(shared)), key=lambda r: -shared[r]):
            a, b = _find(leader, row), _find(leader, row + 1)
            x, y = self._lift(top[a], shared[row]), self._lift(top[b], shared[row])
            self.conv[x] = min(self.conv[x], self.conv[y])
            self.count[x] += self.count[y]
            self.children[x] += self.children[y]
            self.same[y], leader[b], top[a] = x, a, x
        if ids:
            self._lift(top[_find(leader, 0)], 0)
        self.parent = [p if p < 0 else _find(self.same, p) for p in self.parent]

    def _add(self, depth: int, conv: int, count: int, children: int, example: int) -> int:
        for column, value in ((self.depth, depth), (self.conv, conv), (self.count, count), (self.children, children),
                              (self.parent, -1), (self.example, example), (self.same, len(self.same))):
            column.append(value)
        return len(self.same) - 1

    def _lift(self, node: int, depth: int) -> int:
        """The ancestor at ``depth`` of a node that has none yet."""
        while self.depth[node] > depth:
            self.parent[node] = self._add(self.depth[node] - 1, self.conv[node], self.count[node], 1, self.example[node])
            node = self.parent[node]
        return node

    def path_to_root(self, row: int) -> list[int]:
        """Nodes of the conversation with this number, from its last turn on."""
        path = [_find(self.same, row)]
        while self.parent[path[-1]] >= 0:
            path.append(self.parent[path[-1]])
        return path


def _prefixes(path: bytes) -> list[bytes]:
    """Digests of the first 0, 1, ... turns of a path."""
    state = hashlib.md5()
    found = [state.digest()]
    for at in range(0, len(path), DIGEST):
        state.update(path[at: at + DIGEST])
        found.append(state.copy().digest())
    return found


def _partition_nodes(batches: Batches) -> Batches:
    ids, paths, sizes = [], [], []
    for batch in batches:
        ids += batch["conv_id"].to_pylist()
        paths += batch["path"].to_pylist()
        sizes += batch["sizes"].to_pylist()
    if not ids:
        return
    forest = _Forest(ids, paths)
    open_nodes = {*forest.path_to_root(0), *forest.path_to_root(len(ids) - 1)}
    nodes = sorted((n for n, same in enumerate(forest.same) if n == same), key=lambda n: -forest.depth[n])
    leaves, saved, closed = [0] * len(forest.same), [0] * len(forest.same), [0] * len(forest.same)
    rows, row, keys = [], -1, []
    for n in nodes:  # children come before their parents
        size = sizes[forest.example[n]][forest.depth[n] - 1] if forest.depth[n] else 0
        up = forest.parent[n]
        if n not in open_nodes:
            closed[n] = forest.children[n]
            leaves[n] = leaves[n] or 1
            saved[n] += (forest.count[n] - 1) * size
            closed[up] += up in open_nodes
            leaves[up] += leaves[n]
            saved[up] += saved[n]
        rows.append((n, size))
    rows.sort(key=lambda r: forest.example[r[0]])
    for start in range(0, len(rows), 50_000):
        columns: list[list] = [[] for _ in NODE_TYPES]
        for n, size in rows[start: start + 50_000]:
            if forest.example[n] != row:
                row = forest.example[n]
                keys = _prefixes(paths[row])
            up, depth = forest.parent[n], forest.depth[n]
            known = up >= 0 and up not in open_nodes
            for column, value in zip(columns, (keys[depth], keys[depth - 1] if depth else None, n in open_nodes, depth,
                                               forest.conv[n], forest.conv[up] if known else None, forest.count[n],
                                               closed[n], leaves[n], saved[n], size)):
                column.append(value)
        yield _nodes(columns)


def _nodes(columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE_TYPES)],
                                      names=[f.split()[0] for f in NODES.split(", ")])


def _complete(batches: Batches) -> Batches:
    """Fill in the sums of merged open nodes from the open nodes below them."""
    nodes = {row["prefix"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            up = nodes[node["parent"]]
            node["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    names = [f.split()[0] for f in NODES.split(", ")]
    yield _nodes([[node[name] for node in nodes.values()] for name in names])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversation_paths``, one for each different sequence of first turns.

    Columns: prefix (its digest), conv_id (smallest below it), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (nodes without children in
    its subtree, itself included) and saved_tokens (bytes of text that needn't be
    stored or computed again when conversations share the nodes of its subtree).
    No conversations give no nodes.
    """
    ordered = paths.select("conv_id", "path", "sizes").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(ordered.mapInArrow(_partition_nodes, NODES), "partition_nodes")
    merged = nodes.where("open").groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("open").alias("open"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.first("size").alias("size"))
    merged = stored(merged.repartition(1).mapInArrow(_complete, NODES), "merged_nodes")
    parents = merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    closed = nodes.where("NOT open").join(small_side(parents, parents.count()), "parent", "left")
    closed = closed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id"))
    columns = ["prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return closed.select(columns).union(merged.select(columns))


def _id_digests(batches: Batches) -> Batches:
    """SHA-256 of the comma-joined ids of each prefix, from rows in order; memory doesn't grow with their number."""
    prefix, state = None, None
    for batch in batches:
        found = []
        for key, conv in zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist()):
            if key == prefix:
                state.update(f",{conv}".encode())
            else:
                if state:
                    found.append((prefix, state.hexdigest()))
                prefix, state = key, hashlib.sha256(str(conv).encode())
        yield _digests(found)
    if state:
        yield _digests([(prefix, state.hexdigest())])


def _digests(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())],
                                      names=["prefix", "ends_sha256"])


def trie_digests(conversations: DataFrame) -> DataFrame:
    """``prefix_trie`` of conversations (conv_id, turns), with a checksum of those that end at each node.

    ends_sha256 is the SHA-256 of their ids, rising and joined by commas."""
    paths = conversation_paths(conversations)
    ends = (paths.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
            .mapInArrow(_id_digests, "prefix binary, ends_sha256 string"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (prefix_trie(paths).join(ends, "prefix", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("prefix"))
