"""Which beginnings do conversations share, and how much text does that save?

Every distinct beginning of a conversation is a node of a trie, from the empty
root on.  Tasks build z-fast tries of the conversations they hold; only their
nodes, each with what its members add up to, are shuffled and added up.  So a
beginning that very many conversations share costs a row for each task.

A z-fast trie keeps one node for a stretch of turns without branches.  The node
is found in a hash table under its handle: the beginning whose length, among
those in the stretch, is divisible by the largest power of two.  A conversation
finds the node at which it leaves the trie in about log2(turns) lookups, as in
a binary search that halves at such lengths (:meth:`Trie.exit_node`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.common import materialize

ROOT = b""
# Turns that a task's trie holds before its nodes are sent on.
HELD_TURNS = 200_000
# Conversation ids that are joined to one piece of text before it is digested.
IDS_TOGETHER = 10_000


def fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """The beginnings of ``start + 1`` to ``end`` turns of some conversation, without branches between them."""

    __slots__ = ("children", "end", "path", "sums", "start")

    def __init__(self, path: list[bytes], start: int, end: int):
        self.path, self.start, self.end = path, start, end
        self.children: dict[bytes, Node] = {}
        # What conversations that end here add up to, and the smallest id.
        self.sums: list[int] | None = None

    @property
    def handle(self) -> bytes:
        return self.path[fattest(self.start, self.end)]


class Trie:
    """A z-fast trie of paths; ``path[d]`` names a conversation's beginning of ``d`` turns."""

    def __init__(self):
        self.root = Node([ROOT], 0, 0)
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node of which ``path`` holds at least the first turn, or the root."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(path) and found.path[found.end] == path[found.end]:
                node, low = found, found.end
            else:
                return found
        below = path[node.end + 1] if node.end + 1 < len(path) else None
        return node.children.get(below, node)

    def insert(self, paths: list[tuple[list[bytes], list[int]]]) -> None:
        """Add a batch of paths, each with its conversation's id and values."""
        # Neighbours in this order leave the trie close to each other.
        for path, values in sorted(paths, key=lambda p: p[0]):
            node, length = self.exit_node(path), len(path) - 1
            if node.end > length or node.path[node.end] != path[node.end]:
                self._split(node, path)
            if node.end < length:
                leaf = Node(path, node.end, length)
                node.children[path[node.end + 1]] = leaf
                self.handles[leaf.handle] = leaf
                node = leaf
            node.sums = values if node.sums is None else _added(node.sums, values)

    def _split(self, node: Node, path: list[bytes]) -> None:
        """End ``node`` where ``path`` leaves it; what follows becomes its child."""
        low, high = node.start + 1, min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        del self.handles[node.handle]
        rest = Node(node.path, low, node.end)
        rest.children, rest.sums = node.children, node.sums
        node.end, node.children, node.sums = low, {node.path[low + 1]: rest}, None
        self.handles[node.handle], self.handles[rest.handle] = node, rest

    def expand(self) -> Iterator[tuple[list[bytes], int, list[int]]]:
        """Every node of the plain trie: a path through it, its depth, and what its members add up to."""
        order, waiting = [], [self.root]
        while waiting:
            order.append(node := waiting.pop())
            waiting.extend(node.children.values())
        for node in reversed(order):
            for child in node.children.values():
                node.sums = list(child.sums) if node.sums is None else _added(node.sums, child.sums)
            if node.sums is not None:
                yield from ((node.path, depth, node.sums) for depth in range(node.end, node.start, -1))
        if self.root.sums is not None:
            yield self.root.path, 0, self.root.sums


def _added(one: list[int], other: list[int]) -> list[int]:
    return [min(one[0], other[0]), *(a + b for a, b in zip(one[1:], other[1:], strict=True))]


def conversation_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, turns`` of every conversation: for each turn a digest of role and text, and the text's size in UTF-8 bytes.

    Turns are ordered by number, unnumbered ones first, ties by role and text;
    repeated rows are turns of their own.  NULL roles and texts count as empty,
    rows without a conversation are left out, and other columns are ignored.
    Texts stay in rows of their own, so long ones need no memory together.
    """
    said = rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary")))
    placed = said.select("conv_id", F.struct(
        F.row_number().over(order).alias("place"), digest.alias("digest"), F.octet_length("text").cast("long").alias("size")).alias("turn"))
    return placed.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of all beginnings of each conversation; a name ends with the size of the last text."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            path = [ROOT]
            for turn in turns or ():
                path.append(hashlib.md5(path[-1] + turn["digest"]).digest() + turn["size"].to_bytes(8, "big"))
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary()))], names=["conv_id", "path"])


def _sums_by_node(paths: DataFrame, *values: str) -> DataFrame:
    """For every node ``key, parent, depth``, the smallest id of its members and the sums of their ``values``."""
    columns = [f"v{i}" for i in range(len(values))]

    def nodes(trie: Trie) -> pa.RecordBatch:
        rows = [(path[depth], path[depth - 1] if depth else None, depth, *sums) for path, depth, sums in trie.expand()]
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * (2 + len(values))]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=["key", "parent", "depth", "first", *columns])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = Trie(), 0
        for batch in batches:
            given = list(zip(batch.column("path").to_pylist(), zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True), strict=True))
            while given:
                some, size = [], 0
                while given and size < HELD_TURNS:
                    some.append(given.pop())
                    size += len(some[-1][0])
                trie.insert([(path, list(sums)) for path, sums in some])
                held += size
                if held >= HELD_TURNS:
                    yield nodes(trie)
                    trie, held = Trie(), 0
        if held:
            yield nodes(trie)

    schema = "key binary, parent binary, depth long, first long" + "".join(f", {c} long" for c in columns)
    return paths.select("path", "conv_id", *values).mapInArrow(build, schema).groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("conv_id"),
        *(F.sum(c).alias(v) for c, v in zip(columns, values, strict=True)))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ``key, conv_id`` as pieces of text."""
    for batch in batches:
        keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        starts = [at for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True) for at in range(start, stop, IDS_TOGETHER)]
        yield pa.RecordBatch.from_pydict({
            "key": pa.array([keys[i] for i in starts], pa.binary()), "first": pa.array([ids[i] for i in starts], pa.int64()),
            "ids": pa.array([",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], len(ids)], strict=True)], pa.string())})


def _digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the sorted pieces of each key, held one piece at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for of, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if of == key:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = of, hashlib.sha256(ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(key, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in rows], pa.binary()), "ends_sha256": pa.array([d for _, d in rows], pa.string())})


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations ``conv_id, turns`` (see :func:`conversation_turns`).

    A node is named by its ``depth`` in turns and by ``conv_id``, the smallest
    id of its members, the conversations that start with it.  ``n_convs`` counts
    them, ``n_children`` the beginnings one turn longer, and ``n_leaves`` those
    at or below the node that nothing continues.  ``saved_tokens`` is how many
    bytes of text are stored once instead of with every member, at and below
    the node.  ``ends_sha256`` digests the ascending ids of the conversations
    that end there.

    Conversations without turns (also NULL) belong to the root alone; without
    conversations there is no row.  Ids must be distinct.  The names of one
    conversation's beginnings, 24 bytes each, are held together in memory.
    """
    paths = materialize(conversations.select("conv_id", "turns").mapInArrow(_paths, "conv_id long, path array<binary>"))
    nodes = _sums_by_node(paths.withColumn("n_convs", F.lit(1).cast("long")), "n_convs")
    nodes = materialize(nodes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    size = F.when(F.col("depth") > 0, F.conv(F.hex(F.substring("key", 17, 8)), 16, 10).cast("long")).otherwise(0)
    nodes = materialize(nodes.join(children, "key", "left").select(
        "key", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        ((F.col("n_convs") - 1) * size).alias("saved")))

    # The nodes named after a conversation are the last ones on its path.  What they
    # save counts for every node on that path, so it is added up over members.
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("own"), F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaves"))
    below = _sums_by_node(paths.join(own, "conv_id"), "own", "leaves").select("key", F.col("own").alias("below"), F.col("leaves").alias("n_leaves"))
    above = F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    summed = nodes.withColumn("above", F.coalesce(above, F.lit(0))).join(below, "key")

    last = paths.select(F.element_at("path", -1).alias("key"), "conv_id")
    pieces = last.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_joined_ids, "key binary, first long, ids string")
    ends = pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_digested_ids, "key binary, ends_sha256 string")

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return summed.join(ends, "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
